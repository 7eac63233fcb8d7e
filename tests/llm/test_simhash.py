"""Tests for SimHash fingerprints, spanning edges and connected components against an all-pairs reference."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from shelfcast.llm import jobs
from shelfcast.llm.covering import choose_fields, find_spanning_edges, split_fields
from shelfcast.llm.simhash import near_duplicate_groups, drop_near_duplicates
from shelfcast.llm.tables import stored
from shelfcast.operators.components import connected_components
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    create_df,
    edge_case_texts,
    random_text,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for node, neighbor in edges:
        if components[node] is not components[neighbor]:
            components[node] |= components[neighbor]
            components.update(dict.fromkeys(components[neighbor], components[node]))
    return {node: min(component) for node, component in components.items()}


def cluster_by_hamming_distance(fingerprints, max_distance):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "distance, n_fields, tile",
    [(4, 3, 1024), (4, 2, 1024), (4, 3, 4), (0, 2, 4), (7, 4, 1024)],
)
def test_spanning_edges_match_brute_force_hamming_clusters(
    spark, distance, n_fields, tile
):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [
        flip_random_bits(value, distance + index % 2)
        for index, value in enumerate(values)
    ]
    values += [flip_random_bits(0, rng.randrange(6)) for _ in range(60)] + [
        2**64 - 1,
        2**63,
    ]
    fingerprints = {to_signed_int64(value): value for value in values}
    fingerprints_df = stored(
        spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint long"
        ).coalesce(2)
    )
    edges = find_spanning_edges(
        fingerprints_df, distance, fields=split_fields(distance, n_fields), tile=tile
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_large_corpus_uses_wider_fields():
    assert [field.threshold for field in choose_fields(4, 10**6)] == [0, 1, 1]
    assert [field.threshold for field in choose_fields(4, 10**10)] == [1, 2]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (50, 50),
        (60, 61),
        (61, 60),
    ]
    edges += [(node, node + 1) for node in range(400, 420)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = connected_components(spark.createDataFrame(edges, "node long, other long"))
    assert dict(roots.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_near_duplicates_are_grouped_under_smallest_doc_id(spark):
    original = random_text(1, 600)
    rows = [
        (20 - n_extra_words, f"{original} {random_text(n_extra_words, n_extra_words)}")
        for n_extra_words in range(12)
    ] + edge_case_texts()
    rows += [(30, "a b c d e"), (31, " A\tB c d\nE"), (32, random_text(2, 30_000))]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = cluster_by_hamming_distance(fingerprints, 4)
    assert groups[20] < 20 and groups[31] == 30 and groups[1002] == 1000
    expected = Counter(
        (doc_id, to_signed_int64(fingerprints[doc_id]), groups[doc_id])
        for doc_id in fingerprints
    )
    assert row_multiset(near_duplicate_groups(create_df(spark, rows)), "*") == expected


def test_deduplication_keeps_exactly_one_row_per_group(cluster_like):
    docs = create_df(
        cluster_like,
        [
            (None, "a"),
            (3, "a"),
            (3, "a"),
            (4, "A"),
            (3, "b"),
            (None, "c"),
            (5, None),
            (6, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(3, "a"), (3, "b"), (None, "c"), (5, None)]
    )
    expected_groups = [
        (None, 3),
        (3, 3),
        (3, 3),
        (4, 3),
        (3, 3),
        (None, None),
        (5, 5),
        (6, 5),
    ]
    assert row_multiset(
        near_duplicate_groups(docs), "doc_id", "component_id"
    ) == Counter(expected_groups)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_job_outputs_fingerprints_in_hexadecimal(spark, small_chain, small_corpus):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in small_corpus}
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in cluster_by_hamming_distance(fingerprints, 4).items()
    )
    assert row_multiset(jobs.simhash_groups(spark, small_chain), "*") == expected
