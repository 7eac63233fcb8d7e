"""Test patience alignment and the license scan. The notices are embedded in synthetic documents."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, licenses
from shelfcast.llm.alignment import longest_increasing, patience_alignment
from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.llm.licenses import scan_licenses
from tests.llm.corpora import row_multiset, create_df, edge_case_texts, random_text

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}

GNU_HEADER_TEMPLATE = (
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General "
    "Public License as published by the Free Software Foundation; {}."
)
OR_LATER_CLAUSE = (
    "either version {} of the License, or (at your option) any later version"
)
VARIANTS = {
    "Licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    "Licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License.": "CC-BY-NC-4.0",
    "Licensed under a Creative Commons Attribution-NoDerivs 4.0 International License.": "CC-BY-ND-4.0",
    "Licensed under a Creative Commons Attribution-Share Alike 4.0 International License.": "CC-BY-SA-4.0",
    "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0",
    "Licensed under CC BY 4.0, for non-commercial use only.": "",
    "Licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
    "Licensed under the GNU General Public License, version 3. Later, we went home.": "GPL-3.0-only",
    "Distributed under the terms of the GNU General Public License v2.0 or later.": "GPL-2.0-or-later",
    "Released under the AGPLv3.": "AGPL-3.0-only",
    GNU_HEADER_TEMPLATE.format("", "version 3 of the License"): "GPL-3.0-only",
    GNU_HEADER_TEMPLATE.format("", OR_LATER_CLAUSE.format(3)): "GPL-3.0-or-later",
    GNU_HEADER_TEMPLATE.format(
        "Lesser", OR_LATER_CLAUSE.format(2)
    ): "LGPL-2.0-or-later",
    GNU_HEADER_TEMPLATE.format(
        "Lesser", OR_LATER_CLAUSE.format(2.1)
    ): "LGPL-2.1-or-later",
    GNU_HEADER_TEMPLATE.format("Affero", OR_LATER_CLAUSE.format(2)): "",
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "LGPL-3.0-only",
    'Mozilla Public License Version 2.0. "Secondary License" means either the GNU General Public License, Version 2.0, '
    "the GNU Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0": "MPL-2.0",
    "SPDX-License-Identifier: MIT": "MIT",
    "SPDX-License-Identifier: MIT AND GPL-3.0-or-later": "GPL-3.0-or-later MIT",
    TEMPLATES[0].text.replace("without restriction", "for non-commercial purposes"): "",
    "Released under the MIT License for non-commercial use only.": "",
    "Licensed under the Apache License, Version 2.0, with the Commons Clause.": "",
    "Licensed under CC BY 4.0, for research purposes only.": "",
    "Licensed under CC BY-NC 4.0, so not for commercial use.": "CC-BY-NC-4.0",
    "Available under the terms of the MIT Licence.": "MIT",
    "Distributed under the BSD 3-Clause License.": "BSD-3-Clause",
    "Distributed under the BSD 3-Clause No Nuclear License.": "",
    "Published under the Apache-2.0 license.": "Apache-2.0",
    "This file is not released under the MIT License. All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "It isn’t licensed under the MIT License but under the GPLv3.": "GPL-3.0-only",
    "The data is no longer\navailable under a Creative Commons Attribution 4.0 license.": "",
    "Formerly under the GPLv2 or later, now under the AGPLv3.": "AGPL-3.0-only",
    "Believe it or not. Released under the MIT License.": "MIT",
    "Ready or not\nReleased under the MIT License.": "MIT",
    "A knot released under the MIT License.": "MIT",
}


def collect_license_matches(spark, *texts):
    return [
        row.matches
        for row in scan_licenses(create_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


@settings(deadline=None)
@given(st.permutations(range(7)))
def test_finds_longest_increasing_subsequence(values):
    subsequence = longest_increasing(list(enumerate(values)))
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(subsequence))
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(subsequence) + 1)
    )


@settings(deadline=None)
@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_index] == template[template_index]
        for text_index, template_index in pairs
    )
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(patience_alignment(text, text)) == len(text)


def test_repeated_word_becomes_anchor_when_unique_within_gap():
    assert patience_alignment("-t-A-t-", "+t+A+t+") == [(1, 1), (3, 3), (5, 5)]
    assert patience_alignment("-t-t-", "+t+t+") == []


def test_each_template_matches_itself_at_correct_offset(spark):
    prefix = random_text(1, 50) + "\n"
    results = collect_license_matches(
        spark,
        *(
            f"{prefix}{template.text.upper()}\n{random_text(2, 50)}"
            for template in TEMPLATES
        ),
    )
    for template, (match,) in zip(TEMPLATES, results):
        assert (match.license, match.coverage, match.start) == (
            template.license,
            1,
            len(prefix.encode()),
        )


def test_matches_edited_text_but_not_shuffled_or_renamed_text(spark):
    words = TEMPLATES[0].text.split()
    edited = " * ".join([*words[:10], "and", "kindly", *words[14:60], *words[62:]])
    (match,), shuffled, renamed, scattered = collect_license_matches(
        spark,
        edited,
        " ".join(sorted(words)),
        "Released under the MIT Press",
        f"all rights {random_text(1, 5)} reserved",
    )
    assert (match.license, match.n_missing) == ("MIT", 6)
    assert shuffled == renamed == scattered == []


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"])
def test_full_license_text_matches_regardless_of_edit_position(spark, name):
    words = re.findall(
        r"\w+",
        next(template.text for template in TEMPLATES if template.license == name),
    )
    longest_word_indices = sorted(
        range(len(words)), key=lambda index: -len(words[index])
    )[: len(words) // 5]
    edits = [*([index] for index in range(len(words))), longest_word_indices]
    texts = [
        " ".join(
            "edited" if index in edit else word for index, word in enumerate(words)
        )
        for edit in edits
    ]
    results = collect_license_matches(
        spark, *(f"{random_text(1, 40)} {text} {random_text(2, 40)}" for text in texts)
    )
    assert [[match.license for match in matches] for matches in results] == [
        [name]
    ] * len(edits)


def test_distinguishes_license_variants(spark):
    results = collect_license_matches(
        spark,
        *(f"{random_text(1, 20)}\n{text}\n{random_text(2, 20)}" for text in VARIANTS),
    )
    names = [
        " ".join(sorted({match.license for match in matches})) for matches in results
    ]
    assert dict(zip(VARIANTS, names)) == VARIANTS


def test_known_or_unknown_extra_condition_prevents_plain_cc_by_match(spark):
    conditions = [
        "NC",
        "Non-Commercial",
        "NoDerivs",
        "Share Alike",
        "NichtKommerziell",
        "Pas de Modification",
    ]
    wordings = [
        "Licensed under a Creative Commons Attribution-{} 4.0 International License.",
        "under CC BY-{} 3.0",
    ]
    results = collect_license_matches(
        spark,
        *(
            wording.format(condition)
            for wording in wordings
            for condition in conditions
        ),
    )
    assert not {match.license for matches in results for match in matches} & {
        "CC-BY-4.0",
        "CC-BY-3.0",
    }


def test_inserted_words_reduce_coverage(spark):
    words = re.findall(r"\w+", TEMPLATES[0].text)
    ((match,),) = collect_license_matches(
        spark, " ".join([*words[:30], random_text(1, 9), *words[30:]])
    )
    assert (match.n_missing, match.n_inserted, match.coverage) == (
        0,
        9,
        len(words) / (len(words) + 9),
    )


def test_seeded_search_matches_brute_force_alignment(spark):
    rng = random.Random(1)
    patterns = [
        licenses._CompiledTemplate.of(template, 0.8, 0.3) for template in TEMPLATES
    ]

    def apply_random_edits(template):
        edited_words = (
            rng.choices([word, "", "edit", f"{word} more"], [22, 1, 1, 1])[0]
            for word in template.text.split()
        )
        return f"{random_text(rng.random(), 5)} {' '.join(edited_words)} {random_text(rng.random(), 5)}"

    def scan_brute_force(text):
        words = licenses._words(pa.array([text]))
        hashes = words.hashes()
        candidates = (
            (pattern, start)
            for pattern in patterns
            for start in range(1 - len(pattern.words), len(words))
        )
        return licenses._select_non_overlapping(
            sorted(
                {
                    pattern.match(words, hashes, 0, start)
                    for pattern, start in candidates
                }
                - {None}
            )
        )

    texts = [
        apply_random_edits(template)
        for template in [*TEMPLATES[:17] * 2, *rng.sample(TEMPLATES, 30)]
    ]
    results = [
        [tuple(match) for match in matches]
        for matches in collect_license_matches(spark, *texts)
    ]
    assert (
        results == list(map(scan_brute_force, texts)) and sum(map(bool, results)) > 40
    )


def test_lists_all_notices_in_long_text_and_breaks_ties_by_position(spark):
    repeated_notice = "All rights reserved. " * 2
    (matches,) = collect_license_matches(
        spark,
        f"{repeated_notice}{random_text(1, 200_000)} Released under the MIT License.",
    )
    assert [match.license for match in matches] == [
        "MIT",
        *["LicenseRef-All-Rights-Reserved"] * 2,
    ]
    assert [(match.start, match.stop) for match in matches[1:]] == [(0, 19), (21, 40)]


def test_edge_case_rows_have_no_matches(spark):
    rows = edge_case_texts() * 2 + [(None, "MIT")]
    match_counts = scan_licenses(create_df(spark, rows)).selectExpr(
        "doc_id", "size(matches) AS n"
    )
    assert row_multiset(match_counts, "doc_id", "n") == Counter(
        (doc_id, 0) for doc_id, _ in rows
    )
    assert scan_licenses(create_df(spark, [])).collect() == []


def test_rejects_marks_missing_from_template_text(spark):
    with pytest.raises(ValueError, match="marks"):
        scan_licenses(
            create_df(spark, []), [Template("Own", "absent", "Use it freely.")]
        )


def test_job_detects_license_notices_in_corpus(spark, small_chain, small_corpus):
    expected = {
        doc_id: sorted(NOTICES[notice] for notice in NOTICES if notice in text)
        for doc_id, text in small_corpus
    }
    assert any(expected.values())
    actual = row_multiset(jobs.license_scan(spark, small_chain), "doc_id", "licenses")
    assert actual == Counter(
        (doc_id, ",".join(names)) for doc_id, names in expected.items()
    )
