"""Edit-distance similarity join that avoids all-pairs comparison, and fuzzy clustering of product names.

If a string is split into ``max_edits + 1`` segments, at least one is unchanged by the edits and stays near its original
position (Li, Deng, Wang and Feng, 2011). Comparisons are therefore limited to *blocks*: the indexed strings of one
length that share a segment, and the *probes*, equally long or slightly longer, that have it at about the same position.

A brand or other common word produces an oversized block. Removing a shared segment keeps similar strings within the
edit threshold, so oversized blocks are split again on the remaining characters (``rest``) until they are small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero, record
from shelfcast.operators.components import connected_components, map_to_roots
from shelfcast.operators.joins import join_dimension, join_in_tiles, union_all
from shelfcast.session import estimate_expansion_partitions
from shelfcast.sources.scratch import measured

MAX_EDITS = 2

# A block is oversized (``crowded``) if it needs more than this many comparisons per member.
COMPARISONS_PER_MEMBER = 50

# Approximate maximum number of indexed strings, and of probes, that one task compares within a block.
TILE_SIZE = 1000


def find_similar_names(products: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return each SKU's count of similarly named SKUs, its nearest match and its group (connected component).

    Names are lowercased and trimmed, with whitespace runs collapsed to one space. Null or empty names match nothing.
    The lowest SKU ID breaks ties and serves as the group ID. Identical names are deduplicated before comparison, so
    they generate no extra candidate pairs.
    """
    normalized_name = F.trim(F.regexp_replace(F.lower("sku_name"), r"[ \t\r\n]+", " "))
    skus = products.select("sku_id", F.nullif(normalized_name, F.lit("")).alias("text"))
    distinct_names = measured(
        skus.dropna()
        .groupBy("text")
        .agg(F.min("sku_id").alias("node"), F.count("*").alias("skus"))
    )
    skus = measured(
        join_dimension(skus, distinct_names.drop("skus"), "text").drop("text")
    )
    pairs = measured(
        find_similar_pairs(distinct_names.select("node", "text"), max_edits)
    )

    symmetric_pairs = pairs.union(pairs.select("other", "node", "distance"))
    neighbours = (
        join_dimension(
            symmetric_pairs,
            distinct_names.select(F.col("node").alias("other"), "skus"),
            "other",
        )
        .groupBy("node")
        .agg(
            F.sum("skus").alias("nearby"),
            F.min(F.struct("distance", "other")).alias("nearest"),
        )
    )
    exact_matches = (
        skus.filter("sku_id != node")
        .groupBy("node")
        .agg(F.min("sku_id").alias("second"))
    )
    grouped = distinct_names.select("node", "skus", F.col("node").alias("group_id"))
    grouped = measured(map_to_roots(grouped, "group_id", connected_components(pairs)))
    group_sizes = measured(
        grouped.groupBy("group_id").agg(F.sum("skus").alias("group_size"))
    )
    grouped = join_dimension(grouped, group_sizes, "group_id")
    node_stats = grouped.join(neighbours, "node", "left").join(
        exact_matches, "node", "left"
    )

    exact_match_id = F.when(
        F.col("sku_id") == F.col("node"), F.col("second")
    ).otherwise(F.col("node"))
    return join_dimension(skus, measured(node_stats), "node").select(
        "sku_id",
        or_zero(F.col("skus") - 1 + or_zero("nearby")).alias("similar_skus"),
        F.coalesce(exact_match_id, "nearest.other").alias("nearest_sku_id"),
        F.when(F.col("skus") > 1, 0)
        .otherwise(F.col("nearest.distance"))
        .alias("distance"),
        F.coalesce("group_id", "sku_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_similar_pairs(
    texts: DataFrame,
    max_edits: int = MAX_EDITS,
    comparisons_per_member: int = COMPARISONS_PER_MEMBER,
) -> DataFrame:
    """Return each unique pair of (``node``, ``text``) rows within ``max_edits`` as ``node``, ``other``, ``distance``.

    An edit inserts, deletes or substitutes one code point. ``comparisons_per_member`` only affects performance.
    """
    members = _split_blocks_by_segment(_block_by_length(texts, max_edits), max_edits)
    final_blocks = []
    while True:
        members = measured(members)
        members_with_stats = measured(
            join_dimension(
                members,
                _summarize_blocks(members, max_edits, comparisons_per_member),
                "block",
                how="inner",
            )
        )
        final_blocks.append(members_with_stats.filter("NOT crowded"))
        oversized_blocks = members_with_stats.filter("crowded")
        if oversized_blocks.isEmpty():
            return _verify_candidate_pairs(union_all(final_blocks), max_edits)
        members = _split_blocks_by_segment(
            _strip_common_affixes(oversized_blocks), max_edits
        ).distinct()


def _block_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Build one block per ``size``, with strings of that length and, as probes, those up to ``max_edits`` longer."""
    length = F.length("text")
    repartitioned = texts.repartition(estimate_expansion_partitions(texts), "node")
    probe_entries = [
        record(probe=True, size=length - length_diff)
        for length_diff in range(max_edits + 1)
    ]
    members = repartitioned.select(
        "node",
        "text",
        F.inline(F.array(record(probe=False, size=length), *probe_entries)),
    )
    return members.filter("size >= 0").withColumns(
        {"block": F.xxhash64("size"), "rest": F.col("text")}
    )


def _split_blocks_by_segment(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member to one sub-block per segment, and remove that segment from its ``rest``.

    At least one unchanged segment has no more edits before it than segments before it, and likewise after it.
    This bounds the segment's shift within a probe.
    """
    remainder = F.col("rest")
    size = F.col("size")
    segment = F.col("segment")
    length_diff = F.length(remainder) - size
    segments_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, length_diff - segments_after),
        F.least(segment, length_diff + segments_after),
    )
    start, stop = (
        F.floor(size * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    shifted_start = start + F.col("shift")
    segment_length = stop - start
    return (
        members.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn(
            "shift",
            F.explode(F.when(F.col("probe"), shifts).otherwise(F.array(F.lit(0)))),
        )
        .filter(shifted_start.between(0, F.length(remainder) - segment_length))
        .select(
            *("node", "text", "probe"),
            F.xxhash64(
                "block",
                segment,
                F.substring(remainder, shifted_start + 1, segment_length),
            ).alias("block"),
            F.overlay(remainder, F.lit(""), shifted_start + 1, segment_length).alias(
                "rest"
            ),
            (size - segment_length).alias("size"),
        )
    )


def _summarize_blocks(
    members: DataFrame, max_edits: int, comparisons_per_member: int
) -> DataFrame:
    """Summarize blocks that have both ``texts`` and ``probes``, with common affix lengths for ``crowded`` blocks.

    A block whose ``rest`` values vary in at most ``max_edits`` characters cannot be split. Most of its pairs match.
    """
    text_count = F.col("texts")
    probe_count = F.col("probes")
    size = F.col("size")
    reversed_remainder = F.reverse("rest")
    blocks = members.groupBy("block").agg(
        F.count_if(~F.col("probe")).alias("texts"),
        F.count_if("probe").alias("probes"),
        F.min(size).alias("size"),
        F.array(F.min("rest"), F.max("rest")).alias("forwards"),
        F.array(F.min(reversed_remainder), F.max(reversed_remainder)).alias(
            "backwards"
        ),
    )
    exceeds_budget = text_count.cast(
        "double"
    ) * probe_count > comparisons_per_member * (text_count + probe_count)
    blocks_with_affixes = blocks.filter(
        (text_count > 0) & (probe_count > 0)
    ).withColumns(
        {
            "lead": F.when(exceeds_budget, _common_prefix_length("forwards")),
            "tail": F.when(exceeds_budget, _common_prefix_length("backwards")),
        }
    )
    needs_split = exceeds_budget & (size - F.col("lead") - F.col("tail") > max_edits)
    return measured(
        blocks_with_affixes.select(
            "block",
            text_count,
            probe_count,
            "lead",
            "tail",
            needs_split.alias("crowded"),
        )
    )


def _common_prefix_length(min_max_column: str) -> Column:
    """Return the common prefix length of a set of strings, which equals that of its lexicographic min and max."""
    min_chars, max_chars = (
        F.split(F.col(min_max_column)[index], "") for index in (0, 1)
    )
    char_matches = F.zip_with(
        min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    affix_length = F.col("lead") + F.col("tail")
    stripped = F.substring("rest", F.col("lead") + 1, F.length("rest") - affix_length)
    return members.withColumns({"rest": stripped, "size": F.col("size") - affix_length})


def _verify_candidate_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    def select_join_side(is_probe: bool, *column_names: str) -> DataFrame:
        selected = members.filter(F.col("probe") == is_probe).select(
            "block", "texts", "probes", "node", "text"
        )
        return selected.withColumn("length", F.length("text")).toDF(
            "block", "texts", "probes", *column_names
        )

    texts = select_join_side(False, "node", "text", "length")
    probes = select_join_side(True, "other", "other_text", "other_length")
    tile_counts = F.ceil(F.col("texts") / TILE_SIZE), F.ceil(
        F.col("probes") / TILE_SIZE
    )
    # Equal-length strings probe each other, so only one direction needs to be compared.
    is_canonical_order = (F.col("length") < F.col("other_length")) | (
        F.col("node") < F.col("other")
    )
    distance = F.when(
        is_canonical_order, F.levenshtein("text", "other_text", max_edits)
    ).alias("distance")
    candidate_pairs = join_in_tiles(
        texts, probes, ["block"], tile_counts, ("node", "other")
    )
    return (
        candidate_pairs.select("node", "other", distance)
        .filter("distance >= 0")
        .distinct()
    )
