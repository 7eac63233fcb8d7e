"""Best-fit packing of document pieces into as few training sequences as possible, without splitting them.

Only the length histogram is collected to the driver. ``configurations`` turns it into a packing plan whose slots are
ranked within each length. Pieces are also ranked within each length and assigned to the slot with the same rank.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.configurations import Configuration, plan_sequences
from shelfcast.llm.tables import stored
from shelfcast.operators.joins import SALT_BUCKETS_PER_PARTITION
from shelfcast.session import get_shuffle_partitions


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that sequences have no gaps and fit within ``capacity``.

    Each row must have a ``length`` between 1 and ``capacity``, as produced by ``tokenize_to_pieces``; null or
    out-of-range values raise ``ValueError``. Other columns pass through, but existing ``sequence_id`` and ``offset``
    columns are overwritten. Rows of equal length, including duplicates, are assigned to that length's slots in
    unspecified order. Empty input produces an empty result. Sequence ids are consecutive from 0, and sequences with
    the same configuration are adjacent, so shuffle them before training.
    """
    spark = pieces_df.sparkSession
    row_id = F.monotonically_increasing_id().alias("serial")
    df = stored(
        pieces_df.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), row_id
        )
    )
    # Lengths can be heavily skewed, so rank within salt buckets and add the row count of the preceding buckets.
    df = df.withColumn(
        "slice",
        F.pmod(
            F.xxhash64("serial"),
            F.lit(SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)),
        ),
    )
    bucket_counts_df = stored(df.groupBy("length", "slice").count())
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("serial")) - 1
    )
    ranked_df = df.join(
        bucket_counts_df.select("length", "slice", bucket_offset.alias("before")),
        ["length", "slice"],
    ).select("row", "length", (F.col("before") + rank_in_bucket).alias("rank"))

    # The plan is small enough to broadcast: a few configurations per length, regardless of the number of pieces.
    placements_df = F.broadcast(
        spark.createDataFrame(
            _build_placement_table(
                plan_sequences(_length_histogram(bucket_counts_df, capacity))
            )
        )
    )
    slot = F.col("rank") - F.col("first_rank")
    packed_df = ranked_df.join(placements_df, "length").filter(
        (slot >= 0) & (slot < F.col("sequences") * F.col("each"))
    )
    sequence_id = F.col("first_sequence") + F.expr("(rank - first_rank) div each")
    offset = F.col("first_offset") + slot % F.col("each") * F.col("length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return packed_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(bucket_counts_df: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        bucket_counts_df.groupBy(length_bin).agg(F.sum("count")).collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _build_placement_table(plan: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and length. Each of its ``sequences`` is assigned ``each`` consecutive ranks."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, pieces_per_sequence in configuration:
            rows.append(
                (
                    length,
                    next_rank[length],
                    n_sequences,
                    pieces_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences * pieces_per_sequence
            offset += length * pieces_per_sequence
        first_sequence += n_sequences
    column_names = [
        "length",
        "first_rank",
        "sequences",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
