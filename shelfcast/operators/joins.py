"""Skew-aware joins for data where one key, or the null key, accounts for a large share of the rows."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfcast.functions.values import named
from shelfcast.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    estimate_expansion_partitions,
    get_shuffle_partitions,
)
from shelfcast.sources.scratch import measured

# Hot keys are split into salt buckets of a quarter of a partition each, so that hashing distributes them evenly.
SALT_BUCKETS_PER_PARTITION = 4

# This many sampled rows per salt bucket estimate a key's share to within about a tenth of a bucket.
SAMPLES_PER_SALT_BUCKET = 100

# Repartitions to the given partition count, or the session default, co-locating identical rows. May add columns.
PartitionFn = Callable[[DataFrame, int | None], DataFrame]

# Deduplicates rows, reusing the shuffle of the partition function if one is given.
CleaningFn = Callable[[DataFrame, PartitionFn | None], DataFrame]


def fits_broadcast(df: DataFrame, num_partitions: int = 1) -> bool:
    """Whether the table, or each of ``parts`` equal parts of it, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= get_broadcast_threshold(df.sparkSession) * num_partitions
    )


def suffix_conflicting_columns(
    dimension: DataFrame, existing_columns: Collection[str], key: str, suffix: str
) -> DataFrame:
    """Append ``suffix`` to the dimension columns that conflict with ``existing_columns``, except the join key."""
    return dimension.withColumnsRenamed(
        {name: name + suffix for name in existing_columns if name != key}
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    suffix: str = "_dim",
    *,
    how: str = "left",
    key_source: DataFrame | None = None,
    clean: CleaningFn | None = None,
) -> DataFrame:
    """Join a dimension table to a fact table. Null keys never match.

    A small dimension is broadcast. Otherwise the keys that would skew a partition are salted: their fact rows
    are distributed over several salt buckets, and only their dimension rows are replicated to each bucket.

    Args:
        dimension: A table with one or a few rows per key.
        suffix: Appended to dimension column names that conflict with fact columns.
        how: ``left`` or ``inner``.
        key_source: A table with about the same key distribution as the facts that is cheaper to scan, such as the
            raw extract they came from.
        clean: Applied to the facts first, in the same shuffle as the join. It must not modify the join key.
    """
    dimension = suffix_conflicting_columns(
        dimension, facts.columns, key, suffix
    ).withColumnRenamed(key, "_key")
    if fits_broadcast(dimension):
        facts = clean(facts, None) if clean else facts
        return facts.join(
            F.broadcast(dimension), F.col(key) == F.col("_key"), how
        ).drop("_key")

    hot_keys = F.broadcast(
        find_hot_keys(facts if key_source is None else key_source, key)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # The salt is a deterministic hash of the row, so a retried task sends each row to the same partition.
    row_hash = F.xxhash64(
        *[
            named(field.name)
            for field in facts.schema
            if isinstance(field.dataType, AtomicType)
        ]
    )

    def add_salt(
        df: DataFrame, key_column: str, salt_column: str, salt: Column
    ) -> DataFrame:
        joined = df.join(
            hot_keys, F.col(key_column).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.withColumn(salt_column, salt).drop("_hot_key", "_pieces")

    def salt_facts(df: DataFrame) -> DataFrame:
        return add_salt(df, key, "_salt", F.pmod(row_hash, num_buckets))

    def repartition_by_salted_key(
        df: DataFrame, num_partitions: int | None
    ) -> DataFrame:
        return salt_facts(df).repartition(
            *([num_partitions] if num_partitions else []), key, "_salt"
        )

    salted_facts = (
        clean(facts, repartition_by_salted_key) if clean else salt_facts(facts)
    )
    salted_dimension = add_salt(
        dimension, "_key", "_copy", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if fits_broadcast(dimension, get_shuffle_partitions(facts.sparkSession)):
        # Each dimension partition is small enough for a hash join, which avoids sorting the facts.
        salted_dimension = salted_dimension.hint("shuffle_hash")
    join_condition = (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_copy"))
    return salted_facts.join(salted_dimension, join_condition, how).drop(
        "_key", "_salt", "_copy"
    )


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    bucket_counts: tuple[Column, Column],
    hash_columns: tuple[str, str],
    min_partitions: int = 1,
) -> DataFrame:
    """Run a many-to-many join, distributing each key's output rows across multiple tasks.

    A key's left rows are hashed on ``hash_columns[0]`` into ``bucket_counts[0]`` buckets, and its right rows likewise.
    Each pair of buckets is joined as a separate tile. Both bucket counts must depend only on the key and be available
    on both sides. Callers that know the output row count should set ``min_partitions`` accordingly.
    """
    num_partitions = max(estimate_expansion_partitions(left), min_partitions)
    bucket_columns = ("_left_part", "_right_part")

    def repartition_by_tile(df: DataFrame, side: int) -> DataFrame:
        bucket = F.pmod(F.xxhash64(hash_columns[side]), bucket_counts[side])
        other_buckets = F.sequence(F.lit(0), bucket_counts[1 - side].cast("long") - 1)
        replicated = df.withColumn(bucket_columns[side], bucket).withColumn(
            bucket_columns[1 - side], F.explode(other_buckets)
        )
        return replicated.repartition(num_partitions, *keys, *bucket_columns)

    return (
        repartition_by_tile(left, 0)
        .join(repartition_by_tile(right, 1), [*keys, *bucket_columns])
        .drop(*bucket_columns)
    )


def sample_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialise a sample of the join keys, so that several joins share one scan for hot key detection."""
    sample_size = (
        SAMPLES_PER_SALT_BUCKET
        * SALT_BUCKETS_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    return measured(
        df.select(*keys).sample(sample_size / max(df.count(), sample_size), seed=0)
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys, including null, that need more than one salt bucket, as ``_hot_key`` and ``_pieces``.

    The shares of all keys add up to 1, so the result has at most four rows per shuffle partition.
    """
    counts = df.groupBy(F.col(key).alias("_hot_key")).count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(
        share * SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return counts.select("_hot_key", num_buckets.alias("_pieces")).filter(
        F.col("_pieces") > 1
    )


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right`` on the given columns, treating nulls as equal."""
    right = right.select([F.col(name).alias(f"_known_{name}") for name in columns])
    return left.join(
        right,
        [F.col(name).eqNullSafe(F.col(f"_known_{name}")) for name in columns],
        "left_anti",
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def combine_single_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Combine the columns of two single-row DataFrames into one row. Spark computes both inputs concurrently."""
    unioned = left.unionByName(right, allowMissingColumns=True)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def fill_missing_groups(totals: DataFrame, groups: Column) -> DataFrame:
    """Return a row for every group, filling numeric columns with 0 for groups missing from ``totals``.

    ``groups`` is a constant array with one struct of key fields per group.
    """
    expected = totals.sparkSession.range(1, numPartitions=1).select(F.inline(groups))
    return expected.join(totals, expected.columns, "left").fillna(0)
