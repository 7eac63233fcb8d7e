"""Top-N selection, row numbering and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column, named
from shelfcast.operators.joins import SALT_BUCKETS_PER_PARTITION, join_dimension
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import checkpoint, measured

# Sampled rows per range bucket. At this sample size, bucket sizes vary by about 20%.
SAMPLES_PER_BUCKET = 25


def select_top_n(
    rows: DataFrame,
    ascending: Sequence[Column | str],
    limit: int,
    position: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``limit`` rows per group, or overall, with a 1-based row number in the ``position`` column.

    Each task applies the limit locally before the shuffle. Negate a numeric sort key for descending order.
    """
    if by and limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold, Spark would shuffle each entire group to a single task.
        top_rows = with_row_numbers(rows, ascending, by).filter(
            F.col("position") <= limit
        )
        return top_rows.select(
            *rows.columns, F.col("position").cast("int").alias(position)
        )
    if by:
        ranked = rows.withColumn(
            position, F.row_number().over(Window.partitionBy(*by).orderBy(*ascending))
        )
        return ranked.filter(F.col(position) <= limit)
    entries = F.sort_array(
        F.collect_list(
            F.struct(*_sort_keys(ascending), F.struct(*rows.columns).alias("row"))
        )
    )
    top_rows = rows.orderBy(*ascending).limit(limit).agg(entries.alias("entries"))
    return top_rows.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias(position)
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number per group or overall, shuffling the rows only once.

    Rows are sorted into range partitions of similar size, so a large group spans many partitions. The sequential
    IDs within each partition are converted to row numbers by adding an offset computed per partition and group.
    """
    sorted_rows = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partition_key = _part(by, F.spark_partition_id())
    indexed = checkpoint(
        sorted_rows.withColumns(
            {"_part": partition_key, "_serial": F.monotonically_increasing_id()}
        )
    )
    stats = indexed.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy("_part.group").orderBy("_part.slice")
    )
    joined = join_dimension(
        indexed,
        measured(stats.select("_part", (running_count - F.col("_last")).alias("_by"))),
        "_part",
    )
    return joined.select(
        *rows.columns, (F.col("_serial") + F.col("_by")).alias("position")
    )


def running_totals(
    rows: DataFrame,
    ascending: Sequence[Column | str],
    amount: Column | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute row numbers and a cumulative sum of ``amount`` per group or overall, shuffling the rows only once.

    Adds ``position`` (1-based), ``running_total`` (including the current row) and ``group_total``. Negate a
    numeric sort key for descending order.

    Rows are split into range buckets of similar size, so a large group spans many buckets. Each bucket is
    processed independently and then offset by the totals of the preceding buckets.
    """
    bucketed = _with_range_buckets(
        measured(rows), F.struct(*_sort_keys([*by, *ascending]))
    ).withColumns(
        {
            "_part": _part(by, F.col("_slice")),
            "_amount": F.lit(1) if amount is None else amount,
        }
    )
    group_window = Window.partitionBy("_part.group").orderBy("_part.slice")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy("_part")
        .agg(F.count("*").alias("_rows"), F.sum("_amount").alias("_amount"))
        .select(
            "_part",
            F.coalesce(F.sum("_rows").over(preceding_buckets), F.lit(0)).alias(
                "_rows_before"
            ),
            F.coalesce(F.sum("_amount").over(preceding_buckets), F.lit(0)).alias(
                "_amount_before"
            ),
            F.sum("_amount").over(group_window).alias("_amount_through"),
            F.sum("_amount").over(all_buckets).alias("group_total"),
        )
    )
    bucket_window = Window.partitionBy("_part").orderBy(*ascending)
    cumsum = F.sum("_amount").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_sum = F.sum("_amount").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = bucketed.withColumns(
        {
            "_row": F.row_number().over(bucket_window),
            "_so_far": cumsum,
            "_whole": bucket_sum,
        }
    )
    # Floating-point sums depend on order. Ending each bucket on its precomputed cumulative total makes the last
    # row's running total match the group total exactly.
    running_total = F.when(
        F.col("_so_far") == F.col("_whole"), F.col("_amount_through")
    ).otherwise(F.col("_amount_before") + F.col("_so_far"))
    return ranked.join(offsets, "_part").select(
        *map(named, rows.columns),
        (F.col("_rows_before") + F.col("_row")).alias("position"),
        running_total.alias("running_total"),
        "group_total",
    )


def _with_range_buckets(materialized: DataFrame, key: Column) -> DataFrame:
    """Add the bucket ID ``_slice``: the number of range boundaries at or below the row's key, found by binary search.

    Boundaries come from a sample whose size depends only on the shuffle partition count. They are materialized so
    that every step and task retry sees the same values.
    """
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        materialized.sparkSession
    )
    sample_size = SAMPLES_PER_BUCKET * num_buckets
    sample = (
        materialized.select(key.alias("key"))
        .sample(sample_size / max(materialized.count(), sample_size), seed=0)
        .limit(2 * sample_size)
    )
    every_nth_key = F.filter(
        F.sort_array(F.collect_list("key")), lambda _, i: i % SAMPLES_PER_BUCKET == 0
    )
    boundaries = measured(sample.agg(every_nth_key.alias("cuts"))).scalar()
    bucket_id = F.col("_slice")
    bucketed = materialized.withColumns({"_key": key, "_slice": F.lit(0)})
    for power in reversed(range((2 * num_buckets).bit_length())):
        candidate_id = bucket_id + 2**power
        meets_boundary = F.get(boundaries, candidate_id - 1) <= F.col("_key")
        bucketed = bucketed.withColumn(
            "_slice", F.when(meets_boundary, candidate_id).otherwise(bucket_id)
        )
    return bucketed.drop("_key")


def _sort_keys(ascending: Sequence[Column | str]) -> list[Column]:
    return [as_column(key).alias(f"key_{i}") for i, key in enumerate(ascending)]


def _part(by: Sequence[str], bucket_id: Column) -> Column:
    return F.struct(
        (F.struct(*by) if by else F.lit(0)).alias("group"), bucket_id.alias("slice")
    )
