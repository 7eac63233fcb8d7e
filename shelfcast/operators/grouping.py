"""Aggregate on high-cardinality keys with bounded partition sizes.

Spark runs a partial aggregation before the shuffle. With nearly unique keys this saves nothing, and each task holds its
entire input partition in memory. Large tables are therefore first repartitioned to a fixed partition size. Only hot
keys, which would overflow such a partition, are still aggregated map-side.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import named, total
from shelfcast.session import estimate_size_bytes, clone_session, get_shuffle_partitions

ROWS_PER_TASK = 500_000

# Tables up to this stored size fit in a single task and are not repartitioned.
SMALL_BYTES = 16 * 1024 * 1024

# Sample size per ROWS_PER_TASK input rows. Sampling affects only the partitioning, never the result.
SAMPLED_PER_TASK = 200

AggregationFn = Callable[[DataFrame], DataFrame]


def compute_task_count(row_count: int) -> int:
    """Return the number of tasks needed at ``ROWS_PER_TASK`` rows each, with a minimum of one."""
    return max(math.ceil(row_count / ROWS_PER_TASK), 1)


def get_sized_session(rows: DataFrame) -> SparkSession:
    """Return a session with enough shuffle partitions for a stored table, even if aggregation does not reduce it."""
    spark = rows.sparkSession
    tasks = (
        compute_task_count(rows.count())
        if estimate_size_bytes(rows) > SMALL_BYTES
        else 1
    )
    return (
        clone_session(spark, {"spark.sql.shuffle.partitions": tasks})
        if tasks > get_shuffle_partitions(spark)
        else spark
    )


@dataclass(frozen=True)
class PartitionPlan:
    """A skew-aware plan for repartitioning a table on the ``by`` columns.

    Attributes:
        tasks: The number of partitions, or ``None`` if no repartitioning is needed.
        hot: Hashes of the hot keys. Each fills at least half a partition, so there are at most two per partition.
    """

    by: Sequence[str]
    tasks: int | None = None
    hot: Sequence[int] = ()

    @classmethod
    def of(cls, rows: DataFrame, by: Sequence[str]) -> PartitionPlan:
        """Estimate a stored table's partition count and hot keys with a single scan of the ``by`` columns."""
        if estimate_size_bytes(rows) <= SMALL_BYTES:
            return cls(by)
        sample = rows.select(cls(by)._hash.alias("value")).sample(
            SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0
        )
        hot_hash = F.when(F.col("count") >= SAMPLED_PER_TASK / 2, F.col("value"))
        sample_size, hot_hashes = (
            sample.groupBy("value")
            .count()
            .agg(total("count"), F.collect_list(hot_hash))
            .first()
        )
        if sample_size <= SAMPLED_PER_TASK:
            return cls(by)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            by,
            max(math.ceil(sample_size / SAMPLED_PER_TASK), cores),
            sorted(hot_hashes),
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Repartition on the ``by`` columns to co-locate equal keys, if the plan requires it."""
        return (
            rows.repartition(self.tasks, *map(named, self.by)) if self.tasks else rows
        )

    def grouped(self, rows: DataFrame, group: AggregationFn) -> DataFrame:
        """Apply ``group``, repartitioning non-hot keys first. Its grouping keys must include ``by``."""
        return self._apart(rows, lambda df: group(self.placed(df)), group)

    def thinned(self, rows: DataFrame, group: AggregationFn) -> DataFrame:
        """Pre-aggregate hot keys with ``group``, which must preserve the columns. Other rows pass through unchanged."""
        return self._apart(rows, lambda df: df, group)

    @property
    def _hash(self) -> Column:
        return F.xxhash64(*map(named, self.by))

    def _apart(
        self, rows: DataFrame, default_fn: AggregationFn, hot_key_fn: AggregationFn
    ) -> DataFrame:
        if not self.hot:
            return default_fn(rows)
        is_hot = self._hash.isin(list(self.hot))
        return default_fn(rows.filter(~is_hot)).unionByName(
            hot_key_fn(rows.filter(is_hot))
        )
