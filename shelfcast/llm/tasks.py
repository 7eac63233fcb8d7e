"""Helpers for applying vectorized Arrow functions to a DataFrame, one size-bounded chunk or group at a time.

The supplied functions return a dictionary of columns, which is cast to the declared schema.
"""

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.ranges import batch_slices
from shelfcast.session import estimate_size_bytes, get_shuffle_partitions
from shelfcast.workers import ship_library_to_executors

Columns = Mapping[str, Any]

CHUNK_BYTES = 512 * 1024
# Spark creates at most one scan task per this many bytes, which leaves cores idle on a small table.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows, each holding about ``chunk_bytes`` in ``column``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(chunk)
            for batch in batches
            for chunk in chunks(batch, column, chunk_bytes)
        )

    return map_batches(df, process_batches, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of record batches."""
    arrow_schema = _prepare(df, schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(columns, schema=arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in memory.

    The shuffle uses the session's shuffle partition count or ``min_partitions``, whichever is larger.
    """
    arrow_schema = _prepare(df, schema)
    return _group_by_key(df, key, min_partitions).applyInArrow(
        lambda group: pa.table(func(group), schema=arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``. Either side of a group may be empty."""
    arrow_schema = _prepare(left_df, schema)
    cogrouped = _group_by_key(left_df, key, min_partitions).cogroup(
        _group_by_key(right_df, key, min_partitions)
    )
    return cogrouped.applyInArrow(
        lambda left, right: pa.table(func(left, right), schema=arrow_schema), schema
    )


def map_columns(
    func: Callable[..., pa.Array], data_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF. It must have type hints and return one value per row."""
    ship_library_to_executors(SparkSession.active())
    return F.arrow_udf(func, data_type)(*columns)


def chunks(
    batch: pa.RecordBatch, column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch by the byte size of ``column``. A chunk may exceed ``chunk_bytes`` by less than its last row."""
    return (
        batch[row_slice]
        for row_slice in batch_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
        )
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use all cores. Larger ones are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if not CHUNK_BYTES < size_bytes < cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(min(cores, size_bytes // CHUNK_BYTES + 1))


def _group_by_key(df: DataFrame, key: str, min_partitions: int) -> GroupedData:
    return (
        df.repartition(min_partitions, key)
        if min_partitions > get_shuffle_partitions(df.sparkSession)
        else df
    ).groupBy(key)


def _prepare(df: DataFrame, schema: str) -> pa.Schema:
    ship_library_to_executors(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))
