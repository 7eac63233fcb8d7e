"""Helpers for reading documents, building document keys and materializing intermediate results."""

import json
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.files import join_path, exists, fingerprint, list_names, touch
from shelfcast.sources.scratch import new_temp_table_path, temporary_tables

_FINISHED = "_FINISHED"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row can be megabytes in size, so use small row groups and check their size from the first row.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

# Per session: the number of active writes and the value of the shuffle cleanup setting before the first one began.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(join_path(input_dir, f"{name}.parquet"))


def corpus_version(spark: SparkSession, input_dir: str) -> str:
    """Return a directory name that changes when a documents or benchmark file is added, removed or rewritten."""
    table_paths = (
        join_path(input_dir, f"{name}.parquet") for name in ("documents", "benchmark")
    )
    return "_".join(
        ["corpus", *(fingerprint(spark, table_path) for table_path in table_paths)]
    )


def select_id_and_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a string and any extra named columns."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *aliased_columns
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish and order rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string"))


def document_key(variant: Column | None = None) -> Column:
    """Build a non-null key that identifies a document and sorts by ``doc_id`` (nulls last), then by text hash."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        F.coalesce(doc_id, F.lit(0)).alias("number"),
        (text_hash() if variant is None else variant).alias("variant"),
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct to avoid column name collisions, and add its ``document`` key."""
    return docs.select(F.struct("*").alias("row"), document_key().alias("document"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def constant(values: list, data_type: str) -> Column:
    """Build a single literal from a long list, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` at an unused path, by default in the shared checkpoint directory, and read them back.

    The table survives executor loss, so upstream shuffle files are released immediately and partition-dependent
    values stay stable.
    """
    spark = rows.sparkSession
    path = path or new_temp_table_path(spark)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, cache_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``cache_dir``, or run ``compute`` and write its result there.

    Each attempt uses its own subdirectory and writes a completion marker last, so an interrupted attempt is never
    read or overwritten. Intermediate tables created by ``compute`` are removed once its result is written.
    """
    attempt_paths = [
        join_path(cache_dir, name) for name in sorted(list_names(spark, cache_dir))
    ]
    path = next(
        (
            attempt
            for attempt in attempt_paths
            if exists(spark, join_path(attempt, _FINISHED))
        ),
        None,
    )
    if path is None:
        path = join_path(cache_dir, f"attempt-{uuid.uuid4().hex}")
        with temporary_tables(spark):
            stored(compute(), path)
        touch(spark, join_path(path, _FINISHED))
    return spark.read.parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The setting is session-wide, so the last concurrent write to finish restores it."""
    with _active_writes_lock:
        write_count, original_value = _active_writes.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        )
        _active_writes[spark] = write_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        with _active_writes_lock:
            write_count, original_value = _active_writes.pop(spark)
            if write_count > 1:
                _active_writes[spark] = write_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)
