"""Intermediate data. It lives in the shared folder named by ``spark.checkpoint.dir`` and so outlasts any executor."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import SetupError
from shelfcast.sources.files import join_path, delete_scratch_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_temp_table_paths: ContextVar[list[str]] = ContextVar("temporary_tables")


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder inside ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_scratch_dir(sc.master)
            )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return join_path(get_scratch_root(spark), f"tables-{uuid.uuid4().hex}")


def new_temp_table_path(spark: SparkSession) -> str:
    """Return a :func:`new_scratch_path` that is deleted when the enclosing :func:`temporary_tables` block exits."""
    path = new_scratch_path(spark)
    _temp_table_paths.get([]).append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created in this block on exit. Write any results before leaving the block.

    Tables created before the block or by concurrent jobs are not affected.
    """
    created_paths: list[str] = []
    token = _temp_table_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in created_paths:
            delete_scratch_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the scratch directory, truncating its lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet so join planning uses the actual size, not an estimate."""
    path = new_temp_table_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_local_scratch_dir(master: str) -> str:
    if not master.startswith("local"):
        raise SetupError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
