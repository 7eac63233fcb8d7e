"""Distribute the library to a cluster's Python workers."""

import io
import threading
from importlib import resources
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from shelfcast.sources.files import write_bytes
from shelfcast.sources.scratch import new_scratch_path

_supplied_contexts = WeakSet()
_supply_lock = threading.Lock()


def ship_library_to_executors(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors once per application, so they do not need it installed."""
    with _supply_lock:
        if spark.sparkContext in _supplied_contexts:
            return
        buffer = io.BytesIO()
        folders = [("shelfcast", resources.files("shelfcast"))]
        with ZipFile(buffer, "w", ZIP_DEFLATED) as zip_file:
            for prefix, folder in folders:
                for entry in folder.iterdir():
                    if entry.is_dir():
                        folders.append((f"{prefix}/{entry.name}", entry))
                    elif entry.name.endswith(".py"):
                        zip_file.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        path = f"{new_scratch_path(spark)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _supplied_contexts.add(spark.sparkContext)
