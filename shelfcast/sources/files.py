"""File operations that Spark's readers and writers do not provide, built on the Hadoop FileSystem API."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_file_versions(spark: SparkSession, path: str) -> DataFrame:
    """List each file at or under the path, with its ``file_name`` and a ``version`` hash that changes on rewrite."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select(
        "_metadata.file_name",
        F.xxhash64("path", "length", "modificationTime").alias("version"),
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under the path is added, removed or rewritten."""
    return str(list_file_versions(spark, path).agg(F.bit_xor("version")).first()[0])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a single small file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the raw contents of a single small file."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_file_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing it if its extension matches a codec."""
    file_system, hadoop_path = _locate(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(raw_stream), closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(size))


def delete_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that this run named and created. Never pass an externally supplied path."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.delete(hadoop_path, True)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
