"""Materialize cleaned sales once, so downstream jobs skip the only shuffle of all rows and columns."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.extracts import find_input, read_parquet_extract
from shelfcast.sources.schemas import SALES
from shelfcast.sources.tables import write_table

PREPARED_SALES = "clean_sales.parquet"


def get_extract_fingerprint(spark: SparkSession, input_dir: str) -> str:
    """Return a marker file name that changes whenever the sales extract in ``input_dir`` changes."""
    return "_FROM_" + files.fingerprint(
        spark, find_input(spark, input_dir, "sales_transactions")
    )


def write_prepared_sales(
    sales_df: DataFrame, fingerprint: str, output_dir: str
) -> DataFrame:
    """Write cleaned sales with their source's :func:`get_extract_fingerprint` marker and return the stored rows.

    Each file is sorted by timestamp, so jobs that need only recent weeks can skip older Parquet pages.
    """
    spark = sales_df.sparkSession
    path = files.join_path(output_dir, PREPARED_SALES)
    write_table(sales_df.sortWithinPartitions("sold_at"), path)
    files.touch(spark, files.join_path(path, fingerprint))
    return read_parquet_extract(spark, path, SALES)


def read_prepared_sales(spark: SparkSession, input_dir: str) -> DataFrame | None:
    """Read the cleaned sales in ``input_dir``, or return ``None`` if they are missing or the extract has changed."""
    path = files.join_path(input_dir, PREPARED_SALES)
    if files.exists(spark, path) and files.exists(
        spark, files.join_path(path, get_extract_fingerprint(spark, input_dir))
    ):
        return read_parquet_extract(spark, path, SALES)
    return None
