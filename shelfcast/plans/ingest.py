"""Ingestion jobs that load extracts and incoming files into typed tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.catalog import job
from shelfcast.errors import InputError
from shelfcast.operators import lines, quality, sampling
from shelfcast.operators.joins import union_all
from shelfcast.plans.inputs import Inputs
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources import files
from shelfcast.sources.extracts import (
    read_csv_extract,
    read_csv_with_errors,
    read_input,
)
from shelfcast.sources.schemas import EXTRACTS, INPUTS
from shelfcast.sources.scratch import checkpoint, measured
from shelfcast.sources.tables import ResultFolder

CONTROL_TOTALS = (
    "column_name",
    "row_count",
    "null_count",
    "distinct_count",
    "text_length",
)


@job
def load_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six CSV extracts into typed Parquet tables, and return control totals per column.

    The output directory is itself a valid input directory. All headers are validated before any table is overwritten.
    """
    results = ResultFolder(spark, output_dir)
    read_csv = partial(read_input, spark, input_dir, formats=["csv"])
    tables = dict(zip(EXTRACTS, map_concurrently(spark, read_csv, EXTRACTS)))

    def save_and_profile(name: str) -> DataFrame:
        profile = quality.profile_columns(results.save(f"{name}.parquet", tables[name]))
        return checkpoint(
            profile.select(F.lit(name).alias("table_name"), *CONTROL_TOTALS)
        )

    return union_all(map_concurrently(spark, save_and_profile, tables))


@job
def load_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    schema: StructType = EXTRACTS["sku_master"],
) -> DataFrame:
    """Load upstream CSV exports, accepting or rejecting each in full, and report every invalid file.

    Each ``NAME.csv`` file or directory in ``input_dir`` is one export. ``schema`` defaults to the product master's.
    Saves ``accepted_exports`` and ``faulty_files``. Returns the accepted rows, plus one row per rejected export.
    """
    results = ResultFolder(spark, output_dir)
    names = sorted(
        entry.removesuffix(".csv")
        for entry in files.list_names(spark, input_dir)
        if entry.endswith(".csv")
    )
    if not names:
        raise InputError(f"{input_dir} holds no CSV export.")

    def parse_export(name: str) -> DataFrame:
        records = read_csv_with_errors(
            spark, files.join_path(input_dir, f"{name}.csv"), schema
        )
        return measured(records).select(F.lit(name).alias("export_name"), "*")

    records = union_all(map_concurrently(spark, parse_export, names))
    file_errors = (
        records.filter(F.col("fault").isNotNull())
        .select("export_name", "file", "fault")
        .distinct()
    )
    rejected = (
        results.save("faulty_files", file_errors).select("export_name").distinct()
    )
    valid_df = records.filter(
        ~F.col("export_name").isin([row.export_name for row in rejected.collect()])
    )
    accepted = results.save(
        "accepted_exports", valid_df.drop("file", "fault")
    ).withColumn("accepted", F.lit(True))
    return rejected.withColumn("accepted", F.lit(False)).unionByName(
        accepted, allowMissingColumns=True
    )


@job
def load_drifting_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "sku_master",
    schema: StructType | None = None,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Load a directory of CSV files with schema drift into one typed table.

    Headers and line endings are detected per file, and quotes inside unquoted fields are treated as literals. Missing
    columns are filled with nulls, and columns not in the schema pass through as strings. If a file lacks a
    ``required`` column (by default the first in the schema), the job fails before writing, with an error naming the
    file. If ``schema`` is omitted, ``table`` must name a known input table.
    """
    if schema is None and table not in INPUTS:
        raise InputError(
            f"Declare a schema for {table}, or choose one of {', '.join(INPUTS)}."
        )
    schema = schema or INPUTS[table]
    required = schema.names[:1] if required is None else required
    df = read_csv_extract(spark, input_dir, schema, required=required, bare_quotes=True)
    return ResultFolder(spark, output_dir).save(f"{table}.parquet", df)


@job
def ingest_sales_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming sales lines into typed rows, and quarantine malformed lines with their parse error."""
    results = ResultFolder(spark, output_dir)
    parsed = checkpoint(lines.parse_lines(Inputs(spark, input_dir).file_lines))
    run_concurrently(
        spark,
        lambda: results.save("delivered_sales", lines.select_valid_lines(parsed)),
        lambda: results.save("quarantined_lines", lines.select_invalid_lines(parsed)),
    )
    return parsed.drop("raw_line")


@job
def strict_sales_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load or reject each incoming sales file in full, and return the validation status of every file."""
    raw_lines = Inputs(spark, input_dir).file_lines
    results = ResultFolder(spark, output_dir)
    parsed = checkpoint(lines.parse_lines(raw_lines))
    file_statuses = measured(lines.summarize_file_errors(raw_lines, parsed))
    loaded = results.save(
        "accepted_sales", lines.select_accepted_rows(parsed, file_statuses)
    )
    return results.save(
        "file_verdicts", lines.with_loaded_row_counts(file_statuses, loaded)
    )


@job
def development_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    size: int = 100_000,
    seed: int = 42,
) -> DataFrame:
    """Save a reproducible sample of raw sales lines as CSV, for analysts to use in development."""
    sample = sampling.sample_fixed_size(Inputs(spark, input_dir).raw_sales, size, seed)
    return ResultFolder(spark, output_dir, "csv").save("sales_sample.csv", sample)
