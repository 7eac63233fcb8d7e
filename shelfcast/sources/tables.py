"""Write results as Parquet, CSV with headers or JSON records, and read them back losslessly."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shelfcast.errors import InputError
from shelfcast.functions.parsing import convert_or_fail, normalize_field
from shelfcast.functions.values import named
from shelfcast.operators.joins import union_all
from shelfcast.sources import files, scratch
from shelfcast.sources.records import get_field_by_name, read_csv_records

TABLE_FORMATS = ("parquet", "csv")

# RFC 4180 with a header: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Spark reads a quoted empty field as null unless nullValue is overridden, so set it to a Unicode noncharacter.
_CSV_NULL_SENTINEL = chr(0xFFFF)

# Entries Spark writes to a table directory: part files, markers, temporary directories and their checksums.
_TABLE_ENTRY_PATTERN = r"\.?(part-\d+-|_).*"


def write_table(
    df: DataFrame, path: str, table_format: str = "parquet", compact: bool = False
) -> None:
    """Write a table, overwriting any previous one. Raise without modifying ``path`` if it contains anything else."""
    options = _get_format_options(table_format, timestampNTZFormat=CSV_TIME_FORMAT)
    if compact and not _is_csv(table_format):
        options["compression"] = "zstd"
    require_replaceable(df.sparkSession, path, _TABLE_ENTRY_PATTERN)
    df.write.mode("overwrite").format(table_format).options(**options).save(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    table_format: str = "parquet",
    required_columns: Collection[str] | None = None,
) -> DataFrame:
    """Read the ``schema`` columns present in a saved table. ``required_columns`` (by default, all) must exist.

    CSV columns are resolved by name and parsed with :mod:`.records`, which supports files rewritten by other tools and
    splits large files across tasks. Empty strings and strings such as ``NA`` are preserved.
    """
    required_columns = schema.names if required_columns is None else required_columns
    if _is_csv(table_format):
        return _read_saved_csv(spark, path, schema, required_columns)
    df = spark.read.parquet(path)
    require_columns(df.columns, required_columns, path)
    return df.select(
        [
            named(field.name).cast(field.dataType)
            for field in schema
            if field.name in df.columns
        ]
    )


def write_json_record(df: DataFrame, path: str) -> None:
    """Write a single-row DataFrame as one JSON object in a plain file, overwriting any existing file."""
    (json_text,) = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).first()
    files.write_bytes(df.sparkSession, path, f"{json_text}\n".encode())


def read_json_record(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one single-line or multiline JSON object. Extra keys are ignored, and missing numbers default to 0."""
    df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            field.name: F.coalesce(field.name, F.lit(0).cast(field.dataType))
            for field in numeric_fields
        }
    )


def require_columns(
    columns: Collection[str], required_columns: Collection[str], source: str
) -> None:
    """Raise an ``InputError`` listing any required columns that are missing."""
    missing_columns = [name for name in required_columns if name not in columns]
    if missing_columns:
        raise InputError(
            f"{source} lacks required columns: {', '.join(missing_columns)}."
        )


def require_replaceable(spark: SparkSession, path: str, entry_pattern: str) -> None:
    """Raise unless ``path`` does not exist or is a directory whose entries all match ``entry_pattern``."""
    unexpected = [
        name
        for name in files.list_names(spark, path)
        if not re.fullmatch(entry_pattern, name)
    ]
    if unexpected:
        raise InputError(
            f"{path} holds {min(unexpected)}, which is no earlier output; choose another output folder."
        )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Iterable], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as a ledger entry, without starting a Python worker."""

    def to_literal(value: object, field: StructField) -> Column:
        # Pass dates and timestamps as ISO strings to avoid conversion between the Python and session time zones.
        return (
            F.lit(value.isoformat() if isinstance(value, date) else value)
            .cast(field.dataType)
            .alias(field.name)
        )

    row_structs = F.array(
        *[F.struct(*map(to_literal, row, schema)) for row in rows]
    ).cast(ArrayType(schema))
    return (
        spark.range(1, numPartitions=1)
        .filter(F.lit(bool(rows)))
        .select(F.inline(row_structs))
    )


class ResultFolder:
    """A directory of a job's named outputs. Defaults to a new scratch directory if no path is given.

    With ``compact``, Parquet is compressed with Zstandard, which is worthwhile for the largest tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        table_format: str = "parquet",
        compact: bool = False,
    ) -> None:
        self.spark = spark
        self.root = path or scratch.new_scratch_path(spark)
        self.table_format = table_format
        self.compact = compact

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.root, name)

    def subfolder(self, name: str) -> ResultFolder:
        """Return a nested ``ResultFolder`` for grouping related outputs."""
        return ResultFolder(
            self.spark, self.path(name), self.table_format, self.compact
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so downstream steps do not recompute it."""
        write_table(df, self.path(name), self.table_format, self.compact)
        # Each file was written by one task and has uniform line endings, so Spark's built-in reader is sufficient.
        options = _get_format_options(
            self.table_format,
            multiLine=True,
            mode="FAILFAST",
            nullValue=_CSV_NULL_SENTINEL,
        )
        return (
            self.spark.read.schema(df.schema)
            .format(self.table_format)
            .options(**options)
            .load(self.path(name))
        )

    def load(self, name: str, schema: StructType) -> DataFrame:
        """Read a stored table with an explicit schema."""
        return read_table(self.spark, self._existing(name), schema, self.table_format)

    def load_by_name(
        self, name: str, schema: StructType, required_columns: Collection[str]
    ) -> DataFrame:
        """Detect a stored table's format and read the ``schema`` columns it contains."""
        path = self._existing(name, *(f"{name}.{suffix}" for suffix in TABLE_FORMATS))
        is_parquet = any(
            entry.endswith(".parquet") for entry in files.list_names(self.spark, path)
        )
        return read_table(
            self.spark,
            path,
            schema,
            "parquet" if is_parquet else "csv",
            required_columns,
        )

    def save_record(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a JSON record and read it back."""
        write_json_record(df, self.path(f"{name}.json"))
        return self.load_record(name, df.schema)

    def load_record(self, name: str, schema: StructType) -> DataFrame:
        """Read a stored JSON record with an explicit schema."""
        return read_json_record(self.spark, self._existing(f"{name}.json"), schema)

    def _existing(self, *candidate_names: str) -> str:
        for path in map(self.path, candidate_names):
            if files.exists(self.spark, path):
                return path
        raise InputError(
            f"{self.root} holds no {candidate_names[0]}; run the job that writes it first."
        )


def _read_saved_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Collection[str],
) -> DataFrame:
    def parse_field(field: StructField, header: Sequence[str]) -> Column:
        raw = get_field_by_name(field.name, header)
        dtype = field.dataType
        # The fallback handles output from other tools, such as NA for a missing number or 2.0 for an integer.
        parsed = F.coalesce(
            raw.try_cast(dtype),
            convert_or_fail(normalize_field(raw, dtype), dtype, field.name),
        )
        return (raw if isinstance(dtype, StringType) else parsed).alias(field.name)

    header_groups = read_csv_records(spark, path)
    dfs = []
    available_fields = [
        field
        for field in schema
        if any(field.name in group.header for group in header_groups)
    ]
    for group in header_groups:
        require_columns(group.header, required_columns, group.files[0])
        fields_df = group.sound_fields(empty_as_null=True)
        dfs.append(
            fields_df.select(
                [parse_field(field, group.header) for field in available_fields]
            )
        )
    return union_all(dfs)


def _is_csv(table_format: str) -> bool:
    if table_format not in TABLE_FORMATS:
        raise InputError(
            f"Unknown table format {table_format!r}; choose one of {', '.join(TABLE_FORMATS)}."
        )
    return table_format == "csv"


def _get_format_options(
    table_format: str, **csv_options: str | bool
) -> dict[str, str | bool]:
    return {**CSV_DIALECT, **csv_options} if _is_csv(table_format) else {}
