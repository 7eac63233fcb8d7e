"""Readers for the retail chain's raw extracts, stored as Parquet or as CSV with a header row."""

import operator
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.errors import InputError
from shelfcast.functions.parsing import convert, convert_or_fail, normalize_field
from shelfcast.operators.joins import union_all
from shelfcast.sources import files, schemas
from shelfcast.sources.records import (
    CsvRecords,
    QuotingRules,
    get_field_by_name,
    read_csv_records,
)
from shelfcast.sources.tables import TABLE_FORMATS, create_literal_df, require_columns

# Maps column names in point-of-sale (POS) exports to table column names, where they differ.
HEADER_ALIASES = {"date": "sold_at"}

# Optional subfolder of the input folder that holds raw sales files as delivered.
DELIVERIES = "sales_files"

# Sample inputs that replace the full table in a development folder.
FALLBACK_INPUTS = {"sales_transactions": ("sales_sample",)}

# Head office adds the posting time, so it is missing from direct POS exports.
OPTIONAL_COLUMNS = ("posted_at",)

ERRORS_SCHEMA = schemas.build_schema(file=schemas.TEXT, fault=schemas.TEXT)
MISSING_COLUMNS = "missing_columns"
UNREADABLE_VALUE = "unreadable_value"


def find_input(
    spark: SparkSession, folder: str, name: str, formats: Sequence[str] = TABLE_FORMATS
) -> str:
    """Return the path of the input ``name`` in the first available format. It may be a file or a folder of files."""
    candidates = [
        f"{stem}.{suffix}"
        for stem in (name, *FALLBACK_INPUTS.get(name, ()))
        for suffix in formats
    ]
    for candidate in candidates:
        if files.exists(spark, files.join_path(folder, candidate)):
            return files.join_path(folder, candidate)
    raise InputError(f"{folder} holds none of {', '.join(candidates)}.")


def read_input(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    strict: bool = True,
    formats: Sequence[str] = TABLE_FORMATS,
) -> DataFrame:
    """Read the input ``name`` with its declared schema from ``name.parquet``, falling back to ``name.csv``."""
    path = find_input(spark, folder, name, formats)
    if path.endswith(".csv"):
        return read_csv_extract(spark, path, schemas.INPUTS[name], strict=strict)
    return read_parquet_extract(spark, path, schemas.INPUTS[name])


def read_parquet_extract(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet with a declared schema. Undeclared columns are appended after the declared ones."""
    df = spark.read.parquet(path)
    require_columns(df.columns, _required_columns(schema), path)
    read_schema = StructType(
        [*schema, *(field for field in df.schema if field.name not in schema.names)]
    )
    # A second read repeats the file listing, so only do it if the stored schema differs from the declared one.
    return (
        df if df.schema == read_schema else spark.read.schema(read_schema).parquet(path)
    )


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    strict: bool = True,
    required: Collection[str] | None = None,
    bare_quotes: bool = False,
) -> DataFrame:
    """Read CSV, matching each file's columns by header name. Undeclared columns are appended as strings.

    A malformed record, as defined in :mod:`.records`, fails the job with an error that names its file.

    Args:
        schema: The declared columns and their types. If omitted, numeric column types are inferred.
        strict: Whether an unparseable value fails the job rather than becoming null.
        required: The columns that every file must have, by default all declared ones. Others are null where absent.
        bare_quotes: Whether a quote inside an unquoted field is a literal character rather than an error.
    """
    declared_schema = schema or StructType()
    file_groups = []
    for records in read_csv_records(spark, path, QuotingRules(bare_quotes)):
        columns = _resolve_column_names(records.header, declared_schema)
        require_columns(
            columns,
            _required_columns(declared_schema) if required is None else required,
            records.files[0],
        )
        file_groups.append((records.sound_fields(), columns))
    all_columns = list(
        dict.fromkeys(name for _, columns in file_groups for name in columns)
    )
    df = union_all(
        [
            _align_fields(group_df, columns, all_columns)
            for group_df, columns in file_groups
        ]
    )
    schema = _infer_schema(df, all_columns) if schema is None else schema

    def cast_field(field: StructField) -> Column:
        raw_value = _get_field_text(field, all_columns)
        return (
            convert_or_fail(raw_value, field.dataType, field.name)
            if strict
            else convert(raw_value, field.dataType)
        )

    fields = [
        *schema,
        *(
            StructField(name, schemas.TEXT)
            for name in all_columns
            if name not in schema.names
        ),
    ]
    return df.select(list(map(cast_field, fields))).toDF(
        *_disambiguate_names([field.name for field in fields], str.lower)
    )


def read_csv_with_errors(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like :func:`read_csv_extract`, but tag each record with its ``file`` and any ``fault`` instead of failing."""

    def validate_records(records: CsvRecords) -> DataFrame:
        columns = _resolve_column_names(records.header, schema)
        if not set(_required_columns(schema)) <= set(columns):
            error_rows = [
                [file, MISSING_COLUMNS, *[None] * len(schema)] for file in records.files
            ]
            return create_literal_df(
                spark, error_rows, StructType([*ERRORS_SCHEMA, *schema])
            )
        raw_values = [_get_field_text(field, columns) for field in schema]
        values = [
            convert(raw, field.dataType).alias(field.name)
            for raw, field in zip(raw_values, schema)
        ]
        has_cast_error = reduce(
            operator.or_,
            [
                raw.isNotNull() & value.isNull()
                for raw, value in zip(raw_values, values)
            ],
        )
        error_code = F.when(F.col("fields").isNull(), records.fault()).when(
            has_cast_error, UNREADABLE_VALUE
        )
        return records.rows.withColumn("fields", records.fields()).select(
            "file", error_code.alias("fault"), *values
        )

    return union_all(list(map(validate_records, read_csv_records(spark, path))))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``raw_line`` of a folder's files, with its ``file_name`` and a per-file sort key, ``place``."""
    sort_key = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.text(folder).select(
        "_metadata.file_name", sort_key.alias("place"), F.col("value").alias("raw_line")
    )


def _resolve_column_names(header: Sequence[str], schema: StructType) -> list[str]:
    """Resolve header aliases and append the column index to empty or duplicate names."""
    aliases = {
        alias: name
        for alias, name in HEADER_ALIASES.items()
        if name in schema.names and name not in header
    }
    return _disambiguate_names([aliases.get(name, name) for name in header], str)


def _disambiguate_names(
    names: Sequence[str], normalize: Callable[[str], str]
) -> list[str]:
    """Append the index to names that are empty or duplicates once normalized. Spark column names ignore case."""
    normalized = list(map(normalize, names))
    return [
        name if name and normalized[i] not in normalized[:i] else f"{name}_{i}"
        for i, name in enumerate(names)
    ]


def _align_fields(
    df: DataFrame, source_columns: Sequence[str], target_columns: Sequence[str]
) -> DataFrame:
    """Reorder the ``fields`` array from ``source_columns`` to ``target_columns``, with null for missing columns."""
    if source_columns == target_columns[: len(source_columns)]:
        return df
    return df.select(
        F.array(
            *[get_field_by_name(name, source_columns) for name in target_columns]
        ).alias("fields")
    )


def _get_field_text(field: StructField, columns: Sequence[str]) -> Column:
    return normalize_field(get_field_by_name(field.name, columns), field.dataType)


def _infer_schema(df: DataFrame, columns: Sequence[str]) -> StructType:
    """Infer the narrowest numeric type that fits all values of each column, falling back to string."""
    candidates = [
        StructField(name, dtype)
        for name in columns
        for dtype in (schemas.DOUBLE, schemas.LONG, schemas.INT)
    ]
    raw_values = [_get_field_text(field, columns) for field in candidates]
    cast_checks = [
        F.count(convert(raw, field.dataType)) == F.count(raw)
        for raw, field in zip(raw_values, candidates)
    ]
    numeric_types = {
        field.name: field.dataType
        for field in compress(candidates, df.agg(F.array(*cast_checks)).first()[0])
    }
    return StructType(
        [StructField(name, numeric_types.get(name, schemas.TEXT)) for name in columns]
    )


def _required_columns(schema: StructType) -> list[str]:
    return [name for name in schema.names if name not in OPTIONAL_COLUMNS]
