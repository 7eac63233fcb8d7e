"""Parse, validate and merge incoming sales files, represented as one row per text line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shelfcast.functions.parsing import convert_plain, normalize_field, split_record
from shelfcast.functions.values import MONEY, money_total, or_zero
from shelfcast.operators.cleaning import drop_invalid
from shelfcast.operators.joins import join_dimension, anti_join_null_safe
from shelfcast.operators.ranking import with_row_numbers
from shelfcast.sources.schemas import DOUBLE, QUARANTINE, SALES_FIELDS, build_schema

BAD_RECORD = "bad_record"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"

LENIENT_FIELDS = build_schema(
    **({field.name: field.dataType for field in SALES_FIELDS} | {"quantity": DOUBLE})
)


def with_line_numbers(text_lines: DataFrame) -> DataFrame:
    """Replace each line's ``place`` with a 1-based ``line_no``. Large files are numbered in parallel across tasks."""
    numbered = with_row_numbers(text_lines, ["place"], by=["file_name"])
    return numbered.select("file_name", F.col("position").alias("line_no"), "raw_line")


def parse_lines(lines: DataFrame, schema: StructType = SALES_FIELDS) -> DataFrame:
    """Parse each data line into typed columns and a ``fault`` error code, skipping headers and empty lines.

    A missing value becomes null without an error. An unparseable value also becomes null, and ``fault`` reports the
    most severe error: a record that cannot be split, then a bad date, then a bad number.
    """
    # Spark inlines projections into downstream filters, but not generators, so explode splits each line only once.
    tokenised = lines.filter(_is_data_line()).withColumn(
        "_fields", F.explode(F.array(split_record(F.col("raw_line"), len(schema))))
    )
    normalised = tokenised.withColumns(
        {
            f"_{field.name}": normalize_field(F.get("_fields", index), field.dataType)
            for index, field in enumerate(schema)
        }
    )
    typed = normalised.withColumns(
        {
            field.name: convert_plain(F.col(f"_{field.name}"), field.dataType)
            for field in schema
        }
    )

    def is_unparseable(name: str) -> Column:
        return F.col(f"_{name}").isNotNull() & F.col(name).isNull()

    error_code = F.when(F.col("_fields").isNull(), BAD_RECORD).when(
        is_unparseable("sold_at"), BAD_DATE
    )
    for field in schema:
        if isinstance(field.dataType, NumericType):
            error_code = error_code.when(is_unparseable(field.name), BAD_NUMBER)
    return typed.select(*lines.columns, *schema.names, error_code.alias("fault"))


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the typed columns of the valid lines, with their source file and line number."""
    return parsed.filter(F.col("fault").isNull()).select(
        "file_name", "line_no", *SALES_FIELDS.names
    )


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text."""
    return parsed.filter(F.col("fault").isNotNull()).select(QUARANTINE.names)


def parse_lines_leniently(lines: DataFrame) -> DataFrame:
    """Return every line with a parseable timestamp and total value, ignoring errors in other numeric fields."""
    usable = drop_invalid(parse_lines(lines, LENIENT_FIELDS))
    return usable.select(
        "file_name",
        "line_no",
        "sold_at",
        "store_id",
        "sku_id",
        "quantity",
        "total_value",
    )


def summarize_file_errors(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return line counts and errors per file, including header-only files. Files without errors are ``accepted``."""
    line_counts = lines.groupBy("file_name").agg(
        F.count_if(_is_data_line()).alias("data_lines")
    )
    errors = (
        select_invalid_lines(parsed)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line"),
            F.min_by("fault", "line_no").alias("first_fault"),
        )
    )
    file_summary = line_counts.join(errors, "file_name", "left").fillna(
        {"bad_lines": 0}
    )
    return file_summary.withColumn("accepted", F.col("bad_lines") == 0)


def select_accepted_rows(parsed: DataFrame, file_summary: DataFrame) -> DataFrame:
    """Return the distinct rows of each accepted file, with the file name."""
    accepted_files = file_summary.filter("accepted").select("file_name")
    distinct_rows = select_valid_lines(parsed).drop("line_no").distinct()
    return join_dimension(
        distinct_rows, accepted_files, "file_name", how="inner", key_source=parsed
    )


def with_loaded_row_counts(file_summary: DataFrame, loaded: DataFrame) -> DataFrame:
    """Add the number of rows loaded from each file to the file summary."""
    counts = loaded.groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    return file_summary.join(counts, "file_name", "left").fillna({"loaded_rows": 0})


def exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines whose ``file_name`` is not in ``files``."""
    excluded_files = files.select("file_name", F.lit(True).alias("listed"))
    return (
        join_dimension(lines, excluded_files, "file_name")
        .filter(F.col("listed").isNull())
        .drop("listed")
    )


def find_new_lines(valid_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the deduplicated lines missing from ``history``, each attributed to its first source file by name."""
    deduplicated = valid_lines.groupBy(SALES_FIELDS.names).agg(
        F.min("file_name").alias("file_name")
    )
    return anti_join_null_safe(deduplicated, history, SALES_FIELDS.names)


def build_merge_report(file_summary: DataFrame, inserted: DataFrame) -> DataFrame:
    """Report how many lines of each file were quarantined, inserted or skipped as duplicates."""
    insert_totals = inserted.groupBy("file_name").agg(
        F.count("*").alias("inserted"),
        money_total("total_value").alias("inserted_revenue"),
    )
    return file_summary.join(insert_totals, "file_name", "left").select(
        "file_name",
        "data_lines",
        F.col("bad_lines").alias("quarantined"),
        or_zero("inserted").alias("inserted"),
        (F.col("data_lines") - F.col("bad_lines") - or_zero("inserted")).alias(
            "already_known"
        ),
        or_zero("inserted_revenue").cast(MONEY).alias("inserted_revenue"),
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("raw_line") != "")
