"""Parse CSV text into typed values. Malformed text yields null; callers decide how to handle it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from shelfcast.config import NULL_TOKENS

# OPEN_FIELD matches a quoted field up to its closing quote; CSV_FIELD matches a complete RFC 4180 field.
# Possessive quantifiers prevent backtracking, so a field of any length is matched in one pass.
OPEN_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
CSV_FIELD = rf'(?:{OPEN_FIELD}"|[^",]*+)'
# Like CSV_FIELD, but allows quotes inside a field that does not start with one.
LENIENT_CSV_FIELD = rf'(?:{OPEN_FIELD}"|(?!")[^,]*+)'

# The only formats accepted in incoming sales lines.
PLAIN_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
PLAIN_WHOLE_NUMBER = r"[+-]?\d++(?:\.0++)?"
PLAIN_NUMBER = r"[+-]?\d++(?:\.\d++)?"


def split_record(
    line: Column,
    max_fields: int,
    field_pattern: str = CSV_FIELD,
    empty_as_null: bool = False,
) -> Column:
    """Split a CSV record into unquoted fields. Return null if it has too many fields or malformed quoting.

    If ``empty_as_null`` is set, unquoted empty fields become null.
    """

    def parse_field(text: Column) -> Column:
        return F.when(text != "", _unquote(text)) if empty_as_null else _unquote(text)

    plain_fields = F.split(line, ",")
    plain_values = (
        F.transform(plain_fields, parse_field) if empty_as_null else plain_fields
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({field_pattern})"), 1
    )
    is_well_formed = line.rlike(
        rf"\A{field_pattern}(?:,{field_pattern}){{0,{max_fields - 1}}}\z"
    )
    return F.when(
        ~line.contains('"'), F.when(F.size(plain_fields) <= max_fields, plain_values)
    ).when(is_well_formed, F.transform(quoted_fields, parse_field))


def normalize_field(field: Column, data_type: DataType) -> Column:
    """Trim non-string fields and replace null tokens with null."""
    text = field if isinstance(data_type, StringType) else F.trim(field)
    return F.when(~text.isin(*NULL_TOKENS), text)


def convert(text: Column, data_type: DataType) -> Column:
    """Cast text using Spark's rules, also accepting ``2.0`` as an integer. Invalid or non-finite values yield null."""
    if isinstance(data_type, IntegralType):
        return F.coalesce(
            text.try_cast(data_type),
            F.regexp_replace(text, r"\.0+\z", "").try_cast(data_type),
        )
    value = text.try_cast(data_type)
    if isinstance(data_type, DoubleType):
        return F.when(F.abs(value) < float("inf"), value)
    return value


def convert_or_fail(text: Column, data_type: DataType, column_name: str) -> Column:
    """Like :func:`convert`, but fail the job on invalid text and include the value in the error message."""
    if isinstance(data_type, StringType):
        return text
    error_message = F.concat(
        F.lit(f"Cannot read {column_name} as {data_type.simpleString()}: "), text
    )
    return F.coalesce(
        convert(text, data_type), F.when(text.isNotNull(), F.raise_error(error_message))
    )


def convert_plain(text: Column, data_type: DataType) -> Column:
    """Like :func:`convert`, but accept only plain decimal notation and valid ISO dates with an optional time."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        pattern = PLAIN_TIME
    else:
        pattern = (
            PLAIN_WHOLE_NUMBER if isinstance(data_type, IntegralType) else PLAIN_NUMBER
        )
    return F.when(text.rlike(rf"\A{pattern}\z"), convert(text, data_type))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
