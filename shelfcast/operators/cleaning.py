"""Sales data cleaning: strict for planning, lenient for the dashboard."""

from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from shelfcast.config import NO_PROMO
from shelfcast.errors import InputError
from shelfcast.functions.parsing import convert, convert_or_fail, normalize_field
from shelfcast.operators.grouping import PartitionPlan
from shelfcast.operators.joins import PartitionFn
from shelfcast.sources.schemas import DOUBLE, LINE_MONEY, TIME

LENIENT_TYPES = {"sold_at": TIME, "total_value": LINE_MONEY, "quantity": DOUBLE}


def parse_dates(df: DataFrame, column: str = "sold_at") -> DataFrame:
    """Convert a string or date column to a local timestamp. Nulls are preserved; unparseable values fail the job."""
    if df.schema[column].dataType == TIME:
        return df
    return df.withColumn(
        column,
        convert_or_fail(
            normalize_field(F.col(column).cast("string"), TIME), TIME, column
        ),
    )


def fill_promo(sales: DataFrame) -> DataFrame:
    """Fill null ``promo_id`` values with ``NO_PROMO``."""
    return sales.fillna({"promo_id": NO_PROMO})


def plan_sales_partitioning(raw_sales: DataFrame) -> PartitionPlan:
    """Plan a partitioning that co-locates duplicates and keeps each receipt's lines together for better compression.

    Timestamp and receipt ID can form a hot key, as in a feed with date-only timestamps and no receipt IDs.
    In that case, partition by all atomic columns to avoid skew.
    """
    receipt_plan = PartitionPlan.of(
        raw_sales,
        [name for name in ("sold_at", "receipt_id") if name in raw_sales.columns],
    )
    if not receipt_plan.hot:
        return receipt_plan
    return PartitionPlan.of(
        raw_sales,
        [
            field.name
            for field in raw_sales.schema
            if isinstance(field.dataType, AtomicType)
        ],
    )


def clean_sales(raw_sales: DataFrame, place: PartitionFn | None = None) -> DataFrame:
    """Deduplicate sales lines, then fill null promotion IDs.

    Nulls are filled last, so lines that differ only by null versus ``NO_PROMO`` are both kept. Pass ``place`` to
    deduplicate using the partitioning that a downstream step needs, which saves that step a shuffle.
    """
    parsed_df = parse_dates(raw_sales)
    partition_plan = plan_sales_partitioning(parsed_df)
    deduplicate = methodcaller("distinct")
    if place:
        return fill_promo(
            place(
                partition_plan.thinned(parsed_df, deduplicate), partition_plan.tasks
            ).distinct()
        )
    return fill_promo(partition_plan.grouped(parsed_df, deduplicate))


def coerce_types(raw_sales: DataFrame) -> DataFrame:
    """Cast the timestamp, value and quantity columns if they are strings. Unparseable values become null."""
    source_types = dict(raw_sales.dtypes)
    return raw_sales.withColumns(
        {
            name: convert(normalize_field(F.col(name), data_type), data_type)
            for name, data_type in LENIENT_TYPES.items()
            if source_types[name] == "string"
        }
    )


def drop_invalid(raw_sales: DataFrame) -> DataFrame:
    """Drop lines with a null timestamp or value. A null quantity is allowed."""
    return raw_sales.filter(
        F.col("sold_at").isNotNull() & F.col("total_value").isNotNull()
    )


def usable_sales(raw_sales: DataFrame) -> DataFrame:
    """Return the dashboard's sales lines: all those with a valid timestamp and value, including duplicates."""
    return drop_invalid(coerce_types(raw_sales))


def require_unique(dimension: DataFrame, key: str, table_name: str) -> None:
    """Fail if a dimension table has duplicate keys, which would fan out the sales rows joined to it."""
    duplicates = (
        dimension.groupBy(key).count().filter(F.col("count") > 1).orderBy(key).take(3)
    )
    if duplicates:
        examples = ", ".join(repr(row[key]) for row in duplicates)
        raise InputError(
            f"{table_name} lists a {key} more than once, for example {examples}."
        )
