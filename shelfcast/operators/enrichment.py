"""Enrich sales lines with product, store, customer and calendar attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import weekday_name
from shelfcast.functions.values import named
from shelfcast.operators.joins import (
    CleaningFn,
    fits_broadcast,
    join_dimension,
    sample_join_keys,
    suffix_conflicting_columns,
)


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add the calendar year, month, ISO week and weekday of the sale."""
    day = F.col("sold_at").cast("date")
    return sales.withColumns(
        {
            "year": F.year(day),
            "month": F.month(day),
            "week": F.weekofyear(day),
            "weekday": weekday_name(day),
        }
    )


def enrich_sales(
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    customers: DataFrame,
    key_source: DataFrame | None = None,
    clean: CleaningFn | None = None,
) -> DataFrame:
    """Join the three dimension tables and add calendar columns. Null or unmatched join keys yield null attributes.

    Conflicting column names are suffixed: the product's price becomes ``unit_price_sku``, and the customer's city,
    which conflicts with the store's, becomes ``city_cust``. ``key_source`` and ``clean`` are passed to
    :func:`.joins.join_dimension`, so raw lines can be deduplicated in the shuffle of the first join.
    """
    dimension_specs = [
        (products, "sku_id", "_sku"),
        (stores, "store_id", "_store"),
        (customers.withColumnRenamed("cust_id", "customer_id"), "customer_id", "_cust"),
    ]
    columns, dimensions = list(sales.columns), {}
    for dimension_df, key, suffix in dimension_specs:
        dimensions[key] = suffix_conflicting_columns(dimension_df, columns, key, suffix)
        columns += [name for name in dimensions[key].columns if name != key]

    key_source = sales if key_source is None else key_source
    salted_keys = [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]
    if len(salted_keys) > 1:
        key_source = sample_join_keys(key_source, salted_keys)
    # To minimise shuffle size, run broadcast joins last and otherwise start with customers, which add the fewest bytes.
    first_key, *remaining_keys = sorted(
        ("customer_id", "sku_id", "store_id"), key=lambda key: key not in salted_keys
    )
    enriched = join_dimension(
        sales, dimensions[first_key], first_key, key_source=key_source, clean=clean
    )
    for key in remaining_keys:
        enriched = join_dimension(enriched, dimensions[key], key, key_source=key_source)
    if "sku_id" in salted_keys:
        # Rows are now partitioned by product. Sorting lets the repeated product attributes compress well on write.
        enriched = enriched.sortWithinPartitions("sku_id", "sold_at")
    return with_calendar(enriched.select([named(name) for name in columns]))
