"""Access to the input extracts and the intermediate tables shared by most jobs."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_POLICY, HISTORY_WEEKS, RiskPolicy
from shelfcast.functions.calendar import DayRange, WeekRange
from shelfcast.operators import cleaning, demand, forecasting, lines, risk
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.forecasting import Forecast
from shelfcast.operators.grouping import get_sized_session
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.stock import StockHistory
from shelfcast.sources import files
from shelfcast.sources.extracts import (
    DELIVERIES,
    find_input,
    read_input,
    read_text_lines,
)
from shelfcast.sources.prepared import read_prepared_sales
from shelfcast.sources.schemas import INPUTS, SALES


class Inputs:
    """Lazy loader for the extracts. Nothing is cached in Spark; only date ranges are collected to the driver."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named extract."""
        return find_input(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        """Read a raw extract, including any extra columns."""
        return read_input(self.spark, self.folder, name)

    @cached_property
    def raw_sales(self) -> DataFrame:
        """The raw sales lines, including duplicates."""
        return self.table("sales_transactions")

    @cached_property
    def sales(self) -> DataFrame:
        """The cleaned sales lines."""
        return self.sales_with_extras.select(SALES.names)

    @cached_property
    def sales_with_extras(self) -> DataFrame:
        """The cleaned sales with any extra columns, from ``prepare_sales`` output if up to date, else recomputed."""
        prepared = read_prepared_sales(self.spark, self.folder)
        return cleaning.clean_sales(self.raw_sales) if prepared is None else prepared

    @cached_property
    def usable_sales(self) -> DataFrame:
        """The sales lines used by the dashboard, parsed permissively and not deduplicated."""
        return cleaning.usable_sales(
            read_input(self.spark, self.folder, "sales_transactions", strict=False)
        )

    @cached_property
    def file_lines(self) -> DataFrame:
        """The text lines of the incoming sales files if present, otherwise the ``sales_file_lines`` table."""
        landing_dir = files.join_path(self.folder, DELIVERIES)
        if files.exists(self.spark, landing_dir):
            return lines.with_line_numbers(read_text_lines(self.spark, landing_dir))
        return self.table("sales_file_lines")

    @cached_property
    def products(self) -> DataFrame:
        """The product master."""
        return self._declared("sku_master")

    @cached_property
    def inventory(self) -> DataFrame:
        """The inventory snapshot."""
        return self._declared("inventory_snapshot")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master."""
        return self._declared("customer_master")

    @cached_property
    def stores(self) -> DataFrame:
        """The store master."""
        return self._declared("store_master")

    @cached_property
    def promotions(self) -> DataFrame:
        """The promotion campaigns."""
        return self._declared("promotions")

    @cached_property
    def launches(self) -> DataFrame:
        """The product launch dates."""
        return self._declared("sku_launches")

    @cached_property
    def stock_history(self) -> StockHistory:
        """The historical stock levels per store."""
        return StockHistory(self._declared("stock_history"))

    @cached_property
    def days(self) -> DayRange:
        """The date range from the first to the last dated sale."""
        return demand.get_day_range(self.raw_sales)

    @cached_property
    def weeks(self) -> WeekRange:
        """The week range covered by the demand table."""
        return demand.demand_weeks(self.raw_sales)

    def raw_sales_in(self, file_names: list[str]) -> DataFrame:
        """Return raw sales, pruned to the named files for a Parquet extract. A CSV extract is returned unfiltered."""
        if self.path("sales_transactions").endswith(".csv"):
            return self.raw_sales
        return self.raw_sales.filter(F.col("_metadata.file_name").isin(file_names))

    def sized_for_sales(self) -> Inputs:
        """Return these inputs in a session whose shuffle partition count scales with the size of the sales data."""
        session = get_sized_session(self.raw_sales)
        return self if session is self.spark else Inputs(session, self.folder)

    def with_stored_sales(self, sales: DataFrame) -> Inputs:
        """Return a copy of these inputs that uses the given materialized table as its cleaned sales."""
        updated = copy(self)
        updated.sales = sales
        return updated

    def only_sales(self, condition: Column) -> Inputs:
        """Return inputs with the same master tables, sales filtered by ``condition``, and recomputed date ranges."""
        filtered = Inputs(self.spark, self.folder)
        filtered.raw_sales, filtered.sales = self.raw_sales.filter(
            condition
        ), self.sales.filter(condition)
        return filtered

    def with_category(self, sales: DataFrame, how: str = "left") -> DataFrame:
        """Add the product master's ``category`` to sales lines; an ``inner`` join drops lines with unmatched SKUs."""
        categories = self.products.select("sku_id", "category")
        return join_dimension(
            sales, categories, "sku_id", how=how, key_source=self.raw_sales
        )

    def with_segment(self, sales: DataFrame) -> DataFrame:
        """Add the customer's ``segment`` to sales lines."""
        segments = self.customers.withColumnRenamed("cust_id", "customer_id").select(
            "customer_id", "segment"
        )
        return join_dimension(sales, segments, "customer_id", key_source=self.raw_sales)

    def history(self, products: DataFrame | None = None) -> DemandHistory:
        """Return the full weekly demand history for the given products (all products by default)."""
        return demand.build_demand_history(
            demand.weekly_units(self.sales), self._or_all(products), self.weeks
        )

    def recent_history(
        self, weeks: int = HISTORY_WEEKS, products: DataFrame | None = None
    ) -> DemandHistory:
        """Return the last ``weeks`` weeks of demand history, without reading earlier sales."""
        return demand.build_short_history(
            self.sales, self._or_all(products), self.weeks.tail(weeks)
        )

    def forecast(self) -> Forecast:
        """Return the moving-average forecast for every product."""
        return forecasting.moving_average_forecast(self.recent_history())

    def risk(self, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
        """Return inventory risk scores based on the moving-average forecast."""
        return risk.score_risk(
            self.inventory, risk.build_demand_outlook(self.recent_history()), policy
        )

    def _declared(self, name: str) -> DataFrame:
        return self.table(name).select(INPUTS[name].names)

    def _or_all(self, products: DataFrame | None) -> DataFrame:
        return self.products if products is None else products
