"""Stockout and overstock risk scoring and aggregation."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import (
    DEFAULT_POLICY,
    HEALTHY,
    HISTORY_WEEKS,
    MARKDOWN,
    REORDER,
    WATCH,
    RiskPolicy,
)
from shelfcast.functions import risk as formulas
from shelfcast.functions.calendar import WeekRange, date_literal
from shelfcast.functions.series import row_mean
from shelfcast.functions.values import (
    floor_at_zero,
    or_unknown,
    or_zero,
    ratio,
    record,
    total,
)
from shelfcast.operators.demand import DemandHistory, build_short_history
from shelfcast.operators.forecasting import (
    compute_forecast_totals,
    moving_average_forecast,
)
from shelfcast.operators.joins import fill_missing_groups
from shelfcast.operators.ranking import running_totals
from shelfcast.sources.schemas import RISK

STORE_SKU_KEYS = ("store_id", "sku_id")
STOCK_LEVEL_COLUMNS = ("stock_on_hand", "reorder_point", "safety_stock")
DEMAND_COLUMNS = ("avg_weekly_demand", "forecast_6w_units")
SCORE_COLUMNS = (
    "weeks_cover",
    "stockout_risk",
    "overstock_ratio",
    "overstock_risk",
    "action",
    "sales_at_risk",
    "capital_locked",
)
ACTION_COUNT_COLUMNS = {
    "stockout_risk_skus": REORDER,
    "markdown_skus": MARKDOWN,
    "watch_skus": WATCH,
    "healthy_skus": HEALTHY,
}


def compute_inventory_position(
    inventory: DataFrame, keys: Sequence[str] = ("sku_id",)
) -> DataFrame:
    """Sum stock, reorder point and safety stock per non-null key. Duplicate rows count as separate locations."""
    return (
        inventory.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*[total(name).alias(name) for name in STOCK_LEVEL_COLUMNS])
    )


def mean_recent_demand(
    history: DemandHistory, num_weeks: int = HISTORY_WEEKS
) -> Column:
    """Return the mean quantity over the last ``num_weeks`` weeks, including zero-demand weeks."""
    return row_mean(history.latest(num_weeks))


def build_demand_outlook(
    history: DemandHistory, forecast_table: DataFrame | None = None
) -> DataFrame:
    """Add ``avg_weekly_demand`` and the forecast total ``forecast_6w_units``, using a moving average by default."""
    if forecast_table is None:
        outlook = moving_average_forecast(history).with_total()
    else:
        outlook = history.rows.join(
            compute_forecast_totals(forecast_table), "sku_id", "left"
        )
    return outlook.withColumn("avg_weekly_demand", mean_recent_demand(history))


def with_risk_scores(df: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Add stockout and overstock risk, the action and financial impact. Null demand, forecasts and prices become 0."""
    stock = F.col("stock_on_hand")
    demand = F.col("avg_weekly_demand")
    forecast = F.col("forecast_6w_units")
    cover = formulas.weeks_cover(stock, demand, policy.no_demand_cover)
    stockout = formulas.stockout_risk(cover, policy.target_weeks)
    overstock_ratio = formulas.overstock_ratio(stock, forecast)
    overstock = formulas.overstock_risk(overstock_ratio, policy.overstock_saturation)
    return df.fillna(0, [*DEMAND_COLUMNS, "unit_price", "cost_price"]).withColumns(
        {
            "weeks_cover": cover,
            "stockout_risk": stockout,
            "overstock_ratio": overstock_ratio,
            "overstock_risk": overstock,
            "action": formulas.action(stockout, overstock, policy.threshold),
            "sales_at_risk": formulas.sales_at_risk(
                stockout, demand, F.col("unit_price"), policy.target_weeks
            ),
            "capital_locked": formulas.capital_locked(
                stock, forecast, F.col("cost_price")
            ),
        }
    )


def score_risk(
    inventory: DataFrame, outlook: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the risk table with one row per inventory SKU, including SKUs missing from the product master."""
    return with_risk_scores(
        compute_inventory_position(inventory).join(outlook, "sku_id", "left"), policy
    ).select(RISK.names)


def score_store_risk(
    inventory: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    weeks: WeekRange,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Score each store and SKU in inventory from that store's sales. SKUs not in the product master get zero demand."""
    history = build_short_history(
        sales,
        compute_inventory_position(inventory, STORE_SKU_KEYS),
        weeks.tail(HISTORY_WEEKS),
        STORE_SKU_KEYS,
    )
    prices = products.select(
        "sku_id", "unit_price", "cost_price", F.lit(True).alias("listed")
    )
    outlook = build_demand_outlook(history).join(prices, "sku_id", "left")
    outlook = outlook.withColumns(
        {name: F.when(F.col("listed"), F.col(name)) for name in DEMAND_COLUMNS}
    )
    return with_risk_scores(outlook, policy).select(
        *STORE_SKU_KEYS, "stock_on_hand", *DEMAND_COLUMNS, *SCORE_COLUMNS
    )


def urgency_sort_keys() -> list[Column]:
    """Return ascending sort keys that put the most urgent SKU first, regardless of financial impact."""
    return [-F.col("stockout_risk"), -F.col("overstock_risk"), F.col("sku_id")]


def sort_by_urgency(risk: DataFrame) -> DataFrame:
    """Sort the risk table from most to least urgent."""
    return risk.orderBy(*urgency_sort_keys())


def compute_risk_kpis(risk: DataFrame) -> DataFrame:
    """Return one row with the SKU count per action and the total financial impact."""
    return risk.agg(*_action_counts(), *_financial_impact_totals())


def category_exposure(
    risk: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate action counts, stock, weeks of cover and financial impact by category."""
    stock = total("stock_on_hand")
    return risk.groupBy(or_unknown("category").alias("category")).agg(
        *_action_counts(),
        stock.alias("stock_units"),
        total(floor_at_zero("stock_on_hand") * F.col("cost_price")).alias(
            "stock_value"
        ),
        formulas.weeks_cover(
            stock, total("avg_weekly_demand"), policy.no_demand_cover
        ).alias("weeks_cover"),
        *_financial_impact_totals(),
    )


def rank_by_impact(risk: DataFrame) -> DataFrame:
    """Rank SKUs by financial impact within each action except ``Healthy``, and add the cumulative share of impact."""
    action = F.col("action")
    sales_at_risk = F.col("sales_at_risk")
    capital_locked = F.col("capital_locked")
    impact = (
        F.when(action == REORDER, sales_at_risk)
        .when(action == MARKDOWN, capital_locked)
        .otherwise(sales_at_risk + capital_locked)
    )
    actionable_skus = risk.filter(action != HEALTHY).select(
        "sku_id", "action", floor_at_zero(impact).alias("impact")
    )
    ranked = running_totals(
        actionable_skus, [-F.col("impact"), "sku_id"], F.col("impact"), by=["action"]
    )
    return ranked.select(
        *actionable_skus.columns,
        F.col("position").alias("impact_rank"),
        ratio("running_total", "group_total").alias("cumulative_share"),
    )


def sweep_thresholds(
    risk: DataFrame,
    targets: Sequence[int] = (2, 4, 6, 8),
    thresholds: Sequence[float] = (0.25, 0.5, 0.75),
) -> DataFrame:
    """Compute action counts and sales at risk for each combination of cover target and risk threshold."""
    policies = F.array(
        *[
            record(target_weeks=weeks, threshold=threshold)
            for weeks, threshold in product(targets, thresholds)
        ]
    )
    target = F.col("target_weeks")
    stockout = formulas.stockout_risk(F.col("weeks_cover"), target)
    rescored = risk.select("*", F.inline(policies)).withColumns(
        {
            "action": formulas.action(
                stockout, F.col("overstock_risk"), F.col("threshold")
            ),
            "sales_at_risk": formulas.sales_at_risk(
                stockout, F.col("avg_weekly_demand"), F.col("unit_price"), target
            ),
        }
    )
    totals = rescored.groupBy("target_weeks", "threshold").agg(
        *_action_counts(), total("sales_at_risk").alias("sales_at_risk")
    )
    return fill_missing_groups(totals, policies)


def action_changes(old_risk: DataFrame, new_risk: DataFrame) -> DataFrame:
    """Return the SKUs whose action changed between two risk tables, with the old and new action and risk scores."""
    compared_columns = ("action", "stockout_risk", "overstock_risk")
    joined = old_risk.alias("old").join(new_risk.alias("new"), "sku_id")
    return joined.filter(F.col("old.action") != F.col("new.action")).select(
        "sku_id",
        *[
            F.col(f"{version}.{name}").alias(f"{version}_{name}")
            for name in compared_columns
            for version in ("old", "new")
        ],
    )


def build_reorder_alerts(
    inventory_position: DataFrame,
    weekly_demand: DataFrame,
    window: WeekRange,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return inventory positions with high stockout risk, based on their ``units`` per ``week`` during ``window``."""
    units_sold = (
        weekly_demand.filter(window.contains(F.col("week")))
        .groupBy("sku_id")
        .agg(F.sum("units").alias("sold"))
    )
    demand = or_zero("sold") / window.count
    cover = formulas.weeks_cover(F.col("stock_on_hand"), demand, policy.no_demand_cover)
    scored = inventory_position.join(units_sold, "sku_id", "left").select(
        "sku_id",
        date_literal(window.last).alias("as_of_week"),
        "stock_on_hand",
        demand.alias("avg_weekly_demand"),
        cover.alias("weeks_cover"),
        formulas.stockout_risk(cover, policy.target_weeks).alias("stockout_risk"),
    )
    return scored.filter(F.col("stockout_risk") >= policy.threshold)


def _action_counts() -> list[Column]:
    return [
        F.count_if(F.col("action") == action).alias(name)
        for name, action in ACTION_COUNT_COLUMNS.items()
    ]


def _financial_impact_totals() -> list[Column]:
    return [total(name).alias(name) for name in ("sales_at_risk", "capital_locked")]
