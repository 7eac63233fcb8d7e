"""Recompute inventory risk with near-duplicate product listings pooled as one product.

If sales are recorded under one listing and deliveries under another, the first is reordered despite available stock.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_POLICY, RiskPolicy
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.risk import DEMAND_COLUMNS, with_risk_scores
from shelfcast.sources.scratch import measured


def compare_pooled_actions(
    risk: DataFrame, groups: DataFrame, policy: RiskPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each duplicate listing's ``action`` with the action for its group's pooled stock and demand.

    ``groups`` maps each ``sku_id`` to its ``group_id`` and ``group_size``. ``risk`` must include unstocked products,
    since their demand counts toward the group. A single group may contain any share of the catalogue.
    """
    duplicates = groups.filter(F.col("group_size") > 1).select(
        "sku_id", "group_id", "group_size"
    )
    members = measured(risk.join(duplicates, "sku_id"))
    group_totals = members.groupBy("group_id").agg(
        *[F.sum(name).alias(name) for name in ("stock_on_hand", *DEMAND_COLUMNS)],
        *[F.avg(name).alias(name) for name in ("unit_price", "cost_price")],
    )
    risk_columns = ("stock_on_hand", "avg_weekly_demand", "weeks_cover", "action")
    group_risk = with_risk_scores(group_totals, policy).select(
        "group_id", *[F.col(name).alias(f"group_{name}") for name in risk_columns]
    )
    sku_risk = members.select(
        "group_id", "group_size", "sku_id", "sku_name", *risk_columns
    )
    comparison = join_dimension(sku_risk, measured(group_risk), "group_id")
    return comparison.withColumn(
        "action_changes", F.col("action") != F.col("group_action")
    )


def add_unstocked_products(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Append a placeholder inventory row for every product, so that unstocked products are also scored."""
    return inventory.unionByName(products.select("sku_id"), allowMissingColumns=True)
