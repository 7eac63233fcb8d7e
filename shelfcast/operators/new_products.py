"""Cold-start forecasts for new products based on similar products, and sales curves of past launches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.config import HORIZON_WEEKS
from shelfcast.functions.series import value_at
from shelfcast.functions.values import floor_at_zero, or_unknown, or_zero, ratio, record
from shelfcast.operators.demand import DemandHistory
from shelfcast.operators.forecasting import PRODUCT_DETAIL_COLUMNS, Forecast
from shelfcast.operators.joins import join_dimension
from shelfcast.operators.risk import mean_recent_demand
from shelfcast.sources.scratch import checkpoint, measured

# Peer group hierarchy, from broadest to narrowest. Each level is nested within the previous one.
PEER_LEVELS = ("category", "subcategory", "price_band")

ACTIVE_WEEKS = 26

# Minimum weight of the prior (the parent group's estimate) at each level, expressed as a number of peers.
PRIOR_PEERS = 10

# Number of weeks covered by a launch curve.
LAUNCH_WEEKS = 13


def forecast_new_products(
    history: DemandHistory, raw_sales: DataFrame, active_weeks: int = ACTIVE_WEEKS
) -> DataFrame:
    """Forecast six weeks for each product with no sales lines, using the recent weekly demand of its active peers.

    Uses hierarchical shrinkage, starting from the mean of all peers. Each narrower group moves the estimate towards its
    own mean, with more weight for larger groups and lower variance. A group that is small or dominated by one outlier
    therefore falls back on its parent groups, without any peer being capped or excluded. ``peer_level`` and
    ``peer_skus`` describe the narrowest non-empty group.

    Args:
        active_weeks: A product is a peer if it sold within this many weeks; otherwise it counts as discontinued.
    """
    last_sales = raw_sales.groupBy("sku_id").agg(
        F.max("sold_at").alias("last_sale"), F.lit(True).alias("has_sold")
    )
    is_peer = (
        history.weeks.index_of(F.col("last_sale")) >= history.weeks.count - active_weeks
    )
    peer_group_key = record(
        category=or_unknown("category"),
        subcategory=or_unknown("subcategory"),
        price_band=F.floor(F.log2("unit_price")),
    )
    products = checkpoint(
        history.rows.join(last_sales, "sku_id", "left").select(
            "sku_id",
            "has_sold",
            peer_group_key.alias("niche"),
            F.when(is_peer, floor_at_zero(mean_recent_demand(history))).alias("rate"),
            *PRODUCT_DETAIL_COLUMNS,
        )
    )
    estimates = measured(_estimate_peer_group_demand(products))
    new_products = join_dimension(
        products.filter(F.col("has_sold").isNull()), estimates, "niche"
    )
    flat_forecast = new_products.withColumns(
        {f"step_{step}": F.col("estimate") for step in range(1, HORIZON_WEEKS + 1)}
    )
    weekly_forecast = Forecast(flat_forecast, history.weeks, HORIZON_WEEKS).by_week()
    return weekly_forecast.select(
        "sku_id",
        "forecast_week",
        "forecast_units",
        *PRODUCT_DETAIL_COLUMNS,
        "peer_level",
        "peer_skus",
    )


def launch_curves(
    history: DemandHistory, launches: DataFrame, weeks: int = LAUNCH_WEEKS
) -> DataFrame:
    """Return the launch count, share of launches with sales, and mean units per category and ``week_on_sale``.

    Week 1 contains the launch date. Only launches after the history's first week count, since earlier ones may have
    sold before the history began. A launch that never sold is included with zero units.
    """
    launch_week = history.weeks.index_of(F.col("launch_date"))
    week_on_sale = F.col("week_on_sale")
    launched = history.rows.join(
        launches.filter(launch_week.between(1, history.weeks.count - 1)), "sku_id"
    )
    week_numbers = F.sequence(
        F.lit(1), F.least(history.weeks.count - launch_week, F.lit(weeks))
    )
    units = value_at(F.col("units"), launch_week + week_on_sale - 1)
    return (
        launched.withColumn("week_on_sale", F.explode(week_numbers))
        .groupBy(or_unknown("category").alias("category"), week_on_sale)
        .agg(
            F.count("*").alias("launches"),
            F.avg((units > 0).cast("int")).alias("selling_share"),
            F.avg(units).alias("mean_units"),
        )
    )


def _estimate_peer_group_demand(products: DataFrame) -> DataFrame:
    moments = [
        F.count("rate").alias("peers"),
        F.sum("rate").alias("rates"),
        F.sum(F.pow("rate", 2)).alias("squares"),
    ]
    peer_groups = checkpoint(products.groupBy("niche").agg(*moments))
    overall = peer_groups.agg(
        record(peers=F.sum("peers"), mean=F.try_divide(F.sum("rates"), F.sum("peers")))
    ).scalar()

    peer_groups = peer_groups.withColumn("overall", overall).withColumns(
        {
            "estimate": or_zero("overall.mean"),
            "peer_level": F.lit("range"),
            "peer_skus": F.col("overall.peers"),
        }
    )
    for depth, level in enumerate(PEER_LEVELS, start=1):
        window = Window.partitionBy(
            *[f"niche.{field}" for field in PEER_LEVELS[:depth]]
        )
        peer_count, rate_sum, sum_squares = (
            or_zero(F.sum(moment).over(window))
            for moment in ("peers", "rates", "squares")
        )
        prior = F.col("estimate")
        # The mean of a high-variance group is less certain, so the prior from the parent group gets more weight.
        variance = floor_at_zero(
            ratio(sum_squares, peer_count) - F.pow(ratio(rate_sum, peer_count), 2)
        )
        prior_weight = PRIOR_PEERS + or_zero(ratio(variance, F.pow(prior, 2)))
        peer_groups = peer_groups.withColumns(
            {
                "estimate": (rate_sum + prior_weight * prior)
                / (peer_count + prior_weight),
                "peer_level": F.when(peer_count > 0, level).otherwise(
                    F.col("peer_level")
                ),
                "peer_skus": F.when(peer_count > 0, peer_count).otherwise(
                    F.col("peer_skus")
                ),
            }
        )
    return peer_groups.select("niche", "estimate", "peer_level", "peer_skus")
