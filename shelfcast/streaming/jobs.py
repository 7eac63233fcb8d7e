"""Streaming jobs whose results are independent of arrival order, batch size and restarts.

Each job processes the available files and returns its result table. When restarted with the same output folder, it
reads only new files; with ``interval`` set, it runs continuously. Each job stores its tables and checkpoint together
in a subfolder named after the job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.config import DEFAULT_POLICY, HISTORY_WEEKS, RiskPolicy
from shelfcast.functions.calendar import WeekRange
from shelfcast.operators import (
    cleaning,
    demand,
    enrichment,
    increments,
    lines,
    returns,
    risk,
)
from shelfcast.operators.joins import union_all
from shelfcast.operators.stock import is_complete
from shelfcast.plans.demand import MASTER_TABLES
from shelfcast.plans.inputs import Inputs
from shelfcast.session import run_concurrently
from shelfcast.sources.changes import ChangeTable
from shelfcast.sources.incremental import (
    AppendTable,
    KeyedTable,
    SeenRows,
    partition_by_month,
    by_week,
)
from shelfcast.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    QUARANTINE,
    SALES,
    SALES_FIELDS,
    SALES_KPIS,
    TEXT,
    TIME,
    TOTAL_MONEY,
    build_schema,
)
from shelfcast.sources.scratch import checkpoint, measured
from shelfcast.sources.tables import ResultFolder, create_literal_df
from shelfcast.streaming import episodes
from shelfcast.streaming.runner import FileStreamSource

DAILY_TOTALS = build_schema(
    sale_day=DATE, store_id=TEXT, line_count=LONG, units=LONG, revenue=TOTAL_MONEY
)
WEEKLY_UNITS = build_schema(sku_id=TEXT, week=DATE, line_count=LONG, units=LONG)
PERIOD_KPIS = build_schema(*build_schema(period=TEXT), *SALES_KPIS)
ALERTS = build_schema(
    sku_id=TEXT,
    as_of_week=DATE,
    stock_on_hand=LONG,
    avg_weekly_demand=DOUBLE,
    weeks_cover=DOUBLE,
    stockout_risk=DOUBLE,
)

# Column order matters in these three schemas: non-key columns are compared in order to pick the row kept for each key.
STOCK_LEVELS = build_schema(
    store_id=TEXT, sku_id=TEXT, stock_date=DATE, entry_id=LONG, stock_on_hand=LONG
)
PAIR_EPISODES = build_schema(
    store_id=TEXT, sku_id=TEXT, batch=LONG, episodes=episodes.EPISODES_TYPE
)
MATCHED_RETURNS = build_schema(*SALES, purchased_at=TIME, purchase_receipt_id=LONG)


@job
def stream_sales_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest raw sales lines: quarantine invalid lines, deduplicate the rest and update daily store totals."""
    folder = ResultFolder(spark, output_dir).subfolder("stream_sales_files")
    quarantine = AppendTable(spark, folder.path("quarantine"), QUARANTINE)
    dedup_store = SeenRows(
        spark, folder.path("seen_lines"), SALES_FIELDS, by_week("sold_at")
    )
    key_columns = ("sale_day", "store_id")
    totals = KeyedTable(
        spark,
        folder.path("daily_totals"),
        DAILY_TOTALS,
        partition_by_month("sale_day"),
        keys=key_columns,
    )

    def process_batch(raw_lines: DataFrame, batch_id: int) -> None:
        parsed_lines = checkpoint(lines.parse_lines(raw_lines))
        valid_lines = lines.select_valid_lines(parsed_lines).select(SALES_FIELDS.names)
        run_concurrently(
            spark,
            lambda: quarantine.append(
                lines.select_invalid_lines(parsed_lines), batch_id
            ),
            lambda: totals.add(
                increments.aggregate_daily_store_sales(
                    dedup_store.first_seen(valid_lines, batch_id)
                ),
                batch_id,
            ),
        )

    FileStreamSource(
        spark, input_dir, "sales_file_lines", files_per_batch, interval
    ).follow(process_batch, folder)
    return totals.read()


@job
def stream_merged_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean and enrich sales lines as they arrive, appending each to the merged sales table exactly once."""
    folder = ResultFolder(spark, output_dir).subfolder("stream_merged_sales")
    master_tables = list(map(Inputs(spark, input_dir).table, MASTER_TABLES))
    dedup_store = _open_sales_dedup_store(folder)

    def enrich(new_sales: DataFrame) -> DataFrame:
        return enrichment.enrich_sales(
            new_sales, *master_tables, clean=cleaning.clean_sales
        )

    merged_sales = AppendTable(
        spark,
        folder.path("merged_sales"),
        enrich(create_literal_df(spark, [], SALES)).schema,
    )

    def process_batch(raw_sales: DataFrame, batch_id: int) -> None:
        merged_sales.append(enrich(dedup_store.unseen(raw_sales, batch_id)), batch_id)

    FileStreamSource(
        spark, input_dir, "sales_transactions", files_per_batch, interval
    ).follow(process_batch, folder)
    return merged_sales.read()


@job
def stream_weekly_units(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update weekly units per SKU, correcting past weeks when sales lines arrive late."""
    folder = ResultFolder(spark, output_dir).subfolder("stream_weekly_units")
    dedup_store = _open_sales_dedup_store(folder)
    weekly_units = _open_weekly_units_table(folder)

    def process_batch(raw_sales: DataFrame, batch_id: int) -> None:
        weekly_units.add(
            increments.aggregate_weekly_sku_sales(
                dedup_store.first_seen(demand.filter_demand_lines(raw_sales), batch_id)
            ),
            batch_id,
        )

    FileStreamSource(
        spark, input_dir, "sales_transactions", files_per_batch, interval
    ).follow(process_batch, folder)
    return weekly_units.read()


@job
def stream_sales_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the summary's monthly and overall sales KPIs.

    Distinct counts are exact: an ID increments a period's count only in the first batch where it appears in that period.
    """
    folder = ResultFolder(spark, output_dir).subfolder("stream_sales_kpis")
    dedup_store = _open_sales_dedup_store(folder)
    kpis = KeyedTable(spark, folder.path("sales_kpis"), PERIOD_KPIS, keys=("period",))

    def process_batch(
        raw_sales: DataFrame, new_members: DataFrame, batch_id: int
    ) -> None:
        kpis.add(
            increments.compute_period_kpis(
                dedup_store.first_seen(raw_sales, batch_id), new_members
            ),
            batch_id,
        )

    source = FileStreamSource(
        spark, input_dir, "sales_transactions", files_per_batch, interval
    )
    source.follow_with_state(increments.new_members, process_batch, folder)
    return kpis.read()


@job
def stream_reorder_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Maintain a table of SKUs at high stockout risk, raising and clearing alerts as sales arrive.

    Demand is computed over the eight weeks ending with the latest week seen. The window only moves forward, so
    older lines can never affect the result and are dropped. Every batch rescores all stock, which also clears
    alerts whose demand has aged out of the window.
    """
    inputs = Inputs(spark, input_dir)
    folder = ResultFolder(spark, output_dir).subfolder("stream_reorder_alerts")
    stock = checkpoint(
        risk.compute_inventory_position(inputs.inventory).join(
            inputs.products.select("sku_id"), "sku_id"
        )
    )
    dedup_store = _open_sales_dedup_store(folder)
    weekly_units = _open_weekly_units_table(folder)
    alerts = KeyedTable(spark, folder.path("alerts"), ALERTS, keys=("sku_id",))

    def process_batch(raw_sales: DataFrame, batch_id: int) -> None:
        weeks = demand.demand_weeks(raw_sales)
        for latest_partition in weekly_units.partitions()[-1:]:
            weeks = weeks.union(WeekRange(date.fromisoformat(latest_partition), 1))
        window = WeekRange(weeks.sunday(weeks.count - HISTORY_WEEKS), HISTORY_WEEKS)
        recent_sales = demand.filter_demand_lines(raw_sales).filter(
            window.contains(F.col("sold_at"))
        )
        weekly_units.add(
            increments.aggregate_weekly_sku_sales(
                dedup_store.first_seen(recent_sales, batch_id)
            ),
            batch_id,
        )
        alerts.replace(
            risk.build_reorder_alerts(
                stock, weekly_units.read(list(map(str, window))), window, policy
            ),
            batch_id,
        )

    FileStreamSource(
        spark, input_dir, "sales_transactions", files_per_batch, interval
    ).follow(process_batch, folder)
    return alerts.read()


@job
def stream_stock_levels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest stock level for each store-SKU pair. Late readings never overwrite newer ones.

    Each batch writes one row per pair it contains, without reading the other pairs.
    """
    folder = ResultFolder(spark, output_dir).subfolder("stream_stock_levels")
    stock_levels = ChangeTable(
        spark, folder.path("stock_levels"), STOCK_LEVELS, risk.STORE_SKU_KEYS
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        stock_levels.upsert(readings.filter(is_complete()), batch_id)

    FileStreamSource(
        spark, input_dir, "stock_history", files_per_batch, interval
    ).follow(process_batch, folder)
    return stock_levels.read()


@job
def stream_stockout_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of stockout and restock dates for each store-SKU pair.

    An episode is a contiguous run of days with closing stock of 0 or less. Late readings and corrections are always
    applied, and the pair's episodes are recomputed and replaced.
    """
    folder = ResultFolder(spark, output_dir).subfolder("stream_stockout_episodes")
    episodes_table = ChangeTable(
        spark, folder.path("stockout_episodes"), PAIR_EPISODES, risk.STORE_SKU_KEYS
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        episodes_table.upsert(
            updates.withColumn("batch", F.lit(batch_id).cast(LONG)), batch_id
        )

    source = FileStreamSource(
        spark, input_dir, "stock_history", files_per_batch, interval
    )
    source.follow_state(episodes.changed_episodes, process_batch, folder)
    return episodes.explode_episodes(episodes_table.read())


@job
def stream_return_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally match each return to its original purchase, and report unmatched returns.

    A return matches the customer's latest purchase of the SKU in the 90 days up to the return, however late that
    purchase arrives. New returns look up each day's last purchase in the state store, and new purchases are checked
    against later stored returns. A match can only move to a later purchase, so the table keeps the latest candidate.
    """
    folder = ResultFolder(spark, output_dir).subfolder("stream_return_matches")
    seen_returns = SeenRows(
        spark, folder.path("seen_returns"), SALES, by_week("sold_at")
    )
    seen_purchases = SeenRows(
        spark, folder.path("purchases"), returns.PURCHASES_SCHEMA, by_week("sold_at")
    )
    matches = ChangeTable(
        spark, folder.path("return_matches"), MATCHED_RETURNS, SALES.names
    )

    def process_batch(
        raw_sales: DataFrame, last_purchases: DataFrame, batch_id: int
    ) -> None:
        new_returns, new_purchases = run_concurrently(
            spark,
            lambda: seen_returns.first_seen(
                returns.select_returns(raw_sales), batch_id
            ),
            lambda: seen_purchases.remember(
                returns.select_purchases(raw_sales), batch_id
            ),
        )
        returns_to_match = new_returns
        candidate_purchases = new_purchases
        if batch_id > 0:
            later_returns = seen_returns.seen_before(
                new_purchases, returns.RETURN_WINDOW_DAYS
            )
            shadowed_purchases = seen_purchases.seen_before(
                returns.find_same_day_repurchase_returns(new_returns, last_purchases)
            )
            returns_to_match = measured(
                new_returns.union(
                    returns.semi_join_on_customer_sku(later_returns, new_purchases)
                )
            )
            candidate_purchases = union_all(
                [new_purchases, last_purchases, shadowed_purchases]
            )
        matches.upsert(
            returns.match_returns(returns_to_match, candidate_purchases), batch_id
        )

    source = FileStreamSource(
        spark, input_dir, "sales_transactions", files_per_batch, interval
    )
    source.follow_with_state(returns.last_purchases_in_reach, process_batch, folder)
    return returns.build_return_report(matches.read())


def _open_sales_dedup_store(folder: ResultFolder) -> SeenRows:
    return SeenRows(
        folder.spark, folder.path("seen_sales"), SALES, by_week("posted_at")
    )


def _open_weekly_units_table(folder: ResultFolder) -> KeyedTable:
    return KeyedTable(
        folder.spark,
        folder.path("weekly_units"),
        WEEKLY_UNITS,
        by_week("week"),
        keys=("sku_id", "week"),
    )
