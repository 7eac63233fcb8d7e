"""Incremental refresh jobs for stored tables. Each job resumes where it left off when rerun on an output folder."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.catalog import job
from shelfcast.errors import InputError
from shelfcast.functions.calendar import DayRange, WeekRange, date_literal
from shelfcast.operators import demand, lines, refresh, risk
from shelfcast.operators.features import HISTORY_FEATURES
from shelfcast.plans.inputs import Inputs
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.incremental import AppendTable, KeyedTable, partition_by_month
from shelfcast.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    QUARANTINE,
    RISK,
    SALES_FIELDS,
    TEXT,
    TOTAL_MONEY,
    build_schema,
)
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import ResultFolder, create_literal_df

HISTORY_SCHEMA = build_schema(*SALES_FIELDS, file_name=TEXT)
MERGED_FILES_SCHEMA = build_schema(
    file_name=TEXT,
    data_lines=LONG,
    quarantined=LONG,
    inserted=LONG,
    already_known=LONG,
    inserted_revenue=TOTAL_MONEY,
)
DEMAND_SCHEMA = build_schema(
    sku_id=TEXT,
    date=DATE,
    quantity=LONG,
    **dict.fromkeys(HISTORY_FEATURES, DOUBLE),
    last_load=INT,
)
LOAD_UNITS_SCHEMA = build_schema(
    sku_id=TEXT, date=DATE, line_count=LONG, quantity=LONG, load=INT
)
LOADED_FILES_SCHEMA = build_schema(
    file_name=TEXT, version=LONG, holds_sales=BOOLEAN, split_day=DATE
)
APPLIED_LOADS_SCHEMA = build_schema(load=INT, first_week=DATE, last_week=DATE)
RISK_INPUTS_SCHEMA = build_schema(
    sales_transactions=TEXT, sku_master=TEXT, inventory_snapshot=TEXT
)
ACTION_CHANGES_SCHEMA = build_schema(
    **dict.fromkeys(["sku_id", "old_action", "new_action"], TEXT),
    **dict.fromkeys(
        [
            "old_stockout_risk",
            "new_stockout_risk",
            "old_overstock_risk",
            "new_overstock_risk",
        ],
        DOUBLE,
    ),
)

# A new demand table is bootstrapped in loads whose cutoffs are this many days before the latest posting day.
INITIAL_LOAD_CUTOFF_DAYS = (14, 7, 0)


class SalesHistory:
    """Deduplicated sales history, with a quarantine table and a ledger of merged files.

    A merge writes one batch, with the same ID, to all three tables. The ledger entry commits the batch; until then,
    a retry reuses the batch ID and overwrites the output of the interrupted attempt.
    """

    def __init__(self, results: ResultFolder) -> None:
        self.lines = AppendTable(
            results.spark,
            results.path("sales_history"),
            HISTORY_SCHEMA,
            partition_by_month("sold_at"),
        )
        self.quarantine = AppendTable(
            results.spark, results.path("sales_history_quarantine"), QUARANTINE
        )
        self.ledger = AppendTable(
            results.spark, results.path("merged_files"), MERGED_FILES_SCHEMA
        )

    def start_from(self, raw_sales: DataFrame) -> None:
        """Initialize the history from a deduplicated extract. Does nothing if it is already initialized."""
        self.lines.append(
            raw_sales.select(SALES_FIELDS.names)
            .distinct()
            .withColumn("file_name", F.lit(None)),
            0,
        )

    def read(self) -> DataFrame:
        """Read the initial history and the lines of all committed merges."""
        return self.lines.read([0, *self.ledger.batches()])

    def merge(self, file_lines: DataFrame) -> None:
        """Insert the new lines from files that are not yet in the ledger."""
        committed_batches = self.ledger.batches()
        if committed_batches:
            file_lines = lines.exclude_files(
                file_lines, self.ledger.read(committed_batches)
            )
        if file_lines.isEmpty():
            return
        batch_id = max(committed_batches, default=0) + 1
        parsed = checkpoint(lines.parse_lines(file_lines))
        valid_lines = lines.select_valid_lines(parsed)
        new_lines = lines.find_new_lines(
            valid_lines, self.lines.read_same_days(valid_lines, [0, *committed_batches])
        )
        inserted, _ = run_concurrently(
            file_lines.sparkSession,
            lambda: self.lines.replace(new_lines, batch_id),
            lambda: self.quarantine.replace(
                lines.select_invalid_lines(parsed), batch_id
            ),
        )
        self.ledger.append(
            lines.build_merge_report(
                lines.summarize_file_errors(file_lines, parsed), inserted
            ),
            batch_id,
        )


class WeeklyDemandStore:
    """The stored demand table, plus the input files, weekly units and ledger entry of each load.

    A load lists its files before reading them, so a file that arrives mid-load is picked up by the next load.
    Completed writes are skipped and the ledger is written last, so an interrupted load is safe to retry.
    """

    def __init__(self, results: ResultFolder) -> None:
        self.spark = spark = results.spark
        partitioning = partition_by_month("date")
        self.table = KeyedTable(
            spark,
            results.path("current_demand"),
            DEMAND_SCHEMA,
            partitioning,
            rebalance=False,
            keys=("sku_id", "date"),
        )
        self.sources = AppendTable(
            spark, results.path("loaded_files"), LOADED_FILES_SCHEMA
        )
        self.units = AppendTable(
            spark, results.path("loaded_units"), LOAD_UNITS_SCHEMA, partitioning
        )
        self.ledger = AppendTable(
            spark, results.path("applied_loads"), APPLIED_LOADS_SCHEMA
        )

    def start(self, input_dir: str) -> None:
        """Apply any of the three initial loads that are still pending. They split the sales by posting day."""
        if self.ledger.has(len(INITIAL_LOAD_CUTOFF_DAYS) - 1):
            return
        input_files = _list_demand_files(Inputs(self.spark, input_dir))
        inputs = Inputs(self.spark, input_dir)
        input_files = self.sources.append(
            input_files.withColumn(
                "split_day", date_literal(_get_latest_posting_day(inputs))
            ),
            0,
        )
        split_day = input_files.first().split_day
        is_loaded = F.lit(False)
        for load_id, cutoff_days in enumerate(INITIAL_LOAD_CUTOFF_DAYS):
            is_posted = refresh.is_posted_by(split_day - timedelta(days=cutoff_days))
            if not self.ledger.has(load_id):
                sale_weeks = (
                    refresh.collect_sale_weeks(
                        inputs.raw_sales.filter(is_posted & ~is_loaded)
                    )
                    if load_id
                    else None
                )
                self._apply(
                    load_id, inputs.sales.filter(is_posted), inputs.products, sale_weeks
                )
            is_loaded = is_posted

    def catch_up(self, input_dir: str) -> bool:
        """Apply input file changes as one incremental load. Return False if nothing has changed."""
        load_id = self.ledger.batches()[-1] + 1
        loaded_files = self.sources.read(
            [load_id - 1 if load_id > len(INITIAL_LOAD_CUTOFF_DAYS) else 0]
        )
        input_files = (
            self.sources.read([load_id])
            if self.sources.has(load_id)
            else _list_demand_files(Inputs(self.spark, input_dir))
        )
        added_files = input_files.join(loaded_files, "version", "left_anti").collect()
        has_removed_files = not loaded_files.join(
            input_files, "version", "left_anti"
        ).isEmpty()
        if not (added_files or has_removed_files):
            return False
        self.sources.append(input_files.withColumn("split_day", F.lit(None)), load_id)
        inputs = Inputs(self.spark, input_dir)
        sale_weeks = None
        if not has_removed_files and all(file.holds_sales for file in added_files):
            sale_weeks = refresh.collect_sale_weeks(
                inputs.raw_sales_in([file.file_name for file in added_files])
            )
        self._apply(load_id, inputs.sales, inputs.products, sale_weeks)
        return True

    def _apply(
        self,
        load_id: int,
        sales: DataFrame,
        products: DataFrame,
        sale_weeks: list[date] | None,
    ) -> None:
        """Recompute the given weeks and upsert the affected rows, or rebuild the table if ``sale_weeks`` is None."""
        deltas = self.units.append(
            refresh.compute_load_deltas(
                sales, self.units.read(range(load_id)), sale_weeks, load_id
            ),
            load_id,
        )
        if sale_weeks is None:
            weeks = refresh.get_loaded_week_range(self.units.read())
            self.table.replace(
                refresh.compute_demand_upserts(
                    self.units.read(), products, load_id, WeekRange(), weeks
                ),
                load_id,
            )
        else:
            stored_weeks = WeekRange.covering(
                DayRange.between(*self.ledger.read([load_id - 1]).drop("load").first())
            )
            changed_weeks = WeekRange.covering(demand.get_day_range(deltas, "date"))
            weeks = stored_weeks.union(changed_weeks)
            self.table.upsert(
                refresh.compute_demand_upserts(
                    self.units.read(), products, load_id, stored_weeks, changed_weeks
                ),
                load_id,
            )
        week_bounds = (weeks.first, weeks.last) if weeks.count else (None, None)
        self.ledger.append(
            create_literal_df(
                self.spark, [(load_id, *week_bounds)], APPLIED_LOADS_SCHEMA
            ),
            load_id,
        )


@job
def merge_sales_deliveries(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered files into the stored sales history, deduplicating lines from overlapping or re-sent files.

    Returns the ledger, with counts of quarantined, inserted and already known lines per merged file.
    """
    inputs = Inputs(spark, input_dir)
    history = SalesHistory(ResultFolder(spark, output_dir))
    history.start_from(inputs.raw_sales)
    history.merge(inputs.file_lines)
    return history.ledger.read()


@job
def refresh_weekly_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored weekly demand by upserting new and late-arriving sales and the features they affect.

    A new table is initialized with all but the last two weeks of postings, which then follow as one load each. Later
    runs detect new sales files and recompute the weeks they cover, regardless of posting date. If a file was
    removed or rewritten, or the product master has changed, all weeks are recomputed.
    """
    store = WeeklyDemandStore(ResultFolder(spark, output_dir))
    store.start(input_dir)
    while store.catch_up(input_dir):
        pass
    return store.table.read()


@job
def refresh_risk_actions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored risk table with the latest postings, and log the products whose action changed.

    A new table is initialized with all but the last seven days of postings. Any change to the sales, product master
    or inventory files triggers a refresh. Otherwise, nothing is written and the last logged changes are returned.
    """
    inputs = Inputs(spark, input_dir)
    results = ResultFolder(spark, output_dir)
    fingerprints = tuple(
        files.fingerprint(spark, inputs.path(name)) for name in RISK_INPUTS_SCHEMA.names
    )
    table = KeyedTable(spark, results.path("current_risk"), RISK, keys=("sku_id",))
    change_log = AppendTable(
        spark, results.path("action_changes"), ACTION_CHANGES_SCHEMA
    )
    ledger = AppendTable(spark, results.path("risk_refreshes"), RISK_INPUTS_SCHEMA)
    if table.last_batch() is None:
        table.upsert(
            inputs.only_sales(
                refresh.is_posted_by(
                    _get_latest_posting_day(inputs) - timedelta(days=7)
                )
            ).risk(),
            0,
        )

    last_batch_id = table.last_batch()
    if last_batch_id and tuple(ledger.read([last_batch_id]).first()) == fingerprints:
        return change_log.read([last_batch_id])
    # The write to the risk table commits the refresh. Until then, a retry overwrites its log and ledger entries.
    scores = checkpoint(inputs.risk())
    batch_id = last_batch_id + 1
    logged_changes = change_log.replace(
        risk.action_changes(table.read(), scores), batch_id
    )
    ledger.replace(
        create_literal_df(spark, [fingerprints], RISK_INPUTS_SCHEMA), batch_id
    )
    if table.read().join(scores, "sku_id", "left_anti").isEmpty():
        table.upsert(scores, batch_id)
    else:
        # An upsert would keep the products that are no longer stocked.
        table.replace(scores, batch_id)
    return logged_changes


def _list_demand_files(inputs: Inputs) -> DataFrame:
    sales_files, master_files = (
        files.list_file_versions(inputs.spark, inputs.path(name))
        for name in ("sales_transactions", "sku_master")
    )
    return sales_files.withColumn("holds_sales", F.lit(True)).union(
        master_files.withColumn("holds_sales", F.lit(False))
    )


def _get_latest_posting_day(inputs: Inputs) -> date:
    posting_stats = inputs.raw_sales.agg(
        F.count("*"), F.count("posted_at"), F.max("posted_at").cast("date")
    )
    row_count, posted_count, latest_day = posting_stats.first()
    if posted_count < row_count:
        raise InputError(
            f"A refresh needs posted_at on every sales line, but {row_count - posted_count} have none."
        )
    return latest_day or DayRange().first
