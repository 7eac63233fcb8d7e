"""Parquet tables with idempotent appends and upserts, tracked by batch ID.

The data a batch lists, reads and rewrites depends on the partitions it touches, not on the number of previous
batches.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import InputError
from shelfcast.functions.calendar import (
    DayRange,
    date_literal,
    month_label,
    in_date_range,
    week_ending,
)
from shelfcast.functions.values import named
from shelfcast.operators.grouping import PartitionPlan
from shelfcast.operators.joins import fits_broadcast, anti_join_null_safe
from shelfcast.sources import files
from shelfcast.sources.schemas import TEXT, build_schema
from shelfcast.sources.scratch import checkpoint, measured
from shelfcast.sources.tables import create_literal_df

PARTITION_COLUMN = "part"
UNDATED_PARTITION = "undated"
COMMIT_MARKER = "_COMMITTED"

# Compaction fan-in: the number of sorted runs in one tier that are merged into a single run of the next tier.
RUNS_PER_MERGE = 4


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that derives each row's partition name by applying ``name_of`` to ``column``."""

    column: str
    name_of: Callable[[Column], Column]

    @property
    def name(self) -> Column:
        """Column expression for a row's partition name."""
        return F.coalesce(
            self.name_of(F.col(self.column)).cast("string"), F.lit(UNDATED_PARTITION)
        ).alias(PARTITION_COLUMN)

    def names_in(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition names in ``rows``. Partitions are date-based, so the result is small."""
        return sorted(
            row[PARTITION_COLUMN] for row in rows.select(self.name).distinct().collect()
        )

    def days_of(self, rows: DataFrame) -> tuple[list[str], Column]:
        """Return the partition names of ``rows`` and a Parquet pushdown predicate covering at least their dates."""
        time_col = F.col(self.column)
        partition_days = (
            rows.select(self.name, time_col.cast("date").alias("day"))
            .distinct()
            .collect()
        )
        days = sorted(row.day for row in partition_days if row.day)
        predicate = time_col.isNull()
        if days:
            date_range = DayRange.between(days[0], days[-1])
            in_range = in_date_range(time_col, date_range.first, date_range.last)
            # An additional IN filter is only worthwhile if it excludes most of the range.
            if len(days) < date_range.count / 2:
                in_range &= time_col.cast("date").isin(
                    [date_literal(day) for day in days]
                )
            predicate |= in_range
        return sorted({row[PARTITION_COLUMN] for row in partition_days}), predicate


def partition_by_month(column: str) -> Partitioning:
    """Partition a date or timestamp column by month, with names formatted as yyyy-MM."""
    return Partitioning(column, month_label)


def by_week(column: str) -> Partitioning:
    """Partition a date or timestamp column by trading week, named after the week-ending Sunday."""
    return Partitioning(column, week_ending)


@dataclass(frozen=True)
class Manifest:
    """Table metadata written to two alternating files, so an interrupted write can corrupt only the newer one."""

    spark: SparkSession
    folder: str

    def read(self) -> dict[str, Any]:
        """Return the latest valid revision, or an empty dict if there is none."""
        records = []
        for path in map(self._path, (0, 1)):
            if files.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    records.append(json.loads(files.read_bytes(self.spark, path)))
        return max(records, key=lambda record: record["revision"], default={})

    def write(self, **fields: Any) -> None:
        """Write ``fields`` as a new revision that supersedes the current one."""
        revision = self.read().get("revision", 0) + 1
        files.write_bytes(
            self.spark,
            self._path(revision),
            json.dumps(fields | {"revision": revision}).encode(),
        )

    def _path(self, revision: int) -> str:
        return files.join_path(self.folder, f"{revision % 2}.json")


def require_next_batch(state: Mapping[str, Any], batch_id: int, path: str) -> None:
    """Raise unless ``batch_id`` directly follows the manifest's last batch, i.e. table and stream are in sync."""
    if state.get("batch", -1) + 1 != batch_id:
        raise InputError(
            f"{path} does not end at the batch before {batch_id}; use a new output folder."
        )


@dataclass(frozen=True)
class _ParquetFolder:
    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    # Disable to skip the shuffle when the input is evenly distributed; each task then writes one file per partition.
    rebalance: bool = True

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}.manifest")

    @property
    def _folder_columns(self) -> list[str]:
        return [PARTITION_COLUMN] if self.partitioning else []

    def _arranged(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(
            [named(field.name).cast(field.dataType) for field in self.schema]
        )
        if not self.partitioning:
            return rows
        rows = rows.withColumn(PARTITION_COLUMN, self.partitioning.name)
        if self.rebalance:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", PARTITION_COLUMN)
        return rows.sortWithinPartitions(PARTITION_COLUMN, self.partitioning.column)

    def _write(self, rows: DataFrame, path: str) -> None:
        _overwrite(self._arranged(rows), path, self._folder_columns, "static")

    def _scan(self, paths: Sequence[str], base_path: str) -> DataFrame:
        schema = build_schema(*self.schema, **dict.fromkeys(self._folder_columns, TEXT))
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )


@dataclass(frozen=True)
class AppendTable(_ParquetFolder):
    """Append-only table with one directory per batch, visible to readers once committed.

    Batches are written in ID order, so only the last one can be uncommitted.
    """

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_dirs = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("batch=")
        ]
        batch_ids = sorted(int(name.removeprefix("batch=")) for name in batch_dirs)
        return batch_ids if batch_ids and self.has(batch_ids[-1]) else batch_ids[:-1]

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(
            self.spark, files.join_path(self._folder(batch_id), COMMIT_MARKER)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._scan_batches(
            self.batches() if batch_ids is None else batch_ids
        ).select(self.schema.names)

    def read_same_days(self, rows: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Read the stored rows that could match ``rows`` by date, pruning all other partitions."""
        partitions, date_filter = self.partitioning.days_of(rows)
        stored_df = self._scan_batches(batch_ids)
        return stored_df.filter(
            F.col(PARTITION_COLUMN).isin(partitions) & date_filter
        ).select(self.schema.names)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        return (
            self.read([batch_id])
            if self.has(batch_id)
            else self.replace(rows, batch_id)
        )

    def replace(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit a batch, overwriting any previous attempt, and return its stored rows."""
        self._write(rows, self._folder(batch_id))
        files.touch(self.spark, files.join_path(self._folder(batch_id), COMMIT_MARKER))
        return self.read([batch_id])

    def _folder(self, batch_id: int) -> str:
        return files.join_path(self.path, f"batch={batch_id}")

    def _scan_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan([self._folder(batch_id) for batch_id in batch_ids], self.path)


@dataclass(frozen=True)
class SeenRows(_ParquetFolder):
    """Streaming deduplication state: every distinct row seen, partitioned by date or timestamp, with no watermark.

    A batch's new rows are buffered as is, and the next batch flushes them into one sorted run per partition. Runs use
    size-tiered compaction, so a partition touched by ``n`` batches has about ``log n`` runs. Run names are derived
    from the manifest's per-partition batch counts, which avoids directory listings. A new run goes to an inactive
    directory, so a failed batch leaves the committed state intact. Directories are reused, so stale runs do not
    accumulate.
    """

    def first_seen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct rows not seen in earlier batches. A replayed batch returns the same result."""
        rows = rows.select(self.schema.names)
        distinct_df = PartitionPlan.of(rows, self.schema.names).grouped(
            rows, lambda df: df.distinct()
        )
        return self._store(distinct_df, batch_id, only_unknown=True)

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`first_seen`, but may leave duplicates within the batch for the caller to remove.

        The first batch holds the entire backlog and has no history to compare against, so it skips the shuffle.
        """
        return (
            self.first_seen(rows, batch_id)
            if batch_id
            else self.remember(rows, batch_id)
        )

    def remember(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store and return ``rows`` without deduplicating, for callers that tolerate duplicates."""
        return self._store(rows.select(self.schema.names), batch_id, only_unknown=False)

    def seen_before(self, rows: DataFrame, lookahead_days: int = 0) -> DataFrame:
        """Read batches before the latest, covering at least each date in ``rows`` and ``lookahead_days`` after it."""
        day = F.col(self.partitioning.column)
        days_df = rows.select(day.cast("date")).distinct()
        expanded_df = days_df.select(
            F.explode(F.sequence(day, F.date_add(day, lookahead_days))).alias(
                self.partitioning.column
            )
        )
        return self._on_days_of(expanded_df, self._manifest.read().get("counts", {}))

    def _store(self, new_df: DataFrame, batch_id: int, only_unknown: bool) -> DataFrame:
        state = self._manifest.read()
        batch_counts = {}
        slot = 0
        if state.get("batch") == batch_id:
            return self._newest(state["side"])
        require_next_batch(state, batch_id, self.path)
        if state:
            batch_counts = self._file_away(self._newest(state["side"]), state["counts"])
            slot = 1 - state["side"]
            new_df = (
                self._unknown(measured(new_df), batch_counts)
                if only_unknown
                else new_df
            )
        new_df.write.parquet(self._newest_folder(slot), "overwrite")
        self._manifest.write(batch=batch_id, side=slot, counts=batch_counts)
        return self._newest(slot)

    def _on_days_of(
        self, rows: DataFrame, batch_counts: Mapping[str, int]
    ) -> DataFrame:
        if not batch_counts:
            return self._read_runs({})
        partitions, date_filter = self.partitioning.days_of(rows)
        return self._read_runs(
            {
                name: _expected_run_names(batch_counts.get(name, 0))
                for name in partitions
            }
        ).filter(date_filter)

    def _unknown(self, rows: DataFrame, batch_counts: Mapping[str, int]) -> DataFrame:
        stored_df = self._on_days_of(rows, batch_counts)
        row_hash = F.xxhash64(*self.schema.names)
        hashes_df = rows.select(row_hash.alias("_hash"))
        if fits_broadcast(hashes_df):
            # Prefilter to candidate duplicates with a broadcast semi-join to avoid shuffling all the stored rows.
            stored_df = stored_df.join(
                F.broadcast(hashes_df), row_hash == F.col("_hash"), "left_semi"
            )
        return anti_join_null_safe(rows, stored_df, self.schema.names)

    def _file_away(
        self, rows: DataFrame, batch_counts: Mapping[str, int]
    ) -> dict[str, int]:
        new_counts = {
            name: batch_counts.get(name, 0) + 1
            for name in self.partitioning.names_in(rows)
        }
        if new_counts:
            source_runs = {
                name: _expected_run_names(count - 1) - _expected_run_names(count)
                for name, count in new_counts.items()
            }
            target_runs = {
                name: (
                    _expected_run_names(count) - _expected_run_names(count - 1)
                ).pop()
                for name, count in new_counts.items()
            }
            run_name = F.from_json(
                F.lit(json.dumps(target_runs)), "map<string, string>"
            )[F.col(PARTITION_COLUMN)]
            compacted_df = self._arranged(
                rows.unionByName(self._read_runs(source_runs))
            ).withColumn("run", run_name)
            sorted_df = compacted_df.sortWithinPartitions(
                PARTITION_COLUMN, "run", self.partitioning.column
            )
            _overwrite(sorted_df, self.path, [PARTITION_COLUMN, "run"], "dynamic")
        return {**batch_counts, **new_counts}

    def _read_runs(self, runs: Mapping[str, Collection[str]]) -> DataFrame:
        paths = [
            files.join_path(self.path, f"{PARTITION_COLUMN}={name}", f"run={run}")
            for name in runs
            for run in runs[name]
        ]
        return self._scan(paths, self.path).select(self.schema.names)

    def _newest(self, slot: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._newest_folder(slot))

    def _newest_folder(self, slot: int) -> str:
        return files.join_path(f"{self.path}.newest", str(slot))


@dataclass(frozen=True, kw_only=True)
class KeyedTable(_ParquetFolder):
    """A table with one row per non-null key. A batch rewrites only the partitions it touches.

    Rewritten partitions are written to a staging directory and then copied into the table. If the copy is interrupted,
    the next access completes it, so each batch is applied in full and exactly once. Only the single writer job may
    therefore use this class; other jobs read the Parquet directory directly. The table must be partitioned on a key
    column, if at all.
    """

    keys: tuple[str, ...]

    def last_batch(self) -> int | None:
        """Publish any staged batch and return the last committed batch ID, or ``None`` if there is no table yet."""
        state = self._manifest.read()
        if "staged" in state:
            self._publish(state["batch"], state["staged"])
        return state.get("batch")

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions in ascending order."""
        entries = (
            [] if self.last_batch() is None else files.list_names(self.spark, self.path)
        )
        return sorted(
            name.partition("=")[2]
            for name in entries
            if name.startswith(f"{PARTITION_COLUMN}=")
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = [] if self.last_batch() is None else [self.path]
        if paths and partitions is not None:
            partition_paths = (
                files.join_path(self.path, f"{PARTITION_COLUMN}={name}")
                for name in partitions
            )
            paths = [path for path in partition_paths if files.exists(self.spark, path)]
        return self._scan(paths, self.path).select(self.schema.names)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace stored rows with matching keys."""
        self.merge(
            rows,
            batch_id,
            lambda stored, new: stored.join(
                new, list(self.keys), "left_anti"
            ).unionByName(new),
        )

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and sum the stored and new non-key columns for matching keys."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        self.merge(
            rows,
            batch_id,
            lambda stored, new: stored.unionByName(new).groupBy(*self.keys).agg(*sums),
        )

    def merge(
        self,
        rows: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions that ``rows`` touches with the result of ``merge_fn(stored, new)``."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            self.replace(rows, batch_id)
        elif batch_id > last_batch_id:
            updates_df = rows.select(self.schema.names)
            affected_partitions = None
            if self.partitioning:
                updates_df = checkpoint(updates_df)
                affected_partitions = self.partitioning.names_in(updates_df)
            self._stage(
                merge_fn(self.read(affected_partitions), updates_df),
                batch_id,
                "dynamic",
            )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with ``rows``."""
        last_batch_id = self.last_batch()
        if last_batch_id is None:
            self._write(rows, self.path)
            self._manifest.write(batch=batch_id)
        elif batch_id > last_batch_id:
            self._stage(rows, batch_id, "static")

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    def _stage(self, rows: DataFrame, batch_id: int, overwrite_mode: str) -> None:
        self._write(rows, self._staged)
        self._manifest.write(batch=batch_id, staged=overwrite_mode)
        self._publish(batch_id, overwrite_mode)

    def _publish(self, batch_id: int, overwrite_mode: str) -> None:
        _overwrite(
            self._scan([self._staged], self._staged),
            self.path,
            self._folder_columns,
            overwrite_mode,
        )
        self._manifest.write(batch=batch_id)


def _overwrite(
    rows: DataFrame, path: str, partition_columns: list[str], overwrite_mode: str
) -> None:
    """Overwrite the whole directory (``static``) or only the partitions present in ``rows`` (``dynamic``)."""
    rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, "overwrite", partition_columns
    )


def _expected_run_names(batch_count: int) -> set[str]:
    """Return the names of the active runs in a partition touched by ``batch_count`` batches.

    Each digit of the count in base ``RUNS_PER_MERGE`` is the number of runs in that tier.
    """
    runs, run_size = set(), 1
    while run_size <= batch_count:
        runs |= {
            f"{run_size}x{index}"
            for index in range(batch_count // run_size % RUNS_PER_MERGE)
        }
        run_size *= RUNS_PER_MERGE
    return runs
