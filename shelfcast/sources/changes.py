"""A merge-on-read keyed table for scattered updates, where overwriting the affected partitions means a full rewrite."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.incremental import RUNS_PER_MERGE, Manifest, require_next_batch
from shelfcast.sources.tables import create_literal_df

_RUN_PREFIX = "run="


class _Run(NamedTuple):
    folder: str
    rows: int


@dataclass(frozen=True)
class ChangeTable:
    """A log-structured table that resolves each key to its maximum row, comparing non-key columns in schema order.

    Each batch writes only its own rows, as one *run*. Runs are compacted once the newer ones combined are as large as
    an older one, so a table of ``n`` rows has about ``log n`` runs, and each row is rewritten about ``log n`` times.
    Null is a valid key, and sorts before every other value.

    Each run is written to a new folder and committed through the manifest, so an interrupted batch has no effect. A
    superseded row is never the maximum, so other tools can read all the folders and deduplicate by the same rule.
    Runs replaced by compaction are deleted one batch later if this instance wrote them. Those written by earlier
    instances are retained and listed by :meth:`superseded`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    _own_folders: set[str] = field(default_factory=set, init=False)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._merged(self._runs())

    def superseded(self) -> list[str]:
        """List the run folders that the manifest does not reference. They can be deleted while no job is writing."""
        unreferenced = set(files.list_names(self.spark, self.path)) - {
            run.folder for run in self._runs()
        }
        return [
            files.join_path(self.path, name)
            for name in sorted(unreferenced)
            if name.startswith(_RUN_PREFIX)
        ]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones if the new row is greater. Replaying the last batch is a no-op."""
        state = self._manifest.read()
        if state.get("batch") == batch_id:
            return
        require_next_batch(state, batch_id, self.path)
        runs = self._runs()
        for folder in self._own_folders - {run.folder for run in runs}:
            files.delete_scratch_folder(self.spark, files.join_path(self.path, folder))
            self._own_folders.remove(folder)
        new_run = self._write(self._greatest(df))
        runs += [new_run] if new_run.rows else []
        for start in range(len(runs) - RUNS_PER_MERGE + 1):
            if runs[start].rows <= sum(run.rows for run in runs[start + 1 :]):
                runs[start:] = [self._write(self._merged(runs[start:]))]
                break
        self._manifest.write(batch=batch_id, runs=runs)

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}.manifest")

    def _runs(self) -> list[_Run]:
        return [_Run(*run) for run in self._manifest.read().get("runs", [])]

    def _greatest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *[name for name in self.schema.names if name not in self.keys]
        )
        max_per_key = df.groupBy(*self.keys).agg(F.max(values).alias("_values"))
        return max_per_key.select(*self.keys, "_values.*").select(self.schema.names)

    def _merged(self, runs: Sequence[_Run]) -> DataFrame:
        if not runs:
            return create_literal_df(self.spark, [], self.schema)
        df = self._scan([run.folder for run in runs])
        return df if len(runs) == 1 else self._greatest(df)

    def _write(self, df: DataFrame) -> _Run:
        folder = f"{_RUN_PREFIX}{uuid.uuid4()}"
        self._own_folders.add(folder)
        df.write.parquet(files.join_path(self.path, folder))
        return _Run(folder, self._scan([folder]).count())

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[files.join_path(self.path, folder) for folder in folders]
        )
