"""One random forest per product category."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ForestSettings
from shelfcast.models.forest import MERGE_FROM_ROWS, DemandForest
from shelfcast.operators.joins import union_all
from shelfcast.session import MAX_CONCURRENT_ACTIONS, map_concurrently
from shelfcast.sources.schemas import LONG, TEXT, build_schema
from shelfcast.sources.tables import ResultFolder, create_literal_df

INDEX_SCHEMA = build_schema(category=TEXT, training_rows=LONG, model_folder=TEXT)

# MLlib caches training data in memory, so concurrent fits are limited to about this many training rows in total.
MAX_CONCURRENT_ROWS = 100_000_000


@dataclass(frozen=True)
class CategoryForests:
    """One forest per category. Each fit is a distributed job, so category skew does not create an oversized task."""

    forests: Mapping[str, DemandForest]
    training_rows: Mapping[str, int]

    @classmethod
    def fit(cls, training: DataFrame, settings: ForestSettings) -> CategoryForests:
        """Fit a separate forest on each category's rows. ``category`` must not be null."""
        row_counts = dict(
            training.groupBy("category")
            .count()
            .orderBy(F.desc("count"), "category")
            .collect()
        )
        merge_rows = sum(row_counts.values()) >= MERGE_FROM_ROWS
        parallelism = min(
            max(MAX_CONCURRENT_ROWS // max(row_counts.values(), default=1), 1),
            MAX_CONCURRENT_ACTIONS,
        )

        def fit_category(category: str) -> DemandForest:
            return DemandForest.fit(
                training.filter(F.col("category") == category),
                settings,
                merge_rows=merge_rows,
            )

        return cls(
            dict(
                zip(
                    row_counts,
                    map_concurrently(
                        training.sparkSession, fit_category, row_counts, parallelism
                    ),
                )
            ),
            row_counts,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryForests:
        """Load the forests listed in the index table under ``path``."""
        folder = ResultFolder(spark, path)
        index = folder.load("index", INDEX_SCHEMA).collect()
        model_paths = [folder.path(entry.model_folder) for entry in index]
        forests = map_concurrently(
            spark, partial(DemandForest.load, spark), model_paths
        )
        row_counts = {entry.category: entry.training_rows for entry in index}
        return cls(dict(zip(row_counts, forests)), row_counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each forest, then the index. Directories are numbered because category names may not be valid paths."""
        folder = ResultFolder(spark, path)
        model_dirs = {
            category: f"forest_{i}" for i, category in enumerate(self.forests)
        }
        map_concurrently(
            spark,
            lambda category: self.forests[category].save(
                folder.path(model_dirs[category])
            ),
            model_dirs,
        )
        index = [
            (category, self.training_rows[category], model_dir)
            for category, model_dir in model_dirs.items()
        ]
        folder.save("index", create_literal_df(spark, index, INDEX_SCHEMA))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted`` and the model's ``training_rows`` count. Both are null for categories without a forest."""
        category = F.col("category")
        unmatched_df = rows.filter(
            ~category.isin(list(self.forests)) | category.isNull()
        ).withColumns(
            {
                "predicted": F.lit(None).cast("double"),
                "training_rows": F.lit(None).cast("long"),
            }
        )

        def predict_category(name: str) -> DataFrame:
            predictions_df = self.forests[name].predict(rows.filter(category == name))
            return predictions_df.withColumn(
                "training_rows", F.lit(self.training_rows[name])
            )

        return union_all(
            [
                unmatched_df,
                *map_concurrently(rows.sparkSession, predict_category, self.forests),
            ]
        )
