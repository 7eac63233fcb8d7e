"""MLlib random forests that predict weekly quantity from its features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import BEST_SELLER_FOREST, FEATURES, ForestSettings
from shelfcast.functions.values import record
from shelfcast.models.examples import (
    WEIGHT_COLUMN,
    compute_quantization_levels,
    build_weighted_examples,
)
from shelfcast.models.storage import load_pipeline, save_pipeline
from shelfcast.session import map_concurrently, get_shuffle_partitions
from shelfcast.sources.scratch import checkpoint
from shelfcast.sources.tables import require_columns

LABEL_COLUMN = "quantity"
ROW_KEYS = ("sku_id", "date")

# Each partition sends statistics for every node being split, so small training sets run faster with few partitions.
TRAINING_ROWS_PER_TASK = 25_000

# Row count at which training rows with identical feature bins are merged into weighted examples.
MERGE_FROM_ROWS = 2_000_000

# Approximate sample size for the quantization levels. MLlib samples about 10,000 rows for its own split points.
LEVEL_SAMPLE_ROWS = 50_000

# MLlib adds the partition index to the seed, so subforest seeds are spaced apart to keep their samples independent.
SUBFOREST_SEED_STEP = 1_000_003

# Beyond this depth, caching node IDs is cheaper than sending the trees to the executors at every level.
SHALLOW_DEPTH = 10


@dataclass(frozen=True)
class DemandForest:
    """A fitted random forest demand model.

    With deep trees, MLlib is bottlenecked on the single thread that sends the partial trees to the executors.
    Trees are independent, so they are trained as concurrent subforests and averaged with equal weight per tree,
    which is equivalent to one forest. ``model`` is a standard MLlib pipeline: the feature assembler, the subforests,
    and their mean floored at 0. Trees with an empty bootstrap sample are excluded from the mean.
    """

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        settings: ForestSettings = BEST_SELLER_FOREST,
        features: Sequence[str] = FEATURES,
        merge_rows: bool | None = None,
    ) -> DemandForest:
        """Fit ``quantity``, considering all features at each split. An empty training set gives a model that predicts 0.

        With ``merge_rows`` (the default for large training sets), rows with identical feature bins are merged into one
        weighted example. Every row still contributes, but bootstrap sampling treats merged rows as a unit.
        """
        spark = training.sparkSession
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        row_count = training.count()
        if not row_count:
            return cls(PipelineModel([assembler, _build_averaging_transformer([])]))

        if merge_rows is None:
            merge_rows = row_count >= MERGE_FROM_ROWS
        if merge_rows:
            is_sampled = (
                F.pmod(
                    F.xxhash64(*ROW_KEYS),
                    F.lit(math.ceil(row_count / LEVEL_SAMPLE_ROWS)),
                )
                == 0
            )
            levels = compute_quantization_levels(
                training.filter(is_sampled).select(*features), settings.max_bins
            )
            # MLlib scans the examples three times, and the assembler's sparse vectors are slow to build and to index.
            feature_vector = array_to_vector(F.array(*features)).alias("features")
            examples = build_weighted_examples(training, LABEL_COLUMN, levels).select(
                LABEL_COLUMN, WEIGHT_COLUMN, feature_vector
            )
        else:
            # Bootstrap sampling depends on partitioning and row order, so pin both to make seeded fits reproducible.
            num_partitions = min(
                math.ceil(row_count / TRAINING_ROWS_PER_TASK),
                get_shuffle_partitions(spark),
            )
            partitioned_df = training.select(
                *ROW_KEYS, LABEL_COLUMN, *features
            ).repartition(num_partitions, *ROW_KEYS)
            examples = (
                assembler.transform(partitioned_df.sortWithinPartitions(*ROW_KEYS))
                .select(LABEL_COLUMN, "features")
                .persist()
            )
        try:
            for seed in count(settings.seed):
                fit_subforest = partial(
                    _fit_subforest, examples, row_count, replace(settings, seed=seed)
                )
                subforests = map_concurrently(
                    spark, fit_subforest, range(min(settings.groves, settings.trees))
                )
                if any(map(_count_nonempty_trees, subforests)):
                    break
        finally:
            examples.unpersist()
        return cls(
            PipelineModel(
                [assembler, *subforests, _build_averaging_transformer(subforests)]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DemandForest:
        """Load a saved forest, including its feature order and settings."""
        return cls(load_pipeline(spark, path))

    def save(self, path: str) -> None:
        """Save the forest, overwriting any existing model."""
        save_pipeline(self.model, path)

    @property
    def features(self) -> list[str]:
        """The input columns, in order."""
        return self.model.stages[0].getInputCols()

    @property
    def groves(self) -> list[RandomForestRegressionModel]:
        """The fitted subforests."""
        return self.model.stages[1:-1]

    def predict(self, rows: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column, floored at 0."""
        require_columns(rows.columns, self.features, "The table to score")
        scored_df = (
            self._poll_groves(rows)
            if len(self.groves) > 1
            else self.model.transform(rows)
        )
        return scored_df.select(*rows.columns, F.col("forest_mean").alias(output_col))

    def feature_importance(self, training: DataFrame) -> DataFrame:
        """Return each feature's training mean and importance (its share of the reduction in squared error)."""
        weighted_importances = [
            subforest.featureImportances.toArray() * subforest.getNumTrees
            for subforest in self.groves
        ]
        importances = [
            float(sum(scores[i] for scores in weighted_importances))
            for i in range(len(self.features))
        ]
        ranking = sorted(range(len(importances)), key=lambda i: -importances[i])
        entries = [
            record(
                feature=name,
                feature_position=i + 1,
                training_mean=F.avg(name),
                importance=importances[i] / (sum(importances) or 1),
                importance_rank=ranking.index(i) + 1,
            )
            for i, name in enumerate(self.features)
        ]
        return training.agg(F.array(*entries).alias("entries")).select(
            F.inline("entries")
        )

    def _poll_groves(self, rows: DataFrame) -> DataFrame:
        """Score rows as the pipeline does, but broadcast the subforests concurrently instead of sequentially."""
        assembler, *subforests, averager = self.model.stages
        indexed_df = checkpoint(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        vectors_df = assembler.transform(indexed_df).select("_row", "features")
        prediction_dfs = map_concurrently(
            rows.sparkSession,
            lambda grove: grove.transform(vectors_df).drop("features"),
            subforests,
        )
        union_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            prediction_dfs,
        )
        merged_df = union_df.groupBy("_row").agg(
            *[F.max(name).alias(name) for name in union_df.columns if name != "_row"]
        )
        return averager.transform(indexed_df.join(merged_df, "_row"))


def _fit_subforest(
    examples: DataFrame, rows: int, settings: ForestSettings, number: int
) -> RandomForestRegressionModel:
    regressor = RandomForestRegressor(
        labelCol=LABEL_COLUMN,
        predictionCol=f"grove_{number}",
        numTrees=len(range(number, settings.trees, settings.groves)),
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf,
        featureSubsetStrategy="all",
        maxBins=settings.max_bins,
        cacheNodeIds=settings.max_depth > SHALLOW_DEPTH,
        seed=settings.seed + number * SUBFOREST_SEED_STEP,
    )
    if WEIGHT_COLUMN in examples.columns:
        # The minimum leaf size still refers to unmerged rows. MLlib takes it as a weight fraction, which must be below 0.5.
        min_weight_fraction = min(
            (settings.min_leaf - 0.5) / rows, math.nextafter(0.5, 0)
        )
        regressor.setWeightCol(WEIGHT_COLUMN).setMinInstancesPerNode(
            1
        ).setMinWeightFractionPerNode(min_weight_fraction)
    return regressor.fit(examples)


def _count_nonempty_trees(grove: RandomForestRegressionModel) -> int:
    """Count trees with a non-empty bootstrap sample. On tiny inputs a tree can draw no rows, and then predicts 0."""
    return sum(
        tree.rootNode().impurityStats().count() > 0 for tree in grove._java_obj.trees()
    )


def _build_averaging_transformer(
    subforests: Sequence[RandomForestRegressionModel],
) -> SQLTransformer:
    weighted_sum = (
        " + ".join(
            f"{subforest.getNumTrees} * {subforest.getPredictionCol()}"
            for subforest in subforests
        )
        or "0"
    )
    num_trees = sum(map(_count_nonempty_trees, subforests)) or 1
    return SQLTransformer(
        statement=f"SELECT *, greatest(({weighted_sum}) / {num_trees}, 0D) AS forest_mean FROM __THIS__"
    )
