"""A global least-squares demand model shared by all products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.series import row_sum
from shelfcast.functions.values import floor_at_zero
from shelfcast.models.forest import LABEL_COLUMN
from shelfcast.sources.schemas import DOUBLE, build_schema
from shelfcast.sources.tables import (
    create_literal_df,
    read_json_record,
    write_json_record,
)

LINEAR_FEATURES = ("lag_1", "lag_2", "lag_4", "lag_8", "roll_mean_4", "roll_mean_8")

# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearDemandModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, training: DataFrame, features: Sequence[str] = LINEAR_FEATURES
    ) -> LinearDemandModel:
        """Fit ordinary least squares in one pass: sum the cross products in Spark, then solve the normal equations.

        Lags and their rolling means are often perfectly collinear. In that case this returns the minimum-norm
        solution, which MLlib's solvers do not guarantee.
        """
        columns = [*features, LABEL_COLUMN]
        numeric_df = training.select([F.col(name).cast("double") for name in columns])
        sums = numeric_df.agg(
            F.count("*").alias("rows"),
            *[F.sum(name).alias(name) for name in columns],
            *[
                F.sum(F.col(a) * F.col(b)).alias(_interaction_name(a, b))
                for a, b in combinations_with_replacement(columns, 2)
            ],
        ).first()
        if not sums.rows:
            return cls(0.0, dict.fromkeys(features, 0.0))

        def compute_comoment(a: str, b: str) -> float:
            # Use exact arithmetic to avoid catastrophic cancellation between two large, nearly equal numbers.
            return float(
                Fraction(sums[_interaction_name(a, b)])
                - Fraction(sums[a]) * Fraction(sums[b]) / sums.rows
            )

        scatter = [[compute_comoment(a, b) for b in features] for a in features]
        solution = np.linalg.lstsq(
            scatter,
            [compute_comoment(name, LABEL_COLUMN) for name in features],
            rcond=RANK_TOLERANCE,
        )[0]
        weights = dict(zip(features, solution.tolist()))
        return cls(
            (
                sums[LABEL_COLUMN]
                - sum(weight * sums[name] for name, weight in weights.items())
            )
            / sums.rows,
            weights,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str] = LINEAR_FEATURES
    ) -> LinearDemandModel:
        """Load the saved intercept and weights."""
        coefficients = read_json_record(
            spark,
            path,
            build_schema(intercept=DOUBLE, **dict.fromkeys(features, DOUBLE)),
        ).first()
        return cls(
            coefficients.intercept, {name: coefficients[name] for name in features}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the intercept and the weights as one JSON object."""
        schema = build_schema(intercept=DOUBLE, **dict.fromkeys(self.weights, DOUBLE))
        write_json_record(
            create_literal_df(
                spark, [(self.intercept, *self.weights.values())], schema
            ),
            path,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a prediction column, floored at 0."""
        terms = [F.col(name) * weight for name, weight in self.weights.items()]
        return df.withColumn(
            "predicted", floor_at_zero(row_sum([F.lit(self.intercept), *terms]))
        )


def _interaction_name(a: str, b: str) -> str:
    return " x ".join(sorted((a, b)))
