"""Quantize features and aggregate equivalent training rows into weighted examples.

A tree splits each feature at only a few thresholds, so it only needs the count and mean label of the rows that fall
in the same bins. Most product-weeks have little or no recent demand and therefore similar features, and the larger
the assortment, the more of them there are.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.series import row_sum
from shelfcast.sources.scratch import measured

WEIGHT_COLUMN = "row_count"

# Each task sends statistics for every active node of every tree, an overhead comparable to processing 25,000 examples.
EXAMPLES_PER_TASK = 250_000


def compute_quantization_levels(
    sample_df: DataFrame, max_levels: int
) -> dict[str, list[float]]:
    """Return between two and ``max_levels`` ascending quantization levels covering each column of a small sample."""

    def compute_levels(column: np.ndarray) -> list[float]:
        values, counts = np.unique(column.astype(float), return_counts=True)
        if len(values) > max_levels:
            # Weight each value by the square root of its frequency so that rare large values still get some levels.
            cumulative_weights = np.sqrt(counts).cumsum()
            values = np.unique(
                values[
                    np.searchsorted(
                        cumulative_weights,
                        np.linspace(0, cumulative_weights[-1], max_levels),
                    )
                ]
            )
        return (
            values.tolist()
            if len(values) > 1
            else [float(values[0]), float(values[0]) + 1]
        )

    table = sample_df.toArrow()
    return {name: compute_levels(table[name].to_numpy()) for name in sample_df.columns}


def build_weighted_examples(
    training_df: DataFrame, label_col: str, levels: dict[str, Sequence[float]]
) -> DataFrame:
    """Quantize each feature to its nearest level and aggregate rows with identical features, without sampling.

    Each example holds the mean ``label_col`` of its rows and their count as ``row_count``. The output partitioning
    and order depend only on the input rows.
    """
    splits = [
        [-math.inf, *(np.add(values[:-1], values[1:]) / 2).tolist(), math.inf]
        for values in levels.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(levels),
        outputCols=[f"_{name}" for name in levels],
    )

    # Bit-pack each row's bucket indices into a few longs, which are much faster to group and shuffle.
    bits_per_feature = max(map(len, levels.values())).bit_length()
    feature_cols = list(levels)
    features_per_word = 63 // bits_per_feature
    features_by_word = {
        f"word_{start}": feature_cols[start : start + features_per_word]
        for start in range(0, len(feature_cols), features_per_word)
    }
    packed_cols, unpacked_cols = [], []
    for word_col, features in features_by_word.items():
        shifts = {name: i * bits_per_feature for i, name in enumerate(features)}
        packed_cols += [
            row_sum(
                [
                    F.shiftleft(F.col(f"_{name}").cast("long"), shifts[name])
                    for name in features
                ]
            ).alias(word_col)
        ]
        unpacked_cols += [
            F.lit(levels[name])[
                F.shiftright(word_col, shifts[name]) % 2**bits_per_feature
            ].alias(name)
            for name in features
        ]

    grouped = bucketizer.transform(
        training_df.select(label_col, *feature_cols)
    ).groupBy(packed_cols)
    aggregated_df = measured(
        grouped.agg(
            F.count("*").alias(WEIGHT_COLUMN), F.sum(label_col).alias(label_col)
        )
    )
    sorted_df = aggregated_df.repartition(
        math.ceil(aggregated_df.count() / EXAMPLES_PER_TASK), *features_by_word
    ).sortWithinPartitions(*features_by_word)
    return sorted_df.select(
        (F.col(label_col) / F.col(WEIGHT_COLUMN)).alias(label_col),
        WEIGHT_COLUMN,
        *unpacked_cols,
    )
