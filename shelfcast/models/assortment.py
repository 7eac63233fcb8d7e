"""Recommend products for each store from chain-wide sales, using implicit-feedback matrix factorization.

A store having no sales of a product is a weak negative signal, while each sales line is a positive signal
(Hu, Koren and Volinsky, 2008). The dot product of a store's and a product's latent factors estimates their affinity.
"""

import math
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import WeekRange
from shelfcast.functions.series import row_sum
from shelfcast.functions.values import total
from shelfcast.operators.demand import filter_demand_lines
from shelfcast.operators.grouping import compute_task_count
from shelfcast.operators.joins import join_dimension, join_in_tiles
from shelfcast.operators.ranking import select_top_n, with_row_numbers
from shelfcast.operators.risk import STORE_SKU_KEYS
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import measured

# Store-product pairs per ALS block. Results depend on the block count, so it is not derived from the cluster size.
PAIRS_PER_BLOCK = 500_000

# Approximate number of products and stores that a task scores against each other at a time.
TILE_PRODUCTS, TILE_STORES = 1024, 256


@dataclass(frozen=True)
class RangeSettings:
    """Recommendation count and ALS hyperparameters.

    Attributes:
        suggestions: Number of products to recommend per store.
        rank: Number of latent factors; roughly the number of distinct assortment types in the chain.
        confidence: Extra weight for a pair with sales, per unit of its log line count (ALS ``alpha``).
        regularisation: L2 penalty on each factor vector, scaled by its number of pairs with sales.
        passes: Number of ALS iterations.
        seed: Random seed for initializing the factors.
    """

    suggestions: int = 50
    rank: int = 12
    confidence: float = 10.0
    regularisation: float = 0.1
    passes: int = 8
    seed: int = 42


def store_ranges(
    sales_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
    holdout: WeekRange,
) -> DataFrame:
    """Aggregate sales by store and product, keeping only those present in the dimension tables.

    ``lines`` counts sales lines outside ``holdout``, and ``sold_later`` flags pairs with a sale during it.
    """
    in_holdout = holdout.contains(F.col("sold_at"))
    return (
        filter_demand_lines(sales_df)
        .filter(F.col("quantity") > 0)
        .groupBy(*STORE_SKU_KEYS)
        .agg(
            F.count_if(~in_holdout).alias("lines"),
            F.bool_or(in_holdout).alias("sold_later"),
        )
        .join(products_df, "sku_id", "left_semi")
        .join(stores_df, "store_id", "left_semi")
    )


def recommend_assortment_gaps(
    assortment_df: DataFrame, settings: RangeSettings = RangeSettings()
) -> DataFrame:
    """For each store with training sales (``lines > 0``), recommend the top products that only other stores have sold.

    Ties are broken by the lowest ``sku_id``. ``sold_later`` is joined after ranking and does not affect the scores.
    """
    assortment_df = measured(assortment_df)
    observed_df = assortment_df.filter(F.col("lines") > 0)
    stores_df = _with_integer_ids(
        observed_df.groupBy("store_id").agg(F.count("*").alias("range_size")),
        "store_id",
        "store",
    )
    store_count, pair_count = stores_df.agg(F.count("*"), total("range_size")).first()
    observed_df = join_dimension(observed_df, stores_df, "store_id")
    by_product = observed_df.repartition(
        compute_task_count(pair_count), "sku_id"
    ).groupBy("sku_id")
    products_df = _with_integer_ids(
        by_product.agg(F.collect_list("store").alias("sellers")), "sku_id", "product"
    )
    product_count = products_df.count()
    if pair_count:
        ratings_df = observed_df.join(products_df, "sku_id").select(
            "store", "product", F.log1p("lines").alias("rating")
        )
        store_factors_df, product_factors_df = _fit_latent_factors(
            ratings_df, math.ceil(pair_count / PAIRS_PER_BLOCK), settings
        )
        stores_df = stores_df.join(store_factors_df, "store")
        products_df = products_df.join(product_factors_df, "product")
    else:
        null_vector = F.lit(None).cast("array<double>")
        stores_df = stores_df.withColumn("store_vector", null_vector)
        products_df = products_df.withColumn("product_vector", null_vector)

    tile_counts = F.lit(product_count // TILE_PRODUCTS + 1), F.lit(
        store_count // TILE_STORES + 1
    )
    score = row_sum(
        [
            F.col("store_vector")[i] * F.col("product_vector")[i]
            for i in range(settings.rank)
        ]
    )
    candidates_df = (
        join_in_tiles(
            products_df,
            stores_df,
            [],
            tile_counts,
            ("product", "store"),
            compute_task_count(product_count * store_count),
        )
        .filter(~F.array_contains("sellers", F.col("store")))
        .select(
            *STORE_SKU_KEYS,
            score.alias("score"),
            (product_count - F.col("range_size")).alias("candidate_count"),
            F.size("sellers").cast("long").alias("selling_stores"),
        )
    )
    top_n_df = select_top_n(
        candidates_df,
        [-F.col("score"), "sku_id"],
        settings.suggestions,
        "gap_rank",
        by=["store_id"],
    )
    labeled_df = top_n_df.join(
        assortment_df.filter("lines = 0"), list(STORE_SKU_KEYS), "left"
    ).fillna({"sold_later": False})
    return labeled_df.select(
        "store_id",
        "gap_rank",
        "sku_id",
        "score",
        "candidate_count",
        "selling_stores",
        "sold_later",
    )


def _with_integer_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    return measured(
        with_row_numbers(df, [key])
        .withColumn(id_col, F.col("position").cast("int"))
        .drop("position")
    )


def _fit_latent_factors(
    ratings_df: DataFrame, num_blocks: int, settings: RangeSettings
) -> list[DataFrame]:
    """Fit ALS and materialize a ``store_vector`` per ``store`` and a ``product_vector`` per ``product``."""
    als = ALS(
        userCol="store",
        itemCol="product",
        implicitPrefs=True,
        rank=settings.rank,
        alpha=settings.confidence,
        regParam=settings.regularisation,
        maxIter=settings.passes,
        seed=settings.seed,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=4,
    )
    # Sort the ratings so that the floating-point sums, and therefore the factors, are reproducible.
    model = als.fit(
        ratings_df.repartition(num_blocks, "product").sortWithinPartitions(
            "product", "store"
        )
    )

    def materialize_factors(factors_df: DataFrame, id_col: str) -> DataFrame:
        return measured(
            factors_df.select("id", F.col("features").cast("array<double>")).toDF(
                id_col, f"{id_col}_vector"
            )
        )

    return run_concurrently(
        ratings_df.sparkSession,
        lambda: materialize_factors(model.userFactors, "store"),
        lambda: materialize_factors(model.itemFactors, "product"),
    )
