"""Market basket analysis: find products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import or_zero, ratio
from shelfcast.operators.joins import join_dimension, join_in_tiles, union_all
from shelfcast.operators.ranking import select_top_n
from shelfcast.sources.scratch import measured

# Baskets with more products than this are split into tiles of about this size for the self-join.
LARGE_BASKET_THRESHOLD = 256

PAIR_KEYS = ("sku_a", "sku_b")


def find_frequent_pairs(
    sales: DataFrame,
    min_baskets: int = 3,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_baskets`` receipts, with their confidence and lift.

    Counts are exact, but each product's top ``min_baskets - 1`` large baskets by size are *deferred* from the self-join.
    A frequent pair is still generated from its smallest shared basket, and is then looked up in the deferred ones.
    This keeps the cost roughly linear for placeholder receipt IDs with thousands of products. Any remaining large
    basket is joined across many tasks. ``large_basket_threshold`` affects performance only.
    """
    purchases_df = sales.filter(F.col("quantity") > 0).select("receipt_id", "sku_id")
    items_df = measured(purchases_df.dropna().distinct())
    basket_sizes_df = measured(
        items_df.groupBy("receipt_id").agg(F.count("*").alias("size"))
    )
    frequent_skus_df = measured(
        items_df.groupBy("sku_id")
        .agg(F.count("*").alias("baskets"))
        .filter(f"baskets >= {min_baskets}")
    )
    receipt_count, max_basket_size = basket_sizes_df.agg(
        F.count("*"), or_zero(F.max("size"))
    ).first()
    items_df = join_dimension(items_df, frequent_skus_df, "sku_id", how="inner")
    if max_basket_size > large_basket_threshold:
        with_size_df = join_dimension(
            items_df,
            measured(basket_sizes_df.filter(F.col("size") > large_basket_threshold)),
            "receipt_id",
        )
        pairs_df = _count_pairs_with_large_baskets(
            measured(with_size_df), min_baskets, large_basket_threshold
        )
    else:
        pairs_df = _count_pairs(
            items_df.withColumns({"spared": F.lit(0), "tiles": F.lit(1)})
        )
    return pairs_df.filter(F.col("baskets_both") >= min_baskets).select(
        *PAIR_KEYS,
        *("baskets_both", "baskets_a", "baskets_b"),
        ratio("baskets_both", "baskets_a").alias("confidence_a"),
        ratio("baskets_both", "baskets_b").alias("confidence_b"),
        (ratio("baskets_both", "baskets_a") * receipt_count / F.col("baskets_b")).alias(
            "lift"
        ),
    )


def _count_pairs_with_large_baskets(
    items: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Return exact counts for a superset of the frequent pairs. ``size`` is non-null only for items in large baskets."""
    large_basket_items_df = items.filter(F.col("size").isNotNull())
    deferred_df = select_top_n(
        large_basket_items_df,
        [-F.col("size"), "receipt_id"],
        min_baskets - 1,
        "place",
        by=["sku_id"],
    )
    deferred_df = measured(
        deferred_df.groupBy("sku_id").agg(
            F.collect_list("receipt_id").alias("receipts")
        )
    )
    deferred_receipts = F.coalesce("receipts", F.array())
    remaining_df = join_dimension(items, deferred_df, "sku_id").filter(
        ~F.array_contains(deferred_receipts, F.col("receipt_id"))
    )
    remaining_df = measured(
        remaining_df.withColumn("spared", F.size(deferred_receipts)).drop("receipts")
    )
    tile_counts_df = (
        remaining_df.dropna(subset="size")
        .groupBy("receipt_id")
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
    )
    partial_counts_df = _count_pairs(
        join_dimension(remaining_df, measured(tile_counts_df), "receipt_id").fillna(
            {"tiles": 1}
        )
    )
    candidates_df = measured(
        partial_counts_df.filter(F.col("baskets_both") + F.col("spared") >= min_baskets)
    )

    def build_lookups(sku_col: str, other_sku_col: str) -> DataFrame:
        joined_df = join_dimension(
            candidates_df.select(*PAIR_KEYS),
            deferred_df.withColumnRenamed("sku_id", sku_col),
            sku_col,
            how="inner",
        )
        exploded_df = joined_df.withColumn("receipt_id", F.explode("receipts"))
        return exploded_df.select(
            *PAIR_KEYS,
            F.struct("receipt_id", F.col(other_sku_col).alias("sku_id")).alias("item"),
        )

    item_keys_df = large_basket_items_df.select(
        F.struct("receipt_id", "sku_id").alias("item")
    )
    lookups_df = measured(
        union_all([build_lookups(*PAIR_KEYS), build_lookups(*reversed(PAIR_KEYS))])
    )
    matched_df = join_dimension(lookups_df, item_keys_df, "item", how="inner")
    extra_counts_df = matched_df.groupBy(*PAIR_KEYS).agg(
        F.count_distinct("item.receipt_id").alias("more")
    )
    return candidates_df.join(extra_counts_df, list(PAIR_KEYS), "left").withColumn(
        "baskets_both", F.col("baskets_both") + or_zero("more")
    )


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count co-occurrences per pair, with each product's basket count and their total deferred baskets (``spared``)."""

    def build_join_side(suffix: str) -> DataFrame:
        side_df = items.select("receipt_id", "tiles", "sku_id", "baskets", "spared")
        return side_df.toDF(
            "receipt_id",
            "tiles",
            f"sku_{suffix}",
            f"baskets_{suffix}",
            f"spared_{suffix}",
        )

    num_tiles = F.col("tiles")
    return (
        join_in_tiles(
            build_join_side("a"),
            build_join_side("b"),
            ["receipt_id"],
            (num_tiles, num_tiles),
            PAIR_KEYS,
        )
        .filter(F.col("sku_a") < F.col("sku_b"))
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("*").alias("baskets_both"),
            F.max("baskets_a").alias("baskets_a"),
            F.max("baskets_b").alias("baskets_b"),
            F.max(F.col("spared_a") + F.col("spared_b")).alias("spared"),
        )
    )
