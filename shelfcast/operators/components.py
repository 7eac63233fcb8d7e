"""Connected components by iterative graph contraction.

Each node takes its smallest lower-ID neighbor as its parent, the resulting trees are flattened by pointer jumping, and
edges are relabeled with the roots. Any node with edges is merged within two iterations, and each jump halves the
tree height, so both loops are logarithmic. No step collects a whole component or a node's adjacency list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_dimension
from shelfcast.session import estimate_expansion_partitions
from shelfcast.sources.scratch import measured

CheckpointFn = Callable[[DataFrame], DataFrame]


def connected_components(
    edges: DataFrame, checkpoint_fn: CheckpointFn = measured
) -> DataFrame:
    """Given edges between ``node`` and ``other``, map each ``node`` to its component's smallest node (``root``).

    Roots themselves are omitted; :func:`map_to_roots` treats a missing node as its own root. ``checkpoint_fn`` writes
    each intermediate result to shared storage.
    """
    edges = checkpoint_fn(_deduplicate_edges(edges))
    num_partitions = estimate_expansion_partitions(edges)
    roots_df = edges.select("node", F.col("other").alias("root")).limit(0)

    def coalesce_and_checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint_fn(df.coalesce(num_partitions))

    while not edges.isEmpty():
        parents_df = _compress_paths(
            edges.groupBy("node").agg(F.min("other").alias("root")),
            coalesce_and_checkpoint,
        )
        roots_df = coalesce_and_checkpoint(
            map_to_roots(roots_df, "root", parents_df).unionByName(parents_df)
        )
        edges = coalesce_and_checkpoint(
            _deduplicate_edges(
                map_to_roots(
                    map_to_roots(edges, "node", parents_df), "other", parents_df
                )
            )
        )
    return roots_df


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in a column with their roots."""
    joined_df = join_dimension(
        df,
        roots.select(F.col("node").alias(column), F.col("root").alias("found")),
        column,
    )
    return joined_df.withColumn(column, F.coalesce("found", column)).drop("found")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return canonical_df.filter(F.col("node") != F.col("other")).distinct()


def _compress_paths(parents: DataFrame, checkpoint_fn: CheckpointFn) -> DataFrame:
    parents = checkpoint_fn(parents)
    while True:
        grandparents_df = parents.select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        joined_df = checkpoint_fn(join_dimension(parents, grandparents_df, "root"))
        if joined_df.filter(F.col("above").isNotNull()).isEmpty():
            return parents
        parents = joined_df.select("node", F.coalesce("above", "root").alias("root"))
