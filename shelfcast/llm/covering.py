"""Hamming distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2014).

The anchors are the codewords of a covering code, so every value has a *home* anchor within the covering radius. Each
value is replicated to every anchor within that radius plus the threshold. By the triangle inequality, this includes
the home anchor of each of its neighbours. Comparing an anchor's build rows (values whose home it is, flagged
``resident``) with its probe rows (values replicated to it) therefore finds every pair.

A single code over all 64 bits would replicate a fingerprint to about 130,000 anchors at distance 4. The bits are
therefore split into fields, each with its own Hamming code. Thresholds are chosen so that two fingerprints that exceed
every field's threshold also exceed the maximum distance. Candidate pairs at an anchor are compared on all 64 bits.
"""

import math
import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ranges import members, batch_slices
from shelfcast.llm.tables import constant, stored
from shelfcast.llm.tasks import Columns, map_groups
from shelfcast.operators.joins import SALT_BUCKETS_PER_PARTITION, join_dimension
from shelfcast.session import estimate_expansion_partitions, get_shuffle_partitions

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
TILE_SIZE = 1024
ROWS_PER_SHARD = 200_000
PAIRS_PER_BATCH = 250_000
# Approximate cost of shuffling one row, measured in comparisons.
_ROW_COST = 100
# Approximate number of rows sampled per tile to detect skewed anchors.
_SAMPLED_PER_TILE = 32


@dataclass(frozen=True)
class BitField:
    """A range of ``width`` bits starting at bit ``shift``, matched within Hamming distance ``threshold``.

    The anchors are the values with syndrome 0. Every other syndrome corresponds to at least one bit position, so any
    value is at most one bit flip away from an anchor.
    """

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        """The number of bits in a syndrome."""
        return (self.width + 1).bit_length() - 1

    @property
    def replicas(self) -> float:
        """The mean number of anchors that a value is replicated to."""
        radius = COVERING_RADIUS + self.threshold
        return (
            sum(math.comb(self.width, n_flips) for n_flips in range(radius + 1))
            / 2**self.check_bits
        )

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, in comparisons, assuming uniformly distributed fingerprints."""
        return self.replicas * (
            _ROW_COST + n_fingerprints / 2 ** (self.width - self.check_bits)
        )

    def routes(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks that map a value to each anchor in range, home anchor first."""
        flip_masks = [[] for _ in range(2**self.check_bits)]
        for n_flips in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), n_flips):
                flip_masks[
                    reduce(operator.xor, map(self._syndrome_of, bits), 0)
                ].append(sum(1 << bit for bit in bits))
        return flip_masks

    def value(self, fingerprint: Column) -> Column:
        """Extract this field's bits from a fingerprint."""
        return F.shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            2**self.width - 1
        )

    def syndrome(self, value: Column) -> Column:
        """Compute a value's syndrome: its parity checks packed into an integer."""
        masks = [
            sum(
                1 << bit
                for bit in range(self.width)
                if self._syndrome_of(bit) >> check_bit & 1
            )
            for check_bit in range(self.check_bits)
        ]
        return sum(
            F.bit_count(value.bitwiseAND(mask)) % 2 * 2**check_bit
            for check_bit, mask in enumerate(masks)
        )

    def _syndrome_of(self, bit: int) -> int:
        return bit % (2**self.check_bits - 1) + 1


def split_fields(max_distance: int, n_fields: int) -> list[BitField]:
    """Split the bits into roughly equal fields. Exceeding all their thresholds implies exceeding ``max_distance``."""
    boundaries = [FINGERPRINT_BITS * i // n_fields for i in range(n_fields + 1)]
    total_threshold = max(max_distance + 1 - n_fields, 0)
    return [
        BitField(low, high - low, (total_threshold + i) // n_fields)
        for i, (low, high) in enumerate(pairwise(boundaries))
    ]


def choose_fields(max_distance: int, n_fingerprints: int) -> list[BitField]:
    """Choose the cheaper layout: thresholds up to 1, or up to 2 if fewer comparisons outweigh the extra replication."""
    layouts = [
        split_fields(max_distance, max(math.ceil((max_distance + 1) / per_field), 2))
        for per_field in (2, 3)
    ]
    return min(
        layouts, key=lambda fields: sum(field.cost(n_fingerprints) for field in fields)
    )


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    *,
    fields: list[BitField] | None = None,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    Each task emits a spanning forest instead of all its matching pairs. To handle skew, an anchor with more than about
    ``tile`` rows is split into tiles of that many build and probe rows, which are distributed across the cluster.
    Neither ``fields`` nor ``tile`` affects the connected components.

    Args:
        fingerprints_df: A materialized DataFrame of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits.")
    n_fingerprints = fingerprints_df.count()
    fields = fields or choose_fields(max_distance, n_fingerprints)
    stride = max(tile // _SAMPLED_PER_TILE, 1)
    sample_df = _assign_to_anchors(
        fingerprints_df.filter(F.pmod(F.hash("fingerprint"), F.lit(stride)) == 0),
        fields,
    )
    grid_sizes_df = sample_df.groupBy("anchor").agg(
        F.ceil(F.count_if("resident") * stride / tile).alias("rows"),
        F.ceil(F.count_if(~F.col("resident")) * stride / tile).alias("columns"),
    )
    # Each 8-byte fingerprint explodes into dozens of rows, so partitioning by file size would give too few tasks.
    repartitioned_df = fingerprints_df.repartition(
        estimate_expansion_partitions(fingerprints_df), "fingerprint"
    )
    replicas_df = join_dimension(
        _assign_to_anchors(repartitioned_df, fields),
        stored(grid_sizes_df.filter("columns > 1")),
        "anchor",
    )

    # Replicate build rows along one row of the tile grid and probe rows along one column, so each pair shares one tile.
    n_rows = F.greatest("rows", F.lit(1))
    n_columns = F.greatest("columns", F.lit(1))
    is_build = F.col("resident")
    replica_index = F.explode(
        F.sequence(F.lit(0), F.when(is_build, n_columns).otherwise(n_rows) - 1)
    )
    tile_row = F.when(is_build, F.pmod(F.xxhash64("fingerprint"), n_rows)).otherwise(
        F.col("copy")
    )
    tile_column = F.when(is_build, F.col("copy")).otherwise(
        F.pmod(F.xxhash64("fingerprint"), n_columns)
    )
    tiled_df = replicas_df.withColumn("copy", replica_index).select(
        "fingerprint",
        "resident",
        F.xxhash64("anchor", tile_row, tile_column).alias("tile"),
    )
    min_shards = math.ceil(
        n_fingerprints * sum(field.replicas for field in fields) / ROWS_PER_SHARD
    )
    n_shards = max(
        min_shards,
        SALT_BUCKETS_PER_PARTITION
        * get_shuffle_partitions(fingerprints_df.sparkSession),
    )
    sharded_df = tiled_df.withColumn("shard", F.pmod("tile", F.lit(n_shards)))
    return map_groups(
        sharded_df,
        "shard",
        partial(_compare_shard, max_distance),
        "node long, other long",
    )


def _assign_to_anchors(fingerprints_df: DataFrame, fields: list[BitField]) -> DataFrame:
    """Per fingerprint and field, emit a build row for the home ``anchor`` and a probe row for each anchor in range."""

    def build_routing_struct(field: BitField) -> Column:
        value = field.value(F.col("fingerprint"))
        flip_masks = constant(
            [[masks[0], *masks] for masks in field.routes()], "array<array<long>>"
        )
        return F.struct(
            F.lit(field.shift).alias("field"),
            value.alias("value"),
            flip_masks[field.syndrome(value)].alias("routes"),
        )

    fields_df = fingerprints_df.select(
        "fingerprint", F.inline(F.array(*map(build_routing_struct, fields)))
    )
    return fields_df.select(
        "fingerprint", "field", "value", F.posexplode("routes").alias("stop", "flips")
    ).select(
        "fingerprint",
        (
            F.col("value").bitwiseXOR(F.col("flips")) * FINGERPRINT_BITS
            + F.col("field")
        ).alias("anchor"),
        (F.col("stop") == 0).alias("resident"),
    )


def _compare_shard(max_distance: int, shard: pa.Table) -> Columns:
    tiles, fingerprints, is_build = (
        shard[name].to_numpy() for name in ("tile", "fingerprint", "resident")
    )
    build_rows, probe_rows = np.flatnonzero(is_build), np.flatnonzero(~is_build)
    probe_rows = probe_rows[np.argsort(tiles[probe_rows])]
    low, high = (
        np.searchsorted(tiles[probe_rows], tiles[build_rows], side)
        for side in ("left", "right")
    )
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    for batch in batch_slices(high - low, PAIRS_PER_BATCH):
        left = np.repeat(build_rows[batch], high[batch] - low[batch])
        right = probe_rows[members(low[batch], high[batch])]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(
            roots, node_ids[left[is_match]], node_ids[right[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(unique_fingerprints)))
    return {
        "node": unique_fingerprints[non_roots],
        "other": unique_fingerprints[roots[non_roots]],
    }


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]`` and return every node's root, the smallest node in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
