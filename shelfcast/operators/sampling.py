"""Reproducible fixed-size sampling."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import exact, named, total
from shelfcast.operators.ranking import running_totals
from shelfcast.sources.scratch import checkpoint

# Approximate size of the candidate pool as a multiple of the sample size.
OVERSAMPLING_FACTOR = 1.5

# A row is a heavy hitter if its duplicates make up more than 1 / HEAVY_HITTER_DIVISOR of all rows.
HEAVY_HITTER_DIVISOR = 10_000

# Expected occurrences of a heavy hitter in the probe sample. The probability of fewer than two is below 1e-15.
PROBE_HITS = 40


def count_systematic_sample_hits(
    start: Column, width: Column, size: int, length: int, offset: int
) -> Column:
    """Count how many of ``size`` evenly spaced draws from ``length`` positions fall in ``(start, start + width]``."""

    def count_hits_up_to(position: Column) -> Column:
        overflow_safe_position = (
            position if length * (size + 1) < 2**63 else exact(position)
        )
        return F.call_function(
            "div", overflow_safe_position * size + offset, F.lit(length)
        )

    return count_hits_up_to(start + width) - count_hits_up_to(start)


def sample_fixed_size(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows with equal probability, or all rows if there are fewer. Duplicates count separately.

    The scan keeps only the rows with the lowest seeded content hashes, so shuffle volume depends on ``size`` rather
    than table size, and the result is independent of row order and file layout. This candidate pool is sorted by hash
    and sampled systematically. Duplicates share a hash, so a heavy hitter would either dominate the pool or be missed
    entirely; heavy hitters are therefore always counted and sampled proportionally as a separate stratum.
    """
    row_count = rows.count()
    if row_count <= size:
        return rows
    columns = [named(name) for name in rows.columns]
    frequency = F.col("_copies")
    is_heavy_hitter = F.col("_dominant")
    hashed = rows.withColumn(
        "_fingerprint", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)
    )
    hashed = hashed.join(
        F.broadcast(_find_heavy_hitter_candidates(hashed, row_count, seed)),
        "_fingerprint",
        "left",
    )
    rng = random.Random(seed)
    offset = rng.randrange(row_count)
    fraction = OVERSAMPLING_FACTOR * size / row_count
    while True:
        in_pool = F.col("_fingerprint") <= fraction * 2.0**63
        counts = hashed.filter(in_pool | F.col("_repeated")).groupBy(
            "_fingerprint", *columns
        )
        counts = counts.agg(F.count("*").alias("_copies"))
        counts = counts.withColumn(
            "_dominant", frequency > max(row_count // HEAVY_HITTER_DIVISOR, 1)
        )
        pool = checkpoint(counts.filter(in_pool | is_heavy_hitter))
        heavy_hitter_row_count, other_row_count, other_distinct_count = pool.agg(
            total(F.when(is_heavy_hitter, frequency)),
            total(F.when(~is_heavy_hitter, frequency)),
            F.count_if(~is_heavy_hitter),
        ).first()
        remaining_draws = size - (heavy_hitter_row_count * size + offset) // row_count
        if other_distinct_count >= remaining_draws or fraction >= 1:
            break
        fraction *= OVERSAMPLING_FACTOR * remaining_draws / max(other_distinct_count, 1)

    start = F.col("running_total") - frequency
    other_pool_size = max(other_row_count, 1)
    draw_count = F.when(
        is_heavy_hitter,
        count_systematic_sample_hits(start, frequency, size, row_count, offset),
    ).otherwise(
        count_systematic_sample_hits(
            start,
            frequency,
            remaining_draws,
            other_pool_size,
            rng.randrange(other_pool_size),
        )
    )
    ranked_pool = running_totals(
        pool, ["_fingerprint", *columns], frequency, by=["_dominant"]
    )
    return ranked_pool.withColumn(
        "_draw", F.explode(F.array_repeat(F.lit(0), draw_count.cast("int")))
    ).select(*columns)


def _find_heavy_hitter_candidates(
    hashed: DataFrame, row_count: int, seed: int
) -> DataFrame:
    """Return at most 400,000 row hashes, including those of all heavy hitters."""
    probe_size = PROBE_HITS * HEAVY_HITTER_DIVISOR
    hash_counts = (
        hashed.sample(min(probe_size / row_count, 1.0), seed)
        .groupBy("_fingerprint")
        .count()
    )
    candidates = hash_counts.filter(F.col("count") > 1).limit(probe_size)
    return checkpoint(candidates.select("_fingerprint", F.lit(True).alias("_repeated")))
