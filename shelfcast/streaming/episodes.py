"""Detect stockout episodes in a stream of stock readings, keeping daily closing stock in Spark's state store.

A late reading can create, split, merge, shift or remove any episode of its store-SKU pair, so the state retains every
closing reading received for the pair, including superseded ones. Each micro-batch loads state only for the pairs it
contains, and episode detection is vectorized over thousands of pairs at a time.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfcast.operators.risk import STORE_SKU_KEYS
from shelfcast.operators.stock import is_complete
from shelfcast.sources.schemas import INT, LONG, TEXT, build_schema
from shelfcast.workers import ship_library_to_executors

# Dates are stored as days since 1970-01-01.
EPISODES_TYPE = ArrayType(
    build_schema(out_from=INT, restocked_on=INT, lowest_stock=LONG)
)
READING_DTYPE = np.dtype(
    [("day", "<i4"), ("entry_id", "<i8"), ("stock_on_hand", "<i8")]
)

# Number of Arrow batches a task pre-aggregates at once before the shuffle (one million readings by default).
MAX_BUFFERED_BATCHES = 100


def changed_episodes(readings: DataFrame) -> DataFrame:
    """Return all current ``episodes`` for each store-SKU pair in the micro-batch that has ever had a stockout."""
    ship_library_to_executors(readings.sparkSession)
    valid_df = (
        readings.where(is_complete())
        .withColumn("day", F.unix_date("stock_date"))
        .drop("stock_date")
    )
    packed_df = valid_df.mapInArrow(
        _pack_closing_readings, "store_id string, sku_id string, days binary"
    )
    histories = packed_df.groupBy(*STORE_SKU_KEYS).agg(
        F.collect_list("days").alias("days")
    )
    return histories.mapInArrow(
        _find_episodes, build_schema(store_id=TEXT, sku_id=TEXT, episodes=EPISODES_TYPE)
    )


def explode_episodes(episodes_df: DataFrame) -> DataFrame:
    """Explode ``episodes`` into one row per episode. Open episodes have null ``restocked_on`` and ``days_out``."""
    return episodes_df.select(*STORE_SKU_KEYS, F.inline("episodes")).select(
        *STORE_SKU_KEYS,
        F.date_from_unix_date("out_from").alias("out_from"),
        F.date_from_unix_date("restocked_on").alias("restocked_on"),
        (F.col("restocked_on") - F.col("out_from")).alias("days_out"),
        "lowest_stock",
    )


def _pack_closing_readings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each store-SKU pair's closing readings into one ``days`` value to reduce shuffle volume for hot keys."""
    while buffered_batches := list(islice(batches, MAX_BUFFERED_BATCHES)):
        table = pa.concat_batches(buffered_batches)
        store_codes, sku_codes = (
            table[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in STORE_SKU_KEYS
        )
        pair_ids = store_codes * len(table) + sku_codes
        readings = np.rec.fromarrays(
            [table[name].to_numpy() for name in READING_DTYPE.names], READING_DTYPE
        )
        closing_indices = _closing_reading_indices(readings, pair_ids)
        _, pair_starts = np.unique(pair_ids[closing_indices], return_index=True)
        offsets = (
            np.append(pair_starts, len(closing_indices)) * READING_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(readings[closing_indices].tobytes()),
        ]
        packed_days = pa.Array.from_buffers(pa.binary(), len(pair_starts), buffers)
        yield table.select(STORE_SKU_KEYS).take(
            closing_indices[pair_starts]
        ).append_column("days", packed_days)


def _find_episodes(histories: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, histories):
        packed_days = pc.binary_join(batch["days"].cast(pa.list_(pa.binary())), b"")
        pair_ids = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(packed_days).to_numpy() // READING_DTYPE.itemsize,
        )
        readings = np.frombuffer(packed_days.buffers()[2], READING_DTYPE, len(pair_ids))
        # Include superseded readings so that a pair whose last episode was removed is still emitted, with an empty list.
        stockout_pair_ids = np.unique(pair_ids[readings["stock_on_hand"] <= 0])
        closing_indices = _closing_reading_indices(readings, pair_ids)
        episode_pair_ids, episodes = _find_stockout_runs(
            readings[closing_indices], pair_ids[closing_indices]
        )
        offsets = np.append(
            np.searchsorted(episode_pair_ids, stockout_pair_ids), len(episode_pair_ids)
        ).astype(np.int32)
        episode_lists = pa.ListArray.from_arrays(offsets, episodes)
        yield batch.select(STORE_SKU_KEYS).take(stockout_pair_ids).append_column(
            "episodes", episode_lists
        )


def _find_stockout_runs(
    closing_readings: np.ndarray, pair_ids: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the pair ID and episode for each contiguous out-of-stock run. Input must be sorted by pair and day."""
    stock = closing_readings["stock_on_hand"]
    day = closing_readings["day"]
    is_stockout = stock <= 0
    has_next = np.append(np.diff(pair_ids) == 0, False)
    run_continues = is_stockout & has_next & np.roll(is_stockout, -1)
    starts = np.flatnonzero(is_stockout & ~np.roll(run_continues, 1))
    ends = np.flatnonzero(is_stockout & ~run_continues)
    restocked_on = pa.array(np.roll(day, -1)[ends], mask=~has_next[ends])
    # Stock between runs is positive, so reducing up to the start of the next run gives this run's minimum.
    min_stock = np.minimum.reduceat(stock, starts)
    return pair_ids[starts], pa.StructArray.from_arrays(
        [day[starts], restocked_on, min_stock], EPISODES_TYPE.elementType.names
    )


def _closing_reading_indices(readings: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
    """Return the index of the last recorded reading for each store-SKU pair and day, sorted by pair and day."""
    order = np.lexsort((readings["entry_id"], readings["day"], pair_ids))
    return order[
        np.append(
            (np.diff(pair_ids[order]) != 0) | (np.diff(readings["day"][order]) != 0),
            True,
        )
    ]
