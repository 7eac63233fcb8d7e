"""Corpus-wide counts of high-cardinality keys, such as n-grams, without shuffling one row per key.

Documents are stored in compressed blocks of a few megabytes. Each block pre-aggregates its keys and sends them as
packed arrays to buckets that are range-partitioned by fingerprint. Each bucket sums the partial counts and responds
to every block with only the totals, in request order. A block sends each key once, regardless of its frequency.

With millions of blocks, hot keys would still overload their buckets, and messages to the other buckets would be too
small. At that scale, blocks are grouped into cohorts for two-level aggregation: each cohort's relays combine its
requests and forward them using the same protocol as a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import total
from shelfcast.llm.ranges import run_start_mask, lengths_to_offsets
from shelfcast.llm.tables import stored
from shelfcast.llm.tasks import (
    Columns,
    chunks,
    map_batches,
    map_cogroups,
    map_groups,
    repartition_if_small,
)
from shelfcast.llm.texts import Texts
from shelfcast.operators.joins import SALT_BUCKETS_PER_PARTITION
from shelfcast.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 1024 * 1024
KEYS_PER_BUCKET = 400_000
BLOCKS_PER_COHORT = 2048
# Maximum bytes of text whose blocks or keys go to one task, even if the session has few shuffle partitions.
TEXT_PER_TASK = 256 * 1024 * 1024

_REQUEST_SCHEMA = "block long, role int, bucket long, keys binary, counts binary"
_SUM_COLUMNS = ("n_keys", "n_all", "n_retained")
_RESPONSE_SCHEMA = "block long, bucket long, width int, counts binary, retained binary, n_keys long, n_all long, n_retained long"


class BlockRole(IntEnum):
    """Determines which counts a block's keys contribute to."""

    RETAINED = 0
    SET_ASIDE = 1
    UNCOUNTED = 2


@dataclass(frozen=True)
class BlockTable:
    """A materialized table of ``block``, ``role`` and ``payload``, with ``n_bytes`` of text in ``n_blocks`` rows."""

    table: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def pack(cls, rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockTable:
        """Pack rows with a ``text`` and an optional ``role`` column into single-role blocks and materialize them.

        Documents are never split, so a very long document produces an oversized block.
        """
        if "role" not in rows.columns:
            rows = rows.withColumn("role", F.lit(BlockRole.RETAINED.value))
        schema = "role int, n_bytes long, payload binary"
        packed = map_batches(
            repartition_if_small(rows), partial(_serialize_blocks, block_bytes), schema
        )
        table = stored(packed.withColumn("block", F.monotonically_increasing_id()))
        return cls(
            table.drop("n_bytes"), *table.agg(F.count("*"), total("n_bytes")).first()
        )

    @property
    def n_tasks(self) -> int:
        """The minimum number of tasks used to process all blocks."""
        return math.ceil(self.n_bytes / TEXT_PER_TASK)

    def count(
        self, keys_of: Callable[[Texts], np.ndarray], bytes_per_key: float
    ) -> DataFrame:
        """Count occurrences of each block's keys across all blocks that are not ``UNCOUNTED``.

        Decode a block's responses with :func:`lookup_counts`. Summed over all responses, ``n_keys`` is the number
        of distinct counted keys, ``n_all`` their occurrences, and ``n_retained`` those in ``RETAINED`` blocks.

        Args:
            keys_of: Returns uniformly distributed unsigned 64-bit fingerprints for a block's texts.
            bytes_per_key: Estimated bytes of text per key. Only used to size the buckets.
        """
        buckets_by_size = math.ceil(self.n_bytes / bytes_per_key / KEYS_PER_BUCKET)
        buckets = max(
            buckets_by_size,
            SALT_BUCKETS_PER_PARTITION
            * get_shuffle_partitions(self.table.sparkSession),
        )
        n_cohorts = max(math.ceil(self.n_blocks / BLOCKS_PER_COHORT), 1)
        n_ranges = math.ceil(buckets / n_cohorts)
        requests = map_batches(
            self.table, partial(_build_requests, keys_of, n_ranges), _REQUEST_SCHEMA
        )
        if n_cohorts == 1:
            return stored(
                map_groups(
                    requests,
                    "bucket",
                    _aggregate_counts,
                    _RESPONSE_SCHEMA,
                    self.n_tasks,
                )
            )

        # Each relay combines the requests for one (cohort, role, key range).
        cohort = F.pmod(F.xxhash64("block"), F.lit(n_cohorts)) * len(BlockRole) + F.col(
            "role"
        )
        requests = stored(requests).withColumn(
            "relay", cohort * n_ranges + F.col("bucket")
        )
        combined = map_groups(
            requests,
            "relay",
            partial(_combine_requests, buckets),
            _REQUEST_SCHEMA,
            self.n_tasks,
        )
        answers = stored(
            map_groups(
                combined, "bucket", _aggregate_counts, _RESPONSE_SCHEMA, self.n_tasks
            )
        )
        by_relay = answers.withColumnRenamed("block", "relay")
        return stored(
            map_cogroups(
                requests,
                by_relay,
                "relay",
                _relay_responses,
                _RESPONSE_SCHEMA,
                self.n_tasks,
            )
        )

    def revisit(
        self,
        other: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``func`` to each block's ID, documents and matching rows."""

        def process_block(block: pa.Table, matching_rows: pa.Table) -> Columns:
            return func(
                block["block"][0].as_py(),
                _deserialize_block(block["payload"][0]),
                matching_rows,
            )

        return map_cogroups(
            self.table, other, "block", process_block, schema, self.n_tasks
        )

    def with_role(self, role: BlockRole) -> BlockTable:
        """Filter to the blocks with the given role."""
        return replace(self, table=self.table.filter(F.col("role") == role.value))


def lookup_counts(
    responses: pa.Table, keys: np.ndarray, column: str = "counts"
) -> np.ndarray:
    """Return the corpus-wide count for each of a block's keys.

    For a ``SET_ASIDE`` block, the ``retained`` column holds the counts from ``RETAINED`` blocks only.
    """
    responses = responses.select(["bucket", "width", column]).sort_by("bucket")
    packed = Texts.of(responses[column])
    widths = responses["width"].to_numpy()
    sizes = np.diff(packed.offsets)
    counts = np.empty((sizes // widths).sum(), np.int64)
    for width in np.unique(widths):
        mask = widths == width
        counts[np.repeat(mask, sizes // widths)] = packed.data[
            np.repeat(mask, sizes)
        ].view(f"<u{width}")
    return counts[np.unique(keys, return_inverse=True)[1]]


def _serialize_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        roles = batch["role"].to_numpy()
        for role in np.unique(roles):
            for block in chunks(batch.filter(roles == role), "text", block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                    writer.write_batch(block)
                yield {
                    "role": [role],
                    "n_bytes": [block["text"].nbytes],
                    "payload": [sink.getvalue().to_pybytes()],
                }


def _deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _build_requests(
    keys_of: Callable[[Texts], np.ndarray],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for block_id, role, payload in zip(
            batch["block"].to_numpy(), batch["role"].to_numpy(), batch["payload"]
        ):
            keys, counts = np.unique(
                keys_of(Texts.of(_deserialize_block(payload)["text"])),
                return_counts=True,
            )
            yield _request_rows(block_id, role, keys, counts.astype("<u4"), buckets)


def _combine_requests(buckets: int, requests: pa.Table) -> Columns:
    batch = _RequestBatch.of(requests)
    counts = np.bincount(batch.key, batch.count).astype("<u8")
    return _request_rows(
        requests["relay"][0].as_py(), batch.role[0], batch.distinct, counts, buckets
    )


def _aggregate_counts(requests: pa.Table) -> Columns:
    batch = _RequestBatch.of(requests)
    totals = np.bincount(batch.key, batch.count * (batch.role != BlockRole.UNCOUNTED))
    retained = np.bincount(batch.key, batch.count * (batch.role == BlockRole.RETAINED))
    return batch.replies(
        totals, retained, [np.count_nonzero(totals), totals.sum(), retained.sum()]
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> Columns:
    batch = _RequestBatch.of(requests)
    totals = lookup_counts(answers, batch.distinct)
    retained = (
        lookup_counts(answers, batch.distinct, "retained")
        if batch.role[0] == BlockRole.SET_ASIDE
        else totals[:0]
    )
    return batch.replies(
        totals, retained, [answers[name].to_numpy().sum() for name in _SUM_COLUMNS]
    )


def _request_rows(
    sender_id: int, role: int, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> Columns:
    """Range-partition the sorted keys and return one request row per non-empty bucket."""
    bucket_ids = (keys >> 32) * buckets >> 32
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(bucket_starts, len(keys))
    return {
        "block": np.full(len(bucket_starts), sender_id),
        "role": np.full(len(bucket_starts), role),
        "bucket": bucket_ids[bucket_starts],
        "keys": _to_binary_array(keys, offsets),
        "counts": _to_binary_array(counts, offsets),
    }


@dataclass(frozen=True)
class _RequestBatch:
    """Flattened entries of ``requests``, each with a ``key`` (an index into ``distinct``), ``count`` and ``role``."""

    requests: pa.Table
    offsets: np.ndarray
    distinct: np.ndarray
    key: np.ndarray
    count: np.ndarray
    role: np.ndarray

    @classmethod
    def of(cls, requests: pa.Table) -> _RequestBatch:
        keys = Texts.of(requests["keys"])
        counts = Texts.of(requests["counts"]).data
        distinct, key = np.unique(keys.data.view("<u8"), return_inverse=True)
        role = np.repeat(requests["role"].to_numpy(), np.diff(keys.offsets // 8))
        return cls(
            requests,
            keys.offsets // 8,
            distinct,
            key,
            counts.view(f"<u{len(counts) // len(key)}"),
            role,
        )

    def replies(
        self, totals: np.ndarray, retained: np.ndarray, sums: list[float]
    ) -> Columns:
        """Build one response per request, using the smallest integer dtype that fits. Only the first holds ``sums``."""
        dtype = np.min_scalar_type(int(totals.max()))
        is_set_aside = self.role == BlockRole.SET_ASIDE
        is_first_row = np.arange(len(self.requests)) == 0
        return {
            "block": self.requests["block"],
            "bucket": self.requests["bucket"],
            "width": np.full(len(is_first_row), dtype.itemsize),
            "counts": _to_binary_array(totals.astype(dtype)[self.key], self.offsets),
            "retained": _to_binary_array(
                retained.astype(dtype)[self.key[is_set_aside]],
                lengths_to_offsets(is_set_aside)[self.offsets],
            ),
        } | {name: is_first_row * int(value) for name, value in zip(_SUM_COLUMNS, sums)}


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return Texts(values.view(np.uint8), offsets * values.itemsize).to_arrow()
