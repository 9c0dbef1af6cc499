"""Distributed lookup of corpus-wide counts for the hashed keys in each text.

Emitting one row per key occurrence would shuffle many times the size of the corpus. Instead, texts are hash
partitioned into blocks and keys into shards, both of a fixed expected size. Each block sends each shard one
packed request with its local counts, and the shard responds with totals for only the keys that occur more than
once. Even a hot key is sent to its shard only once per block.

With a very large number of shards, these messages would be nearly empty and each shard would receive one from
every block. In that case they are routed through relays, each of which pre-aggregates one key range over a
subset of blocks and queries that range's shards. This limits each task's fan-in and fan-out to about the square
root of the shard count, roughly 4,000 for 100 TB of text. Both routes produce the same totals.

Within a shard, keys are truncated to 32 bits, so a few keys in every 10,000 collide and share a total.
Collisions can only increase a count, and they affect all texts consistently.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm.arrays import pack, find_run_offsets, unpack
from riskloom.llm.tasks import prepare_workers
from riskloom.llm.texts import ROW_BYTES
from riskloom.workspace import Store

_BLOCK_BYTES = 4 << 20
_SHARD_KEYS = 1 << 20
# Up to this shard count, each block-to-shard message still holds at least a few dozen keys.
_MOST_SHARDS_WITHOUT_RELAYS = 1 << 14
_MESSAGE_SCHEMA = "asker bigint, asked bigint, keys binary, counts binary, tags binary"
_NO_TAGS = np.empty(0, np.uint32)


@dataclass(frozen=True)
class KeyOccurrences:
    """Occurrences of 64-bit hashes, each with an optional weight and an optional 32-bit tag."""

    hashes: np.ndarray
    weights: np.ndarray | None = None
    tags: np.ndarray | None = None


def _slots(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Encode each hash as a slot, with its shard id in the high 32 bits and its shard-local key in the low 32."""
    return ((hashes >> 32) * shards & 0xFFFFFFFF00000000) | (hashes & 0xFFFFFFFF)


class KeyTotals:
    """Lookup table of corpus-wide counts and tags by slot, built from the responses to one block."""

    def __init__(self, slots: np.ndarray, responses: pa.Table, shards: int) -> None:
        self._shards = shards
        self._slots = pa.array(slots)
        self._counts = np.append(
            unpack(responses["counts"], np.uint32)[0], np.uint32(1)
        )
        self._tags = np.append(unpack(responses["tags"], np.uint32)[0], np.uint32(0))

    @classmethod
    def from_shards(cls, responses: pa.Table, shards: int) -> KeyTotals:
        keys, bounds = unpack(responses["keys"], np.uint32)
        shard_ids = np.repeat(
            responses["asked"].to_numpy().astype(np.uint64), np.diff(bounds)
        )
        return cls(shard_ids << 32 | keys, responses, shards)

    @classmethod
    def from_relays(cls, responses: pa.Table, shards: int) -> KeyTotals:
        return cls(
            _slots(unpack(responses["keys"], np.uint64)[0], shards), responses, shards
        )

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total count and minimum tag for the block's hashes. Tags are valid only for counts above 1."""
        indices = (
            pc.index_in(_slots(hashes, self._shards), self._slots)
            .fill_null(len(self._slots))
            .to_numpy()
        )
        return self._counts[indices], self._tags.take(indices, mode="clip")


KeyExtractor = Callable[[pa.Table], KeyOccurrences]
BlockFinalizer = Callable[[pa.Table, KeyTotals], pa.Table]


def _build_messages(
    requester_ids,
    responder_ids,
    bounds: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    tags: np.ndarray,
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    packed = (
        pack(keys, bounds),
        pack(counts, bounds),
        pack(tags, np.minimum(bounds, len(tags))),
    )
    return pa.table(
        [requester_ids, responder_ids, *packed],
        ["asker", "asked", "keys", "counts", "tags"],
    )


def _aggregate_keys(
    keys: np.ndarray, occurrences: KeyOccurrences
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group `occurrences` by `keys` and return the sorted distinct keys with their counts and minimum tags."""
    order = (
        None
        if occurrences.weights is None and occurrences.tags is None
        else np.argsort(keys)
    )
    keys = np.sort(keys) if order is None else keys[order]
    run_offsets = find_run_offsets(keys)
    counts = (
        np.diff(run_offsets)
        if occurrences.weights is None
        else np.add.reduceat(occurrences.weights[order], run_offsets[:-1])
    )
    tags = (
        _NO_TAGS
        if occurrences.tags is None
        else np.minimum.reduceat(occurrences.tags[order], run_offsets[:-1])
    )
    return keys[run_offsets[:-1]], counts, tags


def _build_shard_requests(
    keys_of: KeyExtractor, shards: int, block: pa.Table
) -> pa.Table:
    occurrences = keys_of(block)
    slots, counts, tags = _aggregate_keys(
        _slots(occurrences.hashes, shards), occurrences
    )
    bounds = find_run_offsets(slots >> 32)
    shard_ids = (slots[bounds[:-1]] >> 32).astype(np.int64)
    block_ids = np.full(len(shard_ids), block["block"][0].as_py())
    return _build_messages(
        block_ids, shard_ids, bounds, slots.astype(np.uint32), counts, tags
    )


def _build_shard_responses(questions: pa.Table) -> pa.Table:
    (keys, bounds), (counts, _), (tags, _) = (
        unpack(questions[name], np.uint32) for name in ("keys", "counts", "tags")
    )
    sorted_entries = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (sorted_entries & 0xFFFFFFFF).view(np.int64)
    run_offsets = find_run_offsets(sorted_entries >> 32)
    run_ids = np.empty(len(keys), np.int32)
    run_ids[order] = np.repeat(
        np.arange(len(run_offsets) - 1, dtype=np.int32), np.diff(run_offsets)
    )
    totals = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)[run_ids]
    repeated = np.flatnonzero(totals > 1)
    if len(tags):
        tags = np.minimum.reduceat(tags[order], run_offsets[:-1])[run_ids[repeated]]
    bounds = np.searchsorted(repeated, bounds)
    return _build_messages(
        questions["asker"],
        questions["asked"],
        bounds,
        keys[repeated],
        totals[repeated],
        tags,
    )


def _map_directly(
    blocks: GroupedData,
    keys_of: KeyExtractor,
    shards: int,
    finish: BlockFinalizer,
    schema: str,
    store: Store,
) -> DataFrame:
    requests_df = blocks.applyInArrow(
        lambda block: _build_shard_requests(keys_of, shards, block), _MESSAGE_SCHEMA
    )
    responses_df = store(
        requests_df.groupBy("asked").applyInArrow(
            _build_shard_responses, _MESSAGE_SCHEMA
        )
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        lambda block, responses: finish(
            block, KeyTotals.from_shards(responses, shards)
        ),
        schema,
    )


def _build_relay_requests(
    keys_of: KeyExtractor, shards: int, block: pa.Table
) -> pa.Table:
    """Build one relay request for each shard range in the block.

    Each group of `num_ranges` blocks shares one relay per range, so a relay receives about one block's worth of keys.
    """
    occurrences = keys_of(block)
    block_id = block["block"][0].as_py()
    num_ranges = math.isqrt(shards) + 1
    hashes, counts, tags = _aggregate_keys(occurrences.hashes, occurrences)
    range_ids = (_slots(hashes, shards) >> 32).astype(np.int64) * num_ranges // shards
    bounds = find_run_offsets(range_ids)
    relay_ids = block_id - block_id % num_ranges + range_ids[bounds[:-1]]
    return _build_messages(
        np.full(len(relay_ids), block_id), relay_ids, bounds, hashes, counts, tags
    )


def _extract_relay_keys(questions: pa.Table) -> KeyOccurrences:
    counts, tags = (
        unpack(questions[name], np.uint32)[0] for name in ("counts", "tags")
    )
    return KeyOccurrences(
        unpack(questions["keys"], np.uint64)[0],
        counts.astype(np.int64),
        tags if len(tags) else None,
    )


def _build_relay_responses(questions: pa.Table, totals: KeyTotals) -> pa.Table:
    hashes, bounds = unpack(questions["keys"], np.uint64)
    counts, tags = totals.of(hashes)
    repeated = np.flatnonzero(counts > 1)
    bounds = np.searchsorted(repeated, bounds)
    return _build_messages(
        questions["asker"],
        questions["block"],
        bounds,
        hashes[repeated],
        counts[repeated],
        tags[repeated],
    )


def _map_through_relays(
    blocks: GroupedData,
    keys_of: KeyExtractor,
    shards: int,
    finish: BlockFinalizer,
    schema: str,
    store: Store,
) -> DataFrame:
    """Route requests through relays, each of which queries the shards as if it were a regular block."""
    requests_df = store(
        blocks.applyInArrow(
            lambda block: _build_relay_requests(keys_of, shards, block), _MESSAGE_SCHEMA
        )
    )
    relays = requests_df.withColumnRenamed("asked", "block").groupBy("block")
    responses_df = store(
        _map_directly(
            relays,
            _extract_relay_keys,
            shards,
            _build_relay_responses,
            _MESSAGE_SCHEMA,
            store,
        )
    )
    return blocks.cogroup(responses_df.groupBy("asker")).applyInArrow(
        lambda block, responses: finish(
            block, KeyTotals.from_relays(responses, shards)
        ),
        schema,
    )


def map_with_key_counts(
    texts: DataFrame,
    keys_of: KeyExtractor,
    bytes_per_key: float,
    finish: BlockFinalizer,
    schema: str,
    store: Store,
) -> DataFrame:
    """Apply `finish` to each block of `texts`, passing in the corpus-wide totals for the block's keys.

    `texts` must have a `text` column and is partitioned into blocks by a hash of all its columns. `keys_of` must
    be deterministic and should extract about one key per `bytes_per_key` bytes of a block.
    """
    prepare_workers(texts.sparkSession)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    shards = math.ceil(total_bytes / bytes_per_key / _SHARD_KEYS)
    block_id = F.pmod(F.xxhash64("*"), F.lit(math.ceil(total_bytes / _BLOCK_BYTES)))
    map_fn = (
        _map_directly if shards <= _MOST_SHARDS_WITHOUT_RELAYS else _map_through_relays
    )
    return map_fn(
        texts.withColumn("block", block_id).groupBy("block"),
        keys_of,
        shards,
        finish,
        schema,
        store,
    )
