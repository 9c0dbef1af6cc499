from __future__ import annotations

import pytest

from riskloom.llm import key_counts


@pytest.fixture(autouse=True)
def many_blocks_and_shards(monkeypatch):
    """Reduce the block and shard sizes so that small test corpora are partitioned like large ones."""
    monkeypatch.setattr(key_counts, "_BLOCK_BYTES", 40_000)
    monkeypatch.setattr(key_counts, "_SHARD_KEYS", 8_000)
