"""Read and write a corpus as token ids, bit-packed at the minimum width for the vocabulary.

Token file layout (little-endian):

    blocks          token ids packed at a fixed bit width; all blocks except the last hold the same number of ids
    block offsets   int64 per block, plus an end offset: the block's byte offset in the file
    documents       int64 per document: the document id, in ascending order
    starts          int64 per document, plus an end offset: the document's token offset in this file
    trailer         magic number, bits per id, ids per block, block count and document count

Any token range can therefore be fetched with a single read of the blocks that contain it. The manifest lists the
files in order, each with its first and last document id and its token offset in the corpus.
"""

from __future__ import annotations

import itertools
import json
import os
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.arrays import sizes_to_offsets, pack, find_run_offsets
from riskloom.llm.bit_packing import (
    PACK_GROUP_SIZE,
    min_bit_width,
    pack_bits,
    unpack_bits,
)
from riskloom.llm.files import (
    MANIFEST_FILENAME,
    create_task_file,
    open_file,
    read_files,
    read_manifest,
    write_manifest,
)
from riskloom.llm.tasks import select_id_and_text, prepare_workers
from riskloom.llm.texts import slice_by_bytes
from riskloom.llm.tokenizing import Encoder, shared_encoder
from riskloom.sources.filesystem import HadoopPath
from riskloom.sources.outputs import new_version, get_published_path
from riskloom.workspace import releasing_shuffles

_MAGIC = b"TOKPACK1"
_TRAILER = struct.Struct("<8sqqqq")
_IDS_PER_BLOCK = 64 * PACK_GROUP_SIZE
_IDS_PER_BATCH = 60 * _IDS_PER_BLOCK
_ENCODE_BATCH_BYTES = 5 << 20
_FILE_SUMMARY_SCHEMA = (
    "name string, first_doc_id bigint, last_doc_id bigint, documents bigint, ids bigint"
)


class TokenFile:
    """Random-access reader for one token file, usable from a training data loader or a Spark task."""

    def __init__(self, path: str) -> None:
        self._file = open_file(path)
        index_end = self._file.size() - _TRAILER.size
        trailer = self._file.read_at(_TRAILER.size, max(index_end, 0))
        if index_end < 0 or not trailer.startswith(_MAGIC):
            raise ValueError(f"{path} is not a complete token file")
        _, self.bits, self._block_ids, num_blocks, num_docs = _TRAILER.unpack(trailer)
        index_size = 8 * (num_blocks + 2 * num_docs + 2)
        index = np.frombuffer(
            self._file.read_at(index_size, index_end - index_size), "<i8"
        )
        self._offsets, self.doc_ids, self.starts = np.split(
            index, [num_blocks + 1, num_blocks + 1 + num_docs]
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def __len__(self) -> int:
        return int(self.starts[-1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return this file's token ids in the range [`start`, `end`)."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"The file has {len(self)} ids, not those from {start} to {end}"
            )
        first_block, offset_in_block = divmod(start, self._block_ids)
        byte_start, byte_end = self._offsets[[first_block, -(-end // self._block_ids)]]
        return unpack_bits(
            self._file.read_at(byte_end - byte_start, byte_start), self.bits
        )[offset_in_block : offset_in_block + end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        row = np.searchsorted(self.doc_ids, doc_id)
        if row == len(self.doc_ids) or self.doc_ids[row] != doc_id:
            raise KeyError(doc_id)
        return self.read(self.starts[row], self.starts[row + 1])


class TokenCorpus:
    """Random-access reader that exposes all files in a published `folder` as one token sequence.

    Does not require a Spark session. An LRU cache keeps up to `open_files` files open, with their offsets in memory.
    """

    def __init__(self, folder: str, open_files: int = 64) -> None:
        with open_file(f"{folder}/{MANIFEST_FILENAME}") as manifest:
            self._files = json.load(manifest)["files"]
        self._open = lru_cache(open_files)(lambda name: TokenFile(f"{folder}/{name}"))

    def __len__(self) -> int:
        return sum(
            last_file["start"] + last_file["ids"] for last_file in self._files[-1:]
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range [`start`, `end`), which may cross document and file boundaries."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"The corpus has {len(self)} ids, not those from {start} to {end}"
            )
        chunks = [np.empty(0, np.uint32)]
        while start < end:
            file = self._files[
                bisect_right(self._files, start, key=itemgetter("start")) - 1
            ]
            chunks.append(
                self._open(file["name"]).read(
                    start - file["start"], min(end - file["start"], file["ids"])
                )
            )
            start += len(chunks[-1])
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with this `doc_id`."""
        file_idx = bisect_left(self._files, doc_id, key=itemgetter("last_doc_id"))
        if file_idx == len(self._files):
            raise KeyError(doc_id)
        return self._open(self._files[file_idx]["name"]).document(doc_id)


class _TokenFileWriter:
    """Streams documents to a token file, buffering only the token ids of the last incomplete block."""

    def __init__(self, name: str, stream: pa.NativeFile, bits: int) -> None:
        self._name = name
        self._stream = stream
        self._bits = bits
        self._pending = np.empty(0, np.uint32)
        self._doc_ids, self._sizes = [], []
        self.ids = 0

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._sizes.append(sizes)
        self.ids += len(ids)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % _IDS_PER_BLOCK]
        )
        for start in range(0, len(full_blocks), _IDS_PER_BATCH):
            self._stream.write(
                pack_bits(full_blocks[start : start + _IDS_PER_BATCH], self._bits)
            )

    def close(self) -> dict:
        self._stream.write(pack_bits(self._pending, self._bits))
        offsets = np.append(
            np.arange(0, self.ids, _IDS_PER_BLOCK) * self._bits // 8,
            self._stream.tell(),
        )
        doc_ids = np.concatenate(self._doc_ids)
        starts = sizes_to_offsets(np.concatenate(self._sizes))
        self._stream.write(
            np.concatenate([offsets, doc_ids, starts]).astype("<i8").tobytes()
        )
        self._stream.write(
            _TRAILER.pack(
                _MAGIC, self._bits, _IDS_PER_BLOCK, len(offsets) - 1, len(doc_ids)
            )
        )
        self._stream.close()
        first_doc_id, last_doc_id = doc_ids[[0, -1]].tolist()
        return dict(
            name=self._name,
            first_doc_id=first_doc_id,
            last_doc_id=last_doc_id,
            documents=len(doc_ids),
            ids=self.ids,
        )


def _tokenize_batches(
    tokenizer_json: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    # Spark allocates one core to this task, but the tokenizer uses all cores by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in batches:
        for docs in slice_by_bytes(batch, "text", _ENCODE_BATCH_BYTES):
            ids, offsets = shared_encoder(tokenizer_json).encode(docs["text"])
            yield docs["doc_id"].to_numpy(), np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], end_id
            )


def _write_files(
    folder: str, bits: int, file_ids: int, encoded: Iterator[tuple]
) -> Iterator[pa.RecordBatch]:
    for file_idx, first_batch in enumerate(encoded):
        writer = _TokenFileWriter(*create_task_file(folder, file_idx, ".tokens"), bits)
        for batch in itertools.chain([first_batch], encoded):
            writer.add(*batch)
            if writer.ids >= file_ids:
                break
        yield pa.RecordBatch.from_pylist([writer.close()])


def write_tokens(
    docs: DataFrame,
    output: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_ids: int = 1 << 27,
) -> str:
    """Tokenize each text without truncation, append `end_id`, and publish the tokens sorted by document id.

    Returns the folder of the new version of `output`. Files roll over once they hold at least `file_ids` tokens.

    A null or empty text produces only `end_id`. Rows with a null id are dropped. Rows that share an id are all
    written, sorted by text. Other columns are ignored, and empty input produces no token files.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer_json = HadoopPath(spark, tokenizer_file).read_text()
    bits = min_bit_width(max(Encoder(tokenizer_json).vocabulary_size, end_id + 1))
    texts = select_id_and_text(docs, id_column, text_column)
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with new_version(spark, output) as folder, releasing_shuffles(spark):
        write_partition = partial(
            _write_files, HadoopPath(spark, folder).uri(), bits, file_ids
        )
        summaries = sorted_texts.mapInArrow(
            lambda batches: write_partition(
                _tokenize_batches(tokenizer_json, end_id, batches)
            ),
            _FILE_SUMMARY_SCHEMA,
        )
        files = [row.asDict() for row in sorted(summaries.collect())]
        starts = itertools.accumulate((file["ids"] for file in files), initial=0)
        manifest_entries = [
            {**file, "start": start} for file, start in zip(files, starts)
        ]
        write_manifest(
            spark, folder, {"bits": bits, "end_id": end_id, "files": manifest_entries}
        )
    return folder


def _read_documents(path: str, ids_before: int) -> Iterator[pa.RecordBatch]:
    with TokenFile(path) as file:
        for start_row, end_row in itertools.pairwise(
            find_run_offsets(file.starts[:-1] // _IDS_PER_BATCH)
        ):
            starts = file.starts[start_row : end_row + 1]
            ids = pack(file.read(starts[0], starts[-1]), starts - starts[0])
            columns = [
                file.doc_ids[start_row:end_row],
                ids_before + starts[:-1],
                np.diff(starts),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published version of `output`, with one row per document.

    The columns are `doc_id`, `start` (the document's token offset in the corpus), `n_tokens`, and `ids` (the token
    ids as little-endian uint32 bytes).
    """
    folder = get_published_path(spark, output)
    uri = HadoopPath(spark, folder).uri()
    entries = [
        (f"{uri}/{file['name']}", file["start"])
        for file in read_manifest(spark, folder)["files"]
    ]
    return read_files(
        spark,
        entries,
        _read_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )
