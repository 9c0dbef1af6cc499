from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import tokenizing
from riskloom.llm.bit_packing import min_bit_width, pack_bits, unpack_bits
from riskloom.llm.token_files import TokenCorpus, TokenFile, read_tokens, write_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support.frames import setting


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def word_level():
    tokenizer_json = Path(get_vocabulary_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_bits_produces_little_endian_bitstream(bits):
    values = np.append(
        np.random.default_rng(bits).integers(2**bits, size=130), 2**bits - 1
    )
    packed = pack_bits(values, bits)
    assert packed == sum(
        int(value) << bits * i for i, value in enumerate(values)
    ).to_bytes(24 * bits, "little")
    assert unpack_bits(packed, bits)[:131].tolist() == values.tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert [min_bit_width(count) for count in (1, 2, 32_000, 65_536, 65_537)] == [
        1,
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


@settings(deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text(" \t\n\x01\x0b\x1c\x85\xa0'sAé́Σ1.<|>"),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(word_level, texts):
    encoder, tokenizer = word_level
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_eviction_does_not_change_token_ids(word_level, monkeypatch):
    encoder, tokenizer = word_level
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for text in (generate_text(seed, 300) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    "name, end_id, bits",
    [("word_bpe_49k.json", 2, 16), ("byte_bpe_50k.json", 70_000, 17)],
)
def test_token_files_round_trip_documents_in_order(spark, tmp_path, name, end_id, bits):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(seed, 40 * seed) for seed in range(30)),
    ]
    rows = [*zip(range(200, -200, -7), texts), (900, "b"), (900, "a"), (900, "a")]
    docs_df = make_documents_df(spark, [*rows, (None, "no id")], "start ids")
    output_dir = Path(
        write_tokens(
            docs_df, str(tmp_path / "my tokens"), get_vocabulary_path(name), end_id
        )
    )
    (output_dir / "part-0000000-00000-99.tokens").write_bytes(b"left by a lost attempt")

    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    token_stream = []
    expected = []
    for doc_id, text in sorted((doc_id, text or "") for doc_id, text in rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert (
        sorted(map(tuple, read_tokens(spark, str(tmp_path / "my tokens")).collect()))
        == expected
    )

    for entry in json.loads((output_dir / "_manifest.json").read_text())["files"]:
        with TokenFile(str(output_dir / entry["name"])) as file:
            start, end = len(file) // 3, len(file) // 2
            assert file.bits == bits
            assert (
                file.read(start, end).tolist()
                == token_stream[entry["start"] + start : entry["start"] + end]
            )
            assert file.read(len(file), len(file)).tolist() == []
            assert file.document(entry["last_doc_id"])[-1] == end_id
        assert (output_dir / entry["name"]).stat().st_size < 1.01 * entry[
            "ids"
        ] * bits / 8 + 16 * entry["documents"] + 300


def test_corpus_reads_across_file_boundaries(spark, word_level, tmp_path):
    rows, (_, tokenizer) = [
        (2 * seed, generate_text(seed, 30 * seed)) for seed in range(40)
    ], word_level
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        output_dir = write_tokens(
            make_documents_df(spark, rows),
            str(tmp_path),
            get_vocabulary_path("word_bpe_49k.json"),
            2,
        )
    assert len(list(Path(output_dir).glob("*.tokens"))) > 2
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in rows
    }
    corpus = TokenCorpus(output_dir, open_files=2)
    token_stream = sum(ids_by_doc.values(), [])
    assert {
        doc_id: corpus.document(doc_id).tolist() for doc_id in ids_by_doc
    } == ids_by_doc
    for start, end in [
        (0, len(corpus)),
        *np.sort(np.random.default_rng(0).integers(len(token_stream), size=(20, 2))),
    ]:
        assert corpus.read(start, end).tolist() == token_stream[start:end]
    with pytest.raises(IndexError):
        corpus.read(0, len(token_stream) + 1)
    for missing_id in (-1, 3, 1000):
        with pytest.raises(KeyError):
            corpus.document(missing_id)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    output_dir = write_tokens(
        make_documents_df(spark, []),
        str(tmp_path),
        get_vocabulary_path("word_bpe_49k.json"),
        2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    assert len(TokenCorpus(output_dir)) == 0
