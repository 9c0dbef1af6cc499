from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pytest

from riskloom.llm import warc
from riskloom.llm.warc_records import Header, read_records, write_record
from riskloom.operators.reshape import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc"
CONTENTS = [
    *EDGE_CASE_TEXTS,
    FAKE_WARC_RECORD,
    generate_text(0, 200_000),
    "x",
    "y" * 2000,
    *[generate_text(1, 900)] * 20,
]
PAGES = [(50 - i, f"http://example.com/{i}", html) for i, html in enumerate(CONTENTS)]
PAGES += [
    (-1, None, "no address"),
    (-2, "http://example.com/\r\nWARC-Type: é", "a line break"),
]


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, rows):
    df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return df.selectExpr("*", "'x' AS payload", "'x' AS original", "'x' AS identity")


def read(spark, output_dir, **options):
    return warc.read_chunks(
        spark, warc.list_published_archives(spark, str(output_dir)), **options
    )


def collect_index(chunks_df):
    id_cols = warc.extract_page_id("record_id"), warc.extract_page_id("refers_to")
    rows = (
        warc.build_record_index(chunks_df)
        .select(*id_cols, "record_type", "payload_bytes", "payload_digest")
        .collect()
    )
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("min_revisit_bytes", [0, 2])
def test_duplicate_payloads_are_written_as_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    rows = [*PAGES, *PAGES[:4], (None, "http://example.com/", "no id")]
    warc.write_pages(
        make_pages_df(spark, rows),
        str(tmp_path),
        min_revisit_bytes,
        chunk_bytes=1000,
        archive_bytes=900,
    )
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, _, html in PAGES
    ):
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        ref_and_type = (
            (None, "response") if original_id == page_id else (original_id, "revisit")
        )
        expected.append((page_id, *ref_and_type, len(payload), sha1(payload)))
    assert collect_index(read(spark, tmp_path)) == expected


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    output_dir = warc.write_pages(
        make_pages_df(spark, PAGES),
        str(tmp_path / "a b"),
        date=datetime(2024, 3, 9, tzinfo=UTC),
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in Path(output_dir).glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Date: 2024-03-09T00:00:00Z\r\n") == len(PAGES)

    chunks_df = read(spark, tmp_path / "a b", chunk_bytes=100_000)
    payloads = {}
    for row in (
        chunks_df.where("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        payloads[row.record_id] = prefix = payloads.get(row.record_id, b"") + row.data
        assert (len(row.data) <= 100_000, row.bytes_so_far, row.digest_so_far) == (
            True,
            len(prefix),
            sha1(prefix),
        )
    assert sorted(payloads.values()) == sorted(
        {(html or "").encode() for _, _, html in PAGES}
    )

    warc.write_chunks(chunks_df.union(chunks_df).repartition(5), str(tmp_path / "copy"))
    assert collect_index(read(spark, tmp_path / "copy")) == collect_index(chunks_df)


def test_payload_digest_mismatch_is_flagged(spark, tmp_path):
    # The corrupt record is synthetic.
    declared_digests = {
        "whole": f"sha1:{sha1(b'abc')}",
        "damaged": f"sha1:{sha1(b'abd')}",
        "other": "md5:00",
        "none": None,
    }
    with open(tmp_path / "crawl.warc.gz", "wb") as archive:
        for record_id, digest in declared_digests.items():
            header = Header(
                record_id,
                "resource",
                "2024-03-09T00:00:00Z",
                None,
                None,
                None,
                b"",
                3,
                digest,
            )
            write_record(archive, header, [b"abc"], 1)
    index_df = warc.build_record_index(
        warc.read_chunks(spark, [archive.name], chunk_bytes=2)
    )
    is_intact_by_id = dict(index_df.select("record_id", "is_intact").collect())
    assert is_intact_by_id == {
        "whole": True,
        "damaged": False,
        "other": None,
        "none": None,
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_pages(make_pages_df(spark, []), str(tmp_path))
    assert collect_index(read(spark, tmp_path)) == []


def test_large_record_is_streamed_with_bounded_memory():
    size, archive = 64 << 20, io.BytesIO()
    header = Header(
        "urn:test:1",
        "resource",
        "2024-03-09T00:00:00Z",
        None,
        None,
        None,
        b"",
        size,
        None,
    )
    tracemalloc.start()
    write_record(archive, header, (bytes(1 << 16) for _ in range(size >> 16)), 1)
    archive.seek(0)
    bytes_read = sum(
        len(chunk.data) for _, chunk in read_records(gzip.open(archive), 1 << 16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_bytes < size / 16


def test_reads_third_party_records_and_rejects_malformed_input():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x>\r\n"
    record += b"content-length: 5\r\n\r\na\r\n\r\n\r\n\r\n"
    ((header, chunk),) = read_records(io.BytesIO(record), 9)
    assert (header.record_id, header.record_type, chunk.data) == (
        "urn:x",
        "warcinfo",
        b"a\r\n\r\n",
    )
    # The malformed archives are synthetic.
    for malformed in (record[:-6], b"<html>"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(malformed), 9))
