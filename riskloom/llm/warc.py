"""Read and write WARC archives as a table with one row per record and chunk number.

Payloads of any size are split into rows of bounded size. Every row repeats its record's header. On read, rows also
carry the cumulative payload size and digest, so a record's last row is enough to verify the whole payload.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.files import (
    create_task_file,
    open_file,
    read_files,
    read_manifest,
    write_manifest,
)
from riskloom.llm.groups import with_group_statistics
from riskloom.llm.tasks import named, prepare_workers
from riskloom.llm.texts import slice_by_bytes
from riskloom.llm.warc_records import Header, read_records, write_record
from riskloom.sources.filesystem import HadoopPath
from riskloom.sources.outputs import new_version, get_published_path
from riskloom.workspace import scratch_tables

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28
CHUNK_SCHEMA = (
    "archive string, record_id string, record_type string, date string, target_uri string, refers_to string, "
    "content_type string, http_head binary, stored_bytes bigint, declared_digest string, "
    "chunk_no bigint, data binary, is_last boolean, bytes_so_far bigint, digest_so_far string"
)

_GZIP_LEVEL = 1
_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512


def _group_chunks_by_record(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Header, Iterator[bytes]]]:
    parts = (part for batch in batches for part in slice_by_bytes(batch, "data"))
    rows = (
        row
        for part in parts
        for row in zip(*(column.to_pylist() for column in part.columns))
    )
    for header_fields, chunk_rows in itertools.groupby(rows, itemgetter(slice(-1))):
        yield Header(*header_fields), map(itemgetter(-1), chunk_rows)


def _write_archives(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = _group_chunks_by_record(batches)
    for file_index, first_record in enumerate(records):
        file_name, stream = create_task_file(folder, file_index, ".warc.gz")
        with stream:
            for header, chunks in itertools.chain([first_record], records):
                write_record(stream, header, chunks, _GZIP_LEVEL)
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch([[file_name]], ["name"])


def _publish_archives(
    chunks_df: DataFrame, output_path: str, archive_bytes: int
) -> str:
    """Write and publish pre-sorted chunks. Each record's rows must be contiguous and in order within one partition."""
    spark = chunks_df.sparkSession
    prepare_workers(spark)
    with new_version(spark, output_path) as folder:
        write_partition = partial(
            _write_archives, HadoopPath(spark, folder).uri(), archive_bytes
        )
        file_names_df = chunks_df.select(*Header._fields, "data").mapInArrow(
            write_partition, "name string"
        )
        write_manifest(
            spark,
            folder,
            {"archives": sorted(name for (name,) in file_names_df.collect())},
        )
    return folder


def write_chunks(
    chunks_df: DataFrame, output_path: str, archive_bytes: int = ARCHIVE_BYTES
) -> str:
    """Publish a chunk table as WARC archives and return the new version's folder.

    Rows may be in any order and are deduplicated. The job fails if a record is missing a chunk.
    """
    deduped_df = chunks_df.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return _publish_archives(
        deduped_df.sortWithinPartitions("record_id", "chunk_no"),
        output_path,
        archive_bytes,
    )


def _base32_sha1(payload: str) -> Column:
    """Return the base32 SHA-1 of a column, converting each group of 10 hex digits to 8 base32 digits."""
    digits = F.concat(
        *(
            F.lpad(F.conv(F.sha1(payload).substr(start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        )
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _build_page_chunks(
    pages_df: DataFrame, date: datetime, chunk_bytes: int
) -> DataFrame:
    """Convert pages to chunk rows. A page with a non-null `original` becomes a revisit record of that page."""

    def build_record_id(id_col: str) -> Column:
        return F.concat(
            F.lit(f"urn:page:{date:%Y%m%d%H%M%S}:"),
            F.col("identity").substr(1, 16),
            F.lit(":"),
            id_col,
        )

    is_response = F.col("original").isNull()
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records_df = pages_df.select(
        build_record_id("page_id").alias("record_id"),
        F.when(is_response, "response").otherwise("revisit").alias("record_type"),
        F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        build_record_id("original").alias("refers_to"),
        F.lit("application/http;msgtype=response").alias("content_type"),
        F.format_string(http_head_template, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(is_response, F.length("payload")).otherwise(0).alias("stored_bytes"),
        F.concat(F.lit("sha1:"), _base32_sha1("payload")).alias("declared_digest"),
        F.when(is_response, F.col("payload")).otherwise(b"").alias("stored"),
    )
    offsets_df = records_df.selectExpr(
        "*",
        f"explode(sequence(0, greatest(stored_bytes - 1, 0), {chunk_bytes})) AS start",
    )
    return offsets_df.withColumn(
        "data", F.expr(f"substring(stored, start + 1, {chunk_bytes})")
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page ID from a record ID generated by `write_pages`."""
    return F.substring_index(record_id_col, ":", -1).cast("long")


def write_pages(
    pages_df: DataFrame,
    output_path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    columns: tuple[str, str, str] = ("page_id", "url", "html"),
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> str:
    """Publish one WARC record per page and return the folder of the new version of `output_path`.

    `date` is the capture time and defaults to now. `columns` names the ID, URL and content columns; content is
    stored as UTF-8. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes a response record and the others become revisit records, which store only the HTTP status line and
    headers. Output rolls over to a new archive once the current one reaches `archive_bytes`.

    Null content becomes an empty payload and a null URL becomes `about:blank`. Control characters in URLs are
    percent-encoded. Rows with a null ID are dropped, and rows with the same ID and content produce one record.
    Other columns are ignored, and empty input produces no archives.
    """
    page_id, url, content = map(named, columns)
    payload = F.coalesce(content.cast("binary"), F.lit(b""))
    captures_df = pages_df.select(
        page_id.cast("long").alias("page_id"),
        F.sha2(payload, 256).alias("identity"),
        F.struct(url.cast("string").alias("url"), payload.alias("payload")).alias(
            "capture"
        ),
    ).where("page_id IS NOT NULL")
    keys = ["page_id", "identity"]
    with scratch_tables(pages_df.sparkSession, "warc") as materialize:
        eligible_df = materialize(
            captures_df.where(F.length("capture.payload") >= min_revisit_bytes)
            .select(keys)
            .distinct()
        )
        originals_df = with_group_statistics(
            eligible_df, ["identity"], "page_id", original=(F.min, "page_id")
        )
        deduped_df = (
            captures_df.groupBy(keys)
            .agg(F.max("capture").alias("capture"))
            .select(*keys, "capture.*")
        )
        joined_df = deduped_df.join(
            originals_df.where("page_id > original"), keys, "left"
        )
        chunks_df = _build_page_chunks(
            joined_df, (date or datetime.now(UTC)).astimezone(UTC), chunk_bytes
        )
        return _publish_archives(chunks_df, output_path, archive_bytes)


def _read_archive(
    schema: pa.Schema, chunk_bytes: int, path: str
) -> Iterator[pa.RecordBatch]:
    with open_file(path) as file:
        stream = (
            pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
        )
        rows, buffered_bytes = [], 0
        for header, chunk in read_records(
            io.BufferedReader(stream, CHUNK_BYTES), chunk_bytes
        ):
            rows.append((path, *header, *chunk))
            buffered_bytes += _HEADER_BYTES + len(header.http_head) + len(chunk.data)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema)


def read_chunks(
    spark: SparkSession, archives: Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read plain or gzipped archives as `CHUNK_SCHEMA` rows, one task per archive. A corrupt archive fails the job."""
    read_file = partial(
        _read_archive, to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA)), chunk_bytes
    )
    return read_files(spark, [(path,) for path in archives], read_file, CHUNK_SCHEMA)


def list_published_archives(spark: SparkSession, output_path: str) -> list[str]:
    """Return the archive URIs of the latest version published at `output_path`."""
    folder = get_published_path(spark, output_path)
    uri = HadoopPath(spark, folder).uri()
    return [f"{uri}/{name}" for name in read_manifest(spark, folder)["archives"]]


def build_record_index(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, with the `payload_bytes` and base32 `payload_digest` of its full payload.

    Both are computed from the stored payload. Revisit records store no payload, so their header values are used.
    `is_intact` is true if a stored payload matches its declared digest, and null if no base32 SHA-1 is declared.
    """
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.regexp_extract(
        F.decode("http_head", "ISO-8859-1"), r"(?im)^content-length:\s*(\d+)", 1
    )
    declared_digest = F.substring_index("declared_digest", ":", -1)
    is_verifiable = ~is_revisit & F.col("declared_digest").rlike(
        "(?i)^sha1:[A-Z2-7]{32}$"
    )
    return chunks_df.where("is_last").select(
        *("archive", "record_id", "record_type", "date", "target_uri", "refers_to"),
        (F.col("chunk_no") + 1).alias("n_chunks"),
        F.when(is_revisit, content_length.try_cast("long"))
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest_so_far"))
        .alias("payload_digest"),
        F.when(is_verifiable, F.upper(declared_digest) == F.col("digest_so_far")).alias(
            "is_intact"
        ),
    )
