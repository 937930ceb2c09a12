"""Write pages to WARC files and read WARC files into a DataFrame.

Tasks stream the files through PyArrow, so directories must be accessible from every executor and
on a file system that PyArrow supports: a shared mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyrepair.llm.texts import BLOCK_BYTES, ROW_BYTES, iter_blocks
from keyrepair.llm.warc_format import (
    CorruptArchive,
    Record,
    compute_digest,
    encode_record,
    read_records,
)
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize

TARGET_FILE_BYTES = 128 << 20
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return the files as ``path, bytes``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is written as a response, and the others as revisits that refer to it. Null ids
    sort lowest, and pages tied for the largest id are all responses. Null html becomes an empty
    payload, and a null url becomes ``about:blank``.

    Files get their final name only once complete and are never overwritten. Failed task attempts
    may leave orphaned files, so read the returned paths rather than the whole directory.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    run_id = uuid.uuid4().hex

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            block.to_pylist() for block in iter_blocks(batches, "payload")
        )
        members = (_encode_page(page, warc_date) for page in rows)
        path_prefix = f"{output_dir}/{run_id}-{TaskContext.get().taskAttemptId()}"
        for file_index, first_member in enumerate(members):
            path = f"{path_prefix}-{file_index:05d}.warc.gz"
            size = _write_file(path, chain([first_member], members), file_bytes)
            yield pa.record_batch({"path": [path], "bytes": [size]})

    files = _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, bytes long"
    )
    return materialize(files).rows


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``*.warc.gz`` files in a directory as ``path, bytes``."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": "true"}
    files = spark.read.format("binaryFile").options(**options).load(input_dir)
    return files.select("path", F.col("length").alias("bytes"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files listed as ``path, bytes`` into one ``RECORD_SCHEMA`` row per record.

    Revisit records have a null payload but carry the original payload's length and digest.
    Columns are null where the corresponding header is missing. A corrupt record fails the job
    with ``CorruptArchive``, which reports the file and offset.
    """
    num_files, total_bytes = files.agg(
        F.count("*"), F.zeroifnull(F.sum("bytes"))
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1,
        min(
            num_files, max(2 * parallelism, math.ceil(total_bytes / TARGET_FILE_BYTES))
        ),
    )
    return (
        files.select("path")
        .repartition(num_partitions)
        .mapInArrow(_read, from_arrow_schema(RECORD_SCHEMA))
    )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload``, plus an ``original`` (``page_id, url``) for revisits."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    originals = materialize(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.max(F.struct("page_id", "url")).alias("original"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    ).rows
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    joined = lookup_join(
        hashed_pages, originals, ["digest"], "left", spread_by="page_id"
    )
    return joined.withColumn("original", F.when(is_revisit, F.col("original"))).drop(
        "digest"
    )


def _encode_page(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = compute_digest(payload)

    def make_record_id(row: dict) -> str:
        name = f"{row['url']} {row['page_id']} {warc_date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Payload-Length": len(payload),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return encode_record(headers, http_headers if original else http_headers + payload)


def _write_file(path: str, members: Iterable[bytes], file_bytes: int) -> int:
    """Write gzip members until the file reaches ``file_bytes``, and return its size."""
    file_system, location = _locate(path)
    file_system.create_dir(location.rpartition("/")[0])
    size = 0
    with file_system.open_output_stream(
        f"{location}.open", None, BLOCK_BYTES
    ) as stream:
        for member in members:
            size += stream.write(member)
            if size >= file_bytes:
                break
    file_system.move(f"{location}.open", location)
    return size


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        for record in _read_file_records(path):
            rows.append({"path": path, **_record_to_row(record)})
            buffered_bytes += len(record.block) + ROW_BYTES
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_file_records(path: str) -> Iterator[Record]:
    file_system, location = _locate(path)
    with file_system.open_input_stream(location, None, BLOCK_BYTES) as stream:
        try:
            yield from read_records(stream)
        except CorruptArchive as error:
            raise CorruptArchive(f"{path}, {error}") from error


def _record_to_row(record: Record) -> dict:
    headers = record.headers

    def parse_int_header(name: str) -> int | None:
        value = headers.get(name, "")
        return int(value) if value.removeprefix("-").isdecimal() else None

    payload = None if headers.get("warc-type") == "revisit" else record.payload
    return {
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int_header("page-id"),
        "refers_to": parse_int_header("refers-to-page-id"),
        "payload": payload,
        "payload_bytes": (
            parse_int_header("payload-length") if payload is None else len(payload)
        ),
        "payload_digest": headers.get("warc-payload-digest", "").partition(":")[2]
        or None,
        "headers": list(headers.items()),
    }


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a PyArrow file system and location."""
    scheme, _, location = path.partition(":")
    if scheme == "file" or not scheme.isalnum():
        return fs.LocalFileSystem(), (
            "/" + location.lstrip("/") if scheme == "file" else path
        )
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
