"""Tests for writing and reading WARC files, using synthetic pages and corrupted records."""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from pathlib import Path
from random import Random

import pytest

from keyrepair.llm import queries, queries_sql
from keyrepair.llm.warc import list_archives, read_archives, write_archives
from keyrepair.llm.warc_format import (
    CorruptArchive,
    compute_digest,
    encode_record,
    read_records,
)
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import (
    assert_equals_sql,
    make_df,
    sort_rows,
    collect_sorted,
    read_stored_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = encode_record(
    {"WARC-Payload-Digest": f"sha1:{compute_digest(b'hello')}"}, b"hello"
)


def edit_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(RECORD).replace(old, new, 1))


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 16])
def test_records_are_framed_by_length_for_any_read_size(read_bytes):
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        RECORD,
        Random(0).randbytes(9000),
        bytes(1 << 20),
    ]
    members = [encode_record({"WARC-Type": "resource"}, block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members)), read_bytes))
    assert [record.block for record in records] == blocks
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(5)
    ]


CORRUPT_RECORDS = {
    "ends inside": RECORD[:-3],
    "data check": RECORD[:-8] + bytes(4) + RECORD[-4:],
    "header check": b"no gzip at all",
    "digest": edit_record(b"hello", b"jello"),
    "payload-digest": edit_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
    "match the record": edit_record(b"Length: 5", b"Length: 4"),
    "doesn't match the": edit_record(b"Length: 5", b"Length: 6"),
    "lacks": edit_record(b"Content-Length", b"Size"),
    "doesn't end": gzip.compress(b"WARC/1.1\r\n"),
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_record_error_includes_byte_offset(complaint):
    with pytest.raises(CorruptArchive, match=f"byte {len(RECORD)}: .*{complaint}"):
        list(read_records(io.BytesIO(RECORD + CORRUPT_RECORDS[complaint])))


def test_reads_record_from_third_party_writer(spark, tmp_path):
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nNote: one\r\n two\r\nWARC-Block-Digest: SHA-256:{digest}"
    (tmp_path / "a b").mkdir()
    record = f"{header}\r\ncontent-length:2\r\n\r\nhi\r\n\r\n".encode()
    (tmp_path / "a b" / "x.warc.gz").write_bytes(gzip.compress(record))
    (row,) = read_archives(list_archives(spark, str(tmp_path))).collect()
    assert (row.payload, row.page_id, row.headers["note"]) == (b"hi", None, "one two")

    (tmp_path / "broken.warc.gz").write_bytes(CORRUPT_RECORDS["digest"])
    with pytest.raises(Exception, match="broken.warc.gz, record at byte 0"):
        read_archives(list_archives(spark, str(tmp_path))).collect()


def test_edge_case_pages_round_trip(spark, tmp_path, like_a_cluster):
    long_html = random_text("long", 300_000)
    special_html = "é😀\x00\r\n\r\nWARC/1.1\r\n"
    pages = [
        (1, "u1", None),
        (2, None, ""),
        (3, "u\r\nPage-ID: 9", special_html),
        (4, "u4", long_html),
    ]
    pages += [
        (5, "u5", "same"),
        (-6, "u6", "same"),
        (None, "u7", "same"),
        (None, "u8", "alone"),
    ]
    pages += [(9, "u9", "twice")] * 2 + [(100 + n, f"h{n}", "hot") for n in range(2000)]
    pages_df = with_clashing_columns(make_df(pages, PAGES_SCHEMA))
    files_df = write_archives(pages_df, str(tmp_path), file_bytes=99_000)
    actual = read_archives(files_df).toArrow().to_pylist()

    original_id_by_html = {"": 2, "same": 5, "hot": 2099}
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = original_id_by_html.get(html or "", page_id)
        record = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        expected.append((page_id, len(payload), compute_digest(payload), *record))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert sort_rows(
        tuple(row[name] for name in columns) for row in actual
    ) == sort_rows(expected)

    headers = {row["page_id"]: dict(row["headers"]) for row in actual}
    assert headers[1]["warc-refers-to"] == headers[2]["warc-record-id"]
    assert [headers[n]["warc-target-uri"] for n in (2, 3)] == [
        "about:blank",
        "u%0D%0APage-ID: 9",
    ]
    assert len(collect_sorted(files_df)) > 3
    assert collect_sorted(files_df) == sorted(
        (str(file), file.stat().st_size) for file in tmp_path.iterdir()
    )
    assert all(
        gzip.decompress(Path(path).read_bytes())
        for (path,) in collect_sorted(files_df, "path")
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(tmp_path):
    pages_df = make_df(
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "éa", "éa"])],
        PAGES_SCHEMA,
    )
    files_df = write_archives(pages_df, tmp_path.as_uri(), min_revisit_bytes=3)
    actual = collect_sorted(read_archives(files_df), "page_id", "refers_to")
    assert actual == [(0, None), (1, None), (2, 3), (3, None)]


def test_empty_input_produces_no_records(tmp_path):
    assert (
        collect_sorted(
            read_archives(write_archives(make_df([], PAGES_SCHEMA), str(tmp_path)))
        )
        == []
    )


def test_archive_pages_matches_reference_sql(spark, sample_site):
    result_df = queries.archive_pages(spark, sample_site)
    assert_equals_sql(result_df, sample_site, queries_sql.ARCHIVED_PAGES_SQL)
    payloads = [
        (page_id, html.encode())
        for page_id, _, html in read_stored_rows(sample_site, "pages")
    ]
    assert collect_sorted(result_df, "page_id", "payload_bytes", "payload_digest") == [
        (page_id, len(html), b32encode(hashlib.sha1(html).digest()).decode())
        for page_id, html in payloads
    ]
