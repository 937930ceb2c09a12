"""Tests for splitting, reading and writing JSON documents, and for precheck export and import."""

from __future__ import annotations

import json
import os
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from keyrepair.authority.lookups import SnapshotAuthority
from keyrepair.errors import (
    AuthorityMismatchError,
    OverlappingConflictsError,
    CorruptTableError,
    reported,
)
from keyrepair.plans.exchange import (
    AFFECTED,
    DOCUMENT_STAGES,
    PLAN,
    export_documents,
    import_documents,
    list_entries,
    load_document,
)
from keyrepair.plans.installation import Installation
from keyrepair.plans.precheck import Precheck
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources import json_parts
from keyrepair.sources.document_writer import ARCHIVE_FOLDER, elements, write_document
from keyrepair.sources.documents import (
    read_saved_ids,
    read_saved_lists,
    read_saved_lookups,
    read_saved_rows,
)
from keyrepair.sources.files import SharedPath
from keyrepair.sources.json_parts import CHUNK_BYTES, read_parts
from keyrepair.sources.readers import WarehouseSource
from keyrepair.sources.schemas import BIGINT, TEXT, columns
from tests.support import (
    configured,
    collect_ids,
    sort_rows,
    make_mapping,
    make_players_df,
    make_profiles_df,
    collect_sorted,
    tasks_without_the_package,
)

ROW_SCHEMA = columns(id=BIGINT, name=TEXT)
# Synthetic documents that are intentionally corrupt.
CORRUPT_DOCUMENTS = {
    read_saved_ids: [
        b"",
        b"[1,2",
        b"[1,,2]",
        b"[1,2,]",
        b"[,1]",
        b"[1],",
        b"[1],[2]",
        b'[1,"x"]',
    ],
    read_saved_lookups: [
        *(b'{"a": null', b'{"a": null} x', b"[]", b'{"a": 5}', b'{"a": {}}', b"null"),
        *(b'{"a": null, "b}', b'{"a": null, "\xff": null}', b"{'a': null}"),
    ],
    read_saved_lists: [
        b'{"a": ["x",]}',
        b'{"a": [], "b": [,"x"]}',
        b'{"a": {"x": 1, "y": 2}}',
    ],
    partial(read_saved_rows, schema=ROW_SCHEMA): [
        b'{"id": 1}',
        b"[{}, null]",
        b'[{"id": 1.5}]',
    ],
}


def json_edge_case_strings(count: int) -> list[str]:
    """Return distinct strings containing JSON delimiters, escapes and non-ASCII characters."""
    rng = Random(0)
    tokens = [*',,[]{}:""\\\\ \n', '\\"', '","', "玩", "😀"]
    return [
        f"{n}:" + "".join(rng.choices(tokens, k=rng.randrange(9))) for n in range(count)
    ]


@pytest.fixture
def small_splits(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, tmp_path / "exchanged")


@pytest.mark.parametrize(
    ("chunk_bytes", "style"),
    [(1, {"separators": ",:"}), (90, {"indent": 1, "ensure_ascii": False})],
)
def test_read_is_independent_of_chunk_boundaries(
    spark, tmp_path, small_splits, chunk_bytes, style
):
    texts = json_edge_case_strings(120)
    lookups = {text: {"uuid": text, "more": [1, {"a": [2, 3]}]} for text in texts[1:]}
    lists = {"": texts[:50], "none": [], '],"': [None], "rest": texts[50:]}
    cases = [
        (
            partial(read_saved_rows, schema=ROW_SCHEMA),
            [{"name": text, "id": n} for n, text in enumerate(texts)],
            list(enumerate(texts)),
        ),
        (
            read_saved_lookups,
            lookups | {texts[0]: None},
            [
                (texts[0], False, None, None),
                *((text, True, text, None) for text in lookups),
            ],
        ),
        (
            read_saved_lists,
            lists,
            [(name, key) for name, keys in lists.items() for key in keys],
        ),
    ]
    for index, (reader, document, expected) in enumerate(cases):
        file = tmp_path / f"{index}.json"
        file.write_text(json.dumps(document, **style), "utf-8")
        assert collect_sorted(
            reader(spark, file, chunk_bytes=chunk_bytes)
        ) == sort_rows(expected)


@pytest.mark.parametrize("chunk_bytes", [1, CHUNK_BYTES])
def test_corrupt_documents_fail_with_and_without_chunking(spark, tmp_path, chunk_bytes):
    def assert_read_fails(reader, content: bytes, file: Path) -> None:
        file.write_bytes(content)
        with pytest.raises(Exception, match="corrupt document|MALFORMED_RECORD"):
            reader(spark, file, chunk_bytes=chunk_bytes).collect()

    cases = enumerate(
        (reader, content)
        for reader, contents in CORRUPT_DOCUMENTS.items()
        for content in contents
    )
    run_concurrently(
        spark,
        *(
            partial(assert_read_fails, *case, tmp_path / f"{n}.json")
            for n, case in cases
        ),
    )


def test_oversized_entry_is_rejected_before_reaching_a_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_parts, "MAX_PART_BYTES", 100)
    (tmp_path / "ids.json").write_text(f"[1, {list(range(99))}]")
    with pytest.raises(CorruptTableError):
        read_parts(spark, tmp_path, chunk_bytes=10)


def test_saved_lookups_preserve_nulls_and_keep_latest_entry(spark, tmp_path):
    older = {"a": None, "": None, 'q"\n玩': {"name": "Q", "uuid": "u2", "extra": [1]}}
    newer = '{"A": {"uuid": "superseded"}, "a": {"uuid": "u1", "name": "a"}, "A": null}'
    documents = {
        "b.json": json.dumps(older, ensure_ascii=False),
        "a.json": newer,
        "c.json": "{}",
    }
    for mtime_offset, (name, document) in enumerate(documents.items()):
        (tmp_path / name).write_text(document, "utf-8")
        os.utime(tmp_path / name, (1000 + mtime_offset, 1000 + mtime_offset))
    assert collect_sorted(read_saved_lookups(spark, tmp_path)) == [
        ("", False, None, None),
        ("A", False, None, None),
        ("a", True, "u1", "a"),
        ('q"\n玩', True, "u2", "Q"),
    ]


def test_saved_ids_keep_64_bit_precision(spark, tmp_path):
    (tmp_path / "ids.json").write_text(f"[10, 2, {2**63 - 1}]")
    with tasks_without_the_package(tmp_path):
        assert collect_ids(read_saved_ids(spark, tmp_path / "ids.json")) == [
            2,
            10,
            2**63 - 1,
        ]


@pytest.mark.parametrize(
    "min_parallel_bytes", [0, 2**40], ids=["side by side", "streamed"]
)
def test_large_document_is_written_in_order_and_read_in_chunks(
    spark, folder, min_parallel_bytes
):
    ids_df = spark.range(0, 60_000, numPartitions=12).filter(
        "id NOT BETWEEN 0 AND 9999"
    )
    df = ids_df.withColumn("name", F.when(ids_df.id % 2 == 0, "é,]"))
    file = folder / "rows.json"
    write_document(file, "[]")
    entries = elements(df, F.struct("*"))
    write_document(file, "[", entries, "]", min_parallel_bytes=min_parallel_bytes)

    expected = [
        {"id": n, "name": None if n % 2 else "é,]"} for n in range(10_000, 60_000)
    ]
    assert json.loads(Path(str(file)).read_bytes()) == expected
    assert [
        archived.read_text() for archived in (folder / ARCHIVE_FOLDER).children()
    ] == ["[]"]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        parts_df = read_parts(spark, file, chunk_bytes=10_000)
        assert parts_df.agg(F.max(F.octet_length("text"))).first()[0] < 21_000
        assert collect_sorted(
            read_saved_rows(spark, file, ROW_SCHEMA, 10_000)
        ) == collect_sorted(df)


def test_export_folder_contains_only_latest_precheck_documents(
    warehouse, results, folder
):
    def run_and_export(rows: list[tuple], *profiles: tuple) -> dict[str, object]:
        warehouse.create("uuid", make_mapping(*rows).table)
        precheck = Precheck(WarehouseSource(warehouse), Installation(), results)
        with reported(OverlappingConflictsError, AuthorityMismatchError):
            precheck.run(SnapshotAuthority(make_profiles_df(*profiles)))
        export_documents(precheck, folder)
        files = Path(str(folder)).glob("*.json")
        return {file.stem: json.loads(file.read_bytes()) for file in files}

    warehouse.create("players", make_players_df("A"))
    rows = [(1, "a", "u"), (2**62, "a", "v"), (3, "gone", None)]
    counts = {"name": "a", "count": 2, "unique_count": 2}
    assert run_and_export(rows, ("u", "A")) == {
        "duplicates": [],
        "uuid_conflicts": [
            {"id": 1, "uuid": "u"} | counts,
            {"id": 2**62, "uuid": "v"} | counts,
        ],
        "name_conflicts": [],
        "affected_uuids_names": {"affectedUuids": ["u", "v"], "affectedNames": ["a"]},
        "dangling_uuids": [{"id": 3, "uuid": None, "name": "gone"}],
        "case_inconsistent_names": [{"name1": "A", "name2": "a"}],
        "uuid2profile": {"u": {"uuid": "u", "name": "A"}, "v": None},
        "name2profile": {"a": {"uuid": "u", "name": "A"}},
        "ids_to_delete": [2**62],
    }
    ambiguous_export = run_and_export(rows, ("u", "A"), ("w", "a"))
    assert DOCUMENT_STAGES.keys() - ambiguous_export.keys() == {"name2profile", PLAN}
    overlapping_export = run_and_export([*rows, (4, "b", "v")])
    assert DOCUMENT_STAGES.keys() - overlapping_export.keys() == {
        "uuid2profile",
        "name2profile",
        PLAN,
    }


def test_import_distinguishes_missing_empty_and_corrupt_documents(
    spark, folder, warehouse
):
    (folder / "duplicates.json").create_text("[]")
    (folder / f"{AFFECTED}.json").create_text(
        '{"affectedNames":[null,"a"],"affectedUuids":[]}'
    )
    assert load_document(folder, PLAN) is None
    imported = import_documents(folder, warehouse)
    assert list(imported) == ["duplicates", AFFECTED]
    assert warehouse.table("duplicates").row_count() == 0
    entries = collect_sorted(list_entries(spark, imported), "section", "key_value")
    assert entries == [("affectedNames", None), ("affectedNames", "a")]

    (folder / "dangling_uuids.json").create_text("[]")
    (folder / f"{PLAN}.json").create_text("[1 2]")
    with pytest.raises(CorruptTableError, match=PLAN):
        import_documents(folder, warehouse)
    assert not warehouse.table("dangling_uuids").exists()
