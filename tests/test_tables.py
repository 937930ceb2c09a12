"""Test tables, keyed tables, stages and reports for data loss, duplicates and silent corruption."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keyrepair.errors import CorruptTableError, MissingTableError, DuplicateKeyError
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.reports import ReportFolder
from keyrepair.sources.schemas import BIGINT, TEXT, columns
from keyrepair.sources.tables import Warehouse
from tests.support import (
    configured,
    list_data_files,
    make_df,
    collect_ids,
    collect_sorted,
)

ROW_SCHEMA = columns(id=BIGINT, name=TEXT)


def corrupt_file(file: Path, content: bytes) -> None:
    """Overwrite a data file and delete its .crc file so that no checksum error is raised."""
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_replace_and_append(spark, warehouse):
    table = warehouse.create("t", make_df([(1, "a")], ROW_SCHEMA))
    initial_df = table.read()
    table.append(spark.range(2, 3))
    assert collect_sorted(table.read()) == [(1, "a"), (2, None)]
    table.replace(table.read().filter("id = 2"))
    assert (collect_ids(table.read()), table.row_count(), collect_ids(initial_df)) == (
        [2],
        1,
        [1],
    )


def test_labeled_append_is_idempotent_after_replace(spark, warehouse):
    table = warehouse.create("t", spark.range(1))
    table.append(spark.range(1, 2), "load")
    table.replace(table.read())
    assert collect_ids(table.append(spark.range(5, 6), "load")) == [1]
    assert collect_ids(table.read()) == [0, 1]


def test_failed_write_or_check_preserves_existing_rows(spark, warehouse):
    def failing_check(_):
        raise DuplicateKeyError("made up for the test")

    table = warehouse.create("t", spark.range(2))
    with pytest.raises(DuplicateKeyError):
        table.replace(spark.range(9), check=failing_check)
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(1).filter(F.raise_error("stopped").isNull()))
    assert collect_ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3))
    assert collect_ids(table.read()) == [0, 1, 2]


def test_missing_table_raises_but_empty_table_is_readable(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.table("t").read()
    assert (
        warehouse.create("t", make_df([], ROW_SCHEMA)).read_verified().columns
        == ROW_SCHEMA.names
    )


def test_rename_never_overwrites(spark, warehouse):
    source = warehouse.create("a", spark.range(1))
    target = warehouse.create("b", spark.range(2))
    with pytest.raises(FileExistsError):
        source.rename(target)
    assert (source.row_count(), target.row_count()) == (1, 2)


def test_linked_and_swapped_tables_support_appends_and_warehouse_relocation(
    spark, warehouse
):
    live_table = warehouse.create("live", spark.range(1))
    staging_table = warehouse.create("new", spark.range(5, 6))
    live_table.append(spark.range(1, 2), "load")
    linked_table = warehouse.table("kept")
    linked_table.point_at(live_table)
    live_table.take_over(staging_table)
    linked_table.appends_per_merge = 2
    for table in (live_table, linked_table):
        table.append(spark.range(9, 10), "load")
    moved_warehouse = Warehouse(spark, warehouse.folder.parent / "moved")
    warehouse.folder.rename(moved_warehouse.folder)
    assert collect_ids(moved_warehouse.table("live").read_verified()) == [5, 9]
    assert collect_ids(moved_warehouse.table("kept").read_verified()) == [0, 1, 9]
    assert not moved_warehouse.table("new").exists()


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "a*"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.table(name)


def test_keyed_table_keeps_latest_row_after_compaction(warehouse):
    keyed_table = KeyedTable(warehouse.table("t"), ["id"], ["name"])
    keyed_table.table.appends_per_merge = 3
    batches = [
        [(1, "m"), (2, "m"), (3, "m")],
        [(1, "z")],
        [(2, "a"), (4, "a")],
        [],
        [(1, "n")],
    ]
    for batch_id, rows in enumerate(batches):
        keyed_table.upsert(make_df(rows, ROW_SCHEMA), f"batch{batch_id}")
    folder_suffixes = [
        Path(folder).name[9:] for folder in keyed_table.table.current_folders()
    ]
    assert folder_suffixes == ["full-batch0", "merged", "more-batch4"]
    assert collect_sorted(keyed_table.read()) == [
        (1, "z"),
        (2, "m"),
        (3, "m"),
        (4, "a"),
    ]
    assert collect_sorted(
        keyed_table.current_for(make_df([(1,), (9,)], "id long"))
    ) == [(1, "z")]


def test_compaction_skips_base_and_rewrites_each_appended_row_once(spark, warehouse):
    table = warehouse.create("t", spark.range(1000))
    (base_folder,), table.appends_per_merge = table.current_folders(), 2
    for n in range(5):
        table.append(spark.range(1000 + n, 1001 + n), f"load{n}")
    first_folder, *delta_folders = table.current_folders()
    assert first_folder == base_folder
    assert [spark.read.parquet(folder).count() for folder in delta_folders] == [2, 2, 1]
    assert collect_ids(table.read()) == list(range(1005))
    assert [table.read_as_of(f"load{n}").count() for n in range(5)] == list(
        range(1001, 1006)
    )


def test_empty_stage_is_reused_only_for_same_snapshot(spark, results):
    results.open("t", "monday").run("stage", lambda: spark.range(0))
    same_snapshot = results.open("t", "monday")
    other_snapshot = results.open("t", "tuesday")
    assert collect_ids(same_snapshot.run("stage", lambda: spark.range(3))) == []
    assert collect_ids(other_snapshot.run("stage", lambda: spark.range(1))) == [0]
    assert (same_snapshot.reused, other_snapshot.reused) == ({"stage"}, set())
    assert results.find("t").snapshot_id == "tuesday"


def test_partially_written_stage_is_recomputed(spark, results):
    stages = results.open("t", "s")
    spark.range(7).write.parquet(str(stages.folder / "stage" / "00000001-full"))
    assert collect_ids(stages.run("stage", lambda: spark.range(2))) == [0, 1]


@pytest.mark.parametrize(
    "harm", [Path.unlink, lambda f: corrupt_file(f, bytes(f.stat().st_size))]
)
def test_unreadable_completed_stage_raises(spark, results, harm):
    stages = results.open("t", "s")
    stages.run("stage", lambda: spark.range(0, 5, numPartitions=1))
    harm(list_data_files(stages.table("stage"))[0])
    with pytest.raises(CorruptTableError):
        results.open("t", "s").run("stage", lambda: spark.range(5))


def test_report_preserves_order_nulls_and_special_characters(spark, tmp_path):
    reports = ReportFolder(spark, tmp_path / "new" / "folder")
    rows = [(2, None), (10, 'line\nbreak "quoted" 玩家 😀  '), (1, "")]
    reports.save("r", make_df([(99, "replaced")], ROW_SCHEMA), ["id"])
    folder = Path(reports.save("r", make_df(rows, ROW_SCHEMA), ["id"]))
    lines = b"".join(
        file.read_bytes() for file in sorted(folder.glob("part-*"))
    ).splitlines()
    assert [tuple(json.loads(line).values()) for line in lines] == sorted(rows)
    assert collect_sorted(reports.load("r", ROW_SCHEMA)) == [
        (n, *row) for n, row in enumerate(sorted(rows), 1)
    ]


def test_positions_are_contiguous_across_files_and_splits(
    spark, tmp_path, like_a_cluster
):
    reports = ReportFolder(spark, tmp_path)
    reports.save("r", spark.range(1, 3001).withColumn("name", F.lit("x")), ["id"])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        loaded_rows = collect_sorted(reports.load("r", ROW_SCHEMA), "position", "id")
    assert loaded_rows == [(n, n) for n in range(1, 3001)]


def test_positions_follow_numeric_part_file_order(spark, tmp_path):
    reports = ReportFolder(spark, tmp_path)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        folder = Path(
            reports.save(
                "r", make_df([(n, "x") for n in (1, 2, 3)], ROW_SCHEMA), ["id"]
            )
        )
    file_names = [
        "part-10001-c0de-c999",
        "part-10001-c0de-c1000",
        "part-100000-c0de-c000",
    ]
    for file, name in zip(sorted(folder.glob("part-*")), file_names, strict=True):
        file.rename(folder / f"{name}.json")
    assert collect_sorted(reports.load("r", ROW_SCHEMA), "position", "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_load_distinguishes_missing_empty_and_corrupt_reports(spark, tmp_path):
    reports = ReportFolder(spark, tmp_path)
    assert reports.load("r", ROW_SCHEMA) is None
    reports.save("r", make_df([], ROW_SCHEMA), ["id"])
    assert collect_sorted(reports.load("r", ROW_SCHEMA)) == []
    folder = Path(reports.save("r", make_df([(1, "a")], ROW_SCHEMA), ["id"]))
    file = next(folder.glob("part-*"))
    corrupt_file(file, file.read_bytes().replace(b"}", b" "))
    with pytest.raises(CorruptTableError):
        reports.load("r", ROW_SCHEMA)
