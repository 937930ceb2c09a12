"""Test each streaming job with multiple micro-batches and a restart after a mid-batch failure.

The input includes late and duplicate rows, and the final result must match a single-batch run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from keyrepair.errors import BackupExistsError
from keyrepair.mapping import Mapping
from keyrepair.queries import streams_sql
from keyrepair.queries.inputs import LOOKUP_LOG, MAIN, WRITE_LOG, SiteData
from keyrepair.sources.readers import FolderSource
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.bursts import ALLOWED_LATENESS, BurstDetector
from keyrepair.streaming.conflict_monitor import ConflictMonitor
from keyrepair.streaming.guard import InsertGuard
from keyrepair.streaming.job import STATE_STORE_SETTINGS, StreamJob
from keyrepair.streaming.live_migration import LiveMigration
from keyrepair.streaming.lookups import LookupCache, LookupHealth
from keyrepair.streaming.replica import Replica
from keyrepair.streaming.verification import InsertVerifier
from tests import brute_force
from tests.odd_site import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_equals_sql,
    at,
    sort_rows,
    make_mapping,
    recorded_writes,
    collect_sorted,
    stopped_at_write,
    read_stored_rows,
    write,
)


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    """Append one Parquet file per batch to a log and return a stream reading one per trigger."""

    def append_batches(log_name: str, *batches: list[tuple]):
        folder = Path(tmp_path, f"{log_name}.parquet")
        folder.mkdir(exist_ok=True)
        for rows in batches:
            index = len(list(folder.iterdir()))
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[log_name]), folder / f"{index}.parquet"
            )
            os.utime(folder / f"{index}.parquet", (10**9 + index, 10**9 + index))
        return FolderSource(spark, tmp_path).stream(
            log_name, SCHEMAS[log_name], files_per_batch=1
        )

    return append_batches


def shuffled_batches(
    site: str, log_name: str, num_batches: int = 3
) -> list[list[tuple]]:
    rows = read_stored_rows(site, log_name)
    Random(0).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def restart_after_failure(
    create_job: Callable[[], StreamJob], stream, failing_write: int
):
    with stopped_at_write(failing_write):
        create_job().catch_up(stream)
    restarted_job = create_job()
    restarted_job.catch_up(stream)
    return restarted_job


def test_replica(spark, odd_site, warehouse, deliver):
    def create_job() -> Replica:
        replica = Replica(warehouse)
        replica.seed(SiteData(spark, odd_site).mapping())
        return replica

    job = restart_after_failure(
        create_job, deliver(WRITE_LOG, *shuffled_batches(odd_site, WRITE_LOG)), 3
    )
    assert_equals_sql(job.rows(), odd_site, streams_sql.STREAM_APPLY_WRITES)


def test_conflict_monitor(spark, odd_site, warehouse, deliver):
    mapping = SiteData(spark, odd_site).mapping()
    stream = deliver(WRITE_LOG, *shuffled_batches(odd_site, WRITE_LOG))
    job = restart_after_failure(lambda: ConflictMonitor(warehouse, mapping), stream, 7)
    assert_equals_sql(job.conflicts(), odd_site, streams_sql.STREAM_CONFLICT_MONITOR)


def test_conflict_monitor_reads_previous_counts_from_index(warehouse, deliver):
    def create_job() -> ConflictMonitor:
        monitor = ConflictMonitor(warehouse, make_mapping((1, "a", "u")))
        monitor.tally_index.additions_per_merge = 2
        return monitor

    def raise_interrupted(*_) -> None:
        raise InterruptedError("stopped for the test")

    first, second, third = (
        [write(n, "insert", n, "A", uuid)] for n, uuid in enumerate("vwv", 2)
    )
    create_job().catch_up(deliver(WRITE_LOG, first))
    # Fail after the index has merged this batch's counts; the retry must not double-count them.
    failing_job = create_job()
    failing_job.pairs.add = raise_interrupted
    with pytest.raises(Exception, match="stopped for the test"):
        failing_job.catch_up(deliver(WRITE_LOG, second))
    job = create_job()
    job.catch_up(deliver(WRITE_LOG))

    previous_folders = job.tallies.current_folders()
    with recorded_writes() as writes:
        job.catch_up(deliver(WRITE_LOG, third))
    input_files = " ".join(file for df, _ in writes for file in df.inputFiles())
    assert len(previous_folders) == 2 and not any(
        folder in input_files for folder in previous_folders
    )
    assert collect_sorted(job.conflicts()) == [("name", "a", 1, 3, 3, at(4))]


def test_burst_detector(odd_site, warehouse, deliver):
    stream = deliver(WRITE_LOG, *shuffled_batches(odd_site, WRITE_LOG))
    job = restart_after_failure(lambda: BurstDetector(warehouse), stream, 6)
    assert_equals_sql(job.bursts(), odd_site, streams_sql.STREAM_INSERT_BURSTS)
    inserts = brute_force.distinct_inserts(read_stored_rows(odd_site, WRITE_LOG))
    late_ids = sorted(
        (row[0],) for row in inserts if row[7] - row[6] > ALLOWED_LATENESS
    )
    assert late_ids and collect_sorted(job.too_late.read(), "write_id") == late_ids


def test_late_insert_merges_two_bursts(warehouse, deliver):
    on_time = [
        write(n, "insert", n, "a", f"u{n}", second=s)
        for n, s in enumerate([0, 60, 180, 181])
    ]
    job = BurstDetector(warehouse)
    job.catch_up(deliver(WRITE_LOG, on_time))
    assert collect_sorted(job.bursts()) == [
        ("a", at(0), at(60), 2, 2),
        ("a", at(180), at(181), 2, 2),
    ]
    job.catch_up(
        deliver(WRITE_LOG, [write(9, "insert", 9, "A", "U0", second=120, delay=86_400)])
    )
    assert collect_sorted(job.bursts()) == [("a", at(0), at(181), 5, 4)]


def test_lookup_cache(odd_site, warehouse, deliver):
    stream = deliver(LOOKUP_LOG, *shuffled_batches(odd_site, LOOKUP_LOG))
    job = restart_after_failure(lambda: LookupCache(warehouse), stream, 2)
    assert_equals_sql(job.answers(), odd_site, streams_sql.STREAM_LOOKUP_CACHE)


def test_lookup_health(odd_site, warehouse, deliver):
    stream = deliver(LOOKUP_LOG, *shuffled_batches(odd_site, LOOKUP_LOG), [])
    with stopped_at_write(4):
        LookupHealth(warehouse).catch_up(stream)
    query = LookupHealth(warehouse).follow(stream, "0 seconds")
    query.processAllAvailable()
    query.stop()
    assert_equals_sql(
        LookupHealth(warehouse).hours(), odd_site, streams_sql.STREAM_LOOKUP_HEALTH
    )


def test_insert_verification(odd_site, warehouse, deliver):
    streams = (
        deliver(log, *shuffled_batches(odd_site, log))
        for log in (WRITE_LOG, LOOKUP_LOG)
    )
    job = restart_after_failure(
        lambda: InsertVerifier(warehouse), InsertVerifier.merge(*streams), 6
    )
    assert_equals_sql(job.verdicts(), odd_site, streams_sql.STREAM_VERIFY_INSERTS)


def test_insert_guard(spark, odd_site, warehouse, deliver):
    writes = sorted(
        read_stored_rows(odd_site, WRITE_LOG), key=lambda row: (row[7], row[0])
    )
    midpoint = len(writes) // 2
    stream = deliver(WRITE_LOG, writes[:midpoint], writes[midpoint:] + writes[:20])
    live_table = SiteData(spark, odd_site).live_copy(warehouse)
    job = restart_after_failure(lambda: InsertGuard(warehouse, live_table), stream, 8)

    initial_rows = read_stored_rows(odd_site, MAIN.mapping_table)
    expected = brute_force.guarded_inserts(initial_rows, writes)
    accepted = [row[1:4] for row in expected if row[4] == "accepted"]
    assert collect_sorted(job.outcomes()) == expected
    expected_rows = sort_rows([row[:3] for row in initial_rows] + accepted)
    assert collect_sorted(live_table.read(), "id", "name", "uuid") == expected_rows
    rejected = [(row[0], row[4]) for row in expected if row[4] != "accepted"]
    assert collect_sorted(job.quarantine.read(), "write_id", "outcome") == rejected


def test_insert_guard_drops_late_duplicate_using_only_state_store(
    spark, warehouse, deliver
):
    live_table = warehouse.create(MAIN.mapping_table, make_mapping((1, "a", "u")).table)
    first_write = write(1, "insert", 2, "b", "v")
    job = InsertGuard(warehouse, live_table)
    job.catch_up(deliver(WRITE_LOG, [first_write, first_write]))
    with recorded_writes() as writes:
        job.catch_up(deliver(WRITE_LOG, [first_write, write(2, "insert", 3, "B", "w")]))
    assert collect_sorted(job.outcomes(), "write_id", "outcome") == [
        (1, "accepted"),
        (2, "name_taken"),
    ]
    previous_folder, _ = job.verdicts.current_folders()
    assert not any(
        previous_folder in file for df, _ in writes for file in df.inputFiles()
    )
    assert list(Path(str(warehouse.folder), "checkpoint", "state").rglob("*.changelog"))
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None, None]


def test_live_migration(spark, tmp_path, warehouse, deliver):
    rows = [(1, "a", "u", at(0), "login"), (2, "a", "v"), (3, "b", "v")]
    rows += [(4, "c", "w"), (5, "d", "x")]
    live_table = warehouse.create(MAIN.mapping_table, make_mapping(*rows).table)
    first_batch = [
        write(
            10, "insert", 20, "A", "p"
        ),  # Rejected: row 1 retains this name across its update.
        write(11, "update", 1, "a", "u2"),
        write(12, "delete", 3),
        write(13, "insert", 21, "b", "u"),  # Both keys were freed in this batch.
        write(14, "update", 21, "a", "u"),  # Rejected without rolling back the insert.
        write(15, "update", 5, "a", "x"),  # Rejected, so the row retains its old name.
        write(16, "insert", 22, "d", "q"),
    ]
    second_batch = [
        first_batch[4],
        write(5, "update", 3, "late", "y"),
        write(17, "update", 2, "e", "v"),
    ]

    def create_job() -> LiveMigration:
        migration = LiveMigration(Warehouse(spark, tmp_path / "job"), warehouse, MAIN)
        migration.prepare()
        return migration

    job = restart_after_failure(create_job, deliver(WRITE_LOG, first_batch), 3)
    assert live_table.row_count() == len(rows)
    job.cut_over()
    create_job().cut_over()
    assert collect_sorted(job.backup.read()) == collect_sorted(
        make_mapping(*rows).table
    )
    migrated_rows = [
        (1, "a", "u2", at(0), "login"),
        (4, "c", "w"),
        (5, "d", "x"),
        (21, "b", "u"),
    ]
    assert collect_sorted(live_table.read()) == collect_sorted(
        make_mapping(*migrated_rows).table
    )

    job.catch_up(deliver(WRITE_LOG, second_batch))
    job.publish()
    assert collect_sorted(live_table.read()) == collect_sorted(
        make_mapping(*migrated_rows, (2, "e", "v")).table
    )
    assert collect_sorted(job.rejected(), "write_id") == [(10,), (14,), (15,), (16,)]
    with pytest.raises(BackupExistsError):
        LiveMigration(Warehouse(spark, tmp_path / "other"), warehouse, MAIN).prepare()


@pytest.mark.parametrize("files", [2, 5])
def test_live_migration_is_independent_of_batch_boundaries(
    spark, odd_site, tmp_path, warehouse, deliver, files
):
    SiteData(spark, odd_site).live_copy(warehouse)
    job = LiveMigration(Warehouse(spark, tmp_path / "job"), warehouse, MAIN)
    job.prepare()
    job.catch_up(deliver(WRITE_LOG, *shuffled_batches(odd_site, WRITE_LOG, files)))
    tables = (
        read_stored_rows(odd_site, name) for name in (MAIN.mapping_table, WRITE_LOG)
    )
    assert collect_sorted(job.current().table) == brute_force.migrated_while_live(
        *tables
    )


@pytest.mark.parametrize("job_name", ["guard", "monitor", "migration"])
def test_later_batches_do_not_scan_mapping_table(
    spark, tmp_path, warehouse, deliver, job_name
):
    live_table = warehouse.create(MAIN.mapping_table, make_mapping((1, "a", "u")).table)
    workspace = Warehouse(spark, tmp_path / "job")
    job = {
        "guard": InsertGuard(workspace, live_table),
        "monitor": ConflictMonitor(workspace, Mapping(live_table.read())),
        "migration": LiveMigration(workspace, warehouse, MAIN),
    }[job_name]
    if job_name == "migration":
        job.prepare()
    first_write = write(1, "insert", 2, "b", "v")
    job.catch_up(deliver(WRITE_LOG, [first_write]))
    with recorded_writes() as writes:
        job.catch_up(
            deliver(WRITE_LOG, [first_write], [write(2, "insert", 3, "A", "w")])
        )
    input_files = " ".join(file for df, _ in writes for file in df.inputFiles())
    assert "index/buckets" in input_files
    assert (
        f"/{MAIN.mapping_table}/" not in input_files and "/repaired/" not in input_files
    )
