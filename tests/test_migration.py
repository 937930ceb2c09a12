"""Tests for migration and rollback, covering validation failures, interruptions and restarts."""

from __future__ import annotations

from itertools import groupby
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from keyrepair.authority.cache import CachedAuthority
from keyrepair.authority.lookups import SnapshotAuthority
from keyrepair.cli import main
from keyrepair.errors import (
    BackupExistsError,
    InvalidIdsError,
    MissingTableError,
    MissingPlanError,
    DuplicateKeyError,
    PlanMismatch,
    SchemaMismatchError,
)
from keyrepair.plans.fleet import migrate_and_explain, migrate_installations
from keyrepair.plans.installation import Installation
from keyrepair.plans.migration import MIGRATION_STEPS, Migration, roll_back
from keyrepair.plans.saved_plan import PLAN_STAGE, save_plan
from keyrepair.plans.swap import TableSwap
from keyrepair.sources.catalog import CatalogWarehouse
from keyrepair.sources.files import SharedPath
from tests.support import (
    at,
    list_data_files,
    make_df,
    collect_ids,
    make_mapping,
    make_players_df,
    make_profiles_df,
    collect_sorted,
)

SITE = Installation("site_")
ROWS = [
    (1, "a", "u", at(0), "login"),
    (2, "a", "u", None, None),
    (3, "b", "v", at(9), "import"),
]
REPAIRED_ROWS = [ROWS[0], ROWS[2]]


def planned(warehouse, results, rows=ROWS, plan=(2,)) -> Migration:
    warehouse.table(SITE.mapping_table).replace(make_mapping(*rows).table)
    save_plan(results, SITE, make_df([(row_id,) for row_id in plan], "id long"))
    return Migration(warehouse, SITE, results)


def assert_migrated(migration: Migration) -> None:
    assert collect_sorted(migration.live.read()) == REPAIRED_ROWS
    assert collect_sorted(migration.backup.read()) == ROWS
    assert not migration.staging.exists()


@pytest.fixture
def catalog(spark) -> CatalogWarehouse:
    namespace = f"site_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace}")
    return CatalogWarehouse(spark, namespace)


@pytest.fixture(params=["warehouse", "catalog"])
def store(request):
    return request.getfixturevalue(request.param)


def test_migration_and_rollback_are_idempotent(store, results):
    migration = planned(store, results)
    migration.staging.replace(make_mapping((99, "left", "over")).table)
    for _ in range(2):
        migration.run()
        assert_migrated(migration)
    migration.live.replace(make_mapping(*REPAIRED_ROWS, (4, "new", "w")).table)
    for _ in range(2):
        assert collect_ids(roll_back(store, SITE)) == [4]
        assert collect_sorted(migration.live.read()) == ROWS
    migration.run()
    assert_migrated(migration)
    assert collect_ids(roll_back(store, SITE)) == []


@pytest.mark.parametrize("step", MIGRATION_STEPS[:-1])
def test_interrupted_migration_completes_on_restart(warehouse, results, step):
    planned(warehouse, results).run(stop_after=step)
    restarted = Migration(warehouse, SITE, results)
    assert restarted.staging.exists()
    restarted.run()
    assert_migrated(restarted)


@pytest.mark.parametrize("step", MIGRATION_STEPS)
def test_interrupted_fleet_job_completes_on_rerun(
    warehouse, results, monkeypatch, step
):
    warehouse.create(SITE.mapping_table, make_mapping(*ROWS).table)
    warehouse.create(SITE.players_table, make_players_df("a", "b").select("name"))
    authority = SnapshotAuthority(make_profiles_df(("u", "a")))
    original_run = Migration.run

    def interrupt_after_step(migration: Migration) -> None:
        original_run(migration, stop_after=step)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Migration, "run", interrupt_after_step)
        migrate_installations(warehouse, [SITE], lambda _: authority, results)
    outcomes_df = migrate_installations(warehouse, [SITE], lambda _: authority, results)
    assert collect_sorted(outcomes_df) == [("site_", "migrated", 3, 1, 2, 3)]
    assert_migrated(Migration(warehouse, SITE, results))


def test_partial_swap_keeps_its_plan_when_new_precheck_starts(store, results):
    planned(store, results).run(stop_after="backed_up")
    results.open(SITE.mapping_table)
    restarted = Migration(store, SITE, results)
    restarted.run()
    assert_migrated(restarted)


def test_rollback_after_partial_swap(store, results):
    migration = planned(store, results)
    migration.run(stop_after="backed_up")
    for _ in range(2):
        assert collect_ids(roll_back(store, SITE)) == []
        assert collect_sorted(migration.live.read()) == ROWS


def test_write_during_swap_is_preserved_and_fails_migration(warehouse, results):
    migration = planned(warehouse, results, REPAIRED_ROWS, plan=())
    migration.run(stop_after="backed_up")
    migration.live.append(make_mapping((7, "a", "late")).table)
    with pytest.raises(BackupExistsError, match="has changed"):
        migration.run()
    assert collect_ids(migration.live.read()) == [1, 3, 7]


def test_rollback_restores_backup_when_live_table_is_missing(warehouse):
    warehouse.create(SITE.backup_table, make_mapping(*ROWS).table)
    assert collect_ids(roll_back(warehouse, SITE)) == []
    assert collect_sorted(warehouse.table(SITE.mapping_table).read()) == ROWS


def test_empty_plan_migrates_clean_table(warehouse, results):
    migration = planned(warehouse, results, REPAIRED_ROWS, plan=())
    migration.run()
    assert (
        collect_sorted(migration.backup.read())
        == collect_sorted(migration.live.read())
        == REPAIRED_ROWS
    )


@pytest.mark.parametrize(
    ("rows", "plan", "refusal"),
    [
        (ROWS, (), PlanMismatch),
        (ROWS, (2, 3), PlanMismatch),
        ([(1, "a", None), (2, "a", None)], (), DuplicateKeyError),
        ([(1, "a", "u"), (1, "b", "v")], (), InvalidIdsError),
    ],
)
def test_failed_validation_leaves_table_unchanged_and_creates_no_backup(
    warehouse, results, rows, plan, refusal
):
    migration = planned(warehouse, results, rows, plan)
    files_before = list_data_files(migration.live)
    with pytest.raises(refusal):
        migration.run()
    assert list_data_files(migration.live) == files_before
    assert not migration.backup.exists()


def test_existing_backup_is_not_overwritten(warehouse, results):
    migration = planned(warehouse, results)
    migration.backup.replace(make_mapping((50, "old", "x")).table)
    with pytest.raises(BackupExistsError):
        migration.run()
    assert (
        collect_ids(migration.backup.read()),
        collect_ids(migration.live.read()),
    ) == ([50], [1, 2, 3])


def test_missing_or_corrupt_plan_is_rejected(warehouse, results):
    with pytest.raises(MissingPlanError, match="no such precheck"):
        Migration(warehouse, SITE, results)
    with pytest.raises(MissingPlanError, match="corrupt"):
        planned(warehouse, results, plan=(2, None))
    planned(warehouse, results)
    for file in list_data_files(results.find(SITE.mapping_table).table(PLAN_STAGE)):
        file.write_bytes(b"made-up damage")
    with pytest.raises(MissingPlanError, match="corrupt"):
        Migration(warehouse, SITE, results)


def test_rollback_requires_backup_with_matching_schema(warehouse):
    live = warehouse.create(SITE.mapping_table, make_mapping(*ROWS).table)
    with pytest.raises(MissingTableError):
        roll_back(warehouse, SITE)
    warehouse.create(SITE.backup_table, live.read().drop("origin"))
    with pytest.raises(SchemaMismatchError):
        roll_back(warehouse, SITE)
    assert collect_sorted(live.read()) == ROWS


def test_interrupted_rollback_completes_on_rerun(store, monkeypatch):
    live = store.table(SITE.mapping_table)
    edited_df = make_mapping((1, "A", "u"), ROWS[2]).table
    live.replace(edited_df)
    store.table(SITE.backup_table).replace(make_mapping(*ROWS).table)

    def interrupt_switch(_: TableSwap) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableSwap, "switch", interrupt_switch)
        roll_back(store, SITE)
    assert collect_sorted(live.read()) == collect_sorted(edited_df)
    assert collect_sorted(roll_back(store, SITE), "id", "name") == [(1, "A")]
    assert collect_sorted(live.read()) == ROWS
    assert collect_sorted(store.table("site_uuid_undone_1").read()) == collect_sorted(
        edited_df
    )
    assert not store.table("site_uuid_undone_2").exists()


def assert_readable_after_every_change(
    store, migration: Migration, monkeypatch
) -> None:
    pre_migration_df = migration.live.read()
    snapshots = []

    def with_snapshot(method):
        def wrapper(instance, path_or_sql, *args, **kwargs):
            result = method(instance, path_or_sql, *args, **kwargs)
            if isinstance(instance, SharedPath) or path_or_sql.startswith(
                ("ALTER", "CREATE", "DROP")
            ):
                snapshots.append(collect_sorted(migration.live.read()))
            return result

        return wrapper

    for cls, method_name in [(SharedPath, "rename"), (SparkSession, "sql")]:
        monkeypatch.setattr(cls, method_name, with_snapshot(getattr(cls, method_name)))
    migration.run()
    assert collect_sorted(pre_migration_df) == ROWS
    roll_back(store, SITE)
    assert [rows for rows, _ in groupby(snapshots)] == [ROWS, REPAIRED_ROWS, ROWS]


def planned_behind_view(catalog, results) -> Migration:
    """Plan a migration of a managed, partitioned live table placed behind a view.

    Such a table cannot be swapped by changing its location.
    """
    live = catalog.table(SITE.mapping_table)
    make_mapping(*ROWS).table.write.saveAsTable(str(live), "orc", partitionBy="origin")
    assert main(["put-behind-view", live.name, "--namespace", catalog.namespace]) == 0
    save_plan(results, SITE, catalog.spark.range(2, 3))
    return Migration(catalog, SITE, results)


def test_live_table_is_readable_after_every_change(store, results, monkeypatch):
    assert_readable_after_every_change(store, planned(store, results), monkeypatch)


def test_partitioned_table_behind_view_is_readable_after_every_change(
    catalog, results, monkeypatch
):
    assert_readable_after_every_change(
        catalog, planned_behind_view(catalog, results), monkeypatch
    )


def test_table_behind_view_preserves_layout_across_restarts(spark, catalog, results):
    migration = planned_behind_view(catalog, results)
    original_table = migration.live.behind_view()
    for step in ("staged", "backed_up", None, None):
        Migration(catalog, SITE, results).run(stop_after=step)
    assert_migrated(migration)
    assert str(migration.backup.behind_view()) == str(original_table)
    ddl = spark.sql(f"SHOW CREATE TABLE {migration.live.behind_view()}").first()[0]
    assert "orc PARTITIONED BY (origin)" in " ".join(ddl.split())


def test_interrupted_put_behind_view_completes_on_rerun(spark, catalog):
    live = catalog.table("t")
    with pytest.raises(MissingTableError):
        live.put_behind_view()
    live.replace(spark.range(3))
    live.rename(catalog.table("t_stored"))
    assert [live.put_behind_view().name for _ in range(2)] == ["t_stored"] * 2
    spark.range(3, 4).write.insertInto(str(live.behind_view()))
    assert collect_ids(live.read()) == [0, 1, 2, 3]

    filtered_view = catalog.table("some")
    spark.sql(
        f"CREATE VIEW {filtered_view} AS SELECT * FROM {live.behind_view()} WHERE id > 1"
    )
    with pytest.raises(SchemaMismatchError):
        filtered_view.put_behind_view()


@pytest.mark.parametrize("prepare", [planned, planned_behind_view])
def test_catalog_swap_interrupted_after_switch_completes_on_restart(
    catalog, results, monkeypatch, prepare
):
    migration = prepare(catalog, results)
    original_sql = SparkSession.sql

    def interrupt_before_drop(spark: SparkSession, sql: str, **kwargs):
        if sql.startswith("DROP"):
            raise InterruptedError
        return original_sql(spark, sql, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SparkSession, "sql", interrupt_before_drop)
        migration.run()
    assert collect_sorted(migration.live.read()) == REPAIRED_ROWS
    Migration(catalog, SITE, results).run()
    assert_migrated(migration)


@pytest.mark.parametrize(
    ("layout", "has_gap"),
    [
        ("orc CLUSTERED BY (id) INTO 2 BUCKETS", False),
        ("parquet PARTITIONED BY (origin)", True),
    ],
)
def test_managed_table_preserves_format_and_layout(
    spark, catalog, results, layout, has_gap
):
    live = catalog.table(SITE.mapping_table)
    df = make_mapping(*ROWS).table
    spark.sql(f"CREATE TABLE {live} USING {layout} AS SELECT * FROM {{rows}}", rows=df)
    save_plan(results, SITE, spark.range(2, 3))
    migration = Migration(catalog, SITE, results)
    migration.run(stop_after="backed_up")
    assert live.exists() != has_gap
    migration.run()
    assert_migrated(migration)
    assert layout in " ".join(spark.sql(f"SHOW CREATE TABLE {live}").first()[0].split())
    roll_back(catalog, SITE)
    assert collect_sorted(live.read()) == ROWS


def test_stale_cache_entry_blocks_migration_until_removed(warehouse, results):
    warehouse.create(SITE.mapping_table, make_mapping(*ROWS).table)
    warehouse.create(SITE.players_table, make_players_df("a", "b"))
    service = SnapshotAuthority(make_profiles_df(("u", "a")))
    stale_cache_df = make_df(
        [("uuid", "u", True, "u", "former name")],
        "kind string, key_value string, found boolean, profile_uuid string, profile_name string",
    )

    def migrate_with_caches(*caches) -> list[tuple]:
        authority = CachedAuthority(service, caches)
        keys_df = migrate_and_explain(warehouse, [SITE], lambda _: authority, results)
        return collect_sorted(keys_df, "key_value", "source", "violates", "outcome")

    assert migrate_with_caches(stale_cache_df) == [
        ("a", "service", False, "authority"),
        ("u", "cache", True, "authority"),
    ]
    assert migrate_with_caches() == [
        ("a", "service", False, "migrated"),
        ("u", "service", False, "migrated"),
    ]
