"""End-to-end precheck and migration runs, including failure and recovery scenarios."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrepair.authority.lookups import SnapshotAuthority
from keyrepair.authority.responses import refresh_profiles
from keyrepair.errors import (
    AuthorityMismatchError,
    OverlappingConflictsError,
    DuplicateKeyError,
    PlanMismatch,
    RowsChangedError,
    reported,
)
from keyrepair.functions.frames import tagged_union, union_all
from keyrepair.mapping import Mapping
from keyrepair.operators.hot_groups import with_hot_groups
from keyrepair.operators.survivors import plan_deletions
from keyrepair.plans.exchange import export_documents, import_documents, list_entries
from keyrepair.plans.fleet import migrate_installations
from keyrepair.plans.installation import Installation, describe_snapshot, take_snapshot
from keyrepair.plans.migration import MIGRATION_STEPS, Migration, roll_back
from keyrepair.plans.precheck import Precheck
from keyrepair.plans.ranged_reads import checked_ranges
from keyrepair.plans.recheck import recheck
from keyrepair.plans.saved_plan import save_plan, save_plan_for
from keyrepair.queries.inputs import ANNEX, BACKUP_TABLE, MAIN, WRITE_LOG, SiteData
from keyrepair.scaling.scratch import materialize, create_workspace
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.catalog import CatalogTable, CatalogWarehouse
from keyrepair.sources.readers import RenamedSource
from keyrepair.sources.results import Results

READERS = 32


def balanced_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each mapping and the write log into balanced id ranges for 32 parallel readers."""
    site = SiteData(spark, data_dir)
    tables = (MAIN.mapping_table, ANNEX.mapping_table, WRITE_LOG)
    tasks = (partial(checked_ranges, site, table, READERS) for table in tables)
    return union_all(run_concurrently(spark, *tasks))


def snapshot_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and snapshot both installations' tables, and summarize what was written."""
    site = SiteData(spark, data_dir)
    results = _create_results(spark)

    def snapshot_installation(installation: Installation) -> DataFrame:
        snapshot = take_snapshot(
            site, installation, results.open(installation.mapping_table)
        )
        return describe_snapshot(installation, snapshot)

    return union_all(
        run_concurrently(
            spark,
            partial(snapshot_installation, MAIN),
            partial(snapshot_installation, ANNEX),
        )
    )


def precheck_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck the main installation through the overlap check and return summary counts."""
    precheck = Precheck(SiteData(spark, data_dir), MAIN, _create_results(spark))
    with reported(OverlappingConflictsError):
        precheck.require_no_overlap()
    return precheck.summary()


def precheck_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck the annex and return the ids to delete.

    ``plan_saved`` indicates whether the plan passed validation and was saved.
    """
    site = SiteData(spark, data_dir)
    precheck = Precheck(site, ANNEX, _create_results(spark))
    with reported(OverlappingConflictsError, AuthorityMismatchError):
        plan = precheck.run(SnapshotAuthority(site.profiles(ANNEX)))
        return plan.withColumn("plan_saved", F.lit(True))
    return precheck.planned_ids().withColumn("plan_saved", F.lit(False))


def precheck_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three audits against one result store and report which cached stages each reused.

    The first stops after the duplicate reports, the second resumes from there, and the third
    audits the backup as a separate snapshot.
    """
    site = SiteData(spark, data_dir)
    results = _create_results(spark)
    runs = [
        (site, "current", Precheck.repeat_reports),
        (site, "current", Precheck.fault_reports),
        (
            RenamedSource(site, {MAIN.mapping_table: BACKUP_TABLE}),
            "backup",
            Precheck.fault_reports,
        ),
    ]
    run_summaries = []
    for run_number, (source, snapshot_id, build_reports) in enumerate(runs, start=1):
        precheck = Precheck(source, MAIN, results, snapshot_id)
        stage_summary = precheck.stages.describe(build_reports(precheck))
        run_summaries.append(stage_summary.select(F.lit(run_number).alias("run"), "*"))
    return union_all(run_summaries)


def precheck_after_authority_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck the main installation, then rerun with profiles refreshed from the lookup log.

    Returns the violations that the refresh opened, closed, changed or left unchanged. The second
    run detects that all cached fault reports are still valid. A name with multiple profiles is
    listed only if it affects a surviving row.
    """
    site = SiteData(spark, data_dir)
    results = _create_results(spark)
    _, refreshed_profiles = run_concurrently(
        spark,
        lambda: recheck(
            Precheck(site, MAIN, results), SnapshotAuthority(site.profiles())
        ),
        lambda: materialize(refresh_profiles(site.profiles(), site.responses())).rows,
    )
    changes = recheck(
        Precheck(site, MAIN, results), SnapshotAuthority(refreshed_profiles)
    )
    return changes.filter(F.col("check_name") != "one_profile")


def exchange_results_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck the annex, export all results as JSON, then reimport and list the entries."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "exchange")
    precheck = Precheck(site, ANNEX, _create_results(spark))
    with reported(OverlappingConflictsError, AuthorityMismatchError):
        precheck.run(SnapshotAuthority(site.profiles(ANNEX)))
    export_documents(precheck, workspace.folder / "results")
    return list_entries(
        spark, import_documents(workspace.folder / "results", workspace)
    )


def migrate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the annex mapping and return the resulting live table."""
    site = SiteData(spark, data_dir)
    migration = _make_migration_factory(site, ANNEX, site.mapping(ANNEX))()
    with reported(PlanMismatch, DuplicateKeyError):
        migration.run()
    return migration.live.read()


def migrate_stale_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to migrate the main mapping with a plan built from its backup and return mismatches."""
    site = SiteData(spark, data_dir)
    migration = _make_migration_factory(site, MAIN, site.backup())()
    with reported(PlanMismatch, DuplicateKeyError):
        migration.run()
    return migration.mismatches()


def migrate_changed_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to migrate the main mapping after a precheck that ran against its backup.

    Returns the staged rows added or changed since the precheck. Any such row blocks the swap.
    """
    site = SiteData(spark, data_dir)
    results = _create_results(spark)
    warehouse = create_workspace(spark, "migration")
    plan_from_backup = partial(save_plan_for, results, MAIN, site.backup())
    run_concurrently(spark, plan_from_backup, partial(site.live_copy, warehouse))
    migration = Migration(warehouse, MAIN, results)
    with reported(PlanMismatch, DuplicateKeyError, RowsChangedError):
        migration.run()
    return migration.changed_rows.read()


def migrate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the annex over four runs and return the live table and its backup.

    The first run stops after staging and the second stops mid-swap. The third completes the
    migration, and the fourth is a no-op.
    """
    site = SiteData(spark, data_dir)
    create_migration = _make_migration_factory(site, ANNEX, site.mapping(ANNEX))
    with reported(PlanMismatch, DuplicateKeyError):
        create_migration().run(stop_after="staged")
        create_migration().run(stop_after="backed_up")
        create_migration().run()
        create_migration().run()
    migration = create_migration()
    tables = {"live": migration.live, "backup": migration.backup}
    dfs_by_role = {
        role: table.read() for role, table in tables.items() if table.exists()
    }
    return tagged_union("table_role", dfs_by_role).select(
        "table_role", "id", "name", "uuid"
    )


def migrate_under_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a catalog copy of the annex and roll it back, reading it after every step.

    Returns the row count and duplicate name count visible to readers at each step. A rejected
    migration leaves the table unchanged, so the rollback is skipped.
    """
    return _read_after_each_step(spark, data_dir, CatalogTable.replace)


def migrate_behind_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``migrate_under_readers`` scenario on a copy partitioned by ``origin``.

    A partitioned table has no single location to switch, so readers query it through a view.
    """

    def create_partitioned_table(table: CatalogTable, df: DataFrame) -> None:
        table.replace(df, partition_by="origin")
        table.put_behind_view()

    return _read_after_each_step(spark, data_dir, create_partitioned_table)


def _read_after_each_step(
    spark: SparkSession,
    data_dir: str,
    create_table: Callable[[CatalogTable, DataFrame], object],
) -> DataFrame:
    mapping = SiteData(spark, data_dir).mapping(ANNEX)
    results = _create_results(spark)
    catalog = CatalogWarehouse.create(create_workspace(spark, "rehearsal").folder)
    run_concurrently(
        spark,
        partial(create_table, catalog.table(ANNEX.mapping_table), mapping.table),
        lambda: save_plan(results, ANNEX, plan_deletions(with_hot_groups(mapping))),
    )
    migration = Migration(catalog, ANNEX, results)
    dfs_by_step = {}
    with reported(PlanMismatch, DuplicateKeyError):
        for step in migration.steps():
            dfs_by_step[step] = migration.live.read()
        roll_back(catalog, ANNEX)
    final_df = migration.live.read()
    duplicate_name_count = (F.count("name") - F.count_distinct(F.lower("name"))).alias(
        "surplus_names"
    )
    return tagged_union(
        "step",
        {
            step: dfs_by_step.get(step, final_df).agg(
                F.count("*").alias("live_rows"), duplicate_name_count
            )
            for step in (*MIGRATION_STEPS, "rolled_back")
        },
    )


def migrate_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the main mapping from its backup, retaining the rows that are replaced."""
    site = SiteData(spark, data_dir)
    warehouse = create_workspace(spark, "rollback")
    live_table, _ = run_concurrently(
        spark,
        partial(site.live_copy, warehouse),
        lambda: warehouse.create(MAIN.backup_table, site.backup().table),
    )
    displaced_df = roll_back(warehouse, MAIN)
    return tagged_union(
        "table_role", {"live": live_table.read(), "displaced": displaced_df}
    )


def precheck_and_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precheck and migrate copies of both installations, and return the outcome of each."""
    site = SiteData(spark, data_dir)
    warehouse = create_workspace(spark, "installations")

    def copy_tables(installation: Installation) -> None:
        site.live_copy(warehouse, installation)
        warehouse.create(installation.players_table, site.players(installation))

    def create_authority(installation: Installation) -> SnapshotAuthority:
        return SnapshotAuthority(site.profiles(installation))

    run_concurrently(spark, partial(copy_tables, MAIN), partial(copy_tables, ANNEX))
    return migrate_installations(
        warehouse, [MAIN, ANNEX], create_authority, _create_results(spark)
    )


def _create_results(spark: SparkSession) -> Results:
    return Results(spark, create_workspace(spark, "results").folder)


def _make_migration_factory(
    site: SiteData, installation: Installation, plan_source: Mapping
) -> Callable[[], Migration]:
    """Copy the mapping, save an unvalidated plan and return a ``Migration`` factory.

    Each call to the factory creates a new instance over the same tables, simulating a restart.
    """
    warehouse = create_workspace(site.spark, "migration")
    results = _create_results(site.spark)
    run_concurrently(
        site.spark,
        partial(site.live_copy, warehouse, installation),
        lambda: save_plan(
            results, installation, plan_deletions(with_hot_groups(plan_source))
        ),
    )
    return partial(Migration, warehouse, installation, results)
