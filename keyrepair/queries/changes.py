"""Loads, deletes and other write operations, each applied to a copy of the main mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrepair.operators import write_log
from keyrepair.plans import loads, maintenance
from keyrepair.plans.incremental import IncrementalAudit
from keyrepair.queries.inputs import ANNEX, SiteData
from keyrepair.scaling.scratch import materialize, create_workspace
from keyrepair.sources import schemas


def delete_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows listed in ``delete_requests`` and return the updated table."""
    site = SiteData(spark, data_dir)
    live_table = site.live_copy(create_workspace(spark, "delete"))
    return maintenance.delete_ids(live_table, site.read("delete_requests", schemas.IDS))


def fix_case_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update names to match the casing in the players table."""
    site = SiteData(spark, data_dir)
    live_table = site.live_copy(create_workspace(spark, "respell"))
    return maintenance.fix_case_drift(live_table, site.players())


def archive_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive orphan rows with no matching profile and return each row's placement."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "archive")
    live_table = site.live_copy(workspace)
    archive_table = workspace.table("archive")
    return maintenance.archive_orphans(
        live_table, archive_table, site.players(), site.profiles()
    )


def apply_write_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the write log into the mapping and return the updated table."""
    site = SiteData(spark, data_dir)
    live_table = site.live_copy(create_workspace(spark, "apply-writes"))
    return maintenance.apply_write_log(live_table, site.writes())


def mapping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each row version with its validity period (SCD Type 2) for point-in-time lookups."""
    site = SiteData(spark, data_dir)
    versions = write_log.build_row_history(site.mapping(), site.writes())
    return create_workspace(spark, "history").table("history").replace(versions)


def incremental_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a saved audit from the write log and return duplicate keys whose counts changed."""
    site = SiteData(spark, data_dir)
    baseline = site.mapping()
    audit = IncrementalAudit(create_workspace(spark, "audit").table("key_counts"))
    audit.start(baseline)
    latest_writes = materialize(write_log.get_latest_writes(site.writes())).rows
    changes = audit.update(baseline, latest_writes, label="writes")
    audit.verify(baseline.like(write_log.apply_writes(baseline, latest_writes)))
    return changes


def guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the write log's inserts atomically and return any violations that block the load."""
    site = SiteData(spark, data_dir)
    return loads.guarded_append(
        site.live_copy(create_workspace(spark, "load")), site.writes()
    )


def guarded_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log's insert transactions in order, each one atomically."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "load-batches")
    live_table = site.live_copy(workspace)
    verdicts_table = workspace.table("verdicts")
    quarantine_table = workspace.table("quarantine")
    return loads.guarded_append_batches(
        live_table, verdicts_table, quarantine_table, site.writes(), "backlog"
    )


def merge_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the annex mapping into the main mapping and report every key conflict."""
    site = SiteData(spark, data_dir)
    target_table = create_workspace(spark, "merge").table("merged")
    return loads.merge_installations(site.mapping(), site.mapping(ANNEX), target_table)
