"""Queries for deletion plans, repair impact analysis and the repair strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrepair.mapping import NAME, UUID
from keyrepair.operators import impact, repair, survivors
from keyrepair.operators.conflicts import find_conflicts_by_key
from keyrepair.operators.differences import find_deletion_mismatches
from keyrepair.operators.hot_groups import with_hot_groups
from keyrepair.plans import repairs
from keyrepair.plans.migration import stage_repair
from keyrepair.queries.inputs import MAIN, SiteData
from keyrepair.scaling.scratch import create_workspace
from keyrepair.sources.schemas import BIGINT, columns


def survivors_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that the plan keeps for each case variant of a duplicate name."""
    return survivors.select_survivors(
        find_conflicts_by_key(SiteData(spark, data_dir).mapping(), NAME), NAME
    )


def survivors_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that the plan keeps for each case variant of a duplicate uuid."""
    return survivors.select_survivors(
        find_conflicts_by_key(SiteData(spark, data_dir).mapping(), UUID), UUID
    )


def deletion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in the precheck's deletion plan, whether or not its validations pass."""
    return survivors.plan_deletions(
        with_hot_groups(SiteData(spark, data_dir).mapping())
    )


def duplicate_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return later duplicates of each (name, uuid) pair, which can be deleted without data loss."""
    return repair.find_duplicate_deletions(SiteData(spark, data_dir).mapping())


def name_group_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to delete because their name maps to multiple uuids."""
    return repair.find_conflict_deletions(SiteData(spark, data_dir).mapping(), NAME)


def uuid_group_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to delete because their uuid maps to multiple names."""
    return repair.find_conflict_deletions(SiteData(spark, data_dir).mapping(), UUID)


def repair_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule that deletes each row, with the id of the row that takes precedence."""
    return repair.find_deletions_by_rule(SiteData(spark, data_dir).mapping())


def repair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that the migration's rules delete."""
    return repair.get_ids_to_delete(SiteData(spark, data_dir).mapping())


def verify_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids that differ between the plan and the repair. Any mismatch aborts a migration."""
    mapping = with_hot_groups(SiteData(spark, data_dir).mapping())
    return find_deletion_mismatches(
        survivors.plan_deletions(mapping), repair.get_ids_to_delete(mapping)
    )


def keys_lost_by_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and uuids whose rows would all be deleted, flagging those still in use."""
    site = SiteData(spark, data_dir)
    return impact.find_lost_keys(site.mapping(), site.players(), site.profiles())


def account_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with players affected by the repair, so their owners can be notified."""
    site = SiteData(spark, data_dir)
    return impact.account_impact(site.mapping(), site.players())


def uuid_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a redirect table for moving data from each deleted uuid to its replacement."""
    redirects_df = impact.uuid_redirects(SiteData(spark, data_dir).mapping())
    return (
        create_workspace(spark, "redirects")
        .table("uuid_redirects")
        .replace(redirects_df)
    )


def resolve_final_survivor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each deleted row to the surviving row that its foreign keys should reference."""
    return impact.resolve_final_survivors(SiteData(spark, data_dir).mapping())


def repair_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired mapping to the staging table, skipping validation and the table swap."""
    staging = create_workspace(spark, "dry-run").table(MAIN.staging_table)
    return stage_repair(SiteData(spark, data_dir).mapping().table, staging)


def repair_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair simple conflicts; quarantine overlapping ones and null-key rows instead of failing."""
    workspace = create_workspace(spark, "quarantine-repair")
    mapping = SiteData(spark, data_dir).mapping()
    return repairs.repair_with_quarantine(
        mapping, workspace.table("repaired"), workspace.table("quarantine")
    )


def repair_by_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the mapping, preferring rows confirmed by a profile and breaking ties by lowest id."""
    site = SiteData(spark, data_dir)
    target = create_workspace(spark, "authority-repair").table("repaired")
    return repairs.repair_by_authority(site.mapping(), site.profiles(), target)


def replay_under_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mapping as if the unique constraints had always been enforced."""
    target = create_workspace(spark, "replay").table("repaired")
    return repairs.replay_under_constraints(SiteData(spark, data_dir).mapping(), target)


def fewest_deletions_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the mapping one-to-one with as few deletions as possible."""
    target = create_workspace(spark, "fewest-deletions").table("repaired")
    return repairs.repair_with_fewest_deletions(
        SiteData(spark, data_dir).mapping(), target
    )


def dedupe_typed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on non-string keys, keeping the first order per customer and date."""
    orders_df = SiteData(spark, data_dir).read(
        "orders", columns(o_orderkey=BIGINT, o_custkey=BIGINT)
    )
    target = create_workspace(spark, "dedupe").table("orders")
    deduped_df = repairs.remove_duplicates(
        orders_df, "o_orderkey", ["o_custkey", "o_orderdate"], target
    )
    return deduped_df.select("o_orderkey", "o_custkey", "removed")
