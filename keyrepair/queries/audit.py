"""Data quality reports for the main mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrepair.mapping import NAME, UUID
from keyrepair.operators import (
    conflicts,
    constraints,
    diagnostics,
    differences,
    misspellings,
    orphans,
    tangles,
)
from keyrepair.operators.digests import find_changed_ranges, compute_range_digests
from keyrepair.plans.export import export_duplicate_reports, load_duplicate_reports
from keyrepair.queries.inputs import SiteData
from keyrepair.scaling.scratch import create_workspace
from keyrepair.sources.reports import ReportFolder
from keyrepair.sources.schemas import BIGINT, INT, columns


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose (name, uuid) pair occurs more than once."""
    return conflicts.find_duplicate_rows(SiteData(spark, data_dir).mapping())


def conflicts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate name, with the distinct uuid count for that name."""
    return conflicts.find_conflicts_by_key(SiteData(spark, data_dir).mapping(), NAME)


def conflicts_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate uuid, with the distinct name count for that uuid."""
    return conflicts.find_conflicts_by_key(SiteData(spark, data_dir).mapping(), UUID)


def true_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where a name maps to multiple uuids or vice versa, ignoring plain duplicates."""
    mapping = SiteData(spark, data_dir).mapping()
    return conflicts.find_true_conflicts(*conflicts.build_conflict_reports(mapping))


def affected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both keys of every row with a duplicate key, for lookup in the profile service."""
    mapping = SiteData(spark, data_dir).mapping()
    return conflicts.get_affected_keys(*conflicts.build_conflict_reports(mapping))


def conflict_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys involved in both name and uuid conflicts. Any such key fails the precheck."""
    mapping = SiteData(spark, data_dir).mapping()
    return conflicts.find_conflict_overlap(*conflicts.build_conflict_reports(mapping))


def key_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count, distinct counterpart count and min id per duplicate name, uuid and pair."""
    return conflicts.key_group_stats(SiteData(spark, data_dir).mapping())


def top_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most duplicated names and uuids, which are usually placeholders."""
    return conflicts.top_repeated_keys(SiteData(spark, data_dir).mapping())


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose name has no match in the players table."""
    site = SiteData(spark, data_dir)
    return orphans.find_orphan_rows(site.mapping(), site.players())


def case_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that differ only by case between the players table and the mapping."""
    site = SiteData(spark, data_dir)
    return orphans.case_drift(site.mapping(), site.players())


def orphan_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unmapped players whose name is within one edit of an orphaned name."""
    site = SiteData(spark, data_dir)
    return misspellings.orphan_match_suggestions(site.mapping(), site.players())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every key that would violate a unique constraint on name or uuid."""
    return constraints.find_unique_violations(SiteData(spark, data_dir).mapping())


def check_unique_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (order, line number) keys, checking uniqueness on a table without ids."""
    schema = columns(l_orderkey=BIGINT, l_linenumber=INT, l_partkey=BIGINT)
    line_items = SiteData(spark, data_dir).read("lineitem", schema)
    return constraints.find_composite_key_violations(
        line_items, ["l_orderkey", "l_linenumber"], "l_partkey"
    )


def row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with data quality issues, with a flag per issue, for manual review."""
    site = SiteData(spark, data_dir)
    return diagnostics.row_faults(site.mapping(), site.players())


def repeat_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate counts by month and originating code path."""
    return diagnostics.repeat_trend(SiteData(spark, data_dir).mapping())


def collation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that collide under a collation that also ignores accents and trailing spaces."""
    return diagnostics.collation_collisions(SiteData(spark, data_dir).mapping())


def uuid_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uuids not in the service's canonical format, with duplicate counts once normalized."""
    return diagnostics.uuid_format_audit(SiteData(spark, data_dir).mapping())


def conflict_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of rows linked by shared keys, to be resolved one at a time."""
    return tangles.conflict_components(SiteData(spark, data_dir).mapping())


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that were removed, added or changed since the backup."""
    site = SiteData(spark, data_dir)
    return differences.snapshot_diff(site.backup(), site.mapping())


def changed_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of 1,024 ids that must be recopied to bring the backup up to date."""
    site = SiteData(spark, data_dir)
    return find_changed_ranges(
        compute_range_digests(site.backup()), compute_range_digests(site.mapping())
    )


def removed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids removed since the backup, reading only the id columns."""
    site = SiteData(spark, data_dir)
    return differences.removed_ids(site.backup(), site.mapping())


def export_ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three duplicate reports as sorted JSON, then read them back."""
    report_folder = ReportFolder(spark, create_workspace(spark, "reports").folder)
    export_duplicate_reports(SiteData(spark, data_dir).mapping(), report_folder)
    return load_duplicate_reports(report_folder)
