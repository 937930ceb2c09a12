"""Export reports as sorted JSON files for manual review."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.errors import MissingTableError
from keyrepair.functions.frames import tagged_union
from keyrepair.mapping import KIND_AND_KEY, NAME, UUID, KeyNormalizer, Mapping
from keyrepair.operators.conflicts import find_conflicts_by_key, find_duplicate_rows
from keyrepair.plans.precheck import DUPLICATE_REPORTS, Precheck
from keyrepair.plans.recheck import CHANGES_STAGE
from keyrepair.plans.saved_plan import PLAN_STAGE
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.reports import ReportFolder
from keyrepair.sources.schemas import BIGINT, TEXT, columns

REPORT_SCHEMA = columns(id=BIGINT, name=TEXT, uuid=TEXT, count=BIGINT)


def export_duplicate_reports(mapping: Mapping, reports: ReportFolder) -> list[str]:
    """Write the three duplicate-key reports and return the output folders."""
    report_dfs = (
        find_duplicate_rows(mapping),
        find_conflicts_by_key(mapping, NAME),
        find_conflicts_by_key(mapping, UUID),
    )
    return _write_reports(
        dict(zip(DUPLICATE_REPORTS, report_dfs)), mapping.spec.fold, reports
    )


def export_precheck(precheck: Precheck, reports: ReportFolder) -> list[str]:
    """Write every precheck stage saved so far and return the output folders."""
    normalize = precheck.installation.spec.fold
    stage_tables = {
        name: precheck.stages.table(name) for name in report_sort_keys(normalize)
    }
    stage_dfs = {
        name: table.read() for name, table in stage_tables.items() if table.exists()
    }
    return _write_reports(stage_dfs, normalize, reports)


def load_duplicate_reports(reports: ReportFolder) -> DataFrame:
    """Load the three duplicate-key reports as ``report, position`` plus ``REPORT_SCHEMA``."""
    load_tasks = [
        partial(reports.load, name, REPORT_SCHEMA) for name in DUPLICATE_REPORTS
    ]
    report_dfs = dict(
        zip(DUPLICATE_REPORTS, run_concurrently(reports.folder.spark, *load_tasks))
    )
    if missing := [name for name, df in report_dfs.items() if df is None]:
        raise MissingTableError(f"{reports.folder} lacks the reports {missing}")
    return tagged_union("report", report_dfs)


def report_sort_keys(normalize: KeyNormalizer) -> dict[str, list[Column | str]]:
    """Return each report's sort columns, chosen so that rows with the same key are adjacent."""
    name = normalize(F.col("name"))
    uuid = normalize(F.col("uuid"))
    return {
        "duplicates": [name, "id"],
        "by_name": [name, "id"],
        "by_uuid": [uuid, "id"],
        "affected": KIND_AND_KEY,
        "orphans": [name, "id"],
        "case_drift": ["name1", "name2"],
        "overlap": KIND_AND_KEY,
        "name_answers": ["key_value"],
        "uuid_answers": ["key_value"],
        "violations": ["check", "name", "id"],
        PLAN_STAGE: ["id"],
        "disagreements": ["id"],
        CHANGES_STAGE: ["check_name", "key_value"],
    }


def _write_reports(
    report_dfs: dict[str, DataFrame], normalize: KeyNormalizer, reports: ReportFolder
) -> list[str]:
    sort_keys = report_sort_keys(normalize)
    write_tasks = (
        partial(reports.save, name, df, sort_keys[name])
        for name, df in report_dfs.items()
    )
    return run_concurrently(reports.folder.spark, *write_tasks)
