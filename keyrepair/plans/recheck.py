"""Refresh a saved precheck and report how its violations changed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyrepair.authority import checks
from keyrepair.authority.lookups import Authority
from keyrepair.errors import AuthorityMismatchError, OverlappingConflictsError, reported
from keyrepair.plans.precheck import Precheck
from keyrepair.plans.saved_plan import load_conflict_reports
from keyrepair.sources.results import StageCache

CHANGES_STAGE = "violation_changes"


def recheck(precheck: Precheck, authority: Authority) -> DataFrame:
    """Run all checks, even if conflicts overlap, then save and return the violation changes.

    The baseline is the latest precheck in the results folder. If it saved no violations, all
    current ones are reported as opened. A plan exists afterwards only if all checks pass.
    """
    before = _load_saved_violations(precheck.stages.earlier or precheck.stages)
    precheck.violations(authority)
    with reported(OverlappingConflictsError, AuthorityMismatchError):
        precheck.run(authority)
    after = _load_saved_violations(precheck.stages)
    changes = checks.diff_violations(
        after.limit(0) if before is None else before, after
    )
    return precheck.stages.table(CHANGES_STAGE).replace(changes)


def _load_saved_violations(stages: StageCache) -> DataFrame | None:
    table = stages.table("violations")
    return (
        checks.get_violations_by_key(table.read(), load_conflict_reports(stages))
        if table.exists()
        else None
    )
