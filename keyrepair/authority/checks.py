"""Validate the rows that a repair would keep against the profile service.

Each check returns all of its violations, so that staff can fix them in one pass. Checks take
names or survivor rows that have an ``orphan`` flag and the lookup answer for their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.lookups import has_profile, with_answers
from keyrepair.functions.frames import tagged_union, union_all
from keyrepair.mapping import NAME, UUID, Mapping, KeySide
from keyrepair.operators.orphans import (
    is_orphan,
    find_name_mismatches,
    get_unmatched_names,
    with_orphan_flag,
)
from keyrepair.operators.survivors import select_survivors
from keyrepair.sources.schemas import BIGINT, TEXT, align_to_schema, columns

VIOLATION_SCHEMA = columns(
    id=BIGINT, name=TEXT, expected=TEXT, actual=TEXT, reason=TEXT
)


def flag_orphan_names(
    affected_df: DataFrame,
    mapping: Mapping,
    players_df: DataFrame,
    mismatches_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``name, orphan`` for each affected name in the mapping, including null."""
    mismatches_df = (
        find_name_mismatches(mapping, players_df)
        if mismatches_df is None
        else mismatches_df
    )
    names_df = affected_df.filter(F.col("kind") == NAME.kind).select(
        F.col("key_value").alias("name")
    )
    joined_df = names_df.join(get_unmatched_names(mismatches_df), "name", "left")
    return joined_df.select(
        "name", is_orphan(players_df, F.col("unmatched").isNotNull()).alias("orphan")
    )


def flag_orphan_survivors(
    report_df: DataFrame,
    side: KeySide,
    mapping: Mapping,
    players_df: DataFrame,
    mismatches_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``id, name, uuid, orphan`` for each survivor in a conflict report."""
    return with_orphan_flag(
        select_survivors(report_df, side), mapping, players_df, mismatches_df
    )


def find_orphans_with_profiles(names_df: DataFrame) -> DataFrame:
    """Return ``name, profiles`` for looked-up names that have a profile but no player."""
    violations_df = names_df.filter(F.col("orphan") & has_profile())
    return violations_df.select("name", F.col("matches").alias("profiles"))


def find_existence_violations(names_df: DataFrame) -> DataFrame:
    """Return ``name, reason`` for orphans with a profile and non-orphans without one."""
    reason = F.when(F.col("orphan"), "orphan_has_profile").otherwise("missing_profile")
    return names_df.filter(F.col("orphan") == has_profile()).select(
        "name", reason.alias("reason")
    )


def find_ambiguous_names(names_df: DataFrame) -> DataFrame:
    """Return ``name, reason`` for names with multiple profiles, which jobs must not auto-resolve."""
    reason = F.lit("multiple_profiles")
    return names_df.filter(F.col("matches") > 1).select("name", reason.alias("reason"))


def find_survivor_violations(survivors_df: DataFrame, side: KeySide) -> DataFrame:
    """Return ``id, expected, actual, reason`` for survivors that conflict with their key's profile.

    An orphan must have no profile. For any other row, the profile must match the row's other
    key: case-insensitively for a name, or exactly for a uuid.
    """
    expected = F.col(side.partner)
    actual = F.col(f"profile_{side.partner}")
    is_match = (
        F.lower(expected) == F.lower(actual) if side == UUID else expected == actual
    )
    orphan_flag = F.col("orphan")
    reason = (
        F.when(F.col("matches") > 1, "multiple_profiles")
        .when(orphan_flag, F.when(has_profile(), "orphan_has_profile"))
        .when(~has_profile(), "missing_profile")
        .when(~is_match.eqNullSafe(True), f"{side.partner}_mismatch")
    )
    return survivors_df.select(
        "id",
        F.when(~orphan_flag, expected).alias("expected"),
        actual.alias("actual"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def find_all_violations(
    names_df: DataFrame,
    survivors_by_side: dict[KeySide, DataFrame],
    answers_by_side: dict[KeySide, DataFrame],
) -> DataFrame:
    """Return the violations of all checks, as ``check`` followed by ``VIOLATION_SCHEMA``.

    ``find_orphans_with_profiles`` is skipped because ``find_existence_violations`` covers it.
    """
    names_df = with_answers(names_df, NAME, answers_by_side[NAME])
    violations = {
        "existence": find_existence_violations(names_df),
        "one_profile": find_ambiguous_names(names_df),
    }
    for side, survivors_df in survivors_by_side.items():
        enriched_df = with_answers(survivors_df, side, answers_by_side[side])
        violations[f"{side.kind}_survivor"] = find_survivor_violations(
            enriched_df, side
        )
    return tagged_union(
        "check",
        {
            check: align_to_schema(df, VIOLATION_SCHEMA)
            for check, df in violations.items()
        },
    )


def get_violations_by_key(
    violations_df: DataFrame, reports_by_side: dict[KeySide, DataFrame]
) -> DataFrame:
    """Re-key ``find_all_violations`` output by lookup key: ``check_name, kind, key_value, reason``."""

    def select_key_columns(df: DataFrame, side: KeySide) -> DataFrame:
        kind = F.lit(side.kind).alias("kind")
        key = F.col(side.kind).alias("key_value")
        return df.select(F.col("check").alias("check_name"), kind, key, "reason")

    keyed_dfs = [select_key_columns(violations_df.filter(F.isnull("id")), NAME)]
    for side, report_df in reports_by_side.items():
        side_violations_df = violations_df.filter(
            F.col("check") == f"{side.kind}_survivor"
        ).drop("name")
        keyed_dfs.append(
            select_key_columns(side_violations_df.join(report_df, "id"), side)
        )
    return union_all(keyed_dfs)


def diff_violations(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two ``get_violations_by_key`` results.

    Returns ``check_name, key_value, reason_before, reason_after, change``, where ``change`` is
    ``opened``, ``closed``, ``changed`` or ``same``. A null name is treated as a regular key.
    """
    runs = {"reason_before": before_df, "reason_after": after_df}
    reason_aggs = (
        F.max(F.when(F.col("run") == run, F.col("reason"))).alias(run) for run in runs
    )
    reason_before, reason_after = map(F.col, runs)
    change = (
        F.when(reason_before.isNull(), "opened")
        .when(reason_after.isNull(), "closed")
        .when(reason_before != reason_after, "changed")
        .otherwise("same")
    )
    diff_df = (
        tagged_union("run", runs).groupBy("check_name", "key_value").agg(*reason_aggs)
    )
    return diff_df.withColumn("change", change)
