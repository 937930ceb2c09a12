"""Alternative survivorship policies for tables that the standard repair must reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.keys import all_not_null
from keyrepair.mapping import NAME, PAIR_KEYS, SIDES, UUID, Mapping
from keyrepair.operators.key_groups import in_conflict, is_first, rows_with_key_stats
from keyrepair.scaling.groups import with_group_aggregates
from keyrepair.scaling.scratch import materialize


def keep_first_by_both_keys(
    df: DataFrame, is_preferred: Column | None = None
) -> DataFrame:
    """Deduplicate on both keys by keeping rows that rank first for their name and their uuid.

    Rows matching ``is_preferred`` rank first, then lower ids. A null key imposes no constraint.
    """
    first_id = (
        F.min("id")
        if is_preferred is None
        else F.min_by("id", F.struct(~is_preferred, "id"))
    )
    ranked_df = df
    for side in SIDES:
        ranked_df = with_group_aggregates(
            ranked_df, [side.key], {f"{side.kind}_first": first_id}, table=df
        )
    return ranked_df.filter(is_first(NAME) & is_first(UUID)).select(*df.columns)


def select_survivors_by_authority(mapping: Mapping, profiles: DataFrame) -> DataFrame:
    """Return ``id, confirmed`` for the rows to keep, preferring rows confirmed by a profile."""
    profile_keys = profiles.select(
        "uuid", mapping.spec.fold(F.col("name")).alias("profile_key")
    )
    is_confirmed = F.coalesce(F.col("profile_key") == F.col(NAME.key), F.lit(False))
    df = mapping.attach(mapping.rows, profile_keys, ["uuid"], "left")
    df = materialize(df.select("id", *PAIR_KEYS, is_confirmed.alias("confirmed"))).rows
    return keep_first_by_both_keys(df, F.col("confirmed")).select("id", "confirmed")


def triage_rows(mapping: Mapping) -> DataFrame:
    """Return ``id, name, uuid, action`` for every row: keep, delete, quarantine or incomplete.

    A row in both a name conflict and a uuid conflict is flagged ``tangled`` and quarantined, along
    with all rows that share a key with it. The remaining conflicts are one-sided and are resolved
    by keeping the lowest id. Rows with a null key are ``incomplete`` and excluded from the checks.
    """
    df = flagged_df = materialize(
        rows_with_key_stats(mapping.complete()).select(
            *mapping.rows.columns,
            (in_conflict(NAME) & in_conflict(UUID)).alias("tangled"),
            (is_first(NAME) & is_first(UUID)).alias("first"),
        )
    ).rows
    for side in SIDES:
        quarantined_keys = flagged_df.filter("tangled").select(side.key).distinct()
        key_flags = quarantined_keys.withColumn(f"{side.kind}_tangled", F.lit(True))
        df = mapping.attach(df, key_flags, [side.key], "left")
    action = (
        F.when(F.col("name_tangled") | F.col("uuid_tangled"), "quarantine")
        .when(F.col("first"), "keep")
        .otherwise("delete")
    )
    incomplete_df = mapping.rows.filter(~all_not_null(PAIR_KEYS))
    return df.select("id", "name", "uuid", action.alias("action")).union(
        incomplete_df.select("id", "name", "uuid", F.lit("incomplete"))
    )
