"""Reconcile full tables against the profile snapshot, including rows without conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.lookups import count_profiles_per_name
from keyrepair.functions.frames import tagged_union
from keyrepair.mapping import NAME, Mapping
from keyrepair.operators.orphans import find_orphan_rows
from keyrepair.scaling.joins import lookup_join


def reconcile(mapping: Mapping, profiles_df: DataFrame) -> DataFrame:
    """Assign each row a ``verdict`` based on which of its keys match a profile.

    ``confirmed``: both match the same profile. ``crossed``: they match different profiles.
    ``other_name``: only the uuid matches. ``other_uuid``: only the name matches.
    ``unknown``: neither matches. ``incomplete``: the row has a null key.
    """
    has_uuid_match = F.col("uuid_known")
    has_name_match = F.col("name_profiles") > 0
    verdict = (
        F.when(F.col("name").isNull() | F.col("uuid").isNull(), "incomplete")
        .when(F.lower("profile_name") == F.lower("name"), "confirmed")
        .when(has_uuid_match & has_name_match, "crossed")
        .when(has_uuid_match, "other_name")
        .when(has_name_match, "other_uuid")
        .otherwise("unknown")
    )
    enriched_df = _with_profiles(mapping.rows, mapping, profiles_df)
    return enriched_df.select(
        "id", verdict.alias("verdict"), "profile_name", "name_profiles"
    )


def classify_orphans(
    mapping: Mapping, players_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Return ``id, placement`` per orphan: ``held`` if either key has a profile, else ``archived``."""
    has_match = F.col("uuid_known") | (F.col("name_profiles") > 0)
    orphans_df = _with_profiles(
        find_orphan_rows(mapping, players_df), mapping, profiles_df
    )
    return orphans_df.select(
        "id", F.when(has_match, "held").otherwise("archived").alias("placement")
    )


def name_coverage(
    mapping: Mapping, players_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Return names that don't appear exactly once in each of the mapping, players and profiles."""
    tables = {
        "mapping_rows": mapping.rows,
        "player_rows": players_df,
        "profile_rows": profiles_df,
    }
    names_df = tagged_union(
        "table", {label: df.select("name") for label, df in tables.items()}
    )
    return (
        names_df.dropna()
        .groupBy(mapping.spec.fold(F.col("name")).alias(NAME.key))
        .agg(*(F.count_if(F.col("table") == label).alias(label) for label in tables))
        .filter((F.least(*tables) != 1) | (F.greatest(*tables) != 1))
    )


def _with_profiles(
    df: DataFrame, mapping: Mapping, profiles_df: DataFrame
) -> DataFrame:
    """Add ``uuid_known`` and ``profile_name`` by uuid, and the ``name_profiles`` count by name."""

    def with_service_name_key(mapping_df: DataFrame) -> DataFrame:
        return mapping_df.withColumn(NAME.key, F.lower("name"))

    uuid_lookup_df = profiles_df.select(
        "uuid", F.col("name").alias("profile_name"), F.lit(True).alias("uuid_known")
    )
    name_counts_df = count_profiles_per_name(profiles_df).select(
        NAME.key, F.col("matches").alias("name_profiles")
    )
    df = with_service_name_key(mapping.attach(df, uuid_lookup_df, ["uuid"], "left"))
    df = lookup_join(
        df,
        name_counts_df,
        [NAME.key],
        "left",
        sample_from=with_service_name_key(mapping.rows),
    )
    return df.fillna({"uuid_known": False, "name_profiles": 0})
