"""Queries that validate the main mapping against the profile service snapshot and response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrepair.authority import as_of, checks, lookups, reconcile, responses
from keyrepair.mapping import NAME, UUID, Mapping, KeySide
from keyrepair.operators.conflicts import (
    get_affected_keys,
    build_conflict_reports,
    find_conflicts_by_key,
)
from keyrepair.plans import lookup_tables
from keyrepair.queries.inputs import MAIN, SiteData
from keyrepair.scaling.scratch import create_workspace


def profiles_by_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile for each affected uuid."""
    site = SiteData(spark, data_dir)
    keys = lookups.get_lookup_keys(_find_affected_keys(site.mapping()), UUID)
    return lookups.lookup_profiles(UUID, keys, site.profiles()).select(
        "key_value",
        lookups.has_profile().alias("found"),
        "profile_uuid",
        "profile_name",
    )


def profiles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the profile for each affected name, flagging names with zero or multiple matches."""
    site = SiteData(spark, data_dir)
    keys = lookups.get_lookup_keys(_find_affected_keys(site.mapping()), NAME)
    return lookups.lookup_profiles(NAME, keys, site.profiles()).select(
        "key_value",
        "matches",
        lookups.outcome().alias("outcome"),
        "profile_uuid",
        "profile_name",
    )


def check_orphan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected names that have a profile but no player."""
    return checks.find_orphans_with_profiles(
        _names_with_profiles(SiteData(spark, data_dir))
    )


def check_profile_existence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected names that have a player but no profile, or a profile but no player."""
    return checks.find_existence_violations(
        _names_with_profiles(SiteData(spark, data_dir))
    )


def check_uuid_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survivors of duplicate uuids that fail validation against the uuid's profile."""
    return checks.find_survivor_violations(
        _survivors_with_profiles(SiteData(spark, data_dir), UUID), UUID
    )


def check_name_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survivors of duplicate names that fail validation against the name's profiles."""
    return checks.find_survivor_violations(
        _survivors_with_profiles(SiteData(spark, data_dir), NAME), NAME
    )


def reconcile_with_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every mapping row against the profiles, including rows without conflicts."""
    site = SiteData(spark, data_dir)
    return reconcile.reconcile(site.mapping(), site.profiles())


def name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that are missing or duplicated in the mapping, players or profiles table."""
    site = SiteData(spark, data_dir)
    return reconcile.name_coverage(site.mapping(), site.players(), site.profiles())


def parse_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw responses, writing conclusive ones to the answers table and quarantining the rest."""
    workspace = create_workspace(spark, "responses")
    responses_df = SiteData(spark, data_dir).responses()
    return lookup_tables.route_responses(
        responses_df, workspace.table("answers"), workspace.table("quarantine")
    )


def refresh_profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest conclusive lookup responses into a copy of the profile snapshot."""
    site = SiteData(spark, data_dir)
    profiles = create_workspace(spark, "profiles").create(
        MAIN.profiles_table, site.profiles()
    )
    return lookup_tables.refresh_profile_snapshot(profiles, site.responses())


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return affected keys that were never looked up or whose requests all failed."""
    site = SiteData(spark, data_dir)
    return responses.pending_lookups(
        _find_affected_keys(site.mapping()), site.responses()
    )


def check_answers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each conclusive lookup response against the mapping as of its request time."""
    site = SiteData(spark, data_dir)
    return as_of.check_answers_as_of(site.mapping(), site.writes(), site.responses())


def _find_affected_keys(mapping: Mapping) -> DataFrame:
    return get_affected_keys(*build_conflict_reports(mapping))


def _names_with_profiles(site: SiteData) -> DataFrame:
    mapping = site.mapping()
    names_df = checks.flag_orphan_names(
        _find_affected_keys(mapping), mapping, site.players()
    )
    return lookups.with_profiles(names_df, NAME, site.profiles())


def _survivors_with_profiles(site: SiteData, side: KeySide) -> DataFrame:
    mapping = site.mapping()
    survivors_df = checks.flag_orphan_survivors(
        find_conflicts_by_key(mapping, side), side, mapping, site.players()
    )
    return lookups.with_profiles(survivors_df, side, site.profiles())
