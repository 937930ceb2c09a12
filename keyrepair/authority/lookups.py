"""Profile lookups by key. The service matches uuids exactly and names case-insensitively.

An answer is a row of ``key_value, matches, profile_uuid, profile_name``; the profile columns are
populated only if exactly one profile matches. A key that was never looked up has no row, which is
different from a row with zero matches.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import NAME, KeySide
from keyrepair.operators.digests import table_digest
from keyrepair.sources.schemas import BIGINT, TEXT, columns
from keyrepair.sources.tables import Table

ANSWER_SCHEMA = columns(
    key_value=TEXT, matches=BIGINT, profile_uuid=TEXT, profile_name=TEXT
)


class Authority(Protocol):
    """Profile source for prechecks. If ``is_live``, answers can change without a version change."""

    is_live: bool

    def version(self) -> str:
        """Return a digest of all source tables that the answers come from."""

    def answer(
        self, side: KeySide, keys_df: DataFrame, answers_table: Table
    ) -> DataFrame:
        """Return one answer per distinct ``key_value``, persisted in ``answers_table`` for reuse."""


class SnapshotAuthority:
    """Resolves lookups from a ``uuid, name`` profile table with unique uuids."""

    is_live = False

    def __init__(self, profiles: DataFrame):
        self.profiles = profiles

    def version(self) -> str:
        return table_digest(self.profiles.select("uuid", "name"))

    def answer(
        self, side: KeySide, keys_df: DataFrame, answers_table: Table
    ) -> DataFrame:
        if answers_table.exists():
            return answers_table.read_verified()
        return answers_table.replace(lookup_profiles(side, keys_df, self.profiles))


def get_lookup_keys(affected_df: DataFrame, side: KeySide) -> DataFrame:
    """Return one side's affected ``key_value`` rows, excluding nulls, which can't be looked up."""
    return affected_df.filter(F.col("kind") == side.kind).select("key_value").dropna()


def lookup_profiles(
    side: KeySide, keys_df: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Look up each ``key_value`` in ``profiles`` and return its answer."""
    lookup_df = keys_df.withColumn(side.kind, F.col("key_value"))
    return with_profiles(lookup_df, side, profiles).select(ANSWER_SCHEMA.names)


def with_profiles(df: DataFrame, side: KeySide, profiles: DataFrame) -> DataFrame:
    """Add answer columns from ``profiles`` to rows whose raw keys are distinct on this side."""
    if side == NAME:
        join_key = F.lower("name")
        matches_df = count_profiles_per_name(profiles)
    else:
        join_key = F.col("uuid")
        matches_df = profiles.select(
            F.col("uuid").alias(side.key),
            F.lit(1).cast("long").alias("matches"),
            F.col("uuid").alias("profile_uuid"),
            F.col("name").alias("profile_name"),
        )
    return (
        df.join(matches_df, join_key == F.col(side.key), "left")
        .drop(side.key)
        .fillna({"matches": 0})
    )


def with_answers(df: DataFrame, side: KeySide, answers_df: DataFrame) -> DataFrame:
    """Like ``with_profiles``, but join saved answers. A null key has zero matches."""
    joined_df = df.join(answers_df, F.col(side.kind) == F.col("key_value"), "left")
    return joined_df.drop("key_value").fillna({"matches": 0})


def count_profiles_per_name(profiles: DataFrame) -> DataFrame:
    """Count profiles per ``name_key`` as ``matches``, including the profile if it is unique."""
    is_unique = F.count("*") == 1
    return (
        profiles.filter(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias(NAME.key))
        .agg(
            F.count("*").alias("matches"),
            F.when(is_unique, F.min("uuid")).alias("profile_uuid"),
            F.when(is_unique, F.min("name")).alias("profile_name"),
        )
    )


def has_profile() -> Column:
    return F.col("matches") > 0


def outcome() -> Column:
    """Classify an answer as ``absent``, ``found`` or ``multiple``."""
    matches = F.col("matches")
    return (
        F.when(matches == 0, "absent").when(matches == 1, "found").otherwise("multiple")
    )
