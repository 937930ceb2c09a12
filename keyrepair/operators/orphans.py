"""Referential integrity checks between the mapping's names and the parent player table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import NAME, Mapping
from keyrepair.scaling.joins import fits_broadcast, split_by_bloom_filter
from keyrepair.scaling.scratch import materialize


def aggregate_player_names(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Return the ``players`` count and the min and max spelling for each normalized player name."""
    return (
        players.filter(F.col("name").isNotNull())
        .groupBy(mapping.spec.fold(F.col("name")).alias(NAME.key))
        .agg(
            F.count("*").alias("players"),
            F.min("name").alias("least_spelling"),
            F.max("name").alias("greatest_spelling"),
        )
    )


def find_name_mismatches(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Pair each mapping spelling (``name2``) with each differing player spelling (``name1``).

    ``name1`` is null if no player matches the normalized name. Only names are shuffled, once, and
    each task deduplicates its spellings first. Large results are materialized so that operators
    can share them through their ``mismatches`` argument; without it, each repeats the comparison.
    """

    def select_spellings(df: DataFrame, output_col: str) -> DataFrame:
        name = F.col("name")
        key = mapping.spec.fold(name).alias(NAME.key)
        return df.filter(name.isNotNull()).select(key, name.alias(output_col))

    player_names = select_spellings(players, "name1").dropna()
    mapping_names = select_spellings(mapping.rows, "name2")
    mismatches = (
        player_names.unionByName(mapping_names, allowMissingColumns=True)
        .groupBy(NAME.key)
        .agg(
            F.collect_set("name1").alias("theirs"), F.collect_set("name2").alias("ours")
        )
        .select("theirs", F.explode("ours").alias("name2"))
        .select(F.explode_outer("theirs").alias("name1"), "name2")
        .filter(~F.col("name1").eqNullSafe(F.col("name2")))
    )
    return mismatches if fits_broadcast(mismatches) else materialize(mismatches).rows


def get_unmatched_names(mismatches: DataFrame) -> DataFrame:
    """Return each exact ``name`` in ``mismatches`` that has no player, flagged ``unmatched``."""
    unmatched_df = mismatches.filter(F.col("name1").isNull())
    return unmatched_df.select(
        F.col("name2").alias("name"), F.lit(True).alias("unmatched")
    )


def is_orphan(players: DataFrame, is_unmatched: Column | None = None) -> Column:
    """Return a non-null boolean column that is true for orphan rows.

    ``is_unmatched`` marks rows with a name that matches no player. If it is omitted, the rows must
    already be joined to the output of ``aggregate_player_names``.

    Implements ``name NOT IN (players)`` with SQL null semantics: if any player name is null, no
    row is an orphan, and if there are no players, every row is. Spark's built-in ``NOT IN``
    would broadcast the player table regardless of its size.
    """
    has_null_name = players.agg(F.bool_or(F.col("name").isNull())).scalar()
    if is_unmatched is None:
        is_unmatched = F.col("name").isNotNull() & F.col("players").isNull()
    return has_null_name.isNull() | (~has_null_name & is_unmatched)


def has_case_drift() -> Column:
    """Return whether a matching player spells the row's name differently.

    The rows must already be joined to the output of ``aggregate_player_names``.
    """
    name = F.col("name")
    spelling_differs = (F.col("least_spelling") != name) | (
        F.col("greatest_spelling") != name
    )
    return F.coalesce(spelling_differs, F.lit(False))


def with_orphan_flag(
    df: DataFrame,
    mapping: Mapping,
    players: DataFrame,
    mismatches: DataFrame | None = None,
) -> DataFrame:
    """Add an ``orphan`` flag to a subset of mapping rows. Only ``id`` and ``name`` are required."""
    mismatches = (
        find_name_mismatches(mapping, players) if mismatches is None else mismatches
    )
    joined_df = mapping.attach(df, get_unmatched_names(mismatches), ["name"], "left")
    orphan_flag = is_orphan(players, F.col("unmatched").isNotNull())
    return joined_df.select(*df.columns, orphan_flag.alias("orphan"))


def find_orphan_rows(
    mapping: Mapping, players: DataFrame, mismatches: DataFrame | None = None
) -> DataFrame:
    """Return ``id, uuid, name`` for rows whose name matches no player."""
    mismatches = (
        find_name_mismatches(mapping, players) if mismatches is None else mismatches
    )
    df = mapping.rows.select("id", "uuid", "name")
    if not fits_broadcast(mismatches):
        # Shuffle only candidate orphans. Include null names, which are orphans if no player exists.
        has_name = F.col("name").isNotNull()
        candidates, _ = split_by_bloom_filter(
            df.filter(has_name), get_unmatched_names(mismatches), "name"
        )
        df = candidates.unionByName(df.filter(~has_name))
    return (
        with_orphan_flag(df, mapping, players, mismatches)
        .filter("orphan")
        .drop("orphan")
    )


def case_drift(
    mapping: Mapping, players: DataFrame, mismatches: DataFrame | None = None
) -> DataFrame:
    """Return differing spellings of a name: ``name1`` from players, ``name2`` from the mapping."""
    mismatches = (
        find_name_mismatches(mapping, players) if mismatches is None else mismatches
    )
    return mismatches.filter(F.col("name1").isNotNull())


def find_case_corrections(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Return ``id, new_name`` for rows that match a player only after name normalization.

    If several players match, use the spelling of the one with the lowest id.
    """
    canonical_names = players.groupBy(
        mapping.spec.fold(F.col("name")).alias(NAME.key)
    ).agg(F.min_by("name", "player_id").alias("new_name"))
    corrections = (
        mapping.rows.select("name", NAME.key)
        .dropna()
        .distinct()
        .join(players.select("name").distinct(), "name", "left_anti")
        .join(canonical_names, NAME.key)
        .select("name", "new_name")
    )
    return mapping.attach(mapping.rows, corrections, ["name"]).select("id", "new_name")
