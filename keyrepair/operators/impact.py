"""Analyze the impact the repair would have on keys, accounts and externally stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import tagged_union
from keyrepair.graph.pointers import resolve_pointer_chains
from keyrepair.mapping import (
    KIND_AND_KEY,
    NAME,
    PAIR_KEYS,
    UUID,
    Mapping,
    unpivot_normalized_keys,
)
from keyrepair.operators.repair import flag_rows_for_deletion
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize


def find_lost_keys(
    mapping: Mapping, players: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return keys whose rows would all be deleted, flagging those a player or profile still uses."""
    lost_keys = (
        unpivot_normalized_keys(flag_rows_for_deletion(mapping), "deleted")
        .groupBy(KIND_AND_KEY)
        .agg(F.count("*").alias("deleted_rows"), F.bool_and("deleted").alias("lost"))
        .filter("lost")
    )
    normalizer = mapping.spec.fold
    references_by_kind = {
        NAME.kind: players.select(normalizer(F.col("name")).alias("key_value")),
        UUID.kind: profiles.select(normalizer(F.col("uuid")).alias("key_value")),
    }
    referenced_keys = (
        tagged_union("kind", references_by_kind)
        .distinct()
        .withColumn("held", F.lit(True))
    )
    return lost_keys.join(referenced_keys, KIND_AND_KEY, "left").select(
        *KIND_AND_KEY, "deleted_rows", F.col("held").isNotNull().alias("in_use")
    )


def account_impact(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Count, per account, the players who would lose any row (affected) or all rows (stranded)."""
    affected_names = (
        flag_rows_for_deletion(mapping)
        .groupBy(NAME.key)
        .agg(
            F.bool_or("deleted").alias("affected"),
            F.bool_and("deleted").alias("stranded"),
        )
        .filter("affected")
    )
    account_players = players.filter(F.col("account_id").isNotNull()).select(
        "player_id", "account_id", mapping.spec.fold(F.col("name")).alias(NAME.key)
    )
    return (
        lookup_join(
            account_players, affected_names, [NAME.key], "left", spread_by="player_id"
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("players"),
            F.count_if("affected").alias("affected_players"),
            F.count_if("stranded").alias("stranded_players"),
        )
        .filter(F.col("affected_players") > 0)
    )


def uuid_redirects(mapping: Mapping) -> DataFrame:
    """Map each uuid that the repair removes to the surviving row that has one of its names.

    ``new_id`` and ``new_uuid`` are null unless there is exactly one such row. The repair leaves at
    most one row with a uuid per name, so each name contributes at most one redirect target.
    """
    surviving_row = F.when(~F.col("deleted"), F.struct("id", "uuid"))
    pairs = materialize(
        flag_rows_for_deletion(mapping)
        .filter(F.col("uuid").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(F.min(surviving_row).alias("remaining"))
    ).rows
    has_survivor = F.col("remaining").isNotNull()
    redirect_targets = pairs.filter(has_survivor).select(
        NAME.key, F.col("remaining").alias("heir")
    )
    unique_target = F.when(F.col("heirs") == 1, F.col("heir"))
    return (
        lookup_join(
            pairs.filter(~has_survivor),
            redirect_targets,
            [NAME.key],
            "left",
            spread_by=UUID.key,
        )
        .groupBy(UUID.key)
        .agg(F.count("heir").alias("heirs"), F.min("heir").alias("heir"))
        .join(pairs.filter(has_survivor).select(UUID.key), UUID.key, "left_anti")
        .select(
            F.col(UUID.key).alias("old_uuid"),
            "heirs",
            unique_target["id"].alias("new_id"),
            unique_target["uuid"].alias("new_uuid"),
        )
    )


def resolve_final_survivors(mapping: Mapping) -> DataFrame:
    """Resolve each deleted row to a surviving row, returning ``id, winner_id, final_id, hops``."""
    deleted_rows = (
        flag_rows_for_deletion(mapping)
        .filter("deleted")
        .select("id", F.col("winner_id").alias("parent"))
    )
    return resolve_pointer_chains(deleted_rows).withColumnsRenamed(
        {"parent": "winner_id", "end": "final_id"}
    )
