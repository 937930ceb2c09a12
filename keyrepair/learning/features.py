"""Build numeric features for mapping rows, using only the mapping and players tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.keys import WELL_FORMED_UUID_PATTERN
from keyrepair.mapping import NAME, SIDES, UUID, Mapping, KeySide
from keyrepair.operators.key_groups import (
    is_first,
    key_aggregates,
    repeats,
    with_pair_stats,
)
from keyrepair.operators.repair import winner_id_expr
from keyrepair.scaling.groups import with_group_aggregates

# The code paths that write mapping rows.
ORIGINS = ("login", "rename", "import", "admin")
# Sentinel for a feature that can't be computed. Tree splits can separate it from real values.
MISSING_FEATURE_VALUE = -100.0


def build_row_features(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Return ``id, name, uuid, features, repeats, repair_keeps`` for each mapping row.

    ``repeats`` flags a duplicate key, and ``repair_keeps`` flags a row that the repair retains.
    The features describe how a row compares with others that share its keys, whether its name
    matches a player, and its origin. The table must have ``created_at`` and ``origin`` columns.
    """
    base_df = mapping.rows_with("created_at", "origin")
    players_by_name = (
        players.filter(F.col("name").isNotNull())
        .groupBy(mapping.spec.fold(F.col("name")).alias(NAME.key))
        .agg(
            F.min_by("name", "player_id").alias("player_name"),
            F.max("updated_at").alias("updated_at"),
        )
    )
    enriched_df = mapping.attach(
        with_pair_stats(mapping, base_df), players_by_name, [NAME.key], "left"
    )
    for side in SIDES:
        enriched_df = with_group_aggregates(
            enriched_df,
            [side.key],
            key_aggregates(side) | _min_max_aggregates(side),
            table=base_df,
        )

    features = [
        *(feature for side in SIDES for feature in _key_group_features(side)),
        F.coalesce("pair_rows", F.lit(1)),
        F.coalesce("pair_first", "id") == F.col("id"),
        F.col("player_name").isNotNull(),
        F.col("player_name").eqNullSafe(F.col("name")),
        _signed_log_seconds("updated_at", "created_at"),
        F.col("uuid").rlike(WELL_FORMED_UUID_PATTERN),
        *(F.col("origin").eqNullSafe(origin) for origin in ORIGINS),
    ]
    numeric_features = (
        F.coalesce(feature.cast("double"), F.lit(MISSING_FEATURE_VALUE))
        for feature in features
    )
    return enriched_df.select(
        "id",
        "name",
        "uuid",
        F.array(*numeric_features).alias("features"),
        (repeats(NAME) | repeats(UUID)).alias("repeats"),
        winner_id_expr(F.col("pair_first")).isNull().alias("repair_keeps"),
    )


def _min_max_aggregates(side: KeySide) -> dict[str, Column]:
    return {
        f"{side.kind}_last": F.max("id"),
        f"{side.kind}_oldest": F.min("created_at"),
        f"{side.kind}_newest": F.max("created_at"),
    }


def _key_group_features(side: KeySide) -> list[Column]:
    return [
        F.coalesce(f"{side.kind}_rows", F.lit(1)),
        F.coalesce(f"{side.kind}_partners", F.lit(1)),
        is_first(side),
        F.coalesce(f"{side.kind}_last", "id") == F.col("id"),
        _signed_log_seconds(f"{side.kind}_oldest", "created_at"),
        _signed_log_seconds("created_at", f"{side.kind}_newest"),
    ]


def _signed_log_seconds(start_col: str, end_col: str) -> Column:
    seconds = F.unix_seconds(end_col) - F.unix_seconds(start_col)
    return F.signum(seconds) * F.log1p(F.abs(seconds))
