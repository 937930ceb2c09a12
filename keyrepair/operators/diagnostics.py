"""Diagnostic reports on the mapping's data quality issues and their causes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.keys import (
    normalize_uuid,
    is_ascii,
    classify_uuid_format,
    strip_accents,
)
from keyrepair.functions.times import to_micros, micros_between, utc_month
from keyrepair.mapping import NAME, UUID, Mapping
from keyrepair.operators.key_groups import (
    in_conflict,
    is_first,
    rows_with_key_stats,
    with_key_stats,
    with_pair_stats,
)
from keyrepair.operators.orphans import (
    has_case_drift,
    is_orphan,
    aggregate_player_names,
)
from keyrepair.scaling.groups import DistinctCount, with_group_aggregates
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.ordering import SlicedWindow
from keyrepair.scaling.scratch import materialize

RACE_WINDOW = timedelta(seconds=5)


def row_faults(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Return the id of each row with a data quality issue, with one flag per issue type."""
    rows = with_pair_stats(mapping, rows_with_key_stats(mapping))
    rows = mapping.attach(
        rows, aggregate_player_names(mapping, players), [NAME.key], "left"
    )
    issue_flags = {
        "missing_key": F.col(NAME.key).isNull() | F.col(UUID.key).isNull(),
        "duplicate": F.col("pair_rows").isNotNull(),
        "name_conflict": in_conflict(NAME),
        "uuid_conflict": in_conflict(UUID),
        "case_drift": has_case_drift(),
        "orphan": is_orphan(players),
    }
    return (
        rows.withColumns(issue_flags)
        .select("id", *issue_flags)
        .filter(F.greatest(*issue_flags))
    )


def repeat_trend(mapping: Mapping, race_window: timedelta = RACE_WINDOW) -> DataFrame:
    """Count, per UTC month and origin, the rows that duplicate a key of a row with a lower id.

    A row is *racing* if the previous row with the same name, by id, was created within
    ``race_window`` of it. This indicates a race condition in which two requests both found the
    name available. The table must have the columns ``created_at`` and ``origin``.
    """
    rows = with_key_stats(
        mapping, mapping.rows_with("created_at", "origin"), UUID
    ).select(
        "id", NAME.key, "created_at", "origin", (~is_first(UUID)).alias("uuid_seen")
    )
    name_window = SlicedWindow(rows, NAME.key, ["id"])
    rows = name_window.with_previous(name_window.rows, "created_at", "previous")

    name_seen = F.col(NAME.key).isNotNull() & F.col("previous").isNotNull()
    within_race_window = F.abs(
        micros_between("previous.created_at", "created_at")
    ) <= to_micros(race_window)
    return (
        rows.groupBy(utc_month("created_at").alias("month"), "origin")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(name_seen | F.col("uuid_seen")).alias("repeat_rows"),
            F.count_if(name_seen & within_race_window).alias("racing_rows"),
        )
        .withColumn("repeat_share", F.col("repeat_rows") / F.col("row_count"))
    )


def collation_collisions(mapping: Mapping) -> DataFrame:
    """Return rows whose distinct names would collide if accents and trailing spaces were ignored."""
    rows = mapping.rows.select("id", "name", NAME.key)
    name_key = F.col(NAME.key)
    # Only non-ASCII names can have accents, so only they go through the Python UDF.
    ascii_rows = rows.filter(is_ascii(name_key)).withColumn("loose", F.rtrim(name_key))
    non_ascii_rows = rows.filter(~is_ascii(name_key)).withColumn(
        "loose", F.rtrim(strip_accents(name_key))
    )
    aggregates = {"group_id": F.min("id"), "variants": DistinctCount(NAME.key)}
    grouped = with_group_aggregates(
        ascii_rows.union(materialize(non_ascii_rows).rows), ["loose"], aggregates
    )
    return grouped.filter(F.col("variants") > 1).select("id", "name", *aggregates)


def uuid_format_audit(mapping: Mapping) -> DataFrame:
    """Return rows whose uuid isn't in the service's format, counting others with an equivalent uuid."""
    uuid = F.col("uuid")
    rows = mapping.rows.select(
        "id",
        classify_uuid_format(uuid).alias("form"),
        normalize_uuid(uuid).alias("canonical_uuid"),
    )
    malformed_rows = rows.filter(F.col("form") != "well_formed")
    duplicate_uuids = (
        rows.dropna().groupBy("canonical_uuid").count().filter(F.col("count") > 1)
    )
    return lookup_join(
        malformed_rows, duplicate_uuids, ["canonical_uuid"], "left"
    ).select(
        "id",
        "form",
        "canonical_uuid",
        F.zeroifnull(F.col("count") - 1).alias("other_rows"),
    )
