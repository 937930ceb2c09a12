"""Point-in-time validation of profile service responses against the mapping.

Joining a key's requests to its row versions would be quadratic for a hot key. Instead, each key's
requests are indexed in time order, so that a version is valid for a range of indexes. Each range
is split into dyadic intervals (aligned blocks of 1, 2, 4, ... requests), versions are aggregated
per interval, and each request combines the one interval per level that contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.responses import is_conclusive, parse_responses
from keyrepair.mapping import NAME, Mapping, unpivot_raw_keys
from keyrepair.operators.write_log import build_row_history
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.ordering import SlicedWindow
from keyrepair.scaling.scratch import materialize

STRETCH = ["key", "level", "stretch"]


def check_answers_as_of(
    mapping: Mapping, writes_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return ``request_id, holders, holder_id, verdict`` for each conclusive answer.

    ``holders`` counts the rows that had the key after applying all writes up to the request time;
    ``holder_id`` is their minimum id. For an absent profile, the verdict is ``unused`` if no row
    had the key and ``no_profile`` otherwise. For a found profile, it is ``no_row`` if no row had
    the key, and otherwise ``agrees`` or ``differs`` based on the other key of the minimum-id row.
    As in the service, uuids match exactly and names match case-insensitively.
    """
    answers_df = materialize(_answers(responses_df)).rows
    holder_count = F.col("holders")
    min_holder = F.col("lowest")
    verdict = (
        F.when(
            ~F.col("found"),
            F.when(holder_count.isNull(), "unused").otherwise("no_profile"),
        )
        .when(holder_count.isNull(), "no_row")
        .when(min_holder["partner"] == F.col("partner"), "agrees")
        .otherwise("differs")
    )
    holders_df = _find_key_holders(
        answers_df.dropna(subset="key"), build_row_history(mapping, writes_df)
    )
    return answers_df.join(holders_df, "request_id", "left").select(
        "request_id",
        F.zeroifnull(holder_count).alias("holders"),
        min_holder["id"].alias("holder_id"),
        verdict.alias("verdict"),
    )


def _normalize_lookup_keys(key_col: str, partner: Column) -> list[Column]:
    is_name_key = F.col("kind") == NAME.kind
    normalized_key = F.when(is_name_key, F.lower(key_col)).otherwise(F.col(key_col))
    normalized_partner = F.when(is_name_key, partner).otherwise(F.lower(partner))
    return [
        F.concat("kind", normalized_key).alias("key"),
        normalized_partner.alias("partner"),
    ]


def _answers(responses_df: DataFrame) -> DataFrame:
    is_name_lookup = F.col("kind") == NAME.kind
    partner = F.when(is_name_lookup, F.col("profile_uuid")).otherwise(
        F.col("profile_name")
    )
    key_cols = _normalize_lookup_keys("lookup_key", partner)
    is_found = (F.col("outcome") == "found").alias("found")
    conclusive_df = parse_responses(responses_df).filter(is_conclusive())
    return conclusive_df.select(
        "request_id", "requested_at", is_found, *key_cols
    ).distinct()


def _find_key_holders(requests_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return ``request_id, holders, lowest`` for requests whose key matched a row at the time."""
    counts_df = materialize(
        requests_df.groupBy("key").agg(F.count("*").alias("requests"))
    ).rows
    holder = F.struct("id", "partner")
    key_cols = _normalize_lookup_keys("key_value", F.col("partner"))
    periods_df = (
        unpivot_raw_keys(versions_df, "id", "valid_from", "valid_to")
        .select("id", "valid_from", "valid_to", *key_cols)
        .groupBy("key", "valid_from", "valid_to")
        .agg(F.count("*").alias("holders"), F.min(holder).alias("lowest"))
        .withColumn("period", F.struct("key", "valid_from", "valid_to"))
    )
    periods_df = materialize(periods_df.dropna(subset="key")).rows
    periods_df = materialize(
        lookup_join(periods_df, counts_df, ["key"], spread_by="period")
    ).rows
    indexed_events_df = _count_prior_requests(requests_df, periods_df)

    bounds_df = (
        indexed_events_df.dropna(subset="period")
        .groupBy("period")
        .pivot("edge", ["valid_from", "valid_to"])
        .agg(F.max("before"))
    )
    ranges_df = periods_df.drop("valid_from", "valid_to").join(
        bounds_df, "period", "left"
    )
    agg_exprs = [F.sum("holders").alias("holders"), F.min("lowest").alias("lowest")]
    intervals_df = _to_dyadic_intervals(
        ranges_df, F.zeroifnull("valid_from"), F.coalesce("valid_to", "requests")
    )
    intervals_df = materialize(intervals_df.groupBy(STRETCH).agg(*agg_exprs)).rows

    indexed_requests_df = indexed_events_df.dropna(subset="request_id")
    with_counts_df = lookup_join(
        indexed_requests_df, counts_df, ["key"], spread_by="request_id"
    )
    probes_df = with_counts_df.withColumn("level", _levels(F.col("requests"))).select(
        "request_id",
        "key",
        "level",
        F.expr("shiftright(before, level)").alias("stretch"),
    )
    matches_df = lookup_join(probes_df, intervals_df, STRETCH, spread_by="request_id")
    return matches_df.groupBy("request_id").agg(*agg_exprs)


def _count_prior_requests(requests_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Return all requests and period boundaries, with the key's prior request count in ``before``."""
    boundaries_df = periods_df.unpivot(
        ["key", "period"], ["valid_from", "valid_to"], "edge", "at"
    ).dropna()
    request_events_df = requests_df.select(
        "key", F.col("requested_at").alias("at"), "request_id"
    )
    # Boundaries have a null request id, so they sort before requests with the same timestamp.
    events_df = request_events_df.unionByName(boundaries_df, allowMissingColumns=True)
    window = SlicedWindow(events_df, "key", ["at", "request_id", "period", "edge"])
    is_request = F.col("request_id").isNotNull()
    counted_df = window.with_running_count(window.rows, is_request, "before")
    return materialize(
        counted_df.withColumn("before", F.col("before") - is_request.cast("long"))
    ).rows


def _to_dyadic_intervals(
    ranges_df: DataFrame, start: Column, stop: Column
) -> DataFrame:
    """Split each range into dyadic intervals (``level``, ``stretch``), at most two per level."""
    start_index = F.expr("-shiftright(-start, level)")
    end_index = F.expr("shiftright(stop, level)")
    unpaired = F.array(
        F.when(start_index % 2 == 1, start_index),
        F.when(end_index % 2 == 1, end_index - 1),
    )
    return (
        ranges_df.withColumns({"start": start, "stop": stop})
        .filter("start < stop")
        .withColumn("level", _levels(F.col("stop") - F.col("start")))
        .filter(start_index < end_index)
        .withColumn("stretch", F.explode(F.array_compact(unpaired)))
    )


def _levels(count: Column) -> Column:
    """Explode into one row per level whose interval length is at most ``count``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(count)) - 1))
