"""Parse and analyze the raw response log. A failure is never treated as an absent profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.web import HTTP_NO_CONTENT
from keyrepair.functions.strict_json import is_valid_json, string_or_null
from keyrepair.functions.times import utc_day
from keyrepair.mapping import KIND_AND_KEY, NAME, UUID
from keyrepair.scaling.ordering import latest_per_key

HTTP_TOO_MANY_REQUESTS = 429
ANSWER_ORDER = ("requested_at", "request_id")
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def is_successful() -> Column:
    """Return whether the status is 2xx; false if the connection failed."""
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def is_conclusive() -> Column:
    return F.col("outcome").isin("found", "absent")


def parse_responses(log_df: DataFrame) -> DataFrame:
    """Add ``outcome``, plus ``profile_uuid`` and ``profile_name`` when the outcome is ``found``.

    The other outcomes are ``error``, ``absent``, ``multiple`` and ``malformed``. A uuid lookup
    returns a single profile: a JSON object with string fields ``id`` and ``name``. A name lookup
    returns an array of profiles.
    """
    body = F.col("body")
    is_name_lookup = F.col("kind") == NAME.kind
    # Spark parses a single object as a one-element array, so one schema covers both lookup kinds.
    profile = F.get(F.from_json(body, "array<struct<id: variant, name: variant>>"), 0)
    # Emit the fields through a generator so the body is parsed once, however often they are used.
    parsed_fields = F.struct(
        is_valid_json(body).alias("_valid"),
        F.json_array_length(body).alias("_listed"),
        profile.alias("_profile"),
    )
    parsed_df = log_df.select("*", F.inline(F.array(parsed_fields)))

    array_length = F.col("_listed")
    uuid, name = (string_or_null(F.col("_profile")[field]) for field in ("id", "name"))
    has_expected_shape = F.when(is_name_lookup, array_length == 1).otherwise(
        array_length.isNull()
    )
    outcome = (
        F.when(~is_successful() | ~F.col("kind").isin(NAME.kind, UUID.kind), "error")
        .when(F.col("status") == HTTP_NO_CONTENT, "absent")
        .when(~F.col("_valid"), "malformed")
        .when(is_name_lookup & (array_length == 0), "absent")
        .when(is_name_lookup & (array_length > 1), "multiple")
        .when(has_expected_shape & uuid.isNotNull() & name.isNotNull(), "found")
        .otherwise("malformed")
    )
    is_found = F.col("outcome") == "found"
    return parsed_df.withColumn("outcome", outcome).select(
        *log_df.columns,
        "outcome",
        F.when(is_found, uuid).alias("profile_uuid"),
        F.when(is_found, name).alias("profile_name"),
    )


def get_conclusive_answers(log_df: DataFrame) -> DataFrame:
    """Return the responses that determine whether a key has a profile, without deduplicating."""
    candidates_df = log_df.filter(is_successful() & F.col("lookup_key").isNotNull())
    return (
        parse_responses(candidates_df)
        .filter(is_conclusive())
        .withColumn("found", F.col("outcome") == "found")
        .select(
            "kind", "lookup_key", "found", "profile_uuid", "profile_name", *ANSWER_ORDER
        )
    )


def get_latest_answers(log_df: DataFrame) -> DataFrame:
    """Return the latest conclusive answer for each kind and exact lookup key."""
    return latest_per_key(
        get_conclusive_answers(log_df), ["kind", "lookup_key"], ANSWER_ORDER
    )


def filter_uuid_lookups(log_df: DataFrame) -> DataFrame:
    return log_df.filter(F.col("kind") == UUID.kind)


def refresh_profiles(profiles_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Merge the latest answer for each uuid into the profiles as an insert, update or delete."""
    answers_df = get_latest_answers(filter_uuid_lookups(log_df)).select(
        F.col("lookup_key").alias("uuid"), "found", "profile_name"
    )
    return (
        profiles_df.join(answers_df, "uuid", "full")
        .filter(F.coalesce("found", F.lit(True)))
        .withColumn("name", F.coalesce("profile_name", "name"))
        .select(*profiles_df.columns)
    )


def pending_lookups(affected_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return affected keys with no conclusive answer, with their count of failed ``attempts``."""
    attempts_df = (
        parse_responses(log_df)
        .groupBy("kind", F.col("lookup_key").alias("key_value"))
        .agg(
            F.count_distinct("request_id").alias("attempts"),
            F.max("requested_at").alias("last_requested_at"),
            F.bool_or(is_conclusive()).alias("answered"),
        )
    )
    return (
        affected_df.dropna()
        .join(attempts_df, KIND_AND_KEY, "left")
        .fillna({"attempts": 0, "answered": False})
        .filter(~F.col("answered"))
        .drop("answered")
    )


def compute_latency_percentiles(
    log_df: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Return the timed ``requests`` count and approximate ``PERCENTILES`` per UTC day and kind."""
    latencies_df = (
        log_df.filter(F.col("latency_ms").isNotNull())
        .select(
            "request_id", utc_day("requested_at").alias("day"), "kind", "latency_ms"
        )
        .distinct()
    )
    percentiles = F.percentile_approx(
        "latency_ms", list(PERCENTILES.values()), int(1 / relative_error)
    )
    daily_df = latencies_df.groupBy("day", "kind").agg(
        F.count("*").alias("requests"), percentiles.alias("levels")
    )
    percentile_cols = (
        F.col("levels")[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return daily_df.select("day", "kind", "requests", *percentile_cols)
