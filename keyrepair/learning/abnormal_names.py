"""Detect names whose traffic suggests a bot or a takeover attempt.

Detection is unsupervised. Each name is compared with plausible human activity and with its own
baseline rate rather than ranked against other names, so a botnet is flagged regardless of its
size. There are three signals:

* ``flood``: far more calls within a few minutes than a person makes or the name usually receives;
* ``steady``: many calls at regular intervals;
* ``rival_claims``: repeated writes that assign a different uuid to a mapped name.

Calls have the columns ``call_id, kind, name, uuid, lookup_key, called_at``, where ``kind`` is
``write`` or the type of the lookup key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.times import bucket_start, to_micros, micros_between
from keyrepair.mapping import NAME, PAIR_KEYS, UUID, KeyNormalizer, Mapping
from keyrepair.operators.write_log import is_delete, filter_valid_writes
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.ordering import SlicedWindow, latest_per_key
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.schemas import API_CALLS, align_to_schema

WRITE = "write"
PATTERN_BY_SIGNAL = {"flood": "bot", "steady": "bot", "rival_claims": "takeover"}
FLOOD_WINDOW = timedelta(minutes=4)
# Minimum traffic history needed to establish a baseline rate.
MIN_HISTORY = timedelta(days=1)
# Consecutive call intervals are regular if they differ by less than this fraction. For
# independent calls, about one pair of intervals in twenty qualifies by chance.
INTERVAL_TOLERANCE = 0.1


@dataclass(frozen=True)
class DetectionThresholds:
    """Thresholds at which each signal triggers.

    A flood is ``flood_calls`` calls in a window on top of three times the name's baseline, or
    ``max_window_calls`` regardless of the baseline. A name mapped to at least ``shared_uuids``
    uuids is treated as a shared default and is only flagged for a flood relative to its baseline.
    """

    flood_calls: int = 15
    max_window_calls: int = 200
    even_gaps: int = 10
    even_share: float = 0.4
    rival_claims: int = 5
    shared_uuids: int = 10


def build_call_log(writes: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the site's write log and lookup log under the ``API_CALLS`` schema."""
    write_calls = (
        filter_valid_writes(writes)
        .filter(~is_delete())
        .withColumn("kind", F.lit(WRITE))
    )
    write_calls = write_calls.withColumnsRenamed(
        {"write_id": "call_id", "written_at": "called_at"}
    )
    lookup_calls = responses.withColumnsRenamed(
        {"request_id": "call_id", "requested_at": "called_at"}
    )
    return align_to_schema(write_calls, API_CALLS).union(
        align_to_schema(lookup_calls, API_CALLS)
    )


def detect_abnormal_names(
    mapping: Mapping,
    calls: DataFrame,
    thresholds: DetectionThresholds = DetectionThresholds(),
) -> DataFrame:
    """Return ``name_key, score, pattern, reasons`` and the traffic metrics of each flagged name.

    The metrics come from ``compute_name_signals``. The score is the highest ratio of a signal to
    its threshold. The pattern is ``bot``, ``takeover`` or ``bot,takeover``.
    """
    is_personal = F.col("mapped_uuids") < thresholds.shared_uuids
    baseline_threshold = thresholds.flood_calls + 3 * F.col("usual_calls")
    flood_threshold = F.least(
        baseline_threshold, F.when(is_personal, thresholds.max_window_calls)
    )
    steady_threshold = F.greatest(
        F.lit(thresholds.even_gaps), thresholds.even_share * F.col("calls")
    )
    ratios = {
        "flood": F.col("peak_calls") / flood_threshold,
        "steady": F.when(is_personal, F.col("even_gaps") / steady_threshold),
        "rival_claims": F.when(
            is_personal, F.col("rival_claims") / thresholds.rival_claims
        ),
    }
    reasons = [F.when(ratio >= 1, signal) for signal, ratio in ratios.items()]
    patterns = F.array(
        *(
            F.when(ratios[signal] >= 1, pattern)
            for signal, pattern in PATTERN_BY_SIGNAL.items()
        )
    )
    signals = compute_name_signals(mapping, calls)
    return signals.select(
        NAME.key,
        F.greatest(*ratios.values()).alias("score"),
        F.array_join(F.array_distinct(patterns), ",").alias("pattern"),
        F.concat_ws(",", *reasons).alias("reasons"),
        *signals.columns[1:],
    ).filter(F.col("score") >= 1)


def compute_name_signals(mapping: Mapping, calls: DataFrame) -> DataFrame:
    """Compute traffic metrics per name, counting duplicate calls once.

    A lookup by uuid is attributed to the name mapped to that uuid, if there is exactly one.
    ``rival_claims`` counts distinct minutes rather than writes, so client retries are one claim.
    """
    pairs = materialize(mapping.complete().rows.select(*PAIR_KEYS).distinct()).rows
    named_calls = _resolve_call_names(pairs, calls, mapping.spec.fold)
    name_window = SlicedWindow(named_calls, NAME.key, ["called_at", "call"])
    gaps_df = name_window.with_previous(name_window.rows, "called_at", "previous")
    gaps_df = gaps_df.withColumn(
        "gap", micros_between("previous.called_at", "called_at")
    )
    is_regular = F.abs(F.col("gap") - F.col("before.gap")) < INTERVAL_TOLERANCE * F.col(
        "gap"
    )
    history_micros = micros_between(F.min("called_at"), F.max("called_at"))
    baseline_calls = F.when(
        history_micros >= to_micros(MIN_HISTORY),
        F.count("*") / history_micros * to_micros(FLOOD_WINDOW),
    )
    conflict_minute = F.when(
        F.col("unmapped"), bucket_start("called_at", timedelta(minutes=1))
    )
    lagged_gaps_df = name_window.with_previous(gaps_df, "gap", "before")
    totals = lagged_gaps_df.groupBy(NAME.key).agg(
        F.count("*").alias("calls"),
        F.zeroifnull(baseline_calls).alias("usual_calls"),
        F.count_if(is_regular).alias("even_gaps"),
        F.count_distinct(conflict_minute).alias("rival_claims"),
    )

    window_duration, slide_duration = (
        f"{FLOOD_WINDOW.total_seconds() / divisor} seconds" for divisor in (1, 2)
    )
    window_counts = name_window.rows.groupBy(
        NAME.key, F.window("called_at", window_duration, slide_duration)
    ).count()
    peaks = window_counts.groupBy(NAME.key).agg(F.max("count").alias("peak_calls"))
    uuid_counts = pairs.groupBy(NAME.key).agg(F.count("*").alias("mapped_uuids"))
    return (
        totals.join(peaks, NAME.key)
        .join(uuid_counts, NAME.key, "left")
        .fillna({"mapped_uuids": 0})
        .withColumn("rival_claims", F.expr("if(mapped_uuids > 0, rival_claims, 0)"))
    )


def evaluate_detection(
    flagged: DataFrame, reviews: DataFrame, normalize: KeyNormalizer = F.lower
) -> DataFrame:
    """Count reviewed ``names`` by their latest staff ``verdict``, and how many were ``flagged``.

    ``same_pattern`` counts the names whose detected pattern includes the verdict.
    """
    keyed_reviews = reviews.withColumn(NAME.key, normalize(F.col("name"))).dropna(
        subset=[NAME.key, "verdict"]
    )
    verdicts = latest_per_key(keyed_reviews, [NAME.key], ["reviewed_at", "review_id"])
    return (
        verdicts.join(flagged, NAME.key, "left")
        .groupBy("verdict")
        .agg(
            F.count("*").alias("names"),
            F.count("pattern").alias("flagged"),
            F.count_if(F.col("pattern").contains(F.col("verdict"))).alias(
                "same_pattern"
            ),
        )
    )


def _resolve_call_names(
    pairs: DataFrame, calls: DataFrame, normalize: KeyNormalizer
) -> DataFrame:
    """Return ``name_key, call, called_at`` and whether the call writes an ``unmapped`` pair."""
    kind = F.col("kind")
    lookup_key = F.col("lookup_key")
    key_cols = (
        normalize(
            F.when(kind == WRITE, F.col(side.kind)).when(kind == side.kind, lookup_key)
        ).alias(side.key)
        for side in (NAME, UUID)
    )
    keyed_calls = calls.select(
        F.struct("call_id", "kind").alias("call"), "called_at", *key_cols
    )
    keyed_calls = materialize(keyed_calls.distinct()).rows
    unique_name = F.when(F.count("*") == 1, F.min(NAME.key)).alias("owner")
    with_owner = lookup_join(
        keyed_calls,
        pairs.groupBy(UUID.key).agg(unique_name),
        [UUID.key],
        "left",
        "call",
    )
    with_known_flag = lookup_join(
        with_owner,
        pairs.withColumn("known", F.lit(True)),
        PAIR_KEYS,
        "left",
        "call",
        keyed_calls,
    )
    is_unmapped = (
        (F.col("call.kind") == WRITE) & F.isnotnull(UUID.key) & F.isnull("known")
    )
    resolved_name = F.coalesce(NAME.key, "owner").alias(NAME.key)
    return with_known_flag.select(
        resolved_name, "call", "called_at", is_unmapped.alias("unmapped")
    ).dropna()
