"""Estimates that shuffle sketches instead of keys. Used to size jobs, never to decide deletions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import tagged_union
from keyrepair.functions.keys import all_not_null, hash_to_unit_interval
from keyrepair.mapping import NAME, PAIR_KEYS, UUID, Mapping, unpivot_normalized_keys

KEY_COLUMNS_BY_KIND = {
    NAME.kind: (NAME.key,),
    UUID.kind: (UUID.key,),
    "pair": PAIR_KEYS,
}

# Sketches are merged in two stages so that no single task receives the sketches of all input tasks.
TASKS_PER_MERGE = 256
HLL_LOG_REGISTERS = 16  # Gives a standard error of 0.4%.
SAMPLED_KEYS = 300_000  # Gives a standard error below 0.2% of the union size.

# The error of a frequent-items sketch that tracks m keys is below this factor times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_key_cardinality(mappings: dict[str, Mapping]) -> DataFrame:
    """Return the exact ``row_count`` and a ``distinct_estimate`` per table and key kind."""
    counts = {
        name: _approx_count_distinct(_hash_keys(mapping))
        for name, mapping in mappings.items()
    }
    return tagged_union("table_name", counts)


def estimate_shared_keys(first: Mapping, second: Mapping) -> DataFrame:
    """Estimate the union and intersection sizes of the two mappings' keys, per key kind.

    Keys whose hash falls below a threshold are compared exactly, so both mappings sample the same
    keys. A first pass sets the threshold so that about ``SAMPLED_KEYS`` keys are sampled.
    """
    hashes = tagged_union(
        "table", {"first": _hash_keys(first), "second": _hash_keys(second)}
    )
    sample_rate = SAMPLED_KEYS / F.greatest("distinct_estimate", F.lit(SAMPLED_KEYS))
    rates_by_kind = _approx_count_distinct(hashes).select(
        "kind", sample_rate.alias("rate")
    )
    in_first = F.col("table") == "first"
    sample_counts = (
        hashes.unpivot("table", list(KEY_COLUMNS_BY_KIND), "kind", "hash")
        .join(F.broadcast(rates_by_kind), "kind")
        .filter(hash_to_unit_interval(F.col("hash")) <= F.col("rate"))
        .groupBy("kind", "hash")
        .agg((F.bool_or(in_first) & F.bool_or(~in_first)).alias("in_both"))
        .groupBy("kind")
        .agg(F.count("*").alias("union"), F.count_if("in_both").alias("shared"))
    )
    estimates = (
        (F.zeroifnull(count_column) / F.col("rate"))
        .cast("long")
        .alias(f"{count_column}_estimate")
        for count_column in ("union", "shared")
    )
    return rates_by_kind.join(sample_counts, "kind", "left").select("kind", *estimates)


def estimate_frequent_keys(mapping: Mapping, min_share: float = 0.005) -> DataFrame:
    """Return ``kind, key_value, count_estimate`` for the most frequent keys (heavy hitters).

    Every key with at least ``min_share`` of its kind's rows is reported, and none with less than
    half of that. Each estimate is within a quarter of ``min_share`` of the true value.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    share_threshold = min_share * 3 / 4
    max_candidates = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {max_candidates})"
    )
    return (
        unpivot_normalized_keys(mapping.rows)
        .groupBy("kind", _merge_group())
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("kind")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("kind", "rows", F.inline("top"))
        .filter(F.col("count") >= share_threshold * F.col("rows"))
        .select(
            "kind",
            F.col("item").alias("key_value"),
            F.col("count").alias("count_estimate"),
        )
    )


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE)


def _hash_keys(mapping: Mapping) -> DataFrame:
    """Return one column per kind in ``KEY_COLUMNS_BY_KIND``, holding the row's key hash or null."""
    return mapping.rows.select(
        [
            F.when(all_not_null(keys), F.xxhash64(*keys)).alias(kind)
            for kind, keys in KEY_COLUMNS_BY_KIND.items()
        ]
    )


def _approx_count_distinct(hashes: DataFrame) -> DataFrame:
    """Return ``kind, row_count, distinct_estimate`` for all three kinds, even for empty input."""
    partial_aggregates = hashes.groupBy(_merge_group()).agg(
        *(F.count(kind).alias(f"{kind}_rows") for kind in KEY_COLUMNS_BY_KIND),
        *(
            F.hll_sketch_agg(kind, HLL_LOG_REGISTERS).alias(kind)
            for kind in KEY_COLUMNS_BY_KIND
        ),
    )
    totals = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.zeroifnull(F.sum(f"{kind}_rows")).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg(kind)).alias("distinct_estimate"),
        )
        for kind in KEY_COLUMNS_BY_KIND
    )
    return partial_aggregates.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )
