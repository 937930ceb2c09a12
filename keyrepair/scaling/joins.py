"""Joins that keep partitions balanced when the join keys are skewed.

Aggregations need no skew handling, since Spark partially aggregates a hot key before the shuffle.
Joins do, and adaptive query execution doesn't split a skewed join with an aggregate on one side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COL = "_salt"
_SALT_COUNT_COL = "_salts"

# A hot key gets one salt per sampled row, so each salt bucket holds about 100 rows. Buckets this
# small balance across any number of partitions, and replication adds about 1% to the key's rows.
SAMPLE_ONE_IN = 100
MIN_SALTS = 8
MAX_SALTS = 1_000_000
# Limits the broadcast list of hot keys. Any key cut off has under 1/10,000 of the sample.
MAX_HOT_KEYS = 10_000
# Limits the size of the broadcast Bloom filter, which has one row per non-zero 64-bit word.
BLOOM_FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total size of the inputs to ``df`` is within Spark's broadcast threshold.

    This bounds the size of ``df`` itself as long as it has at most about one row per input row.
    Inputs of unknown size are treated as too large.
    """
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (java_leaves.apply(index) for index in range(java_leaves.size()))
    sizes = {leaf.semanticHash(): leaf.stats().sizeInBytes() for leaf in leaves}
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return sum(sizes.values()) <= sql_conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is known to fit; otherwise let Spark pick the join strategy."""
    return F.broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has one row per key.

    Broadcasts ``lookup_df`` if it is small; otherwise uses ``salted_join`` (see it for arguments).
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, spread_by, sample_from)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread their rows across tasks.

    Matching rows of ``right_df`` are replicated once per salt; cold keys are not replicated.
    ``spread_by`` is a column that identifies rows within a key. Hot keys are detected in
    ``sample_from``, if given: a table with the same keys that is cheaper to scan than ``left_df``.
    """
    hot_keys_df = find_hot_keys(
        left_df if sample_from is None else sample_from, keys, spread_by
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(_SALT_COUNT_COL) - 1))
    replicated_df = (
        _with_salt_count(right_df, hot_keys_df, keys)
        .withColumn(SALT_COL, all_salts)
        .drop(_SALT_COUNT_COL)
    )
    return (
        with_salt(left_df, hot_keys_df, keys, spread_by)
        .join(replicated_df, [*keys, SALT_COL], how)
        .drop(SALT_COL)
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows where it definitely isn't.

    This avoids shuffling wide rows for a join that few of them match. The false positive rate is
    about 5% at eight million keys and rises beyond that; there are no false negatives.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(BLOOM_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, {key}))" for seed in range(3))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop(*bloom_df.columns)
        for cond in (might_match, ~might_match)
    )
    return candidates_df, unmatched_df


def is_sampled(spread_by: str) -> Column:
    return F.xxhash64(spread_by) < -(2**63) + 2**64 // SAMPLE_ONE_IN


def find_hot_keys(df: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    """Return the most frequent keys, including null, with the salt count for each.

    Sampling is hash-based and ties are broken by key, so the result is deterministic across both
    sides of a join and across task retries.
    """
    salt_count = F.least("count", F.lit(MAX_SALTS))
    return (
        df.filter(is_sampled(spread_by))
        .groupBy(*keys)
        .count()
        .filter(F.col("count") >= MIN_SALTS)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, salt_count.cast("int").alias(_SALT_COUNT_COL))
    )


def with_salt(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Add ``SALT_COL``: zero for cold keys, uniformly distributed for keys in ``hot_keys_df``."""
    salt = F.pmod(F.hash(spread_by), F.col(_SALT_COUNT_COL))
    return (
        _with_salt_count(df, hot_keys_df, keys)
        .withColumn(SALT_COL, salt)
        .drop(_SALT_COUNT_COL)
    )


def _with_salt_count(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(hot_key)) for key, hot_key in key_aliases.items()
    ]
    return (
        df.join(
            F.broadcast(hot_keys_df.withColumnsRenamed(key_aliases)),
            join_condition,
            "left",
        )
        .withColumn(_SALT_COUNT_COL, F.coalesce(_SALT_COUNT_COL, F.lit(1)))
        .drop(*key_aliases.values())
    )
