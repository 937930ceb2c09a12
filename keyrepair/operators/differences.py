"""Diff two snapshots of a table, or reconcile actual results with expected ones.

Id lists are compared as bitmaps of 64 consecutive ids each, which every task builds before the
shuffle. Dense ids then shuffle a fraction of the bytes, while sparse ids shuffle about 50% more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import Mapping
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize

WORD_BITS = 6


def removed_ids(before: Mapping, after: Mapping) -> DataFrame:
    """Return each ``id`` that is in ``before`` but not in ``after``."""
    bitmaps = _build_bitmaps(_union_with_weights(before.rows, after.rows))
    return _explode_bitmap_ids(bitmaps, F.expr("ours & ~theirs")).select("id")


def find_deletion_mismatches(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return ``id, side`` where two id lists differ: ``expected_only`` or ``actual_only``.

    The lists are compared as multisets, so an id duplicated in one of them is also a mismatch. A
    bitmap word with more entries than set bits contains duplicates, and only the ids in such words
    are counted individually.
    """
    entries = _union_with_weights(expected, actual)
    has_duplicates = F.col("entries") > F.bit_count("ours") + F.bit_count("theirs")
    candidate_words = materialize(
        _build_bitmaps(entries).filter(has_duplicates | F.expr("ours <> theirs"))
    )

    sign = F.when(F.bit_get("ours", "bit") == 1, 1).otherwise(-1).alias("surplus")
    unmatched = _explode_bitmap_ids(
        candidate_words.rows.filter(~has_duplicates), F.expr("ours ^ theirs")
    )
    count_diffs = unmatched.select("id", sign)
    if (
        candidate_words.size
        and not (
            words_with_duplicates := candidate_words.rows.filter(has_duplicates)
        ).isEmpty()
    ):
        net_counts = (
            lookup_join(entries, words_with_duplicates, ["word"], "left_semi")
            .groupBy("id")
            .sum("weight")
        )
        count_diffs = count_diffs.union(net_counts).filter("surplus <> 0")
    side = F.when(F.col("surplus") > 0, "expected_only").otherwise("actual_only")
    return count_diffs.select("id", side.alias("side"))


def _union_with_weights(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both id lists with ``weight`` 1 and -1. A null id maps to word 0 but sets no bit."""
    entries = left.select("id", F.lit(1).alias("weight")).union(
        right.select("id", F.lit(-1))
    )
    return entries.withColumn("word", F.zeroifnull(F.shiftright("id", WORD_BITS)))


def _build_bitmaps(entries: DataFrame) -> DataFrame:
    """Aggregate each ``word`` into ``ours`` and ``theirs`` bitmaps and a total ``entries`` count."""
    bit_mask = F.zeroifnull(F.expr(f"shiftleft(1L, int(id & {2**WORD_BITS - 1}))"))
    return entries.groupBy("word").agg(
        F.bit_or(F.when(F.col("weight") > 0, bit_mask).otherwise(0)).alias("ours"),
        F.bit_or(F.when(F.col("weight") < 0, bit_mask).otherwise(0)).alias("theirs"),
        F.count("*").alias("entries"),
    )


def _explode_bitmap_ids(bitmaps: DataFrame, bits: Column) -> DataFrame:
    """Return one row per set bit in ``bits``, with its ``bit`` position and ``id``."""
    return (
        bitmaps.filter(bits != 0)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(2**WORD_BITS - 1))))
        .filter(F.bit_get(bits, "bit") == 1)
        .withColumn("id", F.shiftleft("word", WORD_BITS) + F.col("bit"))
    )


def snapshot_diff(old: Mapping, new: Mapping) -> DataFrame:
    """Return the ids that were ``removed``, ``added`` or ``changed``, comparing raw key values."""

    def select_key_struct(label: str, mapping: Mapping) -> DataFrame:
        keys = F.struct(
            F.col("name").alias(f"{label}_name"), F.col("uuid").alias(f"{label}_uuid")
        )
        return mapping.rows.select("id", keys.alias(label))

    old_keys, new_keys = F.col("old"), F.col("new")
    change_type = (
        F.when(new_keys.isNull(), "removed")
        .when(old_keys.isNull(), "added")
        .otherwise("changed")
    )
    return (
        select_key_struct("old", old)
        .join(select_key_struct("new", new), "id", "full")
        .filter(~old_keys.eqNullSafe(new_keys))
        .select("id", change_type.alias("change"), "old.*", "new.*")
    )


def find_missing_rows(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the ``rows`` with no identical row in ``other``, using null-safe equality."""
    left = rows.alias("ours")
    right = other.alias("theirs")
    join_conditions = [
        F.col(f"ours.`{name}`").eqNullSafe(F.col(f"theirs.`{name}`"))
        for name in rows.columns
    ]
    return left.join(right, join_conditions, "left_anti")
