"""Find keys that occur in more than one row.

A *duplicate key* is any key with multiple rows. A *true conflict* is a key with multiple distinct
partners: a name with multiple uuids, or a uuid with multiple names. Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.functions.frames import tagged_union, union_all
from keyrepair.mapping import (
    KIND_AND_KEY,
    NAME,
    PAIR_KEYS,
    UUID,
    Mapping,
    KeySide,
    unpivot_normalized_keys,
    unpivot_raw_keys,
)
from keyrepair.operators.key_groups import repeats, with_key_stats, with_pair_stats


def key_group_stats(mapping: Mapping) -> DataFrame:
    """Return one row of statistics per duplicate name, uuid and pair, using a single scan."""
    pairs = mapping.rows.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("rows"), F.min("id").alias("id")
    )
    has_name = F.col(NAME.key).isNotNull()
    has_uuid = F.col(UUID.key).isNotNull()
    kinds = F.array(
        F.when(has_name, NAME.kind),
        F.when(has_uuid, UUID.kind),
        F.when(has_name & has_uuid & (F.col("rows") > 1), "pair"),
    )
    kind = F.col("kind")
    return (
        pairs.select(
            "*", (has_name & has_uuid).alias("complete"), F.explode(kinds).alias("kind")
        )
        .filter(kind.isNotNull())
        .groupBy(
            kind,
            F.when(kind != UUID.kind, F.col(NAME.key)).alias(NAME.key),
            F.when(kind != NAME.kind, F.col(UUID.key)).alias(UUID.key),
        )
        .agg(
            F.sum("rows").alias("count"),
            F.count_if("complete").alias("unique_count"),
            F.min("id").alias("min_id"),
        )
        .filter(F.col("count") > 1)
    )


def find_duplicate_rows(mapping: Mapping) -> DataFrame:
    """Return ``id, uuid, name, count`` for all rows of each duplicate pair, including the first."""
    pair_count = F.col("pair_rows")
    rows = with_pair_stats(mapping, mapping.rows).filter(pair_count.isNotNull())
    return rows.select("id", "uuid", "name", pair_count.alias("count"))


def find_conflicts_by_key(mapping: Mapping, side: KeySide) -> DataFrame:
    """Return rows with a duplicate key on ``side``, with its ``count`` and ``unique_count``."""
    rows = with_key_stats(mapping, mapping.rows, side).filter(repeats(side))
    return rows.select(
        "id",
        side.kind,
        side.partner,
        F.col(f"{side.kind}_rows").alias("count"),
        F.col(f"{side.kind}_partners").alias("unique_count"),
    )


def build_conflict_reports(mapping: Mapping) -> tuple[DataFrame, DataFrame]:
    """Return the ``find_conflicts_by_key`` reports for name and for uuid."""
    return find_conflicts_by_key(mapping, NAME), find_conflicts_by_key(mapping, UUID)


def find_true_conflicts(name_report: DataFrame, uuid_report: DataFrame) -> DataFrame:
    """Return rows of both reports whose key has multiple partners, tagged with the key ``kind``."""
    return (
        tagged_union("kind", {NAME.kind: name_report, UUID.kind: uuid_report})
        .filter(F.col("unique_count") > 1)
        .select("kind", "id", "name", "uuid", "unique_count")
    )


def get_affected_keys(*reports: DataFrame) -> DataFrame:
    """Return the distinct raw keys of the reported rows, nulls included, as ``kind, key_value``."""
    rows = union_all(report.select("name", "uuid") for report in reports)
    return unpivot_raw_keys(rows).select(KIND_AND_KEY).distinct()


def find_conflict_overlap(name_report: DataFrame, uuid_report: DataFrame) -> DataFrame:
    """Return the raw key values that occur in true conflicts both by name and by uuid.

    Such conflicts form chains, where keeping the lowest ids can delete every row of a key.
    """
    conflicts = find_true_conflicts(name_report, uuid_report).withColumnRenamed(
        "kind", "direction"
    )
    in_name_conflict = F.col("direction") == NAME.kind
    return (
        unpivot_raw_keys(conflicts, "direction")
        .groupBy(KIND_AND_KEY)
        .agg(
            (F.bool_or(in_name_conflict) & F.bool_or(~in_name_conflict)).alias(
                "in_both"
            )
        )
        .filter("in_both")
        .select(KIND_AND_KEY)
    )


def top_repeated_keys(mapping: Mapping, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` duplicate names and uuids by row count, breaking ties by lowest id.

    Spark limits each task's groups to ``top_n`` before shuffling them for the ranking.
    """
    rank_window = Window.partitionBy("kind").orderBy(F.desc("count"), "min_id")
    total_rows = mapping.rows.agg(F.count("*")).scalar()
    return (
        unpivot_normalized_keys(mapping.rows, "id")
        .groupBy(KIND_AND_KEY)
        .agg(
            F.count("*").alias("count"),
            F.count_distinct("partner").alias("unique_count"),
            F.min("id").alias("min_id"),
        )
        .filter(F.col("count") > 1)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .withColumn("share", F.col("count") / total_rows)
        .select("kind", "rank", "key_value", "count", "unique_count", "share")
    )
