"""Check unique constraints, which file-based tables can't declare. Duplicate nulls are allowed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.errors import InvalidIdsError, DuplicateKeyError, raise_if_not_empty
from keyrepair.functions.keys import all_not_null
from keyrepair.mapping import KIND_AND_KEY, Mapping, unpivot_normalized_keys
from keyrepair.scaling.joins import broadcast_if_small, lookup_join


def key_counts(mapping: Mapping) -> DataFrame:
    """Return ``kind, key_value, count`` for every normalized name and uuid."""
    return unpivot_normalized_keys(mapping.rows).groupBy(KIND_AND_KEY).count()


def find_unique_violations(mapping: Mapping) -> DataFrame:
    """Return the ``key_counts`` rows that violate the unique constraint on name or uuid."""
    return key_counts(mapping).filter(F.col("count") > 1)


def require_unique_keys(mapping: Mapping) -> None:
    raise_if_not_empty(
        find_unique_violations(mapping), DuplicateKeyError, "keys repeat"
    )


def require_sound_ids(table: DataFrame, id_column: str) -> None:
    """Raise ``InvalidIdsError`` if the table has null or duplicate ids."""
    id_counts = table.groupBy(F.col(id_column).alias("id")).count()
    invalid_ids = id_counts.filter(F.col("id").isNull() | (F.col("count") > 1))
    raise_if_not_empty(invalid_ids, InvalidIdsError, f"{id_column} is null or repeated")


def find_composite_key_violations(
    table: DataFrame, keys: Sequence[str], partner_column: str
) -> DataFrame:
    """Return each duplicate combination of ``keys`` in any table, even one without row ids.

    ``unique_count`` counts the distinct values of ``partner_column``, which distinguishes true
    conflicts from plain duplicates.
    """
    return (
        table.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("count"),
            F.count_distinct(partner_column).alias("unique_count"),
        )
        .filter(F.col("count") > 1)
    )


def find_duplicate_groups(
    table: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Return the ``kept_id`` and ``removed`` count for each duplicate combination of ``keys``."""
    return (
        table.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.min(id_column).alias("kept_id"), (F.count("*") - 1).alias("removed"))
        .filter(F.col("removed") > 0)
    )


def deduplicate_by_groups(
    table: DataFrame, duplicate_groups: DataFrame, id_column: str, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate ``table``, keeping the ``kept_id`` row of each ``find_duplicate_groups`` group."""
    kept_ids = duplicate_groups.select(*keys, F.col("kept_id").alias("_kept_id"))
    return (
        lookup_join(table, kept_ids, keys, "left", spread_by=id_column)
        .filter(F.col("_kept_id").isNull() | (F.col("_kept_id") == F.col(id_column)))
        .select(*table.columns)
    )


def find_existing_keys(mapping: Mapping, lookup_keys: DataFrame) -> DataFrame:
    """Return the distinct ``lookup_keys`` (``kind, key_value``) that exist in the mapping.

    If they are small enough to broadcast, the mapping is filtered during the scan and very little
    is shuffled.
    """
    mapping_keys = unpivot_normalized_keys(mapping.rows).select(KIND_AND_KEY).distinct()
    return mapping_keys.join(
        broadcast_if_small(lookup_keys.select(KIND_AND_KEY)), KIND_AND_KEY, "left_semi"
    )


def find_load_violations(mapping: Mapping, inserts: DataFrame) -> DataFrame:
    """Return ``write_id, kind, key_value, reason`` for each key that blocks loading ``inserts``.

    The reason is ``in_table`` if the mapping has the key, otherwise ``in_batch`` if another insert
    has it. Duplicates that exist only within the mapping do not block the load.
    """
    claims = unpivot_normalized_keys(inserts, "write_id")
    claim_counts = claims.groupBy(KIND_AND_KEY).count()
    existing_keys = find_existing_keys(mapping, claim_counts).withColumn(
        "taken", F.lit(True)
    )
    reason = F.when(F.col("taken"), "in_table").when(F.col("count") > 1, "in_batch")
    violating_keys = (
        claim_counts.join(existing_keys, KIND_AND_KEY, "left")
        .select(*KIND_AND_KEY, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    violations = lookup_join(claims, violating_keys, KIND_AND_KEY, spread_by="write_id")
    return violations.select("write_id", *KIND_AND_KEY, "reason")
