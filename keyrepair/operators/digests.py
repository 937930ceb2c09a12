"""Digests for detecting whether rows have changed, and in which id ranges.

A digest is the sum of the rows' 64-bit hashes. It is independent of row order and partitioning,
and each task computes a partial sum before the shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructField, VariantType

from keyrepair.mapping import Mapping
from keyrepair.scaling.joins import split_by_bloom_filter
from keyrepair.scaling.scratch import materialize

# Ids are unique, so a range holds at most 1,024 rows.
RANGE_BITS = 10


def short_hash(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def table_digest(rows: DataFrame) -> str:
    """Return a digest of the table's column names and rows, independent of the order of either."""
    totals = rows.agg(F.count("*"), _sum_row_hashes(_hashable_columns(rows))).first()
    return short_hash(sorted(rows.columns), *totals)


def compute_range_digests(mapping: Mapping) -> DataFrame:
    """Return ``id_range, row_count, digest`` for each non-empty id range, hashing all columns."""
    row_id, values = _id_and_values(mapping)
    return mapping.table.groupBy(
        F.shiftright(row_id, RANGE_BITS).alias("id_range")
    ).agg(
        F.count("*").alias("row_count"),
        _sum_row_hashes(values | {"": row_id}).alias("digest"),
    )


def find_changed_ranges(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    """Return ``first_id, last_id, old_rows, new_rows`` for each id range where two tables differ.

    Only the output of ``compute_range_digests`` is needed, so the tables can be on different
    clusters.
    """
    old, new = (
        digests.select("id_range", F.struct("row_count", "digest").alias(label))
        for label, digests in (("old", old_digests), ("new", new_digests))
    )
    first_id = F.shiftleft("id_range", RANGE_BITS)
    return (
        old.join(new, "id_range", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            first_id.alias("first_id"),
            (first_id + (2**RANGE_BITS - 1)).alias("last_id"),
            *(
                F.zeroifnull(f"{side}.row_count").alias(f"{side}_rows")
                for side in ("old", "new")
            ),
        )
    )


def find_new_or_changed_rows(
    current: Mapping, baseline: Mapping, expected_digests: DataFrame
) -> DataFrame:
    """Return ``id, change, changed_columns`` for current rows with no exact match in ``baseline``.

    ``expected_digests`` is the output of ``compute_range_digests`` for the baseline rows that are
    expected to still be current. Only ranges whose digests differ are compared row by row. The
    change is ``added`` or ``edited``. Strings are compared exactly, and a column missing from one
    table is treated as null there.
    """
    changed_ranges = materialize(
        compute_range_digests(current).join(
            expected_digests, expected_digests.columns, "left_anti"
        )
    )
    column_names = list(_id_and_values(current)[1] | _id_and_values(baseline)[1])

    def select_candidate_rows(mapping: Mapping, label: str) -> DataFrame:
        row_id, values = _id_and_values(mapping)
        fields = (
            values.get(name, F.lit(None)).alias(f"at{index}")
            for index, name in enumerate(column_names)
        )
        rows = mapping.table.select(
            row_id.alias("id"),
            F.shiftright(row_id, RANGE_BITS).alias("id_range"),
            F.struct(*fields).alias(label),
        )
        if not changed_ranges.size:
            return rows.limit(0)
        candidate_rows, _ = split_by_bloom_filter(rows, changed_ranges.rows, "id_range")
        return candidate_rows

    is_added = F.isnull("old")
    changed_columns = (
        F.when(~F.col(f"new.at{index}").eqNullSafe(F.col(f"old.at{index}")), name)
        for index, name in enumerate(column_names)
    )
    return (
        select_candidate_rows(current, "new")
        .join(select_candidate_rows(baseline, "old"), "id", "left")
        .select(
            "id",
            F.when(is_added, "added").otherwise("edited").alias("change"),
            F.when(~is_added, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def _id_and_values(mapping: Mapping) -> tuple[Column, dict[str, Column]]:
    values = _hashable_columns(mapping.table.drop(mapping.spec.id))
    return F.col(mapping.spec.id).cast("long"), values


def _hashable_columns(rows: DataFrame) -> dict[str, Column]:
    """Return each column as a hashable expression that is unaffected by collation."""

    def to_hashable(field: StructField) -> Column:
        value = F.col("`{}`".format(field.name.replace("`", "``")))
        if isinstance(field.dataType, StringType):
            return value.cast(StringType())
        is_primitive = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        return value if is_primitive else F.to_json(value)

    return {field.name: to_hashable(field) for field in rows.schema}


def _sum_row_hashes(values: dict[str, Column]) -> Column:
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent null column.
    hash_inputs = (
        part
        for name in sorted(values)
        for part in (F.isnull(values[name]), values[name])
    )
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(28)"))
