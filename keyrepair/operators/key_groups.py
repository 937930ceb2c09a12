"""Add duplicate statistics for each row's name, uuid or pair. Most operators build on this step.

For each key ``kind``, a row gets ``<kind>_rows`` (the number of rows with its key),
``<kind>_first`` (their lowest id) and ``<kind>_partners`` (their distinct count of the other key).
All are null unless the key is duplicated. ``rows`` must be all of ``mapping.rows``, optionally with
extra columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import NAME, PAIR_KEYS, UUID, Mapping, KeySide
from keyrepair.scaling.groups import DistinctCount, Aggregates, with_group_aggregates


def key_aggregates(side: KeySide) -> Aggregates:
    return {
        f"{side.kind}_rows": F.count("*"),
        f"{side.kind}_first": F.min("id"),
        f"{side.kind}_partners": DistinctCount(side.partner_key),
    }


def with_key_stats(
    mapping: Mapping, rows: DataFrame, side: KeySide, **more: Column
) -> DataFrame:
    """Add the statistics for one key, plus any aggregates in ``more`` over the same group."""
    aggregates = key_aggregates(side)
    hot_groups = (
        None
        if more
        else _get_saved_hot_groups(mapping, side.kind, [side.key], aggregates)
    )
    return with_group_aggregates(
        rows, [side.key], aggregates | more, table=mapping.rows, hot_groups=hot_groups
    )


def with_pair_stats(mapping: Mapping, rows: DataFrame) -> DataFrame:
    """Add ``pair_rows`` and ``pair_first``."""
    aggregates = {"pair_rows": F.count("*"), "pair_first": F.min("id")}
    hot_groups = _get_saved_hot_groups(mapping, "pair", PAIR_KEYS, aggregates)
    return with_group_aggregates(
        rows, PAIR_KEYS, aggregates, table=mapping.rows, hot_groups=hot_groups
    )


def rows_with_key_stats(mapping: Mapping) -> DataFrame:
    """Return ``mapping.rows`` with statistics for both keys. Spark prunes any that are unused."""
    return with_key_stats(mapping, with_key_stats(mapping, mapping.rows, NAME), UUID)


def repeats(side: KeySide) -> Column:
    return F.col(f"{side.kind}_rows").isNotNull()


def in_conflict(side: KeySide) -> Column:
    """Return whether the row's key has multiple distinct partners."""
    return F.zeroifnull(f"{side.kind}_partners") > 1


def is_first(side: KeySide) -> Column:
    """Return whether the row has the lowest id for its key."""
    return F.coalesce(f"{side.kind}_first", "id") == F.col("id")


def _get_saved_hot_groups(
    mapping: Mapping, kind: str, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame | None:
    if mapping.hot_groups is None:
        return None
    saved_columns = ("count", "min_id", "unique_count")
    stat_columns = (
        F.col(column).alias(alias) for column, alias in zip(saved_columns, aggregates)
    )
    return mapping.hot_groups.filter(F.col("kind") == kind).select(*keys, *stat_columns)
