"""Skew-tolerant group aggregates, added to every row with a single shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.functions.keys import all_not_null
from keyrepair.scaling.joins import fits_broadcast, find_hot_keys

_GROUP_SIZE_COL = "_group_size"


@dataclass(frozen=True)
class DistinctCount:
    """A distinct count of a column, which Spark does not support as a window function."""

    column: str


Aggregates = dict[str, Column | DistinctCount]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Aggregates,
    spread_by: str = "id",
    table: DataFrame | None = None,
    hot_groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``aggregates``, each a single aggregate function, computed per group of ``keys``.

    The results are null for null keys and single-row groups. ``table``, if given, has the same
    rows as ``df`` and is cheaper to scan. ``spread_by`` identifies rows within a group.

    For a small table, all group aggregates are broadcast. For a large table, only a bounded number
    of hot groups are pre-aggregated and broadcast. Their rows are then spread across all tasks,
    while the remaining groups, all small, are aggregated with a window. ``hot_groups``, if given,
    holds the precomputed keys and aggregates of the hot groups, which saves two scans.
    """
    keys = list(keys)
    table = df if table is None else table
    if fits_broadcast(table):
        joined_df = df.join(
            F.broadcast(_aggregate_groups(table, keys, aggregates)), keys, "left"
        )
        return joined_df.select(*df.columns, *aggregates)

    if hot_groups is None:
        hot_rows_df = table.join(
            F.broadcast(find_hot_keys(table, keys, spread_by)), keys, "left_semi"
        )
        hot_groups = _aggregate_groups(hot_rows_df, keys, aggregates)
    joined_df = df.join(
        F.broadcast(hot_groups.withColumn("_hot", F.lit(True))), keys, "left"
    )
    is_hot_or_null = F.col("_hot").isNotNull() | ~all_not_null(keys)
    joined_df = joined_df.withColumn(
        "_scatter", F.when(is_hot_or_null, F.col(spread_by))
    )
    window = Window.partitionBy(*keys, "_scatter")
    in_cold_group = ~is_hot_or_null & (F.count("*").over(window) > 1)

    agg_columns = []
    for name, agg in aggregates.items():
        if isinstance(agg, DistinctCount):
            value = F.col(agg.column)
            rank = F.dense_rank().over(window.orderBy(value.asc_nulls_last()))
            joined_df = joined_df.withColumn(f"_rank_{name}", rank)
            agg = F.max(F.when(value.isNotNull(), F.col(f"_rank_{name}")).otherwise(0))
        agg_columns.append(
            F.when(in_cold_group, agg.over(window)).otherwise(F.col(name)).alias(name)
        )
    return joined_df.select(*df.columns, *agg_columns)


def _aggregate_groups(
    df: DataFrame, keys: list[str], aggregates: Aggregates
) -> DataFrame:
    agg_exprs = (
        (F.count_distinct(agg.column) if isinstance(agg, DistinctCount) else agg).alias(
            name
        )
        for name, agg in aggregates.items()
    )
    return (
        df.filter(all_not_null(keys))
        .groupBy(keys)
        .agg(F.count("*").alias(_GROUP_SIZE_COL), *agg_exprs)
        .filter(F.col(_GROUP_SIZE_COL) > 1)
    )
