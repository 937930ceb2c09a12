"""Order-dependent columns, computed without shuffling a whole group or table to one task.

Rows are range-partitioned into slices: contiguous, similarly sized ranges of the sort order.
Windows run within each slice, and one summary row per slice carries state across the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.tables import parquet_compression_options

SLICE_COL = "_slice"
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
ROW_BITS = 33


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    values = F.struct(*(col_name for col_name in rows.columns if col_name not in keys))
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def assign_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``SLICE_COL``, a range partition ID that is non-decreasing in ``order``.

    Range boundaries are randomly sampled, so the result is materialized to keep reads consistent.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(SLICE_COL, F.spark_partition_id())
    ).rows


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, which must have no ties.

    Each slice is sorted and numbered as it is written, so the rows are shuffled only once.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    local_row_number = F.monotonically_increasing_id() % 2**ROW_BITS + 1
    numbered_df = sorted_df.withColumns(
        {SLICE_COL: F.spark_partition_id(), output_col: local_row_number}
    )
    sliced_df = materialize(
        numbered_df, parquet_compression_options(rows.sparkSession)
    ).rows
    return sliced_df.join(
        F.broadcast(_compute_slice_offsets(sliced_df, [SLICE_COL])), SLICE_COL
    ).select(*rows.columns, (F.col("_before") + F.col(output_col)).alias(output_col))


def number_rows_across_slices(
    rows: DataFrame, slice_keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number across slices. Only per-slice counts are collected to the driver."""
    local_row_number = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order)
    )
    return (
        rows.withColumn(output_col, local_row_number)
        .join(
            broadcast_if_small(_compute_slice_offsets(rows, slice_keys)),
            list(slice_keys),
        )
        .select(*rows.columns, (F.col("_before") + F.col(output_col)).alias(output_col))
    )


def _compute_slice_offsets(rows: DataFrame, slice_keys: Sequence[str]) -> DataFrame:
    sizes = rows.groupBy(*slice_keys).agg(F.count("*").alias("_size")).toArrow()
    sizes = sizes.sort_by([(key, "ascending") for key in slice_keys])
    preceding_counts = pc.subtract(pc.cumulative_sum(sizes["_size"]), sizes["_size"])
    offsets = sizes.drop_columns("_size").append_column("_before", preceding_counts)
    return rows.sparkSession.createDataFrame(offsets)


class SlicedWindow:
    """Skew-tolerant ``lag``, ``lead`` and running counts over groups of any size.

    Each method takes the ``rows`` attribute, or any subset of it, and adds one column.
    ``group_col`` must not contain nulls, and ``order`` must have no ties within a group.
    """

    def __init__(self, rows: DataFrame, group_col: str, order: Sequence[str]):
        self.rows = assign_range_slices(rows, [group_col, *order])
        self._group = group_col
        self._order = F.struct(*order)
        self._within = Window.partitionBy(group_col, SLICE_COL).orderBy(*order)
        self._across = Window.partitionBy(group_col).orderBy(SLICE_COL)
        # Only the last group in a slice can continue into the next slice.
        self._cut_groups = (
            self.rows.groupBy(SLICE_COL)
            .agg(F.max(group_col).alias(group_col))
            .select(group_col)
        )

    def with_previous(
        self, rows: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the previous row's ``input_col`` as a struct; null for a group's first row."""
        value = F.struct(input_col)
        last_value = F.max_by(value, self._order)
        rows = rows.withColumn(output_col, F.lag(value).over(self._within))
        rows = self._with_carry(rows, last_value, F.lag("_summary").over(self._across))
        return rows.withColumn(output_col, F.coalesce(output_col, "_carry")).drop(
            "_carry"
        )

    def with_next(self, rows: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the next row's ``input_col`` as a struct; null for a group's last row."""
        value = F.struct(input_col)
        first_value = F.min_by(value, self._order)
        rows = rows.withColumn(output_col, F.lead(value).over(self._within))
        rows = self._with_carry(
            rows, first_value, F.lead("_summary").over(self._across)
        )
        return rows.withColumn(output_col, F.coalesce(output_col, "_carry")).drop(
            "_carry"
        )

    def with_running_count(
        self, rows: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        """Add a per-group running count of rows matching ``condition``, current row included."""
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        prior_slices_window = self._across.rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn(output_col, F.count_if(condition).over(running_window))
        rows = self._with_carry(
            rows, F.count_if(condition), F.sum("_summary").over(prior_slices_window)
        )
        return rows.withColumn(
            output_col, F.col(output_col) + F.coalesce("_carry", F.lit(0))
        ).drop("_carry")

    def _with_carry(
        self, rows: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        # Both broadcasts hold at most two rows per slice, regardless of the input size.
        carry_df = (
            rows.join(F.broadcast(self._cut_groups), self._group, "left_semi")
            .groupBy(self._group, SLICE_COL)
            .agg(summary_expr.alias("_summary"))
            .select(self._group, SLICE_COL, carry_expr.alias("_carry"))
        )
        return rows.join(F.broadcast(carry_df), [self._group, SLICE_COL], "left")
