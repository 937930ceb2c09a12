"""Split connected components that must be processed in order into task-sized slices.

Rows are labelled, ordered and written once. Processing then takes one pass per slice of the
largest component, and each pass reads only the corresponding slice of every component.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.graph.components import with_component
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.ordering import SlicedWindow
from keyrepair.scaling.scratch import Materialized, materialize_partitions


def iter_ordered_slices(
    source: Materialized,
    node_col: str,
    order_by: Sequence[str],
    edges: DataFrame,
    task_rows: int,
) -> Iterator[tuple[Materialized, bool]]:
    """Yield ``(slice, is_oversized)`` in ``order_by`` order, with a ``component`` column added.

    ``edges`` connects the values of ``node_col``. A node's rows must be adjacent in ``order_by``
    and always stay in one slice. Each component has fewer than ``2 * task_rows`` rows per slice,
    unless the slice is oversized, in which case it has a single node too large for one task.
    """
    if source.size <= task_rows:
        # All rows fit in one task, so there is no need to compute connected components.
        if source.size:
            yield Materialized(
                source.rows.withColumn("component", F.lit(0).cast("long"))
            ), False
        return

    labelled_df = with_component(source.rows, node_col, edges, order_by[-1], task_rows)
    window = SlicedWindow(labelled_df, "component", order_by)
    numbered_df = window.with_running_count(window.rows, F.lit(True), "place")
    is_oversized = (F.count("*") > task_rows).cast("long")
    start_bucket = F.floor((F.min("place") - 1) / task_rows)
    slice_ids = numbered_df.groupBy(node_col).agg(
        (2 * start_bucket + is_oversized).alias("slice")
    )
    sliced_df = lookup_join(window.rows, slice_ids, [node_col], spread_by=order_by[-1])
    for slice_id, partition in materialize_partitions(
        sliced_df.select(*labelled_df.columns, "slice"), "slice"
    ):
        yield partition, slice_id % 2 == 1
