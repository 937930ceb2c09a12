"""Resolve chains of parent pointers by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Add the ``end`` of the chain and the number of ``hops`` to it to each ``id, parent`` row.

    The pointers must be acyclic. Each pass doubles the distance covered, so a chain of length n
    takes log n passes. These passes only process ids that are the parent of another row.
    """
    initial_paths = materialize(pointers).rows.withColumns(
        {"end": F.col("parent"), "hops": F.lit(1)}
    )
    parent_ids = initial_paths.select(F.col("parent").alias("id")).distinct()
    parent_paths = initial_paths.join(parent_ids, "id", "left_semi")
    while True:
        parent_paths = materialize(_jump_pointers(parent_paths, parent_paths)).rows
        if parent_paths.filter("moved").isEmpty():
            return _jump_pointers(initial_paths, parent_paths).drop("moved")


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its ``end``."""
    extensions = known_paths.select(
        F.col("id").alias("end"),
        F.col("end").alias("further"),
        F.col("hops").alias("more_hops"),
    )
    return lookup_join(paths, extensions, ["end"], "left").select(
        "id",
        "parent",
        F.coalesce("further", "end").alias("end"),
        (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
        F.col("further").isNotNull().alias("moved"),
    )
