"""Incremental key-count audit, maintained from the write log to avoid a full recompute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.errors import CountMismatchError, raise_if_not_empty
from keyrepair.mapping import KIND_AND_KEY, Mapping
from keyrepair.operators.constraints import key_counts
from keyrepair.operators.write_log import compute_key_count_deltas
from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.sources.tables import Table


class IncrementalAudit:
    """Row counts per key, stored as a baseline plus the deltas from later writes."""

    def __init__(self, table: Table):
        self.table = table

    def start(self, mapping: Mapping) -> None:
        self.table.replace(key_counts(mapping))

    def counts(self) -> DataFrame:
        """Return ``kind, key_value, count`` for every key that currently has rows."""
        return _sum_counts_by_key(self.table.read()).filter(F.col("count") != 0)

    def update(
        self, before: Mapping, latest_writes: DataFrame, label: str
    ) -> DataFrame:
        """Record the count deltas from writes to the table ``before``. Idempotent per ``label``.

        Returns the duplicate keys that changed, marked ``opened``, ``closed``, ``grown`` or
        ``shrunk``. Only the keys affected by the writes are shuffled and saved.
        """
        deltas = compute_key_count_deltas(before, latest_writes).withColumnRenamed(
            "difference", "count"
        )
        saved_deltas = self.table.append(deltas, label).withColumnRenamed(
            "count", "difference"
        )
        affected_counts = self.table.read_as_of(label).join(
            broadcast_if_small(saved_deltas), KIND_AND_KEY
        )
        rows_before = F.col("rows_before")
        rows_after = F.col("rows_after")
        change_type = (
            F.when(rows_before <= 1, "opened")
            .when(rows_after <= 1, "closed")
            .when(rows_after > rows_before, "grown")
            .otherwise("shrunk")
        )
        return (
            affected_counts.groupBy(KIND_AND_KEY)
            .agg(
                (F.sum("count") - F.max("difference")).alias("rows_before"),
                F.sum("count").alias("rows_after"),
            )
            .filter(F.greatest(rows_before, rows_after) > 1)
            .withColumn("change", change_type)
        )

    def verify(self, mapping: Mapping) -> None:
        """Raise ``CountMismatchError`` unless the saved counts match a full recount of ``mapping``."""
        negated_counts = key_counts(mapping).withColumn("count", -F.col("count"))
        mismatches = _sum_counts_by_key(
            self.table.read().unionByName(negated_counts)
        ).filter(F.col("count") != 0)
        raise_if_not_empty(mismatches, CountMismatchError, "the saved counts are off")


def _sum_counts_by_key(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(KIND_AND_KEY).agg(F.sum("count").alias("count"))
