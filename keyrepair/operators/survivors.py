"""Build the deletion plan: the rows that the precheck expects a migration to delete.

The plan deliberately uses a different algorithm from the repair (``operators.repair``). It starts
from the conflict reports and treats each exact spelling separately. If the two agree, the table
has only simple duplicates and conflicts; otherwise the migration aborts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.mapping import NAME, SIDES, UUID, Mapping, KeySide
from keyrepair.operators.conflicts import find_conflicts_by_key
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently


def select_survivors(report: DataFrame, side: KeySide) -> DataFrame:
    """Return the lowest-id row for each exact spelling of a conflict report's key."""
    return (
        report.groupBy(side.kind)
        .agg(F.min("id").alias("id"), F.min_by(side.partner, "id").alias(side.partner))
        .select("id", side.kind, side.partner)
    )


def build_deletion_plan(by_name: DataFrame, by_uuid: DataFrame) -> DataFrame:
    """Return the ``id`` of each reported row that is not a survivor in either report."""
    reports = [by_name, by_uuid]
    survivors = [select_survivors(by_name, NAME), select_survivors(by_uuid, UUID)]
    flagged_ids = union_all(
        [df.select("id", F.lit(False).alias("spared")) for df in reports]
        + [df.select("id", F.lit(True).alias("spared")) for df in survivors]
    )
    status_by_id = flagged_ids.groupBy("id").agg(F.bool_or("spared").alias("spared"))
    return status_by_id.filter(~F.col("spared")).select("id")


def plan_deletions(mapping: Mapping) -> DataFrame:
    """Return a mapping's deletion plan. Each report is read twice, so both are materialized."""

    def materialize_report(side: KeySide) -> DataFrame:
        return materialize(
            find_conflicts_by_key(mapping, side).select("id", "name", "uuid")
        ).rows

    spark = mapping.table.sparkSession
    return build_deletion_plan(
        *run_concurrently(spark, *(partial(materialize_report, side) for side in SIDES))
    )
