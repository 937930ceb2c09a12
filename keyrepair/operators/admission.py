"""Validate inserts against the unique constraints. A rejected insert does not reserve its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.graph.claims import find_existing_holders, find_losing_claimants
from keyrepair.graph.components import ROWS_PER_TASK
from keyrepair.mapping import KIND_AND_KEY, UUID, Mapping, unpivot_normalized_keys
from keyrepair.operators.constraints import find_existing_keys
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize


def validate_inserts(
    inserts: DataFrame, existing_keys: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Add ``outcome`` to distinct inserts, evaluated sequentially by arrival time and write id.

    ``existing_keys`` holds the distinct insert keys that are already in the table. The outcome is
    ``uuid_taken`` if the table or an earlier accepted insert has the uuid, otherwise
    ``name_taken`` if either has the name, otherwise ``accepted``.
    """
    arrival_order = F.unix_micros("received_at").alias("turn")
    claims = unpivot_normalized_keys(
        inserts, F.col("write_id").alias("claimant"), arrival_order
    )
    table_conflicts = lookup_join(
        claims, existing_keys, KIND_AND_KEY, "left_semi", spread_by="claimant"
    )
    table_conflicts = materialize(table_conflicts.select("claimant", "kind")).rows

    eligible = claims.join(table_conflicts, "claimant", "left_anti")
    accepted = eligible.join(
        find_losing_claimants(eligible, task_rows), "claimant", "left_anti"
    )
    reason = F.when(F.bool_or(F.col("kind") == UUID.kind), "uuid_taken").otherwise(
        "name_taken"
    )
    rejections = (
        table_conflicts.unionByName(
            find_existing_holders(claims, accepted).drop("holder")
        )
        .groupBy(F.col("claimant").alias("write_id"))
        .agg(reason.alias("outcome"))
    )
    return inserts.join(rejections, "write_id", "left").fillna({"outcome": "accepted"})


def validate_batches(
    mapping: Mapping, inserts: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return ``batch_id, inserts, outcome`` for batches, evaluated atomically in id order.

    The outcome is the first that applies: ``in_table`` (the mapping has one of its keys),
    ``in_batch`` (the batch contains a duplicate key), ``earlier_batch`` (an earlier accepted batch
    has one of its keys) or ``accepted``.
    """
    claims = unpivot_normalized_keys(
        inserts, F.col("batch_id").alias("claimant"), F.col("batch_id").alias("turn")
    )
    existing_keys = find_existing_keys(mapping, claims.select(KIND_AND_KEY).distinct())
    claim_counts = claims.groupBy("claimant", *KIND_AND_KEY).count()
    flagged_keys = existing_keys.withColumn("taken", F.lit(True))
    violation = F.when(F.bool_or("taken"), "in_table").when(
        F.max("count") > 1, "in_batch"
    )
    violations = (
        lookup_join(
            claim_counts,
            flagged_keys,
            KIND_AND_KEY,
            "left",
            spread_by="claimant",
            sample_from=claims,
        )
        .groupBy("claimant")
        .agg(violation.alias("fault"))
    )
    batch_sizes = inserts.groupBy(F.col("batch_id").alias("claimant")).agg(
        F.count("*").alias("inserts")
    )
    batches = materialize(batch_sizes.join(violations, "claimant", "left")).rows

    valid_batches = batches.filter(F.col("fault").isNull()).select("claimant")
    eligible = lookup_join(
        claims, valid_batches, ["claimant"], "left_semi", spread_by="key_value"
    )
    conflicting_batches = find_losing_claimants(eligible, task_rows).withColumn(
        "beaten", F.lit("earlier_batch")
    )
    return batches.join(conflicting_batches, "claimant", "left").select(
        F.col("claimant").alias("batch_id"),
        "inserts",
        F.coalesce("fault", "beaten", F.lit("accepted")).alias("outcome"),
    )
