"""First-writer-wins conflict resolution, simulating unique constraints on ordered inserts.

Claimants are processed in order of ``turn``, then ``claimant``. A claimant wins if no earlier
*winner* holds any of its keys, so one result can depend on a chain of earlier ones. There are
two steps:

1. A claimant that is first for all of its keys wins. One that is first for all but one key gets
   that key unless an earlier claimant does. Either way, all later claimants of the key lose.
   These joins resolve hot keys and all trivial conflicts.
2. The remaining claims form independent connected components, which tasks process in order. A
   component too large for one task is processed in slices, and the only state carried between
   slices is the set of keys already won.

A claim is a row ``claimant, turn, kind, key_value``. No claimant lists a key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.graph import in_task
from keyrepair.graph.components import ROWS_PER_TASK, assign_partition
from keyrepair.graph.slices import iter_ordered_slices
from keyrepair.mapping import KIND_AND_KEY
from keyrepair.scaling.groups import with_group_aggregates
from keyrepair.scaling.joins import broadcast_if_small, lookup_join
from keyrepair.scaling.scratch import MaterializedUnion, materialize

CLAIM = ["claimant", "turn", *KIND_AND_KEY]


def find_losing_claimants(
    claims: DataFrame, task_rows: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each ``claimant`` with a key that is already held by an earlier winner."""
    contested = materialize(_get_contested_claims(claims.select(CLAIM))).rows
    resolved = materialize(_resolve_trivial_claims(contested)).rows
    pending = materialize(
        _exclude_claimants(contested, resolved).select(
            "claimant", "turn", "key", "head"
        )
    )

    won_claims = MaterializedUnion(like=pending.rows.select("claimant", "key"))
    edges = pending.rows.select(F.col("claimant").alias("a"), F.col("head").alias("b"))
    sort_cols = ["turn", "claimant", "key"]
    for batch, is_single_claimant in iter_ordered_slices(
        pending, "claimant", sort_cols, edges, task_rows
    ):
        held_keys = won_claims.rows.join(
            broadcast_if_small(batch.rows), "key", "left_semi"
        ).select("key")
        blocked = lookup_join(batch.rows, held_keys, ["key"], "left_semi", "claimant")
        candidates = _exclude_claimants(
            batch.rows, blocked.select("claimant").distinct()
        )
        won_claims.add(
            candidates
            if is_single_claimant
            else _serve(candidates, batch.size, task_rows)
        )

    processed, winners = (
        df.select("claimant").distinct() for df in (pending.rows, won_claims.rows)
    )
    trivial_losers = resolved.where(~F.col("won")).select("claimant")
    return trivial_losers.union(processed.join(winners, "claimant", "left_anti"))


def find_existing_holders(claims: DataFrame, held_claims: DataFrame) -> DataFrame:
    """Return ``claimant, kind, holder`` for claims with an earlier holder in ``held_claims``."""
    holders = held_claims.select(
        *KIND_AND_KEY, F.struct("turn", "claimant").alias("held_by")
    )
    return (
        lookup_join(claims, holders, KIND_AND_KEY, spread_by="claimant")
        .where(F.col("held_by") < F.struct("turn", "claimant"))
        .select("claimant", "kind", F.col("held_by.claimant").alias("holder"))
    )


def _get_contested_claims(claims: DataFrame) -> DataFrame:
    """Return claims on keys with multiple claimants, adding the earliest claimant as ``head``."""
    aggregates = {
        "head": F.min_by("claimant", F.struct("turn", "claimant")),
        # One binary key per group, even when the collation treats different strings as equal.
        "key": F.min(F.concat(*KIND_AND_KEY).cast("binary")),
    }
    claims_with_head = with_group_aggregates(
        claims, KIND_AND_KEY, aggregates, spread_by="claimant"
    )
    return claims_with_head.where(F.col("head").isNotNull())


def _resolve_trivial_claims(contested: DataFrame) -> DataFrame:
    """Return ``claimant, won`` for claimants that can be resolved from per-key order alone."""
    is_waiting = F.col("head") != F.col("claimant")
    position = F.struct("turn", "claimant")
    wait_counts = contested.groupBy("claimant", "turn").agg(
        F.count_if(is_waiting).alias("waits"),
        F.max(F.when(is_waiting, F.col("key"))).alias("key"),
    )
    winners = wait_counts.where(F.col("waits") == 0).select("claimant")
    won_claims = lookup_join(
        contested.where(~is_waiting), winners, ["claimant"], "left_semi", "key"
    )
    blocking_claims = union_all(
        df.select("key", position.alias("place"))
        for df in (won_claims, wait_counts.where(F.col("waits") == 1))
    )
    cutoffs = blocking_claims.groupBy("key").agg(F.min("place").alias("last_chance"))
    losers = (
        lookup_join(contested, cutoffs, ["key"], spread_by="claimant")
        .where(position > F.col("last_chance"))
        .select("claimant")
        .distinct()
    )
    return winners.withColumn("won", F.lit(True)).union(
        losers.withColumn("won", F.lit(False))
    )


def _exclude_claimants(claims: DataFrame, claimants: DataFrame) -> DataFrame:
    return lookup_join(
        claims, claimants.select("claimant"), ["claimant"], "left_anti", "key"
    )


def _serve(claims: DataFrame, size: int, task_rows: int) -> DataFrame:
    """Resolve claims in order within each partition and return the winning ``claimant, key``."""
    partitions = claims.groupBy(assign_partition(size, task_rows, "component"))
    return partitions.applyInPandas(in_task.serve_in_turn, "claimant long, key binary")
