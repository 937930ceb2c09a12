"""Enforce unique constraints on a log of inserts, updates and deletes, applied sequentially.

A write is rejected if another row holds one of its keys at that point. A rejected write changes
nothing and releases no keys. An accepted update or delete releases the row's old keys for later
writes.

A key held by a row that is never written to is never released, so joins can reject all writes that
claim it; this handles the hot keys. The remaining writes depend on each other only through shared
ids and keys, so tasks replay each connected component independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.graph import in_task
from keyrepair.graph.components import ROWS_PER_TASK, assign_partition
from keyrepair.graph.slices import iter_ordered_slices
from keyrepair.mapping import (
    KIND_AND_KEY,
    SIDES,
    KeyNormalizer,
    unpivot_normalized_keys,
)
from keyrepair.operators.write_log import is_delete, with_normalized_keys
from keyrepair.scaling.groups import with_group_aggregates
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.ordering import latest_per_key
from keyrepair.scaling.scratch import MaterializedUnion, materialize

KEY_COLUMNS = [side.kind for side in SIDES]
TURN_ORDER = ["turn", "write_id"]


def find_rejected_writes(
    rows: DataFrame,
    writes: DataFrame,
    normalizer: KeyNormalizer = F.lower,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Replay the distinct ``writes`` in ``WRITE_ORDER`` and return each rejected ``write_id``.

    ``rows`` is the table before the writes, as ``id, name, uuid`` with no duplicate keys. Rows that
    share neither an id nor a key with a write may be omitted.
    """
    encoded = materialize(_encode_contested_keys(rows, writes, normalizer)).rows
    blocked_writes = encoded.filter(
        F.col("write_id").isNotNull() & F.col("fixed")
    ).select("write_id")
    initial_rows = encoded.filter(F.col("write_id").isNull() & ~F.col("fixed")).select(
        "id", *KEY_COLUMNS, *TURN_ORDER
    )
    pending_writes = materialize(
        writes.select("write_id", "id", F.unix_micros("written_at").alias("turn"))
        .join(blocked_writes, "write_id", "left_anti")
        .join(encoded.select("write_id", *KEY_COLUMNS), "write_id", "left")
    )

    replayed_writes = MaterializedUnion(
        like=initial_rows.withColumn("accepted", F.lit(True))
    )
    edges = _build_dependency_edges(pending_writes.rows, initial_rows)
    for write_slice, _ in iter_ordered_slices(
        pending_writes, "write_id", TURN_ORDER, edges, task_rows
    ):
        versions = initial_rows.union(
            replayed_writes.rows.filter("accepted").drop("accepted")
        )
        current_rows = latest_per_key(versions, ["id"], TURN_ORDER)
        contended_rows = _get_contended_rows(current_rows, write_slice.rows)
        replay_input = contended_rows.unionByName(
            write_slice.rows, allowMissingColumns=True
        )
        partitions = replay_input.groupBy(
            assign_partition(write_slice.size, task_rows, "component")
        )
        outcomes = partitions.applyInArrow(
            in_task.replay_writes, "write_id long, accepted boolean"
        )
        replayed_writes.add(write_slice.rows.join(outcomes, "write_id"))
    return blocked_writes.union(
        replayed_writes.rows.filter(~F.col("accepted")).select("write_id")
    )


def _encode_contested_keys(
    rows: DataFrame, writes: DataFrame, normalizer: KeyNormalizer
) -> DataFrame:
    """Return the rows (with a null ``write_id``) and writes, keeping only their contested keys.

    A key is contested if multiple ids hold or claim it, and is encoded as its lowest ``write_id``.
    A row or write is ``fixed`` if one of its keys belongs to a row that no write targets.
    """
    written_ids = writes.select("id", F.lit(True).alias("touched")).distinct()
    holders = rows.select("id", *KEY_COLUMNS).join(written_ids, "id", "left")
    claims = writes.filter(~is_delete()).select(
        "id", *KEY_COLUMNS, "write_id", F.lit(True).alias("touched")
    )
    combined = with_normalized_keys(
        holders.unionByName(claims, allowMissingColumns=True), normalizer
    )
    entry_hash = F.xxhash64("id", "write_id").alias("entry")
    entries = materialize(
        unpivot_normalized_keys(combined, "id", "write_id", "touched", entry_hash).drop(
            "partner"
        )
    ).rows
    aggregates = {
        "number": F.min("write_id"),
        "lowest": F.min("id"),
        "highest": F.max("id"),
        "fixed": F.max(F.isnull("touched")),
    }
    return (
        with_group_aggregates(entries, KIND_AND_KEY, aggregates, spread_by="entry")
        .filter(F.col("lowest") < F.col("highest"))
        .groupBy("id", "write_id")
        .agg(*map(_key_number_agg, KEY_COLUMNS), F.bool_or("fixed").alias("fixed"))
        .withColumn("turn", F.lit(None).cast("long"))
    )


def _key_number_agg(kind: str) -> Column:
    return F.max(F.when(F.col("kind") == kind, F.col("number"))).alias(kind)


def _unpivot_resources(rows: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each row's id and contested keys into ``kind, resource`` rows."""
    with_row_id = rows.withColumn("row", F.col("id"))
    return with_row_id.unpivot(
        list(passthrough_columns), ["row", *KEY_COLUMNS], "kind", "resource"
    ).dropna(subset="resource")


def _build_dependency_edges(writes: DataFrame, initial_rows: DataFrame) -> DataFrame:
    """Build edges between writes that share an id or a key, including a row's initial keys."""
    first_writes = writes.groupBy("id").agg(F.min("write_id").alias("write_id"))
    initial_keys = initial_rows.drop("write_id").join(first_writes, "id")
    resource_uses = union_all(
        _unpivot_resources(rows, "write_id") for rows in (writes, initial_keys)
    )
    first_uses = resource_uses.groupBy("kind", "resource").agg(
        F.min("write_id").alias("b")
    )
    edges = lookup_join(
        resource_uses, first_uses, ["kind", "resource"], spread_by="write_id"
    )
    return edges.select(F.col("write_id").alias("a"), "b").filter("a <> b")


def _get_contended_rows(current_rows: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the ``current_rows`` that share an id or key with ``writes``, with their component."""
    write_resources = _unpivot_resources(writes, "component").distinct()
    contended = _unpivot_resources(current_rows, "id").join(
        write_resources, ["kind", "resource"]
    )
    return current_rows.select("id", *KEY_COLUMNS).join(
        contended.select("id", "component").distinct(), "id"
    )
