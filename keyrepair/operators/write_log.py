"""Apply the site's change log of inserts, updates and deletes.

Writes may be delivered more than once and out of order. For each row id, the latest write by
``WRITE_ORDER`` is applied (last write wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import (
    KIND_AND_KEY,
    NAME,
    PAIR_KEYS,
    UUID,
    KeyNormalizer,
    Mapping,
    unpivot_normalized_keys,
)
from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.ordering import SlicedWindow, latest_per_key
from keyrepair.sources.schemas import align_to_schema

OPERATIONS = ("insert", "update", "delete")
WRITE_ORDER = ("written_at", "write_id")


def is_insert() -> Column:
    return F.col("op") == "insert"


def is_delete() -> Column:
    return F.col("op") == "delete"


def filter_valid_writes(write_log: DataFrame) -> DataFrame:
    return write_log.filter(F.col("op").isin(*OPERATIONS))


def with_normalized_keys(
    writes: DataFrame, normalize: KeyNormalizer = F.lower
) -> DataFrame:
    return writes.withColumns(
        {NAME.key: normalize(F.col("name")), UUID.key: normalize(F.col("uuid"))}
    )


def get_distinct_inserts(
    write_log: DataFrame, normalize: KeyNormalizer = F.lower
) -> DataFrame:
    """Return the deduplicated inserts with their normalized keys."""
    return with_normalized_keys(write_log.filter(is_insert()).distinct(), normalize)


def get_latest_writes(write_log: DataFrame) -> DataFrame:
    """Return the latest write for each row id."""
    writes = filter_valid_writes(write_log).select(
        "id", "op", "name", "uuid", *WRITE_ORDER
    )
    return latest_per_key(writes, ["id"], WRITE_ORDER)


def to_table_rows(mapping: Mapping, writes: DataFrame) -> DataFrame:
    """Convert writes to the mapping table's schema, filling missing columns with null."""
    df = mapping.to_stored_names(writes.select("id", "name", "uuid"))
    return align_to_schema(df, mapping.table.schema)


def apply_writes(mapping: Mapping, latest_writes: DataFrame) -> DataFrame:
    """Return the stored table with ``latest_writes`` merged in. Updates set only name and uuid."""
    spec, write = mapping.spec, F.col("_write")
    changes = latest_writes.select("id", F.struct("op", "name", "uuid").alias("_write"))
    updated_keys = {
        stored_col: F.when(write.isNull(), F.col(stored_col)).otherwise(write[key])
        for key, stored_col in (("name", spec.name), ("uuid", spec.uuid))
    }
    updated_df = (
        mapping.join_by_id(changes, "left")
        .filter(~write["op"].eqNullSafe("delete"))
        .withColumns(updated_keys)
        .drop("_write")
    )
    existing_ids = mapping.like(mapping.only(latest_writes)).rows.select("id")
    inserted_df = latest_writes.filter(~is_delete()).join(
        existing_ids, "id", "left_anti"
    )
    return updated_df.unionByName(to_table_rows(mapping, inserted_df))


def compute_key_count_deltas(mapping: Mapping, latest_writes: DataFrame) -> DataFrame:
    """Return ``kind, key_value, difference``: each key's row count delta from ``latest_writes``."""
    old_rows = mapping.like(mapping.only(latest_writes)).rows
    new_rows = with_normalized_keys(
        latest_writes.filter(~is_delete()), mapping.spec.fold
    )
    deltas = old_rows.select(*PAIR_KEYS, F.lit(-1).alias("step")).union(
        new_rows.select(*PAIR_KEYS, F.lit(1))
    )
    return (
        unpivot_normalized_keys(deltas, "step")
        .groupBy(KIND_AND_KEY)
        .agg(F.sum("step").alias("difference"))
        .filter(F.col("difference") != 0)
    )


def build_row_history(mapping: Mapping, write_log: DataFrame) -> DataFrame:
    """Return each row's SCD Type 2 history: ``id, version, name, uuid, valid_from, valid_to``.

    Existing mapping rows are version 1, with a null ``valid_from``. No-op writes don't create a
    version. Only rows that have writes are sorted.
    """
    key_struct = F.struct("name", "uuid")
    writes = filter_valid_writes(write_log).select(
        "id", *WRITE_ORDER, F.when(~is_delete(), key_struct).alias("state")
    )
    initial_states = mapping.rows.select("id", key_struct.alias("state"))
    written_ids = broadcast_if_small(writes.select("id").distinct())

    # An initial state has a null timestamp, so it sorts before the writes to its row.
    events = writes.distinct().unionByName(
        initial_states.join(written_ids, "id", "left_semi"), allowMissingColumns=True
    )
    id_window = SlicedWindow(events, "id", WRITE_ORDER)
    row_exists = F.col("state").isNotNull()
    changes = id_window.with_previous(id_window.rows, "state", "previous")
    changes = changes.filter(~F.col("state").eqNullSafe(F.col("previous.state")))
    changes = id_window.with_next(changes, "written_at", "next")
    versions = id_window.with_running_count(changes, row_exists, "version").filter(
        row_exists
    )

    history_df = versions.select(
        "id",
        F.col("version").cast("int"),
        "state.*",
        F.col("written_at").alias("valid_from"),
        F.col("next.written_at").alias("valid_to"),
    )
    unchanged_df = initial_states.join(written_ids, "id", "left_anti")
    return history_df.unionByName(
        unchanged_df.select("id", F.lit(1).alias("version"), "state.*"),
        allowMissingColumns=True,
    )
