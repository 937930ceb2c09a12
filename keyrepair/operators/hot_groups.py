"""Precompute statistics for a mapping's hot names, uuids and pairs, for reuse across reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.mapping import NAME, PAIR_KEYS, SIDES, UUID, Mapping, MappingSpec
from keyrepair.operators.conflicts import key_group_stats
from keyrepair.scaling.joins import fits_broadcast, find_hot_keys, is_sampled
from keyrepair.scaling.scratch import materialize

GROUPING_KEYS = {NAME.kind: [NAME.key], UUID.kind: [UUID.key], "pair": list(PAIR_KEYS)}


def with_hot_groups(mapping: Mapping) -> Mapping:
    """Return the mapping with the ``key_group_stats`` of its hot keys materialized, in two scans.

    Each subsequent report then scans the table once instead of three times. A mapping that is
    small enough to broadcast all its groups is returned unchanged.
    """
    if fits_broadcast(mapping.rows):
        return mapping
    sample = materialize(
        mapping.rows.filter(is_sampled("id")).select("id", *PAIR_KEYS)
    ).rows
    hot_keys = {
        kind: F.broadcast(find_hot_keys(sample, keys, "id").select(keys))
        for kind, keys in GROUPING_KEYS.items()
    }
    flagged_rows = mapping.rows
    for side in SIDES:
        hot_flags = hot_keys[side.kind].withColumn(f"hot_{side.kind}", F.lit(True))
        flagged_rows = flagged_rows.join(hot_flags, side.key, "left")
    hot_mapping = Mapping(
        flagged_rows.filter("hot_name OR hot_uuid"), MappingSpec(fold=mapping.spec.fold)
    )
    group_stats = materialize(key_group_stats(hot_mapping)).rows
    # After filtering to rows with a hot key, only the hot groups are guaranteed to be complete.
    hot_group_stats = union_all(
        group_stats.filter(F.col("kind") == kind).join(
            hot_keys[kind], keys, "left_semi"
        )
        for kind, keys in GROUPING_KEYS.items()
    )
    return Mapping(mapping.table, mapping.spec, materialize(hot_group_stats).rows)
