"""Serve lookups from cached results, so that only cache misses reach the profile service.

A cache has one row per key: ``kind, key_value, found, profile_uuid, profile_name``. Build one from
saved documents with ``build_cache_from_lookups``, or from the stream with ``LookupCache.entries``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.lookups import ANSWER_SCHEMA, Authority
from keyrepair.functions.frames import union_all
from keyrepair.mapping import KeySide
from keyrepair.operators.digests import short_hash, table_digest
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.schemas import align_to_schema
from keyrepair.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class CachedAuthority:
    """Resolves each key from the first of ``caches`` that contains an exact match.

    Cache entries never expire, including negative ones (absent profiles). Misses go to
    ``fallback``, and each answer's ``source`` is ``cache`` or ``service``. If the fallback is a live
    service, ``new_answers`` persists its results across snapshots so that later runs reuse them.
    """

    fallback: Authority
    caches: Sequence[DataFrame] = ()
    new_answers: Warehouse | None = None

    @property
    def is_live(self) -> bool:
        return self.fallback.is_live

    def version(self) -> str:
        return short_hash(self.fallback.version(), *map(table_digest, self.caches))

    def answer(
        self, side: KeySide, keys_df: DataFrame, answers_table: Table
    ) -> DataFrame:
        if answers_table.exists():
            return answers_table.read_verified()
        hit_dfs = []
        for cache_df in self.caches:
            hits_df = cache_df.filter(F.col("kind") == side.kind).join(
                keys_df, "key_value", "left_semi"
            )
            hits_df = materialize(
                align_to_schema(
                    hits_df.withColumnRenamed("found", "matches"), ANSWER_SCHEMA
                )
            ).rows
            hit_dfs.append(hits_df.withColumn("source", F.lit("cache")))
            keys_df = keys_df.join(hits_df, "key_value", "left_anti")
        warehouse = self.new_answers or Warehouse(
            keys_df.sparkSession, answers_table.folder
        )
        fetched_df = self.fallback.answer(
            side, keys_df, warehouse.table(f"asked_{side.kind}s")
        )
        return answers_table.replace(
            union_all([*hit_dfs, fetched_df.withColumn("source", F.lit("service"))])
        )


def build_cache_from_lookups(lookups_df: DataFrame, side: KeySide) -> DataFrame:
    """Build a cache from saved lookups by adding the key ``kind``, which they do not record."""
    return lookups_df.withColumn("kind", F.lit(side.kind))
