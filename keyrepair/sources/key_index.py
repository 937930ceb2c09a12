"""A key index for a large table, so that lookups shuffle only the micro-batch.

The index is a Spark table, bucketed and sorted by a hash of the keys. A join shuffles the lookup
keys to their buckets; for a small key set, the scan prunes all other buckets and row groups.
Bucketing requires a catalog entry, so the index is an external table that is re-registered in a
new catalog.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyrepair.functions.keys import collation_key
from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import Table

KEY_HASH_COL = "key_hash"
ENTRIES_PER_BUCKET = 5_000_000
MAX_BUCKETS = 100_000
# Lookup keys are pushed down as a scan filter up to this limit or the bucket count, whichever is
# larger. Beyond that, the keys hit most of the buckets anyway.
MAX_FILTER_KEYS = 2000


class KeyIndex:
    """An append-only index whose entries contain the ``keys`` columns.

    New entries are staged in a small table and merged into the buckets every
    ``additions_per_merge`` appends. Retrying an interrupted append may duplicate its entries.
    """

    def __init__(
        self, folder: SharedPath, keys: Sequence[str], additions_per_merge: int = 50
    ):
        self.spark = folder.spark
        self.keys = list(keys)
        self.additions_per_merge = additions_per_merge
        self._folder = folder
        self._layout = folder / "layout.json"
        self._waiting = Table(folder / "waiting")

    def exists(self) -> bool:
        return self._layout.exists()

    def build(self, entries_df: DataFrame, expected_entries: int) -> None:
        min_buckets = math.ceil(expected_entries / ENTRIES_PER_BUCKET)
        hashed_df = self._hashed(entries_df)
        layout = {
            "folder": self._folder.new_child("buckets").name,
            "buckets": min(
                MAX_BUCKETS,
                max(min_buckets, self.spark.sparkContext.defaultParallelism),
            ),
            "columns": hashed_df.schema.toNullable().toDDL(),
        }
        self._insert(hashed_df, self._register(layout), layout["buckets"])
        self._layout.create_text(json.dumps(layout))

    def add(self, entries_df: DataFrame, label: str) -> None:
        self._waiting.append(self._hashed(entries_df), label)
        if len(self._waiting.current_folders()) >= self.additions_per_merge:
            staged_df = self._waiting.read()
            self._insert(staged_df, *self._table)
            self._waiting.replace(staged_df.limit(0))

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the entries whose keys match a row of ``keys_df``."""
        probes = materialize(self._hashed(keys_df.select(self.keys).distinct()))
        table_name, num_buckets = self._table
        self.spark.catalog.refreshTable(table_name)
        index_df = self.spark.table(table_name)
        if probes.size <= max(MAX_FILTER_KEYS, num_buckets):
            hashes = ", ".join(
                f"{value}L" for (value,) in probes.rows.select(KEY_HASH_COL).collect()
            )
            candidates_df = index_df.filter(f"{KEY_HASH_COL} IN ({hashes or 'NULL'})")
        else:
            candidates_df = index_df.join(
                probes.rows.select(KEY_HASH_COL).hint("shuffle_hash"),
                KEY_HASH_COL,
                "left_semi",
            )
        # Materialize the few hash matches so that the join on the full keys is cheap.
        candidates_df = materialize(candidates_df).rows
        if self._waiting.exists():
            candidates_df = candidates_df.unionByName(self._waiting.read())
        return candidates_df.join(
            broadcast_if_small(probes.rows), self.keys, "left_semi"
        ).drop(KEY_HASH_COL)

    @cached_property
    def _table(self) -> tuple[str, int]:
        layout = json.loads(self._layout.read_text())
        return self._register(layout), layout["buckets"]

    def _register(self, layout: dict) -> str:
        table_name = f"key_index_{layout['folder'].rpartition('-')[2]}"
        location = json.dumps((self._folder / layout["folder"]).qualified())
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({layout['columns']}) USING parquet "
            f"CLUSTERED BY ({KEY_HASH_COL}) SORTED BY ({KEY_HASH_COL}) INTO {layout['buckets']} BUCKETS "
            f"LOCATION {location}"
        )
        return table_name

    def _insert(self, hashed_df: DataFrame, table_name: str, num_buckets: int) -> None:
        aligned_df = hashed_df.select(self.spark.table(table_name).columns)
        aligned_df.repartition(num_buckets, KEY_HASH_COL).write.insertInto(table_name)

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Strings that are equal under a collation can differ in bytes, so hash their collation keys.
        hash_cols = (
            collation_key(key) if _is_collated(df.schema[key].dataType) else F.col(key)
            for key in self.keys
        )
        return df.withColumn(KEY_HASH_COL, F.xxhash64(F.lit(0), *hash_cols))


def _is_collated(data_type: object) -> bool:
    return isinstance(data_type, StringType) and data_type != StringType()
