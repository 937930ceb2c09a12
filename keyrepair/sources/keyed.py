"""A merge-on-read table with one current row per key; updates write only the changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.ordering import latest_per_key
from keyrepair.sources.tables import Table


class KeyedTable:
    """Appends upserts and resolves each key to its latest row by ``order``.

    A late-arriving older row therefore never overrides a newer one. Keys must not be null.
    """

    def __init__(self, table: Table, keys: Sequence[str], order: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.order = order

    def upsert(self, df: DataFrame, label: str) -> DataFrame:
        """Upsert ``df``, which must have unique keys. The write is idempotent per ``label``."""
        return self.table.append(df, label, compact=self._latest)

    def read(self) -> DataFrame:
        """Return the current rows. Base rows with no upsert are passed through unchanged."""
        base_df, upserts_df = self.table.read_base_and_appended()
        if upserts_df is None:
            return base_df
        upsert_keys_df = broadcast_if_small(upserts_df.select(self.keys).distinct())
        versions_df = base_df.join(upsert_keys_df, self.keys, "left_semi").unionByName(
            upserts_df
        )
        latest_df = self._latest(versions_df)
        return (
            base_df.join(upsert_keys_df, self.keys, "left_anti")
            .unionByName(latest_df)
            .select(base_df.columns)
        )

    def current_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, distinct values of some key columns."""
        versions_df = self.table.read().join(
            broadcast_if_small(keys_df), keys_df.columns, "left_semi"
        )
        return self._latest(versions_df)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.keys, self.order)
