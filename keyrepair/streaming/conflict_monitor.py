"""Streaming detection of key conflicts caused by unconstrained inserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import KIND_AND_KEY, PAIR_KEYS, Mapping, unpivot_normalized_keys
from keyrepair.operators.write_log import with_normalized_keys
from keyrepair.scaling.ordering import latest_per_key
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.key_index import KeyIndex
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.job import BATCH_COL, SEED_BATCH, MicroBatch, InsertJob

COUNT_COLUMNS = ("partners_before", "partners_after", "inserts")


class ConflictMonitor(InsertJob):
    """Counts each key's distinct partners across a static ``mapping`` and all subsequent inserts.

    The first batch indexes the mapping's key pairs and per-key partner counts; later batches never
    read the mapping. Each previously unseen pair increments the partner count. Updated counts are
    also indexed, so the next batch can look up its own keys instead of running a full scan.
    """

    def __init__(self, workspace: Warehouse, mapping: Mapping):
        super().__init__(workspace)
        self.mapping = mapping
        self.pairs = KeyIndex(workspace.folder / "pair_index", PAIR_KEYS)
        self.tally_index = KeyIndex(workspace.folder / "tally_index", KIND_AND_KEY)
        self.tallies = workspace.table("tallies")
        self.conflicted = KeyedTable(
            workspace.table("conflicts"), KIND_AND_KEY, [BATCH_COL]
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        if not (self.pairs.exists() and self.tally_index.exists()):
            self._index_mapping()
        inserts = with_normalized_keys(batch_df, self.mapping.spec.fold)

        inserted_keys = unpivot_normalized_keys(
            inserts,
            F.lit(1).alias("inserts"),
            F.col("written_at").alias("last_written_at"),
        )
        previous_counts, new_pairs = run_concurrently(
            self.spark,
            partial(self._tallies_so_far, inserted_keys),
            partial(self._new_pairs, inserts),
        )
        partner_increments = unpivot_normalized_keys(
            new_pairs, F.lit(1).alias("partners_after")
        )
        totals = (
            previous_counts.unionByName(inserted_keys, allowMissingColumns=True)
            .unionByName(partner_increments, allowMissingColumns=True)
            .groupBy(KIND_AND_KEY)
            .agg(
                *(
                    F.zeroifnull(F.sum(column)).alias(column)
                    for column in COUNT_COLUMNS
                ),
                F.max("last_written_at").alias("last_written_at"),
            )
        )
        # On retry, this returns the counts originally saved, before the index included this batch.
        updated_counts = self.tallies.append(batch.stamp(totals), batch.label)
        run_concurrently(
            self.spark,
            partial(
                self.conflicted.upsert,
                updated_counts.filter("partners_after > 1"),
                batch.label,
            ),
            partial(self.tally_index.add, updated_counts, batch.label),
        )
        # Index the pairs last, so a retried batch treats them as new until its counts are saved.
        self.pairs.add(new_pairs, batch.label)

    def conflicts(self) -> DataFrame:
        """Return the inserted keys that currently have more than one partner."""
        return self.conflicted.read().drop(BATCH_COL)

    def _index_mapping(self) -> None:
        pairs = materialize(self.mapping.complete().rows.select(*PAIR_KEYS).distinct())
        partner_counts = (
            unpivot_normalized_keys(pairs.rows)
            .groupBy(KIND_AND_KEY)
            .agg(F.count("*").alias("partners"))
        )
        counts = SEED_BATCH.stamp(
            partner_counts.select(
                *KIND_AND_KEY,
                *(
                    F.col("partners").alias(name)
                    for name in ("partners_before", "partners_after")
                ),
                F.lit(0).cast("long").alias("inserts"),
                F.lit(None).cast("timestamp").alias("last_written_at"),
            )
        )
        if self.tallies.exists():
            counts = counts.unionByName(self.tallies.read())
        rows_by_index = {self.pairs: pairs.rows, self.tally_index: counts}
        missing = (index for index in rows_by_index if not index.exists())
        run_concurrently(
            self.spark,
            *(
                partial(index.build, rows_by_index[index], pairs.size)
                for index in missing
            ),
        )

    def _tallies_so_far(self, keys: DataFrame) -> DataFrame:
        return latest_per_key(self.tally_index.find(keys), KIND_AND_KEY, [BATCH_COL])

    def _new_pairs(self, inserts: DataFrame) -> DataFrame:
        batch_pairs = inserts.select(*PAIR_KEYS).dropna().distinct()
        return batch_pairs.join(
            self.pairs.find(batch_pairs), list(PAIR_KEYS), "left_anti"
        )
