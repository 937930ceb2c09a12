"""Detect bursts: rapid repeated inserts of one name, which indicate a login race condition."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.functions.times import bucket_start, to_micros, micros_between
from keyrepair.mapping import NAME, UUID
from keyrepair.operators.write_log import is_insert, with_normalized_keys
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.job import BATCH_COL, MicroBatch, Journal, StreamJob

BURST_GAP = timedelta(seconds=60)
ALLOWED_LATENESS = timedelta(hours=24)
BURST_KEY = [NAME.key, "first_at"]


def find_bursts(inserts_df: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize inserts by name, returning ``name_key, first_at, last_at, inserts, uuids``.

    Single-insert sessions are included. Time is bucketed into slots of length ``gap``, so a name's
    inserts in one slot always share a session. Only the slots are sorted, which bounds each window
    partition by the log's time span (one row per minute by default).
    """
    bucketed_df = inserts_df.withColumn("slot", bucket_start("written_at", gap))
    slot_window = Window.partitionBy(NAME.key).orderBy("slot")
    idle_micros = micros_between(F.lag("latest").over(slot_window), "earliest")
    slots_df = (
        bucketed_df.groupBy(NAME.key, "slot")
        .agg(F.min("written_at").alias("earliest"), F.max("written_at").alias("latest"))
        .withColumn(
            "start",
            F.when(
                idle_micros.isNull() | (idle_micros > to_micros(gap)), F.col("earliest")
            ),
        )
        .select(NAME.key, "slot", F.max("start").over(slot_window).alias("first_at"))
    )
    return (
        lookup_join(bucketed_df, slots_df, [NAME.key, "slot"], spread_by="write_id")
        .groupBy(BURST_KEY)
        .agg(
            F.max("written_at").alias("last_at"),
            F.count("*").alias("inserts"),
            F.count_distinct(UUID.key).alias("uuids"),
        )
    )


class BurstDetector(StreamJob):
    """Maintains bursts incrementally. Inserts that arrive too late go to a separate table."""

    def __init__(
        self,
        workspace: Warehouse,
        gap: timedelta = BURST_GAP,
        allowed_delay: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(workspace)
        self.gap = gap
        self.allowed_delay = allowed_delay
        self.inserts = Journal(workspace.table("inserts"), "write_id")
        self.too_late = workspace.table("too_late")
        self.runs = KeyedTable(workspace.table("bursts"), BURST_KEY, [BATCH_COL])

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        new_inserts_df = self.inserts.record(batch_df.filter(is_insert()), batch)
        if self.runs.table.exists():
            updates_df = self._revised_runs(self._usable(new_inserts_df))
        else:
            updates_df = find_bursts(self._usable(new_inserts_df), self.gap)
        run_concurrently(
            self.spark,
            partial(
                self.too_late.append,
                new_inserts_df.filter(self._is_too_late()),
                batch.label,
            ),
            partial(self.runs.upsert, batch.stamp(updates_df), batch.label),
        )

    def bursts(self) -> DataFrame:
        """Return the sessions with at least two inserts so far, including those still open."""
        return self.runs.read().filter(F.col("inserts") > 1).drop(BATCH_COL)

    def _revised_runs(self, new_inserts_df: DataFrame) -> DataFrame:
        """Recompute each name's sessions, starting from the first that a new insert could extend.

        A session that has merged into an earlier one is emitted as a tombstone with zero inserts.
        """
        earliest_df = new_inserts_df.groupBy(NAME.key).agg(
            F.min("written_at").alias("since")
        )
        reopened_df = materialize(
            self.runs.current_for(earliest_df.select(NAME.key))
            .join(earliest_df, NAME.key)
            .filter(F.col("inserts") > 0)
            .filter(micros_between("last_at", "since") <= to_micros(self.gap))
            .select(*BURST_KEY)
        ).rows
        start_times_df = (
            earliest_df.union(reopened_df)
            .groupBy(NAME.key)
            .agg(F.min("since").alias("since"))
        )
        recent_df = self._usable(
            self.inserts.since("written_at", start_times_df.select("since"))
        )
        affected_df = lookup_join(
            recent_df, start_times_df, [NAME.key], spread_by="write_id"
        )
        affected_df = materialize(
            affected_df.filter(F.col("written_at") >= F.col("since"))
        ).rows
        sessions_df = find_bursts(affected_df, self.gap)
        return sessions_df.join(reopened_df, BURST_KEY, "full").fillna({"inserts": 0})

    def _is_too_late(self) -> Column:
        return micros_between("written_at", "received_at") > to_micros(
            self.allowed_delay
        )

    def _usable(self, inserts_df: DataFrame) -> DataFrame:
        return with_normalized_keys(
            inserts_df.filter(~self._is_too_late() & F.col("name").isNotNull())
        )
