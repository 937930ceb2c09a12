"""Base classes and utilities for streaming jobs.

Arbitrarily late rows must still be processed, which rules out watermarks. Jobs therefore store
their results in tables and update them from ``foreachBatch``. Writes are idempotent, keyed by the
micro-batch label: when Spark retries a batch after a restart, completed writes are skipped and the
rest are applied. State needed only for deduplication is kept in Spark's state store.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyrepair.operators.write_log import is_insert
from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.scratch import transfer_to_session, materialize, scratch_scope
from keyrepair.sources.tables import Table, Warehouse

BATCH_COL = "micro_batch"
# RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's sequence number and the label used as the idempotency key for its writes."""

    number: int
    label: str

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BATCH_COL, F.lit(self.number).cast("long"))


# Sentinel batch for the initial data a job loads before its first micro-batch.
SEED_BATCH = MicroBatch(-1, "seed")


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in a single ``workspace``."""

    def __init__(self, workspace: Warehouse):
        self.workspace = workspace
        self.spark = workspace.folder.spark

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Apply one micro-batch to the job's tables."""

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(stream, availableNow=True).awaitTermination()

    def follow(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process new data every ``interval`` until the returned query is stopped."""
        return self._start(stream, processingTime=interval)

    def _receive(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.process(batch_df, batch)

    def _start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        folder = self.workspace.folder
        # Prefix labels with a job id so they don't collide when jobs write to the same table in turn.
        job_id = hashlib.sha256(str(folder).encode()).hexdigest()[:12]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._receive(batch_df, MicroBatch(batch_id, f"{job_id}.{batch_id}"))

        writer = stream.writeStream.option(
            "checkpointLocation", str(folder / "checkpoint")
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


class InsertJob(StreamJob):
    """A write log job whose ``process`` receives only inserts, deduplicated by ``write_id``.

    Previously seen ids are kept in Spark's state store, where a single lookup detects a duplicate
    however late it arrives. Batches therefore never scan the history.
    """

    def _receive(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        # A stateful batch must be evaluated exactly once, and its session has AQE disabled.
        self.process(transfer_to_session(batch_df, self.spark), batch)

    def _start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        inserts = stream.filter(is_insert()).dropDuplicates(["write_id"])
        with _default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
            return super()._start(inserts, **trigger)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any unset ``settings``. A query started in the block keeps its own copy."""
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class Journal:
    """A deduplicated log of rows, each tagged with the micro-batch that first delivered it."""

    def __init__(self, table: Table, id_column: str):
        self.table = table
        self.id_column = id_column

    def record(self, batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Append and return the batch's rows that are not duplicates of earlier rows."""
        new_rows = batch_df.distinct()
        if self.table.exists():
            new_rows = materialize(new_rows).rows
            ids = new_rows.select(self.id_column)
            recent_rows = self.since(self.id_column, ids)
            existing_rows = recent_rows.join(
                broadcast_if_small(ids), self.id_column, "left_semi"
            )
            new_rows = new_rows.join(existing_rows, self.id_column, "left_anti")
        return self.table.append(batch.stamp(new_rows), batch.label)

    def before(self, batch: MicroBatch) -> DataFrame:
        return self.table.read().filter(F.col(BATCH_COL) < batch.number)

    def since(self, column: str, values: DataFrame) -> DataFrame:
        """Return rows whose ``column`` is at least the minimum of the single-column ``values``.

        The predicate is pushed down to the Parquet scan, which skips files from older batches.
        """
        lower_bound = values.agg(F.min(values.columns[0])).scalar()
        return self.table.read().filter(F.col(column) >= lower_bound)
