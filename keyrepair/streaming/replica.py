"""A replica of the mapping, kept up to date from the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import Mapping
from keyrepair.operators.write_log import WRITE_ORDER, get_latest_writes, is_delete
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.schemas import BIGINT, INSTANT, TEXT, align_to_schema, columns
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.job import SEED_BATCH, MicroBatch, StreamJob

LAST_WRITE_SCHEMA = columns(
    id=BIGINT, op=TEXT, name=TEXT, uuid=TEXT, written_at=INSTANT, write_id=BIGINT
)


class Replica(StreamJob):
    """Stores each row's latest write. Deletes leave a tombstone, so late writes can't undo them."""

    def __init__(self, workspace: Warehouse):
        super().__init__(workspace)
        self.replica = KeyedTable(workspace.table("replica"), ["id"], WRITE_ORDER)

    def seed(self, mapping: Mapping) -> None:
        """Initialize the replica with the mapping's rows, treating them as older than any write."""
        self.replica.upsert(
            align_to_schema(mapping.rows, LAST_WRITE_SCHEMA), SEED_BATCH.label
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.replica.upsert(get_latest_writes(batch_df), batch.label)

    def rows(self) -> DataFrame:
        """Return ``id, name, uuid, deleted, last_write_id``, with null keys for deleted rows."""
        is_deleted = is_delete().eqNullSafe(True)
        return self.replica.read().select(
            "id",
            F.when(~is_deleted, F.col("name")).alias("name"),
            F.when(~is_deleted, F.col("uuid")).alias("uuid"),
            is_deleted.alias("deleted"),
            F.col("write_id").alias("last_write_id"),
        )
