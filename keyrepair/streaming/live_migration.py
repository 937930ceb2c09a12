"""Online migration that runs while the site continues writing to its log.

1. ``prepare`` takes a snapshot and repairs it as if the constraints had always existed.
2. ``catch_up`` or ``follow`` applies the log with the constraints enforced, for as long as needed.
3. ``cut_over`` writes the result, validates it and swaps it in, keeping the old table as a backup.
4. The stream continues, and ``publish`` applies later writes to the new live table.

The new table is stored as the repaired snapshot plus a validation result for each write. A batch
accesses the snapshot and earlier writes only through an index of their ids and keys, and reads
validation results only from its earliest write onward. Every step is safe to retry after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.errors import BackupExistsError
from keyrepair.graph.claims import find_losing_claimants
from keyrepair.mapping import KIND_AND_KEY, Mapping, unpivot_normalized_keys
from keyrepair.operators.constrained_writes import find_rejected_writes
from keyrepair.operators.tangles import build_key_claims
from keyrepair.operators.write_log import (
    WRITE_ORDER,
    apply_writes,
    get_latest_writes,
    is_delete,
    filter_valid_writes,
    with_normalized_keys,
)
from keyrepair.plans.installation import Installation
from keyrepair.plans.repairs import publish_if_unique
from keyrepair.plans.swap import TableSwap
from keyrepair.scaling.ordering import latest_per_key
from keyrepair.scaling.scratch import materialize
from keyrepair.sources.key_index import KeyIndex
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.schemas import align_to_schema
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.job import BATCH_COL, SEED_BATCH, MicroBatch, StreamJob
from keyrepair.streaming.replica import LAST_WRITE_SCHEMA

ROW_COLUMNS = ["id", "name", "uuid"]
VERDICT_COLUMNS = [*LAST_WRITE_SCHEMA.names, "accepted", BATCH_COL]


class LiveMigration(StreamJob):
    """Applies writes sequentially in event-time order.

    A write that needs a key already in use is rejected: it changes nothing and releases no keys.
    When a write arrives late, all subsequent writes are revalidated. The table therefore depends
    only on which writes have arrived, not on their arrival order or batch boundaries.
    """

    def __init__(
        self, workspace: Warehouse, warehouse: Warehouse, installation: Installation
    ):
        super().__init__(workspace)
        self.spec = installation.spec
        self.live = warehouse.table(installation.mapping_table)
        self.staging = warehouse.table(installation.staging_table)
        self.backup = warehouse.table(installation.backup_table)
        self._swap = TableSwap(self.live, self.staging, self.backup)
        self.repaired = workspace.table("repaired")
        self.index = KeyIndex(workspace.folder / "index", KIND_AND_KEY)
        # The timestamp is part of the key so that filters on it are pushed down to the file scan.
        self.verdicts = KeyedTable(
            workspace.table("verdicts"), ["write_id", "written_at"], [BATCH_COL]
        )

    def prepare(self) -> None:
        if self.index.exists():
            return
        if self.backup.exists():
            raise BackupExistsError(f"{self.backup} is from another migration")
        snapshot = Mapping(self.live.read(), self.spec)
        rejected_ids = find_losing_claimants(build_key_claims(snapshot.rows)).toDF("id")
        repaired = snapshot.like(
            self.repaired.replace(snapshot.without(rejected_ids), SEED_BATCH.label)
        )
        # Treat each snapshot row as an accepted insert that precedes all logged writes.
        inserts = align_to_schema(
            repaired.rows.withColumn("op", F.lit("insert")), LAST_WRITE_SCHEMA
        )
        entries = self._entries(
            SEED_BATCH.stamp(inserts.withColumn("accepted", F.lit(True))),
            *VERDICT_COLUMNS,
        )
        self.index.build(entries, 3 * self.repaired.row_count())

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        validated = self.verdicts.table.written_as(batch.label)
        if validated is None:
            validated = self.verdicts.upsert(
                batch.stamp(self._judge(batch_df)), batch.label
            )
        # Rejected writes hold no keys, but are indexed by id as they may supersede an acceptance.
        entries = self._entries(validated, *VERDICT_COLUMNS).filter(
            F.col("accepted") | (F.col("kind") == "id")
        )
        self.index.add(entries, batch.label)

    def current(self) -> Mapping:
        """Return the constrained table as of the latest batch."""
        repaired = Mapping(self.repaired.read(), self.spec)
        if not self.verdicts.table.exists():
            return repaired
        accepted = self.verdicts.read().filter("accepted")
        return repaired.like(apply_writes(repaired, get_latest_writes(accepted)))

    def rejected(self) -> DataFrame:
        """Return the writes rejected for violating a unique constraint."""
        return (
            self.verdicts.read()
            .filter(~F.col("accepted"))
            .select(LAST_WRITE_SCHEMA.names)
        )

    def cut_over(self) -> None:
        if not self.backup.exists():
            current = self.current()
            publish_if_unique(current, current.table, self.staging)
            self._swap.keep_outgoing()
        if self._swap.is_half_done():
            self._swap.switch()

    def publish(self) -> None:
        if not self.backup.exists() or self._swap.is_half_done():
            raise RuntimeError(
                "cut over before publishing, so that the old table is backed up"
            )
        current = self.current()
        publish_if_unique(current, current.table, self.live)

    def _judge(self, batch_df: DataFrame) -> DataFrame:
        pending = materialize(
            filter_valid_writes(batch_df).select(LAST_WRITE_SCHEMA.names).distinct()
        ).rows
        has_history = self.verdicts.table.exists()
        if has_history:
            pending = self._rewind(pending)
        prior_rows = self.index.find(self._entries(pending))
        if has_history:
            prior_rows = self._as_they_stood(
                prior_rows, _is_at_or_after_earliest(pending)
            )
        rejected = find_rejected_writes(
            prior_rows.select(ROW_COLUMNS).distinct(), pending, self.spec.fold
        )
        validated = pending.join(
            rejected.withColumn("accepted", F.lit(False)), "write_id", "left"
        )
        return validated.fillna({"accepted": True})

    def _rewind(self, incoming_writes: DataFrame) -> DataFrame:
        """Return the new writes plus all processed writes at or after the earliest new one."""
        recent_writes = self.verdicts.table.read().filter(
            _is_at_or_after_earliest(incoming_writes)
        )
        new_writes = materialize(
            incoming_writes.join(recent_writes, "write_id", "left_anti")
        ).rows
        replayed_writes = (
            recent_writes.filter(_is_at_or_after_earliest(new_writes))
            .select(new_writes.columns)
            .distinct()
        )
        return materialize(new_writes.union(replayed_writes)).rows

    def _as_they_stood(self, df: DataFrame, is_replayed: Column) -> DataFrame:
        """Return each id's row as of its last accepted write that doesn't match ``is_replayed``."""
        versions = self.index.find(self._entries(df).filter(F.col("kind") == "id"))
        latest_results = latest_per_key(versions, ["id", "write_id"], [BATCH_COL])
        prior_writes = latest_results.filter(
            F.col("accepted") & ~is_replayed.eqNullSafe(True)
        )
        return latest_per_key(prior_writes, ["id"], WRITE_ORDER).filter(~is_delete())

    def _entries(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Build index entries for each row: one for its id and one per normalized key."""
        key_entries = unpivot_normalized_keys(
            with_normalized_keys(df, self.spec.fold), *extra_columns
        ).drop("partner")
        id_as_key = F.col("id").cast(key_entries.schema["key_value"].dataType)
        return key_entries.union(df.select(F.lit("id"), id_as_key, *extra_columns))


def _is_at_or_after_earliest(writes: DataFrame) -> Column:
    """Return a predicate for writes at or after the earliest of ``writes``; null if it is empty."""
    (earliest_micros,) = writes.agg(F.unix_micros(F.min("written_at"))).first()
    return F.col("written_at") >= F.timestamp_micros(F.lit(earliest_micros))
