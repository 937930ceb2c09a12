"""Unique constraint enforcement for a stream of inserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import (
    DEFAULT_SPEC,
    KIND_AND_KEY,
    PAIR_KEYS,
    Mapping,
    MappingSpec,
    unpivot_normalized_keys,
)
from keyrepair.operators.admission import validate_inserts
from keyrepair.operators.write_log import to_table_rows, with_normalized_keys
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.key_index import KeyIndex
from keyrepair.sources.tables import Table, Warehouse
from keyrepair.streaming.job import MicroBatch, InsertJob


class InsertGuard(InsertJob):
    """Appends the first insert of each key to ``live`` and quarantines later ones with a reason.

    The log must arrive in ``received_at`` order. The first batch indexes the keys in ``live``, and
    later batches use the index instead of scanning the table. From then on this job must be the
    table's only writer; after an external write, start a new guard in a new workspace.
    """

    def __init__(
        self, workspace: Warehouse, live: Table, spec: MappingSpec = DEFAULT_SPEC
    ):
        super().__init__(workspace)
        self.live = live
        self.spec = spec
        self.index = KeyIndex(workspace.folder / "index", KIND_AND_KEY)
        self.verdicts = workspace.table("verdicts")
        self.quarantine = workspace.table("quarantine")

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        mapping = Mapping(self.live.read(), self.spec)
        if not self.index.exists():
            self.index.build(
                self._keys(mapping.rows).distinct(), 2 * self.live.row_count()
            )
        # After a restart the table may already contain this batch's rows, so reuse saved results.
        validated = self.verdicts.written_as(batch.label)
        if validated is None:
            inserts = batch.stamp(batch_df)
            existing_keys = self.index.find(self._keys(inserts)).distinct()
            outcomes = validate_inserts(
                with_normalized_keys(inserts, self.spec.fold), existing_keys
            )
            validated = self.verdicts.append(outcomes.drop(*PAIR_KEYS), batch.label)
        is_accepted = F.col("outcome") == "accepted"
        run_concurrently(
            self.spark,
            partial(
                self.live.append,
                to_table_rows(mapping, validated.filter(is_accepted)),
                batch.label,
            ),
            partial(
                self.index.add, self._keys(validated.filter(is_accepted)), batch.label
            ),
            partial(
                self.quarantine.append, validated.filter(~is_accepted), batch.label
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return ``write_id, id, name, uuid, outcome`` for every processed insert."""
        return self.verdicts.read().select("write_id", "id", "name", "uuid", "outcome")

    def _keys(self, df: DataFrame) -> DataFrame:
        return unpivot_normalized_keys(with_normalized_keys(df, self.spec.fold)).select(
            KIND_AND_KEY
        )
