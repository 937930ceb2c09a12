"""Verification of each insert against the profile service's next answer for its uuid."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.authority.responses import (
    ANSWER_ORDER,
    get_conclusive_answers,
    filter_uuid_lookups,
)
from keyrepair.functions.times import bucket_start, to_micros, micros_between
from keyrepair.operators.write_log import is_insert
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.job import BATCH_COL, MicroBatch, Journal, StreamJob

ANSWER_WINDOW = timedelta(minutes=10)
SLOT_KEY = ["uuid", "slot"]


class InsertVerifier(StreamJob):
    """Classifies each complete insert as confirmed, other_name, absent or (so far) unchecked.

    Time is bucketed into slots of length ``window``. An insert's answer falls in the same slot or
    the next, so a batch affects only a few ``(uuid, slot)`` buckets, and only those are
    recomputed. Either log may run ahead of the other.
    """

    def __init__(self, workspace: Warehouse, window: timedelta = ANSWER_WINDOW):
        super().__init__(workspace)
        self.window = window
        self.inserts = Journal(workspace.table("inserts"), "write_id")
        self.answers = Journal(workspace.table("answers"), "request_id")
        self.judged = KeyedTable(workspace.table("verdicts"), ["write_id"], [BATCH_COL])

    @staticmethod
    def merge(writes: DataFrame, responses: DataFrame) -> DataFrame:
        """Union both logs into one stream, so that a single checkpoint tracks their progress."""
        inserts = writes.filter(is_insert()).select(
            "write_id", "name", "uuid", "written_at"
        )
        return inserts.dropna().unionByName(
            filter_uuid_lookups(responses), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        is_response = F.col("request_id").isNotNull()
        new_inserts = batch_df.filter(~is_response).select(
            "write_id", "name", "uuid", "written_at"
        )
        new_answers = get_conclusive_answers(batch_df.filter(is_response)).select(
            F.col("lookup_key").alias("uuid"), "profile_name", *ANSWER_ORDER
        )
        inserts, answers = self._in_cells(
            *run_concurrently(
                self.spark,
                partial(self.inserts.record, new_inserts, batch),
                partial(self.answers.record, new_answers, batch),
            )
        )
        if self.judged.table.exists():
            inserts, answers = self._all_in(
                inserts.select(SLOT_KEY).union(answers.select(SLOT_KEY))
            )
        self.judged.upsert(batch.stamp(self._judge(inserts, answers)), batch.label)

    def verdicts(self) -> DataFrame:
        """Return ``write_id, request_id, verdict`` for every processed insert."""
        return self.judged.read().drop(BATCH_COL)

    def _in_cells(
        self, inserts: DataFrame, answers: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each insert to its time slot, and each answer to its own and the previous slot."""
        current_slot = bucket_start("requested_at", self.window)
        previous_slot = F.timestamp_micros(
            F.unix_micros(current_slot) - to_micros(self.window)
        )
        return (
            inserts.withColumn("slot", bucket_start("written_at", self.window)),
            answers.withColumn("slot", F.explode(F.array(current_slot, previous_slot))),
        )

    def _all_in(self, buckets: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all recorded inserts and answers in the given ``(uuid, slot)`` buckets."""
        buckets = materialize(buckets.distinct()).rows
        slots = buckets.select("slot")
        inserts, answers = self._in_cells(
            self.inserts.since("written_at", slots),
            self.answers.since("requested_at", slots),
        )
        return (
            lookup_join(inserts, buckets, SLOT_KEY, "left_semi", spread_by="write_id"),
            lookup_join(
                answers, buckets, SLOT_KEY, "left_semi", spread_by="request_id"
            ),
        )

    def _judge(self, inserts: DataFrame, answers: DataFrame) -> DataFrame:
        """Classify inserts with an as-of join to the next answer.

        A window over each bucket's distinct timestamps avoids a many-to-many join.
        """
        answer = F.struct(*ANSWER_ORDER, "profile_name").alias("answer")
        descending_window = Window.partitionBy(SLOT_KEY).orderBy(F.desc("written_at"))
        next_answers = (
            answers.select(*SLOT_KEY, F.col("requested_at").alias("written_at"), answer)
            .unionByName(
                inserts.select(*SLOT_KEY, "written_at"), allowMissingColumns=True
            )
            .groupBy(*SLOT_KEY, "written_at")
            .agg(F.min("answer").alias("answer"))
            .withColumn("answer", F.min("answer").over(descending_window))
            .filter(
                micros_between("written_at", "answer.requested_at")
                <= to_micros(self.window)
            )
        )
        verdict = (
            F.when(F.col("answer").isNull(), "unchecked")
            .when(F.col("answer.profile_name").isNull(), "absent")
            .when(F.lower("answer.profile_name") == F.lower("name"), "confirmed")
            .otherwise("other_name")
        )
        matched = lookup_join(
            inserts, next_answers, [*SLOT_KEY, "written_at"], "left", "write_id"
        )
        return matched.select("write_id", "answer.request_id", verdict.alias("verdict"))
