"""Streaming jobs that consume the profile service's responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.responses import (
    ANSWER_ORDER,
    HTTP_TOO_MANY_REQUESTS,
    get_latest_answers,
    is_successful,
)
from keyrepair.functions.times import bucket_start
from keyrepair.sources.keyed import KeyedTable
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.job import BATCH_COL, MicroBatch, Journal, StreamJob

HEALTH_KEY = ["hour_start", "kind"]


class LookupCache(StreamJob):
    """Caches the latest conclusive answer for each key. Failed lookups never overwrite an answer."""

    def __init__(self, workspace: Warehouse):
        super().__init__(workspace)
        self.cache = KeyedTable(
            workspace.table("cache"), ["kind", "lookup_key"], ANSWER_ORDER
        )

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        self.cache.upsert(get_latest_answers(batch_df), batch.label)

    def answers(self) -> DataFrame:
        """Return ``kind, lookup_key, found, profile_uuid, profile_name, request_id``."""
        return self.cache.read().drop("requested_at")

    def entries(self) -> DataFrame:
        """Return ``answers`` in the cache schema expected by a precheck's ``CachedAuthority``."""
        return self.answers().withColumnRenamed("lookup_key", "key_value")


class LookupHealth(StreamJob):
    """Aggregates service failures and latency per UTC hour. Late rows are bucketed by event time."""

    def __init__(self, workspace: Warehouse):
        super().__init__(workspace)
        self.requests = Journal(workspace.table("requests"), "request_id")
        self.hourly = KeyedTable(workspace.table("hourly"), HEALTH_KEY, [BATCH_COL])

    def process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        new_requests = self.requests.record(batch_df.drop("lookup_key", "body"), batch)
        aggregations = {
            "requests": F.count("*"),
            "failures": F.count_if(~is_successful()),
            "throttled": F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS),
            "timed": F.count("latency_ms"),
            "total_latency_ms": F.sum("latency_ms"),
        }
        hourly_metrics = (
            new_requests.withColumn(
                "hour_start", bucket_start("requested_at", timedelta(hours=1))
            )
            .groupBy(HEALTH_KEY)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        )
        if self.hourly.table.exists():
            previous_metrics = self.hourly.current_for(
                hourly_metrics.select(HEALTH_KEY)
            ).drop(BATCH_COL)
            grouped = hourly_metrics.unionByName(previous_metrics).groupBy(HEALTH_KEY)
            hourly_metrics = grouped.agg(
                *(F.sum(name).alias(name) for name in aggregations)
            )
        self.hourly.upsert(batch.stamp(hourly_metrics), batch.label)

    def hours(self) -> DataFrame:
        """Return ``hour_start, kind, requests, failures, throttled, mean_latency_ms``."""
        mean_latency = F.try_divide("total_latency_ms", "timed").alias(
            "mean_latency_ms"
        )
        return self.hourly.read().select(
            *HEALTH_KEY, "requests", "failures", "throttled", mean_latency
        )
