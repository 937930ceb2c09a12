"""Queries that run each streaming job until it has processed all logs in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrepair.queries.inputs import MAIN, SiteData
from keyrepair.scaling.scratch import create_workspace
from keyrepair.streaming.bursts import BurstDetector
from keyrepair.streaming.conflict_monitor import ConflictMonitor
from keyrepair.streaming.guard import InsertGuard
from keyrepair.streaming.live_migration import LiveMigration
from keyrepair.streaming.lookups import LookupCache, LookupHealth
from keyrepair.streaming.replica import Replica
from keyrepair.streaming.verification import InsertVerifier


def stream_guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append inserts to a copy of the mapping, rejecting any whose name or uuid already exists."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "guard")
    guard = InsertGuard(workspace, site.live_copy(workspace))
    guard.catch_up(site.write_stream())
    return guard.outcomes()


def stream_apply_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to a replica of the mapping, handling late and duplicate events."""
    site = SiteData(spark, data_dir)
    replica = Replica(create_workspace(spark, "replica"))
    replica.seed(site.mapping())
    replica.catch_up(site.write_stream())
    return replica.rows()


def stream_conflict_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted keys that map to multiple values when uniqueness is not enforced."""
    site = SiteData(spark, data_dir)
    monitor = ConflictMonitor(create_workspace(spark, "monitor"), site.mapping())
    monitor.catch_up(site.write_stream())
    return monitor.conflicts()


def stream_insert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bursts of inserts for the same name, with gaps of at most one minute."""
    detector = BurstDetector(create_workspace(spark, "bursts"))
    detector.catch_up(SiteData(spark, data_dir).write_stream())
    return detector.bursts()


def stream_lookup_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest conclusive lookup response for each key."""
    cache = LookupCache(create_workspace(spark, "lookup-cache"))
    cache.catch_up(SiteData(spark, data_dir).response_stream())
    return cache.answers()


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile service's hourly request count, failure count and mean latency."""
    health = LookupHealth(create_workspace(spark, "lookup-health"))
    health.catch_up(SiteData(spark, data_dir).response_stream())
    return health.hours()


def stream_verify_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each insert against the next conclusive lookup response for its uuid."""
    site = SiteData(spark, data_dir)
    verifier = InsertVerifier(create_workspace(spark, "verify-inserts"))
    verifier.catch_up(verifier.merge(site.write_stream(), site.response_stream()))
    return verifier.verdicts()


def migrate_while_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a snapshot, catch up from the write log, cut over and return the new live table."""
    site = SiteData(spark, data_dir)
    warehouse = create_workspace(spark, "site")
    live_table = site.live_copy(warehouse)
    migration = LiveMigration(
        create_workspace(spark, "live-migration"), warehouse, MAIN
    )
    migration.prepare()
    migration.catch_up(site.write_stream())
    migration.cut_over()
    return live_table.read()
