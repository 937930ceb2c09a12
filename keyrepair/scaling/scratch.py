"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import Warehouse

log = logging.getLogger(__name__)

# Small row groups for rows of up to 1 MB; Spark would otherwise read hundreds of them per batch.
LARGE_ROW_WRITE_OPTIONS = {"parquet.block.row.count.limit": 16}

_scratch_scope: ContextVar[SharedPath | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class Materialized:
    """A DataFrame read back from shared storage, with a cheap row count from Parquet footers."""

    rows: DataFrame

    @cached_property
    def size(self) -> int:
        return self.rows.count()


def get_checkpoint_dir(spark: SparkSession) -> SharedPath:
    """Return the checkpoint directory. Falls back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return SharedPath(spark, configured_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyrepair-"))
    return SharedPath(spark, sc.getCheckpointDir())


def create_workspace(spark: SparkSession, prefix: str) -> Warehouse:
    """Create an empty warehouse for one run's output. It is retained for inspection."""
    workspace_dir = get_checkpoint_dir(spark).new_child(prefix)
    log.info("writing to %s", workspace_dir)
    return Warehouse(spark, workspace_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Intended for long-running jobs."""
    with get_checkpoint_dir(spark).temporary_child("scratch") as scratch_dir:
        token = _scratch_scope.set(scratch_dir)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    df: DataFrame, options: dict[str, object] | None = None
) -> Materialized:
    """Compute ``df`` once and truncate its lineage by writing it to shared storage.

    Unlike a checkpoint, the written table gives the optimizer accurate size statistics and supports
    column pruning. It is deleted when the application or the enclosing ``scratch_scope`` exits.
    ``options`` are passed to the Parquet writer.
    """
    path = str(_new_scratch_path(df.sparkSession))
    df.write.options(**(options or {})).parquet(path)
    return Materialized(df.sparkSession.read.schema(df.schema).parquet(path))


def transfer_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Materialize ``df`` and read it in another session, whose config then applies downstream."""
    path = str(_new_scratch_path(spark))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_col: str
) -> Iterator[tuple[int, Materialized]]:
    """Write ``df`` partitioned by an integer column and yield the partitions in ascending order."""
    spark = df.sparkSession
    schema = df.drop(partition_col).schema
    base_dir = _new_scratch_path(spark)
    df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
        str(base_dir)
    )
    dir_names = (
        child.name
        for child in base_dir.children()
        if child.name.startswith(f"{partition_col}=")
    )
    for value in sorted(int(name.partition("=")[2]) for name in dir_names):
        path = str(base_dir / f"{partition_col}={value}")
        yield value, Materialized(spark.read.schema(schema).parquet(path))


class MaterializedUnion:
    """An append-only materialized union that grows each iteration without rewriting old data."""

    def __init__(self, like: DataFrame):
        self._none = like.limit(0)
        self._paths: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return only the newly written rows."""
        path = str(_new_scratch_path(df.sparkSession))
        df.select(self._none.columns).write.parquet(path)
        self._paths.append(path)
        return self._read(path)

    @property
    def rows(self) -> DataFrame:
        return self._read(*self._paths) if self._paths else self._none

    def _read(self, *paths: str) -> DataFrame:
        return self._none.sparkSession.read.schema(self._none.schema).parquet(*paths)


def _new_scratch_path(spark: SparkSession) -> SharedPath:
    scope = _scratch_scope.get()
    step_dir = (
        scope.new_child("step")
        if scope
        else get_checkpoint_dir(spark).new_child_until_exit("scratch")
    )
    return step_dir / "rows"
