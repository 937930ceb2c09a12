"""The results folder, which holds stage checkpoints for resuming a precheck and for the migration.

    <results>/<mapping table>/<sequence number>-<snapshot id>/<stage>/
    <results>/<mapping table>/<sequence number>-<snapshot id>/<stage>.<key>/
    <results>/<mapping table>/swaps/<sequence number>

A stage with a cache key is written to ``<stage>.<key>``, and ``<stage>`` links to that folder.
The key identifies all of the stage's inputs, so a stage is never reused for different inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrepair.functions.frames import count_rows_per_frame
from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import Check, Table, Warehouse, validate_path_name

log = logging.getLogger(__name__)


class StageCache(Warehouse):
    """The cached stages of one snapshot. ``reused`` holds the names of this run's cache hits.

    Stages with a matching cache key are also reused from the ``earlier`` snapshot, if given.
    """

    def __init__(self, folder: SharedPath, earlier: StageCache | None = None):
        super().__init__(folder.spark, folder)
        self.earlier = earlier
        self.reused: set[str] = set()
        self._loaded: dict[str, DataFrame] = {}
        self._keys: dict[str, str] = {}

    @property
    def snapshot_id(self) -> str:
        return self.folder.name.partition("-")[2]

    def run(
        self, name: str, build: Callable[[], DataFrame], check: Check | None = None
    ) -> DataFrame:
        """Load the stage if it was committed, even if empty; otherwise build and save it."""
        if name not in self._loaded:
            table = self.table(name)
            if table.exists():
                self._loaded[name] = table.read_verified()
                self.reused.add(name)
            else:
                self._loaded[name] = table.replace(build(), check=check)
            log.info("%s %s", "loaded" if name in self.reused else "saved", table)
        return self._loaded[name]

    def run_keyed(
        self, name: str, cache_key: str, write_stage: Callable[[Table], DataFrame]
    ) -> DataFrame:
        """Load the stage if it was committed under ``cache_key``; otherwise call ``write_stage``.

        After a restart, ``write_stage`` receives the same table, so it can checkpoint its progress.
        """
        if self._keys.get(name) != cache_key:
            self.withdraw(name, unless_key=cache_key)
            if table := self.saved_under(name, cache_key):
                df = table.read_verified()
                self.reused.add(name)
            else:
                df = write_stage(table := self.table(f"{name}.{cache_key}"))
            if not self.table(name).exists():
                self.table(name).point_at(table, cache_key)
            self._loaded[name], self._keys[name] = df, cache_key
            log.info("%s %s", "loaded" if name in self.reused else "saved", table)
        return self._loaded[name]

    def saved_under(self, name: str, cache_key: str) -> Table | None:
        tables = (cache.table(name) for cache in (self, self.earlier) if cache)
        return next((table for table in tables if table.has_label(cache_key)), None)

    def withdraw(self, name: str, unless_key: str | None = None) -> None:
        """Invalidate a stage. Its data is retained and remains readable."""
        table = self.table(name)
        if table.exists() and not (unless_key and table.has_label(unless_key)):
            archive_folder = self.folder / "withdrawn" / name
            archive_folder.make_folder()
            table.folder.rename(archive_folder / f"{self.withdrawals(name) + 1:06d}")
            self._keys.pop(name, None)
            self.reused.discard(name)
            log.info("withdrew %s", table)

    def withdrawals(self, name: str) -> int:
        return len((self.folder / "withdrawn" / name).children())

    def note(self, name: str, compute: Callable[[], str]) -> str:
        """Return a snapshot metadata value, computing and persisting it on first use."""
        file = self.folder / validate_path_name(name)
        if not file.exists():
            file.create_text(compute())
        return file.read_text()

    def describe(self, names: Iterable[str]) -> DataFrame:
        """Return ``stage, row_count, reused`` for stages that this run has loaded or saved."""
        counts_df = count_rows_per_frame(
            {name: self._loaded[name] for name in names}, "stage", "row_count"
        )
        return counts_df.withColumn("reused", F.col("stage").isin(self.reused))


class Results:
    """Stores the snapshots of all installations."""

    def __init__(self, spark: SparkSession, path: object):
        self.folder = SharedPath(spark, path)

    def open(self, table: str, snapshot_id: str | None = None) -> StageCache:
        """Resume or create the given snapshot. Without an id, create a new one."""
        snapshot_id = validate_path_name(
            snapshot_id or datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
        )
        if (existing := self.find(table, snapshot_id)) is not None:
            return existing
        latest = self.find(table)
        sequence_no = int(latest.folder.name.partition("-")[0]) + 1 if latest else 1
        folder = self.folder / table / f"{sequence_no:06d}-{snapshot_id}"
        folder.make_folder()
        return StageCache(folder)

    def find(self, table: str, snapshot_id: str | None = None) -> StageCache | None:
        """Return the given snapshot, or the latest if no id is given; None if not found."""
        for folder in reversed((self.folder / validate_path_name(table)).children()):
            sequence_no, _, found_id = folder.name.partition("-")
            if sequence_no.isdigit() and snapshot_id in (None, found_id):
                return StageCache(folder)
        return None

    def note_swap(self, table: str, snapshot_id: str) -> None:
        """Record that ``table`` is about to be swapped using this snapshot's plan."""
        swaps_folder = self.folder / validate_path_name(table) / "swaps"
        (swaps_folder / f"{len(swaps_folder.children()) + 1:06d}").create_text(
            snapshot_id
        )

    def last_swap(self, table: str) -> str | None:
        """Return the snapshot id of the most recently started swap, whether or not it completed."""
        swap_files = (self.folder / validate_path_name(table) / "swaps").children()
        return next(
            (file.read_text() for file in reversed(swap_files) if file.name.isdigit()),
            None,
        )
