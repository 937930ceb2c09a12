"""Table definitions for an installation, and immutable snapshots of those tables."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyrepair.errors import Refusal
from keyrepair.mapping import DEFAULT_SPEC, Mapping, MappingSpec
from keyrepair.operators.constraints import require_sound_ids
from keyrepair.operators.digests import short_hash, table_digest
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.readers import Source
from keyrepair.sources.results import Results, StageCache
from keyrepair.sources.schemas import BIGINT, TEXT, columns
from keyrepair.sources.tables import TableStore


@dataclass(frozen=True)
class Installation:
    """A set of tables that share a name prefix. No separator is added after the prefix.

    Only the name column of the players table is used. If ``player_id`` is set, that column is
    validated too.
    """

    prefix: str = ""
    spec: MappingSpec = DEFAULT_SPEC
    player_id: str | None = None

    @property
    def mapping_table(self) -> str:
        return f"{self.prefix}uuid"

    @property
    def players_table(self) -> str:
        return f"{self.prefix}players"

    @property
    def profiles_table(self) -> str:
        return f"{self.prefix}profiles"

    @property
    def staging_table(self) -> str:
        return f"{self.prefix}uuid_new"

    @property
    def backup_table(self) -> str:
        return f"{self.prefix}uuid_old"

    def declared_tables(self) -> dict[str, StructType]:
        """Return the required schemas of the mapping and players tables, with any id column first."""
        spec = self.spec
        player_id_field = {self.player_id: BIGINT} if self.player_id else {}
        return {
            self.mapping_table: columns(
                **{spec.id: BIGINT, spec.name: TEXT, spec.uuid: TEXT}
            ),
            self.players_table: columns(**player_id_field, name=TEXT),
        }


@dataclass(frozen=True)
class Snapshot:
    """Copies of the mapping and players tables. Each digest covers the rows and comparison rules."""

    mapping: Mapping
    players: DataFrame
    mapping_digest: str
    players_digest: str


def copy_installation(
    source: Source, installation: Installation, warehouse: TableStore
) -> None:
    """Copy the mapping and players tables to a warehouse. Fails if the mapping table exists there."""
    if warehouse.table(installation.mapping_table).exists():
        raise Refusal(f"the warehouse has a table {installation.mapping_table} already")
    # Write the mapping table last so that an interrupted copy can be retried.
    for table_name, schema in reversed(installation.declared_tables().items()):
        warehouse.table(table_name).replace(source.read(table_name, schema))


def open_snapshot(
    source: Source, installation: Installation, results: Results
) -> StageCache:
    """Return the latest snapshot if the source rows are unchanged, otherwise open a new one.

    A new snapshot reuses the latest one's copies of unchanged tables and may reuse its stages.
    """
    latest = results.find(installation.mapping_table)
    if latest is None:
        return results.open(installation.mapping_table)

    def is_unchanged(table_name: str, schema: StructType) -> bool:
        digest_path = latest.folder / f"{table_name}.digest"
        # Treat an unreadable table as changed: the new snapshot rejects it and invalidates the old plan.
        with suppress(Refusal):
            if digest_path.exists():
                return digest_path.read_text() == _compute_snapshot_digest(
                    source.read(table_name, schema), installation
                )
        return False

    schemas = installation.declared_tables()
    comparisons = (partial(is_unchanged, *item) for item in schemas.items())
    unchanged_flags = run_concurrently(latest.folder.spark, *comparisons)
    if all(unchanged_flags):
        return latest
    stages = StageCache(results.open(installation.mapping_table).folder, earlier=latest)
    for table_name in compress(schemas, unchanged_flags):
        stages.table(table_name).point_at(latest.table(table_name))
    return stages


def take_snapshot(
    source: Source, installation: Installation, stages: StageCache
) -> Snapshot:
    """Copy all columns of the mapping and players tables, unless they are already in the snapshot.

    Downstream stages read these copies, so they see consistent data even if the source changes. A
    table with null or duplicate ids fails validation, and its copy is never published.
    """

    def snapshot_table(table_name: str, schema: StructType) -> tuple[DataFrame, str]:
        has_ids = schema[0].dataType == BIGINT
        validate_ids = (
            partial(require_sound_ids, id_column=schema[0].name) if has_ids else None
        )
        rows = stages.run(
            table_name, partial(source.read, table_name, schema), validate_ids
        )
        return rows, stages.note(
            f"{table_name}.digest",
            partial(_compute_snapshot_digest, rows, installation),
        )

    copy_tasks = (
        partial(snapshot_table, *item)
        for item in installation.declared_tables().items()
    )
    (mapping_df, players), digests = zip(
        *run_concurrently(stages.folder.spark, *copy_tasks)
    )
    return Snapshot(Mapping(mapping_df, installation.spec), players, *digests)


def _compute_snapshot_digest(rows: DataFrame, installation: Installation) -> str:
    spec = installation.spec
    return short_hash(
        table_digest(rows), spec.id, spec.name, spec.uuid, spec.fold(F.col("key"))
    )


def describe_snapshot(installation: Installation, snapshot: Snapshot) -> DataFrame:
    """Return the row count, id range, null name count and maximum name length of each table."""

    def describe_table(
        table_name: str, rows: DataFrame, id_column: str | None
    ) -> DataFrame:
        ids = F.col(id_column) if id_column else F.lit(None).cast(BIGINT)
        return rows.agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(ids).alias("min_id"),
            F.max(ids).alias("max_id"),
            F.count_if(F.col("name").isNull()).alias("null_names"),
            F.max(F.length("name")).alias("longest_name"),
        )

    return describe_table(
        installation.mapping_table, snapshot.mapping.rows, "id"
    ).union(
        describe_table(
            installation.players_table, snapshot.players, installation.player_id
        )
    )
