"""Catalog-backed warehouse for migrating or rolling back tables registered in a catalog."""

from __future__ import annotations

import json
import re
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from keyrepair.errors import MissingTableError, SchemaMismatchError
from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import validate_path_name

# Formats in which a table consists solely of the data files at its location.
PLAIN_FORMATS = frozenset({"parquet", "orc", "json", "csv", "avro", "hive"})
# Metadata fields that must match for one table to read another's files.
FILE_LAYOUT_FIELDS = (
    "columns",
    "provider",
    "serde_library",
    "storage_properties",
    "num_buckets",
    "bucket_columns",
    "sort_columns",
)
_SELECT_ALL_PATTERN = re.compile(
    r"SELECT \* FROM (?P<namespace>\S+)\.`(?P<name>[\w.-]+)`"
)


class CatalogTable:
    """A table in the session's catalog.

    Tables written by this class are external, each in a new directory under its namespace. Renaming
    or dropping one is therefore a metadata-only operation that never moves or deletes files.

    The name may refer to a view created by ``put_behind_view``. Its staging and backup tables are
    then views too, and a swap only changes which backing table each view selects from.
    """

    def __init__(self, spark: SparkSession, namespace: str, name: str):
        self.spark = spark
        self.namespace = namespace
        self.name = validate_path_name(name)

    def __str__(self) -> str:
        return f"{self.namespace}.`{self.name}`"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"{self} doesn't exist")
        return self.spark.table(str(self))

    def row_count(self) -> int:
        return self.read().count()

    def current_folders(self) -> list[str]:
        """Return the table's location, or its name if the catalog doesn't report one."""
        backing_table = self.behind_view() or self
        return [backing_table._description().get("location", str(backing_table))]

    def behind_view(self) -> CatalogTable | None:
        """Return the backing table if this is a ``SELECT *`` view of one table, otherwise None."""
        view_match = _SELECT_ALL_PATTERN.fullmatch(
            self._description().get("view_text", "")
        )
        return (
            CatalogTable(self.spark, **view_match.groupdict()) if view_match else None
        )

    def put_behind_view(self) -> CatalogTable:
        """Rename the table to ``<name>_stored``, create a view in its place, and return the table.

        The name is unavailable to readers between these two statements, but never during later
        swaps, regardless of format or partitioning. Writers must use the table returned by
        ``behind_view``. This method is idempotent, and a retry completes an interrupted call.
        """
        backing_table = CatalogTable(self.spark, self.namespace, f"{self.name}_stored")
        if self.exists():
            if existing_backing_table := self.behind_view():
                return existing_backing_table
            if self._description().get("type") == "VIEW":
                raise SchemaMismatchError(
                    f"{self} is a view already, but not of one whole table"
                )
            self.rename(backing_table)
        elif not backing_table.exists():
            raise MissingTableError(f"{self} doesn't exist")
        self._show(backing_table)
        return backing_table

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` to a temporary table and rename it into place, archiving any old table."""
        temp_table = self._sibling("draft")
        df.write.saveAsTable(
            str(temp_table), partitionBy=partition_by, path=self._new_folder()
        )
        return self._publish(temp_table)

    def replace_like(self, template: CatalogTable, df: DataFrame) -> DataFrame:
        """Like ``replace``, but with the format, partitioning and bucketing of ``template``."""
        temp_table = self._sibling("draft")
        if backing_template := template.behind_view():
            backing_table = template._sibling("stored")
            backing_table.replace_like(backing_template, df)
            temp_table._show(backing_table)
        else:
            temp_table._create_like(template, self._new_folder())
            df.write.insertInto(str(temp_table))
        return self._publish(temp_table)

    def rename(self, target: CatalogTable) -> None:
        """Rename this table or view. The catalog raises an error if ``target`` exists."""
        object_type = "VIEW" if self.behind_view() else "TABLE"
        self.spark.sql(f"ALTER {object_type} {self} RENAME TO {target}")
        metadata = target._description()
        if metadata.get("type") == "MANAGED" and metadata.get("partition_columns"):
            # Some catalogs don't update partition locations when a managed table is moved.
            self.spark.sql(f"REPAIR TABLE {target} SYNC PARTITIONS")

    def point_at(self, other: CatalogTable) -> None:
        """Register this name as an alias for the data files of ``other``."""
        if backing_table := other.behind_view():
            self._show(backing_table)
        else:
            self._create_like(other, *other.current_folders())

    def can_switch_to(self, replacement: CatalogTable) -> bool:
        """Return whether this table can be atomically repointed to the data of ``replacement``.

        Unless both are views, this rules out partitioned tables (each partition has its own
        location) and a managed replacement (dropping it would delete its files).
        """
        if self.behind_view() and replacement.behind_view():
            return True
        current_meta = self._description()
        new_meta = replacement._description()
        return (
            new_meta.get("type") == "EXTERNAL"
            and current_meta.get("provider", "").lower() in PLAIN_FORMATS
            and not (
                current_meta.get("partition_columns")
                or new_meta.get("partition_columns")
            )
            and all(
                current_meta.get(field) == new_meta.get(field)
                for field in FILE_LAYOUT_FIELDS
            )
        )

    def take_over(self, replacement: CatalogTable) -> None:
        """Atomically repoint to the data of ``replacement``, then drop its catalog entry."""
        if not self.can_switch_to(replacement):
            raise ValueError(f"{self} can't take over the files of {replacement}")
        if backing_table := replacement.behind_view():
            self._show(backing_table)
            self.spark.sql(f"DROP VIEW {replacement}")
            return
        self.spark.sql(
            f"ALTER TABLE {self} SET LOCATION {_sql_string_literal(*replacement.current_folders())}"
        )
        self.spark.sql(f"DROP TABLE {replacement}")

    def _show(self, backing_table: CatalogTable) -> None:
        # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
        command = "ALTER" if self.exists() else "CREATE"
        self.spark.sql(f"{command} VIEW {self} AS SELECT * FROM {backing_table}")

    def _publish(self, temp_table: CatalogTable) -> DataFrame:
        if self.exists():
            self.rename(self._sibling("replaced"))
        temp_table.rename(self)
        return self.read()

    def _create_like(self, template: CatalogTable, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE {self} LIKE {template} LOCATION {_sql_string_literal(location)}"
        )

    def _description(self) -> dict:
        try:
            return json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {self} AS JSON").first()[0]
            )
        except AnalysisException as error:
            if error.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
                raise
            return {}

    def _new_folder(self) -> str:
        namespace_info = dict(
            self.spark.sql(f"DESCRIBE NAMESPACE {self.namespace}").collect()
        )
        return f"{namespace_info['Location']}/rows_{uuid4().hex}"

    def _sibling(self, suffix: str) -> CatalogTable:
        return CatalogTable(
            self.spark, self.namespace, f"{self.name}_{suffix}_{uuid4().hex[:12]}"
        )


def _sql_string_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


class CatalogWarehouse:
    """A warehouse backed by one namespace in the session's catalog."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    @classmethod
    def create(cls, location: SharedPath) -> CatalogWarehouse:
        """Create a uniquely named namespace whose tables are stored under ``location``."""
        namespace = f"keyrepair_{uuid4().hex}"
        location.spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION {_sql_string_literal(location.qualified())}"
        )
        return cls(location.spark, namespace)

    def table(self, name: str) -> CatalogTable:
        return CatalogTable(self.spark, self.namespace, name)
