"""Readers for input tables in a folder, catalog, database or warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructType

from keyrepair.errors import MissingTableError
from keyrepair.sources.catalog import CatalogWarehouse
from keyrepair.sources.files import SharedPath
from keyrepair.sources.id_ranges import IdRange, compute_balanced_ranges
from keyrepair.sources.schemas import align_to_schema, conform_schema
from keyrepair.sources.tables import TableStore, validate_path_name

# SQLSTATE codes for a missing table: X/Open and MySQL, PostgreSQL, Derby, Db2 and SQL Server.
MISSING_TABLE_STATES = frozenset({"42S02", "42P01", "42X05", "42704", "S0002"})
RANGE_NO_COL = "range_no"


class Source(ABC):
    """A read-only collection of named tables."""

    @abstractmethod
    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        """Read all columns of ``table``; raise on a missing table or column, or a type mismatch."""

    def id_ranges(
        self, table: str, declared_schema: StructType, max_ranges: int
    ) -> list[IdRange]:
        """Split the first declared column into up to ``max_ranges`` ranges of similar row count."""
        ids_df = (
            self.read(table, declared_schema).select(declared_schema[0].name).toDF("id")
        )
        run_sql = ids_df.sparkSession.sql
        return compute_balanced_ranges(
            lambda sql: run_sql(sql, ids=ids_df).collect(), "{ids}", "id", max_ranges
        )

    def read_ranges(
        self, table: str, declared_schema: StructType, ranges: Sequence[IdRange]
    ) -> DataFrame:
        """Read the rows in each of ``ranges``, adding its 1-based number as ``RANGE_NO_COL``.

        Files are split by size anyway, so a single scan covers all the ranges.
        """
        id_col = f"`{declared_schema[0].name}`"
        range_exprs = (
            f"IF({id_range.predicate(id_col)}, {n}, 0)"
            for n, id_range in enumerate(ranges, start=1)
        )
        range_no = F.explode(F.expr(f"array({', '.join(range_exprs)})"))
        return (
            self.read(table, declared_schema)
            .withColumn(RANGE_NO_COL, range_no)
            .filter(F.col(RANGE_NO_COL) > 0)
        )


class FolderSource(Source):
    """A folder with one Parquet file or dataset, ``<table>.parquet``, for each table."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.folder = SharedPath(spark, path)

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        path = str(self._locate(table))
        stored_schema = self.spark.read.parquet(path).schema
        schema = conform_schema(stored_schema, declared_schema, table)
        # The Parquet reader widens types automatically, but it can't narrow a decimal.
        decimal_fields = {
            field.name: field
            for field in stored_schema
            if isinstance(field.dataType, DecimalType)
        }
        read_schema = StructType(
            [decimal_fields.get(field.name, field) for field in schema]
        )
        df = self.spark.read.schema(read_schema).parquet(path)
        return df if read_schema == schema else align_to_schema(df, schema)

    def stream(
        self,
        table: str,
        declared_schema: StructType,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream a log table as files are added to it, oldest first."""
        path = self._locate(table)
        if path.is_file():
            # The file stream source requires a directory or a glob, so pass a single file as a glob.
            path = self.folder / f"{{{path.name}}}"
        reader = self.spark.readStream.schema(declared_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(str(path))

    def _locate(self, table: str) -> SharedPath:
        path = self.folder / f"{validate_path_name(table)}.parquet"
        if not path.exists():
            raise MissingTableError(f"{path} doesn't exist")
        return path


class WarehouseSource(Source):
    """Reads warehouse tables, so that a precheck sees the data a migration will modify."""

    def __init__(self, warehouse: TableStore):
        self.warehouse = warehouse

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        df = self.warehouse.table(table).read()
        return align_to_schema(df, conform_schema(df.schema, declared_schema, table))


class RenamedSource(Source):
    """Remaps table names, for example to read a backup in place of the live table."""

    def __init__(self, source: Source, stored_as: dict[str, str]):
        self.source = source
        self.stored_as = stored_as

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        return self.source.read(self.stored_as.get(table, table), declared_schema)

    def id_ranges(
        self, table: str, declared_schema: StructType, max_ranges: int
    ) -> list[IdRange]:
        return self.source.id_ranges(
            self.stored_as.get(table, table), declared_schema, max_ranges
        )

    def read_ranges(
        self, table: str, declared_schema: StructType, ranges: Sequence[IdRange]
    ) -> DataFrame:
        return self.source.read_ranges(
            self.stored_as.get(table, table), declared_schema, ranges
        )


class CatalogSource(WarehouseSource):
    """Reads tables from one namespace of the session's catalog."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(CatalogWarehouse(spark, namespace))


class DatabaseSource(Source):
    """Reads tables from a JDBC database.

    If the first declared column is an integer, the table is read in parallel over up to
    ``connections`` balanced ranges of that column. The row counts used for balancing are pushed
    down to the database. ``options``, such as ``user`` and ``password``, go to Spark's JDBC reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 16,
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.connections = connections
        self._url = url
        self._options = {"fetchsize": "10000"} | (options or {})

    def read(self, table: str, declared_schema: StructType) -> DataFrame:
        unpartitioned_df = self._conformed(self._whole(table), declared_schema, table)
        if not isinstance(declared_schema[0].dataType, IntegralType):
            return unpartitioned_df
        return self._through(
            table,
            declared_schema,
            self._balanced(table, declared_schema, self.connections),
        )

    def id_ranges(
        self, table: str, declared_schema: StructType, max_ranges: int
    ) -> list[IdRange]:
        self._conformed(self._whole(table), declared_schema, table)
        return self._balanced(table, declared_schema, max_ranges)

    def read_ranges(
        self, table: str, declared_schema: StructType, ranges: Sequence[IdRange]
    ) -> DataFrame:
        """Read each range with one query on its own connection."""
        df = self._through(table, declared_schema, ranges)
        return df.withColumn(RANGE_NO_COL, F.spark_partition_id() + 1)

    def _whole(self, table: str) -> DataFrame:
        try:
            return self._reader().option("dbtable", validate_path_name(table)).load()
        except (Py4JJavaError, PySparkException) as error:
            if MISSING_TABLE_STATES.isdisjoint(_sql_states(error)):
                raise
            raise MissingTableError(
                f"the database doesn't serve a table {table}"
            ) from error

    def _balanced(
        self, table: str, declared_schema: StructType, max_ranges: int
    ) -> list[IdRange]:
        def run_sql(sql: str) -> list:
            return self._reader().option("query", sql).load().collect()

        return compute_balanced_ranges(
            run_sql, table, validate_path_name(declared_schema[0].name), max_ranges
        )

    def _through(
        self, table: str, declared_schema: StructType, ranges: Sequence[IdRange]
    ) -> DataFrame:
        predicates = [
            id_range.predicate(validate_path_name(declared_schema[0].name))
            for id_range in ranges
        ]
        df = self.spark.read.jdbc(
            self._url,
            validate_path_name(table),
            predicates=predicates,
            properties=self._options,
        )
        return self._conformed(df, declared_schema, table)

    @staticmethod
    def _conformed(df: DataFrame, declared_schema: StructType, table: str) -> DataFrame:
        # Databases differ in how they case-fold unquoted column names.
        declared_names = {name.lower(): name for name in declared_schema.names}
        renamed_df = df.toDF(
            *(declared_names.get(name.lower(), name) for name in df.columns)
        )
        return align_to_schema(
            renamed_df, conform_schema(renamed_df.schema, declared_schema, table)
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self._url, **self._options)


def _sql_states(error: Py4JJavaError | PySparkException) -> Iterator[str | None]:
    """Yield the SQLSTATE of the Spark error and of each database error in its cause chain."""
    if isinstance(error, Py4JJavaError):
        cause = error.java_exception
    else:
        yield error.getSqlState()
        cause = getattr(error, "_origin", None)
    while cause is not None:
        if "getSQLState" in dir(cause):
            yield cause.getSQLState()
        cause = cause.getCause()
