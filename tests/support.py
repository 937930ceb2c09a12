"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyrepair.mapping import Mapping
from keyrepair.sources import schemas
from keyrepair.sources.files import SharedPath

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_write(write_number: int):
    """Interrupt the block's nth table write after its data files but before its commit marker."""
    original_create_text = SharedPath.create_text
    write_counter = count(1)

    def interrupt_or_commit(marker: SharedPath, text: str) -> None:
        if next(write_counter) >= write_number:
            raise InterruptedError("stopped for the test")
        original_create_text(marker, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "create_text", interrupt_or_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def recorded_writes():
    """Record the DataFrame and output path of every Parquet write inside the block."""
    writes = []

    def make_spy(original_method):
        def write_and_record(writer: DataFrameWriter, path=None, *args, **kwargs):
            original_method(writer, path, *args, **kwargs)
            if path:
                writes.append((writer._df, path))

        return write_and_record

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter, method, make_spy(getattr(DataFrameWriter, method))
            )
        yield writes


@contextmanager
def tasks_without_the_package(pickle_dir: Path):
    """Fail if task code serialized in the block can't be unpickled without ``keyrepair``."""
    original_dumps = CloudPickleSerializer.dumps
    file_counter = count()

    def dump_and_save(serializer: CloudPickleSerializer, value: object) -> bytes:
        (pickle_dir / f"{next(file_counter)}.pickle").write_bytes(
            pickled := original_dumps(serializer, value)
        )
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dump_and_save)
        yield
    script = (
        "import pickle, sys; sys.modules['keyrepair'] = None\n"
        "for file in sys.argv[1:]: pickle.load(open(file, 'rb'))"
    )
    assert next(file_counter)
    subprocess.run(
        [sys.executable, "-c", script, *pickle_dir.glob("*.pickle")], check=True
    )


def count_rows_written(writes: list[tuple]) -> int:
    output_dirs = (Path(path.removeprefix("file:")) for _, path in writes)
    return sum(
        pq.read_metadata(file).num_rows
        for output_dir in output_dirs
        for file in output_dir.rglob("part-*")
    )


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding rows that are shorter than the schema with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(rows: list[tuple], schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema))


def make_mapping(*rows: tuple) -> Mapping:
    """Rows are ``id, name, uuid`` and, optionally, ``created_at, origin``."""
    return Mapping(make_df(list(rows), schemas.MAPPING))


def make_players_df(*names: str | None) -> DataFrame:
    return make_df(
        [(index, index, name) for index, name in enumerate(names)], schemas.PLAYERS
    )


def make_profiles_df(*rows: tuple) -> DataFrame:
    return make_df(list(rows), schemas.PROFILES)


def write(
    write_id, op, row_id, name=None, uuid=None, second=None, batch=None, delay=0
) -> tuple:
    """Build a write log row. ``second`` and ``batch`` default to ``write_id``."""
    second = write_id if second is None else second
    batch = write_id if batch is None else batch
    return (write_id, batch, op, row_id, name, uuid, at(second), at(second + delay))


def make_writes_df(*writes: tuple) -> DataFrame:
    return make_df(list(writes), schemas.WRITES)


def to_tuples(table: pa.Table) -> list[tuple]:
    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    return list(
        zip(*([normalize(v) for v in column.to_pylist()] for column in table.columns))
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(to_tuples(table))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_ids(df: DataFrame) -> list[int]:
    return [row_id for (row_id,) in collect_sorted(df, "id")]


def read_stored_rows(site_dir: str, table_name: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{site_dir}/{table_name}.parquet"))


def run_sql(site_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(site_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_equals_sql(df: DataFrame, site_dir: str, sql: str) -> None:
    expected = run_sql(site_dir, sql)
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert Counter(to_tuples(actual)) == Counter(to_tuples(expected))


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table) -> list[Path]:
    data_dirs = map(Path, table.current_folders())
    return sorted(file for data_dir in data_dirs for file in data_dir.glob("part-*"))
