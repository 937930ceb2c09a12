"""Tests for balanced ID ranges and range-partitioned reads from files and a fake JDBC source."""

from __future__ import annotations

import re
from collections import Counter
from decimal import Decimal
from functools import reduce
from itertools import groupby
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from keyrepair.errors import CountMismatchError, MissingTableError, SchemaMismatchError
from keyrepair.plans.ranged_reads import checked_ranges
from keyrepair.queries.migrations import balanced_id_ranges
from keyrepair.sources.id_ranges import BUCKETS_PER_RANGE, IdRange
from keyrepair.sources.readers import DatabaseSource, RenamedSource, WarehouseSource
from keyrepair.sources.schemas import BIGINT, TEXT, columns
from tests.support import make_df, collect_ids, collect_sorted, run_sql

DECLARED_SCHEMA = columns(id=BIGINT, name=TEXT)
ID_DISTRIBUTIONS = {
    "outliers at both ends": [-(2**63), *range(-700, 2300), 2**63 - 1],
    "too close for doubles": [0, *range(2**63 - 3000, 2**63)],
    "clusters of every size": [
        2**power + n for power in range(7, 63) for n in range(60)
    ],
    "a hot id and nulls": [7] * 1000
    + [None] * 5
    + Random(0).choices(range(900), k=2000),
    "one id": [5, 5, 5],
    "only nulls": [None],
    "empty": [],
}


class FakeJdbcReader:
    """Fake Spark JDBC reader backed by a DataFrame, so that no database is needed."""

    def __init__(self, table: DataFrame, statements: list[str]):
        self.table = table
        self.statements = statements
        self.settings = {}

    def format(self, _):
        return FakeJdbcReader(self.table, self.statements)

    def option(self, key, value):
        return self.options(**{key: value})

    def options(self, **settings):
        self.settings |= settings
        return self

    def load(self) -> DataFrame:
        if "query" not in self.settings:
            return self.table
        self.statements.append(self.settings["query"])
        sql = re.sub(r"\bsite_uuid\b", "{table}", self.settings["query"])
        return self.table.sparkSession.sql(sql, table=self.table)

    def jdbc(self, url, table, predicates, properties) -> DataFrame:
        spark = self.table.sparkSession
        rows_per_predicate = (
            self.table.filter(predicate).collect() for predicate in predicates
        )
        partitions = (
            spark.sparkContext.parallelize(rows, 1) for rows in rows_per_predicate
        )
        return spark.createDataFrame(
            reduce(lambda a, b: a + b, partitions), self.table.schema
        )


def make_database_source(
    table: DataFrame | None, statements: list[str], **options
) -> DatabaseSource:
    session = SimpleNamespace(read=FakeJdbcReader(table, statements))
    return DatabaseSource(session, "jdbc:example", **options)


def assert_balanced(
    ranges: list[tuple], ids: list[int | None], max_ranges: int
) -> None:
    """Assert that the ranges are contiguous and split ``ids`` evenly.

    Each tuple in ``ranges`` is ``(table_name, range_no, low_id, high_id, row_count)``.
    """
    _, range_numbers, lows, highs, sizes = zip(*ranges)
    assert (
        range_numbers == tuple(range(1, len(ranges) + 1)) and len(ranges) <= max_ranges
    )
    assert lows[0] is None and highs == (*lows[1:], None)
    expected_sizes = Counter(
        sum(low <= row_id for low in lows[1:]) if row_id is not None else 0
        for row_id in ids
    )
    assert list(sizes) == [expected_sizes[index] for index in range(len(ranges))]
    assert min(sizes) > 0 or not ids
    target_size = len(ids) / max_ranges
    max_id_frequency = max(Counter(ids).values(), default=0)
    assert max(sizes) <= target_size + max(
        target_size / BUCKETS_PER_RANGE, max_id_frequency
    ) + ids.count(None)


@pytest.mark.parametrize("spread", ID_DISTRIBUTIONS)
def test_ranges_are_balanced_for_any_id_distribution(warehouse, spread):
    warehouse.create(
        "t",
        make_df([(row_id,) for row_id in ID_DISTRIBUTIONS[spread]], "`row id` long"),
    )
    ranges = collect_sorted(
        checked_ranges(WarehouseSource(warehouse), "t", 12, "row id")
    )
    assert_balanced(ranges, ID_DISTRIBUTIONS[spread], 12)


def test_database_source_pushes_down_counts_and_balances_ranges():
    ids, statements = [*range(1, 2000), 2**62], []
    source = make_database_source(
        make_df([(row_id,) for row_id in ids], "ID long"), statements
    )
    ranges = collect_sorted(checked_ranges(source, "site_uuid", 4))
    assert_balanced(ranges, ids, 4)
    assert len(ranges) == 4 and len(statements) == 3


def test_renamed_database_table_is_read_with_one_partition_per_range():
    database = make_database_source(
        make_df([(n, "a") for n in range(900)], "id long, name string"), []
    )
    source = RenamedSource(database, {"alias": "site_uuid"})
    ranges = source.id_ranges("alias", DECLARED_SCHEMA, 3)
    partition_sizes = (
        source.read_ranges("alias", DECLARED_SCHEMA, ranges)
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert len(partition_sizes) == 3 and partition_sizes == [
        id_range.rows for id_range in ranges
    ]


def test_database_read_conforms_to_declared_schema():
    source_df = make_df(
        [(3, "a", "x"), (90, None, "y"), (None, "b")],
        "ID int, NAME string, NOTE string",
    )
    result_df = make_database_source(source_df, [], connections=4).read(
        "site_uuid", DECLARED_SCHEMA
    )
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("NOTE", "string"),
    ]
    assert (collect_ids(result_df), result_df.rdd.getNumPartitions()) == (
        [None, 3, 90],
        2,
    )


@pytest.mark.parametrize("highest", [90, 2**63])
def test_unsigned_database_ids_are_read_only_if_they_fit_bigint(highest):
    source_df = make_df(
        [(Decimal(3), "a"), (Decimal(highest), "b")], "id decimal(20), name string"
    )
    if highest >= 2**63:
        with pytest.raises(SchemaMismatchError, match="64 bits"):
            make_database_source(source_df, []).read("site_uuid", DECLARED_SCHEMA)
    else:
        result_df = make_database_source(source_df, []).read(
            "site_uuid", DECLARED_SCHEMA
        )
        assert (result_df.dtypes[0], collect_ids(result_df)) == (
            ("id", "bigint"),
            [3, 90],
        )


# The database errors in this test are synthetic.
@pytest.mark.parametrize(
    ("state", "raised"),
    [("42S02", MissingTableError), ("42000", Py4JJavaError), (None, Py4JJavaError)],
)
def test_missing_table_is_detected_only_by_sqlstate(spark, monkeypatch, state, raised):
    def raise_sql_error(_):
        cause = spark._jvm.java.sql.SQLException(
            "Something about table 'site_uuid'", state
        )
        raise Py4JJavaError("load failed", spark._jvm.java.lang.RuntimeException(cause))

    monkeypatch.setattr(FakeJdbcReader, "load", raise_sql_error)
    with pytest.raises(raised):
        make_database_source(None, []).read("site_uuid", DECLARED_SCHEMA)


@pytest.mark.parametrize("second_low", [4, 6], ids=["overlap", "gap"])
def test_ranges_with_overlap_or_gap_are_rejected(
    spark, warehouse, monkeypatch, second_low
):
    warehouse.create("t", spark.range(10))
    source = WarehouseSource(warehouse)
    invalid_ranges = [IdRange(None, 5, 5), IdRange(second_low, None, 5)]
    monkeypatch.setattr(source, "id_ranges", lambda *_: invalid_ranges)
    with pytest.raises(CountMismatchError):
        checked_ranges(source, "t", 2)


@pytest.mark.parametrize("site", ["sample_site", "odd_site", "empty_site"])
def test_query_returns_balanced_ranges_for_each_table(spark, request, site):
    data_dir = request.getfixturevalue(site)
    result_df = balanced_id_ranges(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    ranges_by_table = {
        name: list(ranges)
        for name, ranges in groupby(collect_sorted(result_df), lambda row: row[0])
    }
    assert list(ranges_by_table) == ["annex_uuid", "main_uuid", "uuid_writes"]
    for name, ranges in ranges_by_table.items():
        assert_balanced(
            ranges, run_sql(data_dir, f"SELECT id FROM {name}")["id"].to_pylist(), 32
        )
