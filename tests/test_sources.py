"""Tests for reading input tables from folders and catalogs."""

from __future__ import annotations

from decimal import Decimal

import pytest

from keyrepair.errors import MissingTableError, SchemaMismatchError
from keyrepair.sources.readers import CatalogSource, FolderSource
from keyrepair.sources.schemas import BIGINT, TEXT, columns
from tests.support import configured, make_df, collect_ids, collect_sorted

DECLARED_SCHEMA = columns(id=BIGINT, name=TEXT)


def test_folder_source_widens_types_and_preserves_extra_columns(spark, tmp_path):
    source_df = make_df([("x", 1, "a")], "note string, id int, name string")
    source_df.write.parquet(f"{tmp_path}/t.parquet")
    result_df = FolderSource(spark, tmp_path).read("t", DECLARED_SCHEMA)
    assert result_df.dtypes == [
        ("note", "string"),
        ("id", "bigint"),
        ("name", "string"),
    ]
    assert collect_sorted(result_df) == [("x", 1, "a")]


@pytest.mark.parametrize(
    "stored",
    [
        "id long",
        *(
            f"id {id_type}, name string"
            for id_type in ("string", "double", "decimal(9, 1)")
        ),
    ],
)
def test_missing_column_or_wrong_type_raises_schema_mismatch(spark, tmp_path, stored):
    make_df([], stored).write.parquet(f"{tmp_path}/t.parquet")
    with pytest.raises(SchemaMismatchError):
        FolderSource(spark, tmp_path).read("t", DECLARED_SCHEMA)


def test_missing_table_raises(spark, tmp_path):
    for source in (FolderSource(spark, tmp_path), CatalogSource(spark, "default")):
        with pytest.raises(MissingTableError):
            source.read("nothing", DECLARED_SCHEMA)


def test_catalog_source_reads_table(spark):
    spark.sql("CREATE TABLE default.listed (id INT, name VARCHAR(9)) USING parquet")
    spark.sql("INSERT INTO default.listed VALUES (1, 'a')")
    assert collect_sorted(
        CatalogSource(spark, "default").read("listed", DECLARED_SCHEMA)
    ) == [(1, "a")]


def test_decimal_id_overflow_raises_instead_of_wrapping(spark, tmp_path):
    for table, row_id in (("fits", 2**63 - 1), ("wide", 2**63)):
        source_df = make_df([(Decimal(row_id), "a")], "id decimal(20), name string")
        source_df.write.parquet(f"{tmp_path}/{table}.parquet")
    source = FolderSource(spark, tmp_path)
    with configured(spark, {"spark.sql.ansi.enabled": "false"}):
        assert collect_ids(source.read("fits", DECLARED_SCHEMA)) == [2**63 - 1]
        with pytest.raises(Exception, match="doesn't fit 64 bits"):
            source.read("wide", DECLARED_SCHEMA).collect()
