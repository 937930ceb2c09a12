"""Tests that the scaling helpers match plain joins and windows while mitigating data skew."""

from __future__ import annotations

import re
from types import SimpleNamespace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyrepair.plans.precheck import Precheck
from keyrepair.queries import audit, audit_sql, repairs
from keyrepair.queries.inputs import MAIN, SiteData
from keyrepair.scaling.groups import DistinctCount, with_group_aggregates
from keyrepair.scaling.joins import fits_broadcast, lookup_join
from keyrepair.scaling.ordering import SLICE_COL, SlicedWindow, with_global_row_number
from keyrepair.scaling.scratch import materialize, scratch_scope, get_checkpoint_dir
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.files import SharedPath
from keyrepair.sources.key_index import ENTRIES_PER_BUCKET, KeyIndex
from tests.support import (
    assert_equals_sql,
    configured,
    plan_of,
    recorded_writes,
    collect_sorted,
)

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Yield a DataFrame with 1/3 hot-key rows and 1/6 null-key rows, using 12 shuffle partitions."""
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 > 1 THEN string(id div 5) END"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield spark.range(NUM_ROWS).withColumn("key", key)


def max_partition_fraction(df, partition_col) -> float:
    return (
        df.withColumn("part", partition_col)
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = skewed.groupBy("key").count().filter("count > 2")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(skewed):
    lookup_df = skewed.groupBy("key").count()
    partition_id = F.when(F.zeroifnull("count") >= 0, F.spark_partition_id())
    assert (
        max_partition_fraction(skewed.join(lookup_df, "key", "left"), partition_id)
        > 1 / 3
    )
    assert (
        max_partition_fraction(
            lookup_join(skewed, lookup_df, ["key"], "left"), partition_id
        )
        < 1 / 8
    )


def test_group_aggregates_match_groupby_join_and_distribute_hot_keys(skewed):
    df = skewed.withColumn("partner", F.nullif(F.col("id") % 4, F.lit(0)))
    aggregates = {"first": F.min("id"), "partners": DistinctCount("partner")}
    actual_df = with_group_aggregates(df, ["key"], aggregates)
    grouped_df = df.groupBy("key").agg(
        F.min("id"), F.count_distinct("partner"), F.count("*")
    )
    expected_df = df.join(
        grouped_df.filter("`count(1)` > 1").drop("count(1)"), "key", "left"
    )
    assert collect_sorted(
        actual_df, "key", "id", "partner", *aggregates
    ) == collect_sorted(expected_df)
    partition_id = F.when(F.zeroifnull("first") >= 0, F.spark_partition_id())
    assert max_partition_fraction(actual_df, partition_id) < 1 / 8


def test_repair_shuffles_large_table_twice(spark, sample_site, like_a_cluster):
    plan = plan_of(repairs.repair_ids(spark, sample_site))
    assert len(re.findall(r"Exchange hashpartitioning\(.*_scatter", plan)) == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    ("query", "shuffles", "scans"),
    [(repairs.deletion_plan, 2, 4), (repairs.verify_deletions, 4, 7)],
)
def test_each_report_is_computed_once(
    spark, sample_site, like_a_cluster, query, shuffles, scans
):
    with recorded_writes() as writes:
        result_df = query(spark, sample_site)
    plans = "".join(plan_of(df) for df, _ in [*writes, (result_df, None)])
    assert len(re.findall(r"Exchange hashpartitioning\(.*_scatter", plans)) == shuffles
    assert len(re.findall(r"FileScan.*main_uuid", plans)) == scans


def test_precheck_samples_hot_keys_once(
    spark, large_sample_site, results, like_a_cluster
):
    precheck = Precheck(SiteData(spark, large_sample_site), MAIN, results)
    with recorded_writes() as writes:
        reports = precheck.repeat_reports()
    snapshot_files = set(precheck.snapshot.mapping.table.inputFiles())
    snapshot_scan_plans = [
        plan_of(df) for df, _ in writes if snapshot_files & set(df.inputFiles())
    ]
    _sample_plan, _hot_groups_plan, *report_plans = snapshot_scan_plans
    # Each report scans the snapshot and the list of hot groups without resampling.
    assert [plan.count("FileScan") for plan in report_plans] == [2, 2, 2]
    assert "xxhash64" not in "".join(report_plans)
    reference_queries = (
        audit_sql.DUPLICATE_ROWS,
        audit_sql.CONFLICTS_BY_NAME,
        audit_sql.CONFLICTS_BY_UUID,
    )
    for report_df, sql in zip(reports.values(), reference_queries, strict=True):
        assert_equals_sql(report_df, large_sample_site, sql)


def test_index_lookup_avoids_shuffling_index_and_prunes_buckets(
    spark, warehouse, like_a_cluster
):
    def make_keys_df(start: int, stop: int):
        return spark.range(start, stop).selectExpr("string(id) AS key", "id")

    index = KeyIndex(warehouse.folder / "index", ["key"], additions_per_merge=2)
    index.build(make_keys_df(0, NUM_ROWS), expected_entries=16 * ENTRIES_PER_BUCKET)
    for n in (0, 1, 1, 2):
        index.add(make_keys_df(NUM_ROWS + n, NUM_ROWS + n + 1), f"batch{n}")
    for table in spark.catalog.listTables(pattern="key_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened_index = KeyIndex(warehouse.folder / "index", ["key"])
    plans = []
    for start in (NUM_ROWS - 5000, NUM_ROWS - 1):
        with recorded_writes() as writes:
            matched_df = reopened_index.find(make_keys_df(start, NUM_ROWS + 4))
        assert collect_sorted(matched_df.distinct(), "id") == [
            (n,) for n in range(start, NUM_ROWS + 3)
        ]
        plans += [plan for df, _ in writes if "key_index" in (plan := plan_of(df))]
    join_plan, filter_plan = plans
    assert (
        "Bucketed: true" in join_plan
        and "Exchange" not in join_plan.partition("key_index")[0]
    )
    assert "Exchange" not in filter_plan
    assert re.search(
        r"SelectedBucketsCount: [1-5] out of|PushedFilters: \[In\(key_hash", filter_plan
    )


@pytest.mark.parametrize(
    ("collation", "other_spelling"),
    [("UTF8_LCASE", "ZOË"), ("UNICODE_CI_AI_RTRIM", "ZOE ")],
)
def test_collated_keys_are_evenly_distributed_across_index_buckets(
    spark, warehouse, collation, other_spelling
):
    def make_keys_df(name: str, count: int):
        collated_key = F.collate(
            F.concat(F.col("id").cast("string"), F.lit(name)), collation
        )
        return spark.range(count).select(collated_key.alias("key"), "id")

    index = KeyIndex(warehouse.folder / "index", ["key"])
    index.build(make_keys_df("Zoë", 8000), expected_entries=16 * ENTRIES_PER_BUCKET)
    bucket_files = Path(str(warehouse.folder)).glob("index/buckets-*/part-*")
    row_counts = [pq.read_metadata(file).num_rows for file in bucket_files]
    assert len(row_counts) >= 16 and max(row_counts) < 1.5 * min(row_counts)
    lookup_keys_df = make_keys_df(other_spelling, 3).union(make_keys_df("Chloë", 9))
    assert collect_sorted(index.find(lookup_keys_df), "id") == [(0,), (1,), (2,)]


def test_broadcasts_only_inputs_known_to_be_small(spark):
    assert fits_broadcast(spark.range(10).join(spark.range(20), "id"))
    assert not fits_broadcast(spark.range(10**9).filter("id < 5"))
    assert not fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    )


def test_sliced_window_matches_plain_window(skewed):
    df = skewed.dropna()
    plain_window = Window.partitionBy("key").orderBy("id")
    sliced_window = SlicedWindow(df, "key", ["id"])
    is_even = F.col("id") % 2 == 0
    # The gap empties entire slices of the hot key, so values must propagate across empty slices.
    outside_gap = ~F.col("id").between(10_000, 40_000)

    actual_df = sliced_window.with_previous(
        sliced_window.rows.filter(outside_gap), "id", "before"
    )
    actual_df = sliced_window.with_running_count(
        sliced_window.with_next(actual_df, "id", "after"), is_even, "evens"
    )
    expected_df = df.filter(outside_gap).select(
        "id",
        F.lag("id").over(plain_window),
        F.lead("id").over(plain_window),
        F.count_if(is_even).over(plain_window),
    )
    actual_df = actual_df.selectExpr(
        "id", "before.id AS before", "after.id AS after", "evens"
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)
    assert max_partition_fraction(sliced_window.rows, F.col(SLICE_COL)) < 1 / 8


def test_global_row_numbers_are_consecutive_from_one(skewed):
    numbered_df = with_global_row_number(
        skewed.withColumn("down", -F.col("id")), ["down"], "position"
    )
    assert collect_sorted(numbered_df, "position", "id") == [
        (n + 1, NUM_ROWS - 1 - n) for n in range(NUM_ROWS)
    ]


def test_report_prunes_unused_columns(spark, sample_site):
    plan = plan_of(audit.conflicts_by_name(spark, sample_site))
    assert "IsNotNull(name)" in plan
    assert "created_at" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_site):
    assert "100, Partial" in plan_of(audit.top_repeated_keys(spark, sample_site))


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(5))
    assert materialized.size == 5
    assert all(
        str(get_checkpoint_dir(spark)).split(":")[-1] in f
        for f in materialized.rows.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_and_list_files() -> list[SharedPath]:
        return [
            SharedPath(spark, file)
            for file in materialize(spark.range(1)).rows.inputFiles()
        ]

    unscoped_files = materialize_and_list_files()
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(spark, materialize_and_list_files)
    assert all(file.exists() for file in unscoped_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
