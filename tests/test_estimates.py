"""Tests that validate estimates, samples and models against exact values and held-out labels."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from keyrepair.learning import classifier
from keyrepair.mapping import Mapping
from keyrepair.operators import estimates as sketches
from keyrepair.operators.sampling import draw_stratified_sample
from keyrepair.operators.screening import build_bloom_filter
from keyrepair.queries import estimates, estimates_sql
from keyrepair.queries.inputs import SiteData
from tests import brute_force
from tests.support import (
    list_data_files,
    make_df,
    sort_rows,
    collect_sorted,
    run_sql,
    read_stored_rows,
    to_tuples,
)


@pytest.fixture(params=["large_sample_site", "odd_site", "empty_site"])
def site(request) -> str:
    return request.getfixturevalue(request.param)


def keys_by_kind(site: str, table: str) -> dict[str, list]:
    keys = {"name": [], "uuid": [], "pair": []}
    for row in read_stored_rows(site, table):
        row_keys = brute_force.normalize_keys(*row[1:3])
        for kind, key in row_keys + [("pair", tuple(row_keys))] * (len(row_keys) == 2):
            keys[kind].append(key)
    return keys


def test_distinct_keys(spark, site):
    result = collect_sorted(estimates.estimate_distinct_keys(spark, site))
    exact_keys = {
        table: keys_by_kind(site, table) for table in {row[0] for row in result}
    }
    assert len(result) == 9
    for table, kind, row_count, estimate in result:
        assert row_count == len(exact_keys[table][kind])
        assert estimate == pytest.approx(
            len(set(exact_keys[table][kind])), rel=0.02, abs=2
        )


def test_hot_keys(spark, site):
    result = collect_sorted(estimates.estimate_hot_keys(spark, site))
    for kind in ("name", "uuid"):
        exact_counts = Counter(keys_by_kind(site, "main_uuid")[kind])
        estimated_counts = {
            key: count for key_kind, key, count in result if key_kind == kind
        }
        row_count = exact_counts.total()
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * row_count
        } <= estimated_counts.keys()
        for key, count in estimated_counts.items():
            assert exact_counts[key] >= 0.0025 * row_count
            assert abs(count - exact_counts[key]) <= math.ceil(0.0025 * row_count)


def test_installation_overlap(spark, site):
    main_keys = keys_by_kind(site, "main_uuid")
    annex_keys = keys_by_kind(site, "annex_uuid")
    result = collect_sorted(estimates.estimate_installation_overlap(spark, site))
    assert [kind for kind, *_ in result] == ["name", "pair", "uuid"]
    for kind, union_estimate, intersection_estimate in result:
        union = set(main_keys[kind]) | set(annex_keys[kind])
        intersection = set(main_keys[kind]) & set(annex_keys[kind])
        assert union_estimate == pytest.approx(len(union), rel=0.05, abs=2)
        assert abs(intersection_estimate - len(intersection)) <= max(
            2, 0.01 * len(union)
        )


def test_overlap_error_is_bounded_when_sketches_are_approximate(spark):
    def make_range_mapping(start: int, end: int) -> Mapping:
        return Mapping(
            spark.range(start, end).selectExpr("id", "string(id) name", "hex(id) uuid")
        )

    overlap_df = sketches.estimate_shared_keys(
        make_range_mapping(0, 1_500_000), make_range_mapping(900_000, 2_000_000)
    )
    for _, union_estimate, intersection_estimate in collect_sorted(overlap_df):
        assert (
            abs(union_estimate - 2_000_000) <= 20_000
            and abs(intersection_estimate - 600_000) <= 20_000
        )


def test_prescreen_has_no_false_negatives_and_few_false_positives(spark, site):
    existing_keys = brute_force.distinct_keys(read_stored_rows(site, "main_uuid"))
    inserts = brute_force.distinct_inserts(read_stored_rows(site, "uuid_writes"))
    conflict_free_ids = {
        row[0]
        for row in inserts
        if existing_keys.isdisjoint(brute_force.normalize_keys(*row[4:6]))
    }
    result = collect_sorted(estimates.prescreen_inserts(spark, site))
    cleared_ids = {write_id for write_id, maybe_taken in result if maybe_taken is False}
    assert len(result) == len(inserts)
    assert (
        {row[0] for row in inserts if row[4:6] == (None, None)}
        <= cleared_ids
        <= conflict_free_ids
    )
    assert len(conflict_free_ids - cleared_ids) <= 0.01 * len(conflict_free_ids) + 2


def test_bloom_filter_is_much_smaller_than_raw_keys(
    spark, large_sample_site, warehouse
):
    mapping = SiteData(spark, large_sample_site).mapping()
    filter_table = warehouse.create("summary", build_bloom_filter(mapping))
    keys = brute_force.distinct_keys(read_stored_rows(large_sample_site, "main_uuid"))
    filter_bytes = sum(file.stat().st_size for file in list_data_files(filter_table))
    assert filter_bytes < sum(len(key) for _, key in keys) / 8


def test_latency_percentiles(spark, site):
    latencies = defaultdict(list)
    for _, kind, *_, requested_at, latency in set(
        read_stored_rows(site, "lookup_responses")
    ):
        if latency is not None:
            latencies[requested_at.date(), kind].append(latency)
    result = collect_sorted(estimates.lookup_latency_percentiles(spark, site))
    assert [row[:3] for row in result] == sorted(
        (*key, len(v)) for key, v in latencies.items()
    )
    for day, kind, request_count, *percentiles in result:
        for quantile, percentile in zip((0.5, 0.95, 0.99), percentiles):
            assert percentile in latencies[day, kind]
            assert (
                sum(x < percentile for x in latencies[day, kind])
                <= (quantile + 0.005) * request_count
            )
            assert (
                sum(x <= percentile for x in latencies[day, kind])
                >= (quantile - 0.005) * request_count
            )


def test_stratified_sample_is_uniform_and_independent_of_row_order(spark, site):
    strata = to_tuples(run_sql(site, estimates_sql.IDS_PER_STRATUM))
    result = collect_sorted(estimates.spot_check_sample(spark, site))
    assert len(result) == sum(min(200, len(ids)) for _, ids in strata)
    for stratum, ids in strata:
        sampled, median_id = [row for row in result if row[3] == stratum], median(ids)
        assert len({row[0] for row in sampled} & set(ids)) == min(200, len(ids))
        assert all(
            row[4:] == (len(ids), pytest.approx(len(ids) / len(sampled)))
            for row in sampled
        )
        assert (
            len(ids) <= 200 or 60 <= sum(row[0] < median_id for row in sampled) <= 140
        )
    repartitioned_df = SiteData(spark, site).mapping().table.repartition(3, "uuid")
    assert collect_sorted(draw_stratified_sample(Mapping(repartitioned_df))) == result


def assert_valid_scores(result: list[tuple], labels: list[tuple], positive) -> None:
    assert [row[:2] for row in result] == sort_rows(labels)
    for row_id, label, split, score in result:
        assert split == (
            "unlabelled" if label is None else "train" if row_id % 5 else "test"
        )
        assert 0 <= score <= 1
    test_scores = [
        (score, label == positive)
        for _, label, split, score in result
        if split == "test"
    ]
    if len(test_scores) > 600:
        assert brute_force.area_under_roc(test_scores) >= 0.8


def test_survivor_model_scores(spark, site):
    labels = to_tuples(run_sql(site, estimates_sql.KEEP_LABELS))
    result = collect_sorted(estimates.learn_row_to_keep(spark, site))
    assert_valid_scores(result, labels, positive="keep")


def test_authority_mismatch_model_scores(spark, site):
    labels = to_tuples(run_sql(site, estimates_sql.CONTRADICTION_LABELS))
    result = collect_sorted(estimates.learn_authority_mismatch(spark, site))
    assert_valid_scores(result, labels, positive=True)


@pytest.mark.parametrize(
    ("query", "positive"),
    [(estimates.learn_row_to_keep, "keep"), (estimates.learn_authority_mismatch, True)],
)
def test_model_meets_auc_threshold_with_few_labels(spark, sample_site, query, positive):
    test_rows = collect_sorted(query(spark, sample_site).filter("split = 'test'"))
    assert (
        brute_force.area_under_roc([(row[3], row[1] == positive) for row in test_rows])
        >= 0.7
    )


def test_held_out_labels_do_not_leak_into_training(warehouse):
    examples = [
        (n, [float(n % 2)], n % 2 == 1 if n % 5 == 0 else None) for n in range(100)
    ]
    examples_df = make_df(examples, "id long, features array<double>, target boolean")
    scored_df = classifier.train_and_score(examples_df, warehouse.folder / "model")
    assert set(collect_sorted(scored_df, "score")) == {(0.5,)}


def test_auc_matches_pairwise_definition():
    scores = [(n * 7 % 10 / 10, n % 3 == 0) for n in range(50)]
    scored_df = make_df(
        [(*row, "test") for row in scores], "score double, target boolean, split string"
    )
    auc_df = classifier.compute_auc(
        scored_df, {"model": F.col("score"), "flat": F.lit(0.5)}
    )
    expected = pytest.approx(brute_force.area_under_roc(scores))
    assert collect_sorted(auc_df) == [("flat", 50, 0.5), ("model", 50, expected)]
