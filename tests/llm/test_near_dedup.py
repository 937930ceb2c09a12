"""Tests for ProbMinHash signatures, exact similarity, and near-duplicate clustering."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyrepair.llm import near_dedup, queries
from keyrepair.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from keyrepair.llm.prefix_filter import max_slack, prefixes
from keyrepair.llm.shingles import Shingles
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    with_ids,
    edge_case_rows,
    random_text,
    read_documents,
    replace_words,
    with_clashing_columns,
    words,
)
from tests.support import (
    sort_rows,
    plan_of,
    recorded_writes,
    collect_sorted,
    count_rows_written,
    tasks_without_the_package,
)

property_settings = settings(max_examples=100, deadline=None, database=None)
short_texts = st.lists(st.sampled_from("abcd"), min_size=1, max_size=25).map(" ".join)


def exact_similarity(left: str, right: str, width: int) -> float:
    counts = (brute_force.shingle_counts(text, width) for text in (left, right))
    return brute_force.probability_jaccard(*counts)


def assert_equals_brute_force(rows: list[tuple], config: SimilarityConfig) -> None:
    actual = cluster_near_duplicates(
        with_clashing_columns(make_documents_df(rows)), config
    )
    assert collect_sorted(actual) == sort_rows(brute_force.duplicate_classes(rows))


@property_settings
@given(short_texts, short_texts, st.integers(1, 3))
def test_similarity_matches_probability_jaccard(left, right, width):
    actual = Shingles.of(pa.array([left, right]), width).similarity(0, 1)
    assert actual == pytest.approx(exact_similarity(left, right, width))


@property_settings
@given(st.lists(short_texts, min_size=1, max_size=40), st.sampled_from([0.3, 0.5, 0.8]))
def test_pruning_within_a_tile_has_no_false_negatives(suffixes, threshold):
    texts = ["a b c d e a b c d e f g h " + suffix for suffix in suffixes]
    expected = sorted(brute_force.duplicate_classes(with_ids(texts), threshold))
    actual = Shingles.of(pa.array(texts), 5).classes(threshold)
    assert actual.tolist() == [class_id for _, class_id, _ in expected]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a", "a b c"),
        (random_text(1, 3000), random_text(1, 2000) + " z" * 900),
    ],
    ids=["weights", "tiny", "long"],
)
def test_signature_match_rate_approximates_similarity(one, other):
    left_signature, right_signature = Shingles.of(pa.array([one, other]), 1).signatures(
        4000
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(
        exact_similarity(one, other, 1), abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_the_batch():
    texts = [random_text(n, 6 + n % 50) for n in range(3000)]
    batched = Shingles.of(pa.array(texts), 5).signatures(125)
    for index in (0, 49, 2999):
        single = Shingles.of(pa.array([texts[index]]), 5).signatures(125)
        assert (single[0] == batched[index]).all()


def test_edge_cases_transitive_chains_and_pairs_at_the_threshold(like_a_cluster):
    chain_words = words("road", 400)
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 200, 8)]
    at_threshold = [random_text(1, 104), random_text(1, 84)]
    below_threshold = [random_text(2, 104), random_text(2, 83)]
    format_variants = ["Hello, World!", "hello world", "?", "?", "??"]
    texts = chain + at_threshold + below_threshold + format_variants
    assert_equals_brute_force(
        edge_case_rows() + list(enumerate(texts, 100)), SimilarityConfig()
    )


def test_group_larger_than_a_tile_has_no_false_negatives():
    random = Random(0)
    original = random_text("original", 150)
    variants = [
        replace_words(original, random.sample(range(150), 1 + n % 5)) for n in range(80)
    ]
    derived_variants = [
        replace_words(text, [random.randrange(150)]) for text in variants
    ]
    rows = with_ids([original, *variants, *derived_variants])
    assert_equals_brute_force(
        rows, SimilarityConfig(tile_bytes=20 * near_dedup.MIN_TEXT_BYTES)
    )


def boilerplate_rows(size: int) -> list[tuple]:
    """Build texts that share 85 of 100 words (below the threshold), plus a near duplicate of every tenth."""
    texts = [
        f"{random_text('boilerplate', 85)} {random_text(n, 15)}" for n in range(size)
    ]
    return with_ids(texts + [f"{text} more" for text in texts[::10]])


def test_verification_scales_linearly_when_texts_share_only_boilerplate(monkeypatch):
    row_counts = []
    original_verify = near_dedup._VerifiedLinks.verify

    def count_and_verify(links, tiles) -> None:
        row_counts[-1] += tiles.count()
        original_verify(links, tiles)

    monkeypatch.setattr(near_dedup._VerifiedLinks, "verify", count_and_verify)
    for size in (100, 400):
        row_counts.append(0)
        small_tile_config = SimilarityConfig(tile_bytes=20 * near_dedup.MIN_TEXT_BYTES)
        assert_equals_brute_force(boilerplate_rows(size), small_tile_config)
    assert row_counts[1] < 5 * row_counts[0]


@property_settings
@given(st.lists(short_texts, min_size=2, max_size=12), st.sampled_from([0.3, 0.5, 0.8]))
def test_similar_texts_share_a_prefix_shingle_within_max_slack(texts, threshold):
    shingles = Shingles.of(pa.array(texts), 2)
    _, inverse, doc_frequencies = np.unique(
        shingles.hashes, return_inverse=True, return_counts=True
    )
    slacks = [{} for _ in texts]
    for text_index, shingle, slack in zip(
        *prefixes(shingles, doc_frequencies[inverse], threshold)
    ):
        slacks[text_index][shingle] = slack
    for (left, left_slacks), (right, right_slacks) in combinations(
        zip(texts, slacks), 2
    ):
        if exact_similarity(left, right, 2) >= threshold:
            assert min(
                left_slacks[key] + right_slacks[key]
                for key in left_slacks.keys() & right_slacks
            ) <= max_slack(threshold)


def test_only_candidate_texts_are_fetched_and_only_once(spark, tmp_path):
    boilerplate = boilerplate_rows(60)
    unrelated = [(1000 + n, random_text(-n, 50)) for n in range(1, 500)]
    make_documents_df(boilerplate + unrelated).write.parquet(f"{tmp_path}/corpus")
    corpus = spark.read.parquet(f"{tmp_path}/corpus")
    with recorded_writes() as writes, tasks_without_the_package(tmp_path):
        cluster_near_duplicates(
            corpus, SimilarityConfig(tile_bytes=10 * near_dedup.MIN_TEXT_BYTES)
        )
    scans = [
        write
        for write in writes
        if set(corpus.inputFiles()) <= set(write[0].inputFiles())
    ]
    (signatures, _), candidates = scans
    assert "text" not in signatures.columns and count_rows_written([candidates]) <= len(
        boilerplate
    )


def test_keeps_one_full_row_per_cluster():
    rows = edge_case_rows() + [
        (None, random_text("twice", 79)),
        (9, random_text("twice", 81), "en"),
    ]
    documents = with_clashing_columns(make_documents_df(rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    assert "Exchange" not in plan_of(deduplicated).partition("Scan")[0]
    expected_ids = [None, -(2**63), 1, 3, 4, 5, 6, 7, 8, 8]
    assert collect_sorted(deduplicated, "doc_id", "key") == [
        (doc_id, "own key") for doc_id in expected_ids
    ]


def test_empty_input():
    assert collect_sorted(cluster_near_duplicates(make_documents_df([]))) == []


def test_report_matches_brute_force(spark, sample_site):
    expected = brute_force.duplicate_classes(read_documents(sample_site))
    assert collect_sorted(queries.near_duplicates(spark, sample_site)) == sort_rows(
        expected
    )
