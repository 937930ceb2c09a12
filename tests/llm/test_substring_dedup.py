"""Tests for removing word windows that already appear in an earlier document."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from keyrepair.llm import queries, queries_sql
from keyrepair.llm.substring_dedup import remove_repeated_windows
from tests.llm import brute_force
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents_df,
    with_ids,
    edge_case_rows,
    read_documents,
    with_clashing_columns,
)
from tests.support import assert_equals_sql, sort_rows, plan_of, collect_sorted


def assert_equals_brute_force(result, rows: list[tuple], width: int) -> None:
    actual = [
        (*fields, " ".join(re.findall(r"[^\x20\x09-\x0D]+", text)))
        for *fields, text in collect_sorted(
            result, "doc_id", "n_words", "n_removed", "text"
        )
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.without_earlier_windows(rows, width)
    )


def test_removes_later_duplicates_and_preserves_remaining_whitespace():
    texts = ["a b c  x a b c", "y\ta  b\nc z  w\n", "A b c", "b c z q"]
    result = remove_repeated_windows(make_documents_df(with_ids(texts)), window_words=3)
    assert collect_sorted(result, "doc_id", "text", "n_removed") == [
        (0, "a b c  x a b c", 0),
        (1, "y\tz  w\n", 3),
        (2, "A b c", 0),
        (3, "q", 3),
    ]


@pytest.mark.parametrize("counters_per_window", [0.001, 8])
def test_result_is_independent_of_sketch_size(like_a_cluster, counters_per_window):
    random = Random(1)
    texts = [
        " ".join(random.choices("abcdefgh", k=random.randrange(40))) for _ in range(200)
    ]
    rows = with_ids(
        texts + [f"{text} the very same passage again" for text in texts[:100]]
    )
    result = remove_repeated_windows(
        make_documents_df(rows), 5, counters_per_window, bundle_bytes=9000
    )
    assert_equals_brute_force(result, rows, 5)


def test_handles_edge_cases_and_clashing_columns(like_a_cluster):
    result = remove_repeated_windows(
        with_clashing_columns(make_documents_df(edge_case_rows()))
    )
    assert set(result.columns) == {
        "doc_id",
        "text",
        "lang",
        "n_removed",
        *CLASHING_COLUMNS,
    }
    assert_equals_brute_force(
        result.filter("bundle = 'own bundle'"), edge_case_rows(), 13
    )


def test_empty_input():
    assert collect_sorted(remove_repeated_windows(make_documents_df([]))) == []


def test_report_matches_sql_and_shuffles_text_once(spark, sample_site):
    result = queries.repeated_windows(spark, sample_site)
    assert_equals_sql(result, sample_site, queries_sql.REPEATED_WINDOWS_SQL)
    assert plan_of(result).partition("Initial Plan")[0].count("FileScan") == 1
    expected = brute_force.without_earlier_windows(read_documents(sample_site), 13)
    assert collect_sorted(result) == [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in expected
    ]
