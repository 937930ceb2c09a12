"""Spaced seeds against comparing all windows. The benchmark items are made up for the test."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from keyrepair.llm import queries
from keyrepair.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    OverlapConfig,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_documents,
    replace_words,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, plan_of, collect_sorted, read_stored_rows

BENCHMARK_ITEMS = [
    (1, random_text("question", 13)),
    (2, random_text("essay", 40)),
    (3, replace_words(random_text("essay", 30), [20])),
    (None, random_text("no id", 20)),
    (4, random_text("too short", 12)),
    (5, "ha " * 15),
    (6, None),
    (1, random_text("question", 13)),
]


def make_benchmark_df(items: list[tuple]):
    return with_clashing_columns(make_df(items, "item_id long, text string"))


@pytest.mark.parametrize("max_broadcast_bytes", [0, MAX_BROADCAST_BYTES])
def test_all_substitution_positions_match_brute_force(
    like_a_cluster, max_broadcast_bytes
):
    position_sets = [
        list(combo) for count in range(4) for combo in combinations(range(13), count)
    ]
    texts = [
        replace_words(BENCHMARK_ITEMS[0][1], positions) for positions in position_sets
    ]
    essay = (
        replace_words(BENCHMARK_ITEMS[1][1], list(range(3, 40, 6)))
        .upper()
        .replace(" ", ",\n", 9)
    )
    texts += [
        f"{random_text(1, 5)} «{essay}» {random_text(2, 5)}",
        BENCHMARK_ITEMS[2][1],
        BENCHMARK_ITEMS[4][1],
        "ha " * 40,
    ]
    rows = edge_case_rows() + list(
        enumerate([*texts, f"{random_text(3, 20_000)} {BENCHMARK_ITEMS[0][1]}"], 100)
    )
    documents = with_clashing_columns(make_documents_df(rows))
    overlaps = find_benchmark_overlaps(
        documents,
        make_benchmark_df(BENCHMARK_ITEMS),
        OverlapConfig(),
        max_broadcast_bytes,
    )
    assert collect_sorted(overlaps) == sort_rows(
        brute_force.find_overlaps(rows, BENCHMARK_ITEMS, 13, 2)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))


def test_rows_with_duplicate_or_null_ids_are_flagged_independently():
    leaked_text = f"so {BENCHMARK_ITEMS[0][1]}"
    rows = [
        (1, leaked_text),
        (1, "clean"),
        (2, leaked_text),
        (2, leaked_text),
        (None, leaked_text),
        (None, None),
        (3, ""),
    ]
    documents = with_clashing_columns(make_documents_df(rows))
    benchmark = make_benchmark_df(BENCHMARK_ITEMS)
    assert collect_sorted(flag_contamination(documents, benchmark)) == sort_rows(
        (doc_id, True, 1, [1]) if text == leaked_text else (doc_id, False, 0, [])
        for doc_id, text in rows
    )
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.dtypes == documents.dtypes
    assert collect_sorted(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (3, ""),
    ]


def test_lists_all_overlapping_benchmark_items():
    shared = random_text("shared", 20)
    items = [
        (1, shared),
        (2, shared),
        (3, replace_words(shared, [10])),
        (4, random_text(4, 20)),
    ]
    result = flag_contamination(
        make_documents_df([(7, f"so {shared}")]), make_benchmark_df(items)
    )
    assert collect_sorted(result) == [(7, True, 8, [1, 2, 3])]


def test_empty_documents_or_empty_benchmark():
    assert (
        collect_sorted(
            flag_contamination(
                make_documents_df([]), make_benchmark_df(BENCHMARK_ITEMS)
            )
        )
        == []
    )
    result = flag_contamination(
        make_documents_df([BENCHMARK_ITEMS[0]]), make_benchmark_df([])
    )
    assert collect_sorted(result) == [(1, False, 0, [])]


def test_report_flags_only_overlapping_documents_without_python_udfs(
    spark, sample_site
):
    def ngrams(text: str, n: int) -> set[tuple]:
        words = brute_force.tokenize(text)
        return set(zip(*(words[shift:] for shift in range(n))))

    # Two substitutions in 13 words leave at least one 4-gram intact, so prefilter on 4-grams.
    items = [
        (item, ngrams(item[1], 4))
        for item in read_stored_rows(sample_site, "benchmark")
    ]
    expected = []
    for row in read_documents(sample_site):
        doc_ngrams = ngrams(row[1], 4)
        candidates = [
            item
            for item, item_ngrams in items
            if not doc_ngrams.isdisjoint(item_ngrams)
        ]
        expected.append(
            (
                row[0],
                (
                    len(brute_force.find_overlaps([row], candidates, 13, 2))
                    if candidates
                    else 0
                ),
            )
        )
    result = queries.benchmark_contamination(spark, sample_site)
    assert collect_sorted(result, "doc_id", "n_windows") == expected
    assert any(n_windows for _, n_windows in expected)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan_of(result))
