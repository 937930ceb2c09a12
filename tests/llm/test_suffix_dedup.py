"""Tests for removing repeated byte strings and for the suffix sort that finds them."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyrepair.llm import queries
from keyrepair.llm.anchors import MAX_SEGMENT_WINDOWS, Anchoring
from keyrepair.llm.arrays import PrefixHashes
from keyrepair.llm.suffix_dedup import (
    _deduplicate_local_windows,
    plan_anchors,
    remove_repeated_bytes,
)
from keyrepair.llm.suffix_sort import longest_common_extension, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    with_ids,
    edge_case_rows,
    random_text,
    read_documents,
    with_clashing_columns,
)
from tests.support import sort_rows, plan_of, collect_sorted, tasks_without_the_package

property_settings = settings(max_examples=150, deadline=None, database=None)
motifs = st.sampled_from([b"a", b"b", b"aaaaaaaa", b"abaababa"])
repetitive_bytes = st.lists(motifs, min_size=20).map(b"".join)


def assert_equals_brute_force(result, rows: list[tuple], width: int) -> None:
    actual = [
        (row.doc_id, row.n_bytes, bytes(row.kept), [tuple(span) for span in row.spans])
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.without_repeated_bytes(rows, width)
    )


def assert_sorted(text: bytes, starts: np.ndarray, depth: int) -> None:
    suffixes, equals_previous = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % 2, depth
    )
    sort_keys = [(start % 2, text[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == starts.tolist() and sort_keys == sorted(sort_keys)
    assert equals_previous.tolist() == [False] + [
        a == b for a, b in zip(sort_keys, sort_keys[1:])
    ]


@property_settings
@given(repetitive_bytes, st.integers(1, 20))
def test_suffixes_are_sorted_within_their_groups(text, depth):
    assert_sorted(text, np.arange(len(text) - depth + 1), depth)


@property_settings
@given(repetitive_bytes, st.integers(0, 19))
def test_binary_search_finds_longest_common_extension(text, limit):
    starts = np.arange(len(text) - limit)
    actual = longest_common_extension(
        PrefixHashes(np.frombuffer(text, np.uint8)), starts, 0 * starts, limit
    )
    assert actual.tolist() == [
        max(
            size
            for size in range(limit + 1)
            if text.startswith(text[start : start + size])
        )
        for start in starts
    ]


def test_hash_collision_does_not_affect_sort_order_or_matches():
    # A Thue-Morse string and its complement collide under every polynomial hash modulo 2**64.
    thue_morse, complement = (
        bytes(97 + (n.bit_count() + flip) % 2 for n in range(2048)) for flip in (0, 1)
    )
    first, second = (
        b"same start " + middle + b"." for middle in (thue_morse, complement)
    )
    text = second + first + second + first
    starts = len(first) * np.arange(4)
    assert (
        len(set(PrefixHashes(np.frombuffer(text, np.uint8)).of(starts, len(first))))
        == 1
    )
    assert_sorted(text, starts, len(first))


@pytest.mark.parametrize(("width", "crowd"), [(1, 1024), (14, 1024), (30, 2)])
def test_random_texts_over_a_small_alphabet(like_a_cluster, width, crowd):
    random = Random(width)
    fragments = [
        "".join(random.choices("abé", k=random.randrange(50))) for _ in range(150)
    ]
    rows = with_ids(
        ["".join(random.choices(fragments, k=3)) for _ in range(60)] + ["z", "xy" * 40]
    )
    result = remove_repeated_bytes(
        make_documents_df(rows), width, crowd=crowd, bundle_bytes=3000
    )
    assert_equals_brute_force(result, rows, width)


def test_edge_cases_byte_runs_and_matches_at_the_length_threshold(like_a_cluster):
    exact, short = (
        random_text(seed, 200).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    rows = edge_case_rows() + [
        (20, "a" * 3 * MAX_SEGMENT_WINDOWS),
        (21, "b" * 400),
        (22, "c" * 401),
    ]
    rows += [
        (23, f"<{exact[:400]}>{short[:399]}>"),
        (24, f"({exact[:400]}){short[:399]})"),
    ]
    rows += [(25, exact[400:600]), (26, exact[600:800]), (27, exact[400:800])]
    result = remove_repeated_bytes(with_clashing_columns(make_documents_df(rows)))
    assert_equals_brute_force(result.where("key = 'own key'"), rows, 400)


def test_anchor_planning_spreads_a_frequent_passage_over_many_keys():
    passage = random_text("passage", 80)
    texts = [
        f"{random_text(n, 40)} {passage if n % 3 == 0 else ''} {random_text(-n, 40)}"
        for n in range(900)
    ]

    def max_group_size(anchoring: Anchoring) -> int:
        segments = anchoring.segments(pa.array(texts)).to_table().to_pandas()
        return segments.groupby("key")["bytes"].nunique().max()

    assert max_group_size(Anchoring(400)) > 100
    assert (
        max_group_size(plan_anchors(make_documents_df(with_ids(texts)), 400, crowd=8))
        < 8
    )


def test_periodic_text_windows_are_deduplicated_before_the_shuffle():
    texts = [
        f"{random_text(n, 20)} {'to and fro ' * (200 + n)}{random_text(-n, 20)}"
        for n in range(40)
    ]
    rows = with_ids(texts)
    segments = Anchoring(400).segments(pa.array(texts)).to_table()
    tables = _deduplicate_local_windows(segments, 400)
    n_distinct, n_duplicates = (sum(table["windows"].to_pylist()) for table in tables)
    assert (
        n_distinct + n_duplicates == sum(segments["windows"].to_pylist())
        and 5 * n_distinct < n_duplicates
    )
    assert_equals_brute_force(remove_repeated_bytes(make_documents_df(rows)), rows, 400)


def test_spans_can_be_widened_to_utf8_character_boundaries():
    documents = make_documents_df(with_ids(["aé shared 😀b", "cĩ shared 😁d"]))
    unaligned = remove_repeated_bytes(documents, 8)
    assert collect_sorted(unaligned, "kept") == [(b"a\xc3\x80b",), (b"c\xc4\x81d",)]
    aligned = remove_repeated_bytes(documents, 8, whole_characters=True)
    assert collect_sorted(aligned, "kept") == [(b"ab",), (b"cd",)]


def test_empty_input():
    assert collect_sorted(remove_repeated_bytes(make_documents_df([]))) == []


def test_report_matches_brute_force_and_flags_passages_too_short_to_remove(
    spark, small_sample_site, tmp_path
):
    passage = random_text("passage", 51)
    rows = read_documents(small_sample_site) + [
        (-1, f"<{passage}>"),
        (-2, f"({passage})"),
    ]
    make_documents_df(rows).write.parquet(f"{tmp_path}/documents.parquet")
    with tasks_without_the_package(tmp_path):
        result = queries.repeated_passages(spark, str(tmp_path))
    removal_rows, flagging_rows = (
        brute_force.without_repeated_bytes(rows, width) for width in (400, 250)
    )
    actual = collect_sorted(result)
    assert actual == sort_rows(
        (doc_id, size, size - len(kept), len(spans), sha256(kept).hexdigest())
        + (len(unrepeated) < size, size - len(unrepeated))
        for (doc_id, size, kept, spans), (_, _, unrepeated, _) in zip(
            removal_rows, flagging_rows
        )
    )
    assert (actual[0][2], actual[0][-2:]) == (0, (True, len(passage.encode())))
    assert plan_of(result).partition("Initial Plan")[0].count("FileScan") == 1
