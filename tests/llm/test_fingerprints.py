"""Tests for locally consistent parsing and the fingerprints derived from it."""

from __future__ import annotations

from itertools import groupby, pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyrepair.llm import parsing
from keyrepair.llm.arrays import BASE, splitmix64
from keyrepair.llm.fingerprints import (
    compute_fingerprints,
    estimate_similarity,
    extract_phrases,
    with_fingerprint,
)
from keyrepair.llm.parsing import TOSSES, _deterministic_coin_toss, parse
from keyrepair.llm.texts import flatten
from tests.llm.corpus import (
    make_documents_df,
    with_ids,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

property_settings = settings(max_examples=100, deadline=None, database=None)


def parse_levels(*texts: str) -> list[set[tuple]]:
    """Return the phrases of each parse level as a set of ``(start, stop, hash)`` tuples."""
    levels = parse(*flatten(pa.array(texts)))
    return [
        set(zip(level.cuts.tolist(), level.cuts[1:].tolist(), level.names.tolist()))
        for level in levels
    ]


@property_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.sampled_from([0, 2**63]), min_size=1))
def test_coin_tossing_yields_proper_six_colouring(hashes):
    colours = np.array([value for value, _ in groupby(hashes)], np.uint64)
    for _ in range(TOSSES):
        colours = _deterministic_coin_toss(colours, np.array([0]))
    assert colours.max() < 6 and (colours[1:] != colours[:-1]).all()


@property_settings
@given(
    st.text("ab ", min_size=1, max_size=300),
    st.text("ab "),
    st.text("ab ", max_size=3000),
)
def test_parse_at_least_halves_per_level_and_ignores_adjacent_texts(
    text, before, after
):
    standalone = parse_levels(text)
    assert all(
        len(level) <= max(1, len(text) >> n) for n, level in enumerate(standalone, 1)
    )
    for phrases, batch_phrases in zip(
        standalone + [standalone[-1]] * 12, parse_levels(before, text, after)
    ):
        assert {
            (a + len(before), b + len(before), digest) for a, b, digest in phrases
        } <= batch_phrases


def reference_parse(text: str) -> list[set[tuple]]:
    """Compute ``parse_levels`` for a single text, symbol by symbol, using Python integers."""

    def hash64(value: int) -> int:
        return splitmix64(np.array([value % 2**64], np.uint64)).item()

    level, levels = [(i, i + 1, byte + 1) for i, byte in enumerate(text.encode())], []
    while len(level) > 1 or not levels:
        runs = [
            (digest, list(run))
            for digest, run in groupby(level, lambda phrase: phrase[2])
        ]
        hashes = [
            x if len(run) == 1 else hash64(hash64(x) + len(run)) for x, run in runs
        ]
        colours = hashes
        for _ in range(TOSSES):
            bits = [0] + [
                ((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(colours)
            ]
            colours = [
                2 * bit + (colour >> bit & 1) for bit, colour in zip(bits, colours)
            ]
        interior = range(2, len(runs) - 1)
        local_maxima = [
            i for i in interior if colours[i - 1] < colours[i] > colours[i + 1]
        ]
        level = []
        for start, stop in pairwise([0, *local_maxima, len(runs)]):
            total = sum(
                digest * BASE**power
                for power, digest in enumerate(hashes[start:stop], 1)
            )
            digest = hash64(total) if stop - start > 1 else hashes[start]
            level.append((runs[start][1][0][0], runs[stop - 1][1][-1][1], digest))
        levels.append(set(level))
    return levels


@property_settings
@given(
    st.lists(
        st.sampled_from(["a", "b", "é ", "ab" * 9, "z" * 90]), min_size=1, max_size=200
    )
)
def test_parse_matches_reference_with_and_without_chunking(parts):
    text = "".join(parts) + random_text(len(parts), len(parts))
    assert parse_levels(text) == reference_parse(text)
    with patch.object(parsing, "PIECE_SYMBOLS", 30):
        assert parse_levels(text) == reference_parse(text)


def test_substring_has_same_interior_phrases_at_any_offset():
    passage = (
        random_text("passage", 1500)
        + "z" * 500
        + "xy" * 200
        + random_text("more", 1500)
    )
    standalone = parse_levels(passage)
    for shift in (1, 2, 3, 50, 777):
        shifted = parse_levels(
            ("qwertyuiop" * 80)[:shift] + passage + random_text(shift, 30)
        )
        for phrases, shifted_phrases in zip(standalone, shifted):
            missing = {
                (start + shift, stop + shift, digest) for start, stop, digest in phrases
            } - shifted_phrases
            assert len(missing) <= 10


def test_similarity_tracks_fraction_of_shared_text():
    a, b, c = (random_text(seed, 600) for seed in "abc")
    pairs = [
        (a + b, a + b),
        (a + b, "x" + b + a),
        (a + b, a + c),
        (a, c),
        (None, ""),
        ("a", "b"),
    ]
    pairs_df = make_df(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, one string, other string"
    )
    fingerprints_df = pairs_df.select(
        "n", compute_fingerprints(F.col("one"), F.col("other")).alias("both")
    )
    similarities = collect_sorted(
        fingerprints_df.select(
            "n", estimate_similarity(F.col("both")[0], F.col("both")[1])
        )
    )
    identical, reordered, half, unrelated, empty, single_char = (
        value for _, value in similarities
    )
    assert identical == empty == 1 and single_char == 0
    assert reordered > 0.8 and 0.2 < half < 0.5 and unrelated < 0.05


def test_joining_on_phrase_hash_finds_shared_passage():
    passage = random_text("passage", 2000)
    texts = [
        f"{random_text(1, 50)} {passage}",
        f"{random_text(2, 333)} {passage} end",
        random_text(3, 100),
        None,
    ]
    phrases = collect_sorted(
        extract_phrases(make_documents_df(with_ids(texts))),
        "name",
        "doc_id",
        "start",
        "stop",
    )
    assert len(set(phrases)) == len(phrases)
    shared = [
        matches
        for _, group in groupby(phrases, lambda row: row[0])
        if len(matches := list(group)) > 1
    ]
    assert len(shared) > 10
    for matches in shared:
        assert (
            len(
                {
                    texts[doc_id].encode()[start:stop]
                    for _, doc_id, start, stop in matches
                }
            )
            == 1
        )


def test_edge_case_rows_have_equal_fingerprints_iff_texts_are_equal():
    rows = edge_case_rows() + [(30, edge_case_rows()[5][1] + "!")]
    result = with_fingerprint(
        with_clashing_columns(make_documents_df(rows)).repartition(3)
    )
    actual = [
        (text or "", value)
        for text, value in collect_sorted(result, "text", "fingerprint")
    ]
    assert len(actual) == len(rows)
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))


def test_empty_input():
    assert (
        collect_sorted(with_fingerprint(make_documents_df([])))
        == collect_sorted(extract_phrases(make_documents_df([])))
        == []
    )


def test_batch_with_only_blank_texts():
    blank_df = make_documents_df([(1, None), (2, "")])
    assert len(set(collect_sorted(with_fingerprint(blank_df), "fingerprint"))) == 1
    assert collect_sorted(extract_phrases(blank_df)) == []
