"""Tests that processing a very long text in chunks gives the same results as processing it whole."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from keyrepair.llm import arrays, substring_dedup, suffix_dedup
from keyrepair.llm.anchors import Anchoring
from tests.llm import brute_force
from tests.llm.corpus import with_ids


def make_bundle(texts: list[str]) -> pa.Table:
    encoded = pa.array([text.encode() for text in texts])
    return pa.table(
        {"bundle": [0] * len(texts), "doc_id": range(len(texts)), "text": encoded}
    )


def test_coverage_mask_handles_nested_adjacent_and_empty_ranges(monkeypatch):
    monkeypatch.setattr(arrays, "STRETCH", 7)
    random = np.random.default_rng(0)
    for count in [0, 1, 2, 3, 5, 9] * 50:
        starts = random.integers(0, 31, count)
        stops = np.minimum(starts + random.integers(0, 9, count), 30)
        mask = arrays.coverage_mask(30, starts, stops)
        assert mask.tolist() == [
            any((starts <= pos) & (pos < stops)) for pos in range(30)
        ]
        offsets = np.sort([0, *stops, 30])
        expected = [mask[start:stop].sum() for start, stop in pairwise(offsets)]
        assert arrays.count_per_sequence(mask, offsets).tolist() == expected


@pytest.mark.parametrize("stretch", [3, 64, 10**6])
def test_word_windows_are_found_across_chunks(monkeypatch, stretch):
    monkeypatch.setattr(substring_dedup, "STRETCH", stretch)
    random = Random(2)
    texts = [
        " ".join(random.choices("abcde", k=size)) for size in (700, 0, 4, 5, 900, 2)
    ]
    deduplicated = (
        substring_dedup._Windows(make_bundle(texts), 5)
        .without(np.zeros(0, int))
        .to_pylist()
    )
    actual = [
        (doc_id, row["n_words"], row["n_removed"], row["text"].decode().strip())
        for doc_id, row in enumerate(deduplicated)
    ]
    assert actual == brute_force.without_earlier_windows(with_ids(texts), 5)


@pytest.mark.parametrize("lot_bytes", [300, 5000, 10**9])
def test_repeated_bytes_are_found_across_batches(monkeypatch, lot_bytes):
    monkeypatch.setattr(suffix_dedup, "LOT_BYTES", lot_bytes)
    random, width = Random(3), 24
    passage, *fillers = ("".join(random.choices("abcdefgh", k=300)) for _ in range(5))
    text = passage.join(fillers) + "xy" * 200 + passage[:30]
    bundle = make_bundle([text])
    segments = Anchoring(width).segments(bundle["text"])
    segment_rows = suffix_dedup._to_segment_rows(
        bundle, segments, np.arange(len(segments.keys))
    )
    runs = suffix_dedup._iter_repeated_runs(
        segment_rows.sort_by("key").to_batches(), width
    )
    actual = {
        run["start"] + offset
        for batch in runs
        for run in batch.to_pylist()
        for offset in range(run["windows"])
    }
    windows = [text[pos : pos + width] for pos in range(len(text) - width + 1)]
    assert actual == {
        pos for pos, window in enumerate(windows) if windows.count(window) > 1
    }
