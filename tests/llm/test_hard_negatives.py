"""Test Hilbert ordering and zone maps, and check mined hard negatives against brute force."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyrepair.llm.hard_negatives import MiningConfig, mine_hard_negatives
from keyrepair.llm.hilbert import hilbert_keys
from keyrepair.llm.vector_blocks import (
    IndexConfig,
    TopKSearch,
    VectorIndex,
    score_bounds,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, collect_sorted, tasks_without_the_package

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"
SMALL_BLOCK_LAYOUT = IndexConfig(block_rows=16, file_rows=100, task_probes=25)


def brute_force_negatives(rows: list[tuple], mining: MiningConfig) -> list[tuple]:
    """Mine hard negatives by scoring all pairs. Anchors are rows whose id is divisible by ten."""
    points = [
        (vec_id, label, [math.floor(mining.scale * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector, *(vector or ()))
        and all(map(math.isfinite, vector))
    ]
    result = []
    for anchor_id, anchor_label, anchor in (
        point for point in points if point[0] % 10 == 0
    ):
        scored = [
            (sum(map(math.prod, zip(anchor, vector))), vec_id, label)
            for vec_id, label, vector in points
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ]
        for positive_score, positive_id, _ in positives[: mining.positives]:
            low, high = (
                mining.min_percent * positive_score,
                mining.max_percent * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                negatives[: mining.negatives], start=1
            ):
                result.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return sorted(result)


def run_mining(
    rows: list[tuple],
    mining: MiningConfig = MiningConfig(),
    layout: IndexConfig = IndexConfig(),
) -> list[tuple]:
    embeddings = with_clashing_columns(make_df(rows, EMBEDDINGS_SCHEMA)).withColumn(
        "vector", F.lit(1)
    )
    return collect_sorted(
        mine_hard_negatives(embeddings, F.col("vec_id") % 10 == 0, mining, layout)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_score_bounds_equal_min_and_max_over_bounding_box_corners():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-9, 9, (20, 4))
    boxes = rng.integers(-9, 9, (6, 4, 2))
    lower, upper = score_bounds(vectors, boxes.min(axis=2), boxes.max(axis=2))
    scores = np.array([vectors @ np.array(list(product(*box))).T for box in boxes])
    assert (lower.T == scores.min(axis=2)).all() and (
        upper.T == scores.max(axis=2)
    ).all()


def test_search_prunes_most_row_groups(monkeypatch):
    vectors = np.random.default_rng(0).integers(-1000, 1000, (8000, 3))
    rows = [(n, n % 2, vector) for n, vector in enumerate(vectors.tolist())]
    points_df = make_df(rows, "vec_id long, label long, vector array<long>")
    index = VectorIndex.build(points_df, IndexConfig(block_rows=32))
    files = [pq.ParquetFile(path.removeprefix("file://")) for path in index.files]
    read_calls = []
    original_read = pq.ParquetFile.read_row_group

    def spy_read(*args, **kwargs):
        read_calls.append(args)
        return original_read(*args, **kwargs)

    monkeypatch.setattr(pq.ParquetFile, "read_row_group", spy_read)
    probe = {
        "vec_id": 0,
        "label": 0,
        "vector": [3, 1, -2],
        "windows": [{"low": 0, "high": 3000}],
    }
    search = TopKSearch(pa.Table.from_pylist([probe]), 3, count=5, same_label=False)
    for file in files:
        search.scan(file)
    scores = np.sort(vectors[1::2] @ probe["vector"])
    assert (
        search.found()["score"].to_pylist() == scores[scores <= 3000][::-1][:5].tolist()
    )
    assert 4 * len(read_calls) < sum(file.num_row_groups for file in files) >= 250


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(2, 7, 0, 95, scale=1), MiningConfig(scale=2**27)],
    ids=["default", "many ties", "beyond doubles"],
)
def test_edge_case_rows_match_brute_force(like_a_cluster, mining):
    vectors = np.random.default_rng(1).normal(size=(450, 5)).tolist()
    rows = [(n - 50, n % 4, vectors[0 if n % 3 == 0 else n]) for n in range(450)]
    rows += rows[:12] + [(500, None, vectors[1]), (510, 1, None), (None, 1, vectors[1])]
    rows += [
        (520 + 10 * n, 1, [1.0, invalid])
        for n, invalid in enumerate([None, math.nan, -math.inf])
    ]
    rows += [
        (600, 1, []),
        (610, 2, [2.0, 1.0]),
        (620, 77, vectors[2]),
        (2**63 - 8, 0, vectors[4]),
    ]
    rows += [(630, 88, [1.0]), (631, 88, [-1.0])]
    expected = brute_force_negatives(rows, mining)
    assert len(expected) > 500
    assert run_mining(rows, mining, SMALL_BLOCK_LAYOUT) == expected


def test_score_window_bounds_are_inclusive(tmp_path):
    magnitudes = {1: 10, 2: 11, 3: 10, 4: 8, 5: 7}
    rows = [(0, 0, [1.0])] + [
        (n, int(n > 1), [float(x)]) for n, x in magnitudes.items()
    ]
    with tasks_without_the_package(tmp_path):
        assert run_mining(rows, MiningConfig(scale=1)) == [
            (0, 1, 1, 3, 10, 10),
            (0, 1, 2, 4, 10, 8),
        ]


def test_rejects_scores_that_could_overflow():
    with pytest.raises(ValueError, match="64 bits"):
        run_mining([(0, 0, [1e30])])


@pytest.mark.parametrize(
    "rows", [[], [(1, 0, [1.0])], [(0, 0, [1.0]), (10, None, None)]]
)
def test_returns_empty_without_rows_anchors_or_positives(rows):
    assert run_mining(rows) == []
