"""Tests for sharded counts, mixture weight fitting, and scoring against a reference n-gram model."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyrepair.llm import queries, queries_sql
from keyrepair.llm.arrays import splitmix64, sizes_to_offsets
from keyrepair.llm.bundles import Bundles
from keyrepair.llm.interpolation import Mixture, fit_weights, pool_token_counts
from keyrepair.llm.lm_scoring import NgramConfig, score_documents
from keyrepair.llm.shared_counts import (
    ShardedCounts,
    compress_numbers,
    decompress_numbers,
)
from tests.llm.corpus import (
    make_documents_df,
    with_ids,
    edge_case_rows,
    read_documents,
    with_clashing_columns,
    words,
)
from tests.support import collect_sorted, run_sql

SCORE_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


class ReferenceModel:
    """Naive deleted-interpolation model over word tuples, fitted on individual held-out tokens."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = Counter(
            key for text in texts for key in self._counts_of(text).elements()
        )
        self.vocabulary = {
            key[1] for key in self.counts if len(key) == 2 and key[0] == ()
        }
        held_out = defaultdict(list)
        for text in texts:
            doc_counts = self._counts_of(text)
            for history, token in self.events(text):
                bucket, estimates = self._estimates(history, token, doc_counts)
                rounded = [
                    f and 2 ** (round(2 * math.log2(f)) / 2) for f in estimates[1:]
                ]
                held_out[bucket].append([estimates[0], *rounded])
        self.weights = {
            bucket: self._fit(bucket, np.array(samples))
            for bucket, samples in held_out.items()
        }

    def events(self, text: str | None) -> list[tuple]:
        padded = (
            [None] * (self.order - 1) + (text or "").encode().lower().split() + ["end"]
        )
        ends = range(self.order - 1, len(padded))
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end]) for end in ends
        ]

    def probability(self, history: tuple, token: object) -> float:
        bucket, estimates = self._estimates(history, token, Counter())
        return (
            self.weights[bucket] if bucket in self.weights else self._even(bucket)
        ) @ estimates

    def scores(self, text: str | None) -> list[float]:
        events = self.events(text)
        train_tokens = self.counts[((),)]
        unigram_counts = np.array([self.counts[(), token] for _, token in events])
        base_score = np.log10(
            (unigram_counts + 1) / (train_tokens + len(self.vocabulary) + 1)
        ).sum()
        score = sum(math.log10(self.probability(*event)) for event in events)
        return [
            len(events),
            np.count_nonzero(unigram_counts),
            train_tokens,
            base_score,
            score,
        ]

    def _contexts(self, history: tuple) -> list[tuple]:
        return [history[len(history) - size :] for size in range(self.order)]

    def _counts_of(self, text: str | None) -> Counter:
        return Counter(
            key
            for history, token in self.events(text)
            for context in self._contexts(history)
            for key in ((context,), (context, token))
        )

    def _estimates(
        self, history: tuple, token: object, deleted: Counter
    ) -> tuple[tuple, list]:
        bucket = []
        estimates = [1 / (len(self.vocabulary) + 1)]
        for context in self._contexts(history):
            total, count = (
                self.counts[key] - deleted[key]
                for key in ((context,), (context, token))
            )
            bucket.append(total.bit_length() if context else min(total, 1))
            estimates.append(total and count / total)
        return tuple(bucket), estimates

    def _even(self, bucket: tuple) -> np.ndarray:
        return np.sign([1, *bucket]) / np.count_nonzero([1, *bucket])

    def _fit(self, bucket: tuple, estimates: np.ndarray) -> np.ndarray:
        weights = self._even(bucket)
        for _ in range(200):
            joint = weights * estimates
            soft_counts = self._even(bucket) + (
                joint / joint.sum(axis=1, keepdims=True)
            ).sum(axis=0)
            weights = soft_counts / soft_counts.sum()
        return weights


def markov_text(seed: int, count: int) -> str:
    """Generate text from a Markov chain in which each word has only a few successors."""
    random = Random(seed)
    vocabulary = words("chatter", 40)
    state = 0
    tokens = []
    for _ in range(count):
        state = (3 * state + random.choice([1, 1, 1, 2, 7])) % len(vocabulary)
        tokens.append(random.choice([str.lower, str.title])(vocabulary[state]))
    return random.choice([" ", "\n", " \t"]).join(tokens)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), min_size=1)))
def test_number_compression_round_trips(sequences):
    numbers = np.array(sum(sequences, []), np.uint64)
    offsets = sizes_to_offsets(
        np.array([len(sequence) for sequence in sequences], np.int64)
    )
    actual = decompress_numbers(compress_numbers(numbers, offsets))
    assert [array.tolist() for array in actual] == [numbers.tolist(), offsets.tolist()]


@pytest.mark.parametrize("fan_out_bits", [2, 5], ids=["through relays", "directly"])
def test_each_bundle_receives_global_counts_for_its_keys(fan_out_bits):
    values = [0 if n % 3 == 0 else Random(n).randrange(200) for n in range(900)]
    bundles = Bundles.of(
        make_documents_df(with_ids([str(value) for value in values])), 9000
    )
    table = ShardedCounts((64,), shard_bits=5, fan_out_bits=fan_out_bits)

    def count_keys(bundle: pa.Table):
        return table.tally(
            0,
            splitmix64(np.array(list(map(int, bundle["text"].to_pylist())), np.uint64)),
        )

    def lookup_totals(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.table({"total": table.totals(0, count_keys(bundle), responses)})

    responses = table.answers(bundles, lambda bundle: [count_keys(bundle)])
    actual = bundles.to_documents(responses, lookup_totals, "total long")
    assert collect_sorted(actual, "doc_id", "total") == with_ids(
        [values.count(value) for value in values]
    )


def test_fit_recovers_true_mixture_weights():
    generator = np.random.default_rng(0)
    weights = [0.1, 0.3, 0.6]
    counts = np.array([[2, 2, 2, 2], [4, 2, 1, 1], [0, 0, 8, 0]])
    tokens = generator.choice(4, 200_000, p=weights @ counts / 8)
    (bucket, *_), cells, sizes = pool_token_counts(
        counts[1:, tokens], np.full((2, len(tokens)), 8)
    )
    assert fit_weights(bucket, cells, sizes, 2, uniform=1 / 4) == pytest.approx(
        weights, abs=0.02
    )


def test_unseen_context_gets_zero_weight():
    counts = np.array([[3, 1, 0], [0, 0, 0]])
    contexts = np.array([[4, 4, 4], [0, 0, 0]])
    assert Mixture({}, uniform=1 / 3).probabilities(
        counts, contexts
    ).sum() == pytest.approx(1)


def test_reference_model_probabilities_sum_to_one_for_any_history():
    model = ReferenceModel([markov_text(n, 30) for n in range(20)], 3)
    for history, _ in model.events(f"{markov_text(99, 9)} unheard of"):
        probabilities = [
            model.probability(history, token)
            for token in [*model.vocabulary, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model_with_edge_cases_and_clashing_columns(
    like_a_cluster, order
):
    rows = edge_case_rows() + [(100 + n, markov_text(n, n % 60)) for n in range(90)]
    rows += [(300, "END end É é \x1c\x85\xa0"), (301, "ha " * 500)]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id and doc_id % 5], order
    )
    scored = score_documents(
        with_clashing_columns(make_documents_df(rows)),
        F.col("doc_id") % 5 != 0,
        NgramConfig(order, spare_bits=64, bundle_bytes=20_000),
    )
    actual = scored.filter("row = 'own row'").select("doc_id", *SCORE_COLUMNS).collect()
    expected = [(doc_id, *model.scores(text)) for doc_id, text in rows]

    def to_sorted_array(scores: list[tuple]) -> np.ndarray:
        return np.array(
            [row[1:] for row in sorted(scores, key=lambda row: (str(row[0]), row[1:]))]
        )

    assert to_sorted_array(actual) == pytest.approx(to_sorted_array(expected), rel=1e-4)


def test_empty_training_set_and_empty_input():
    scored = score_documents(make_documents_df([(1, "a b"), (2, None)]), F.lit(False))
    assert collect_sorted(scored, "doc_id", *SCORE_COLUMNS) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted(score_documents(make_documents_df([]), F.lit(True))) == []


def test_held_out_text_scores_better_than_the_same_words_shuffled():
    fluent = markov_text(-1, 200)
    shuffled = " ".join(Random(0).sample(fluent.split(), 200))
    documents = make_documents_df(
        with_ids([fluent, shuffled, *(markov_text(n, 80) for n in range(100))])
    )
    scored = score_documents(documents, F.col("doc_id") > 1)
    (_, fluent_base, fluent_score), (_, shuffled_base, shuffled_score), *_ = (
        collect_sorted(scored, "doc_id", "base_score", "score")
    )
    assert shuffled_score < shuffled_base == pytest.approx(fluent_base)
    assert fluent_base < 1.5 * fluent_score


def test_report_matches_sql_and_beats_unigram_baseline(spark, sample_site):
    ids = [doc_id for doc_id, _ in read_documents(sample_site)]
    held_out_ids = [
        doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    sql = queries_sql.ADD_ONE_SCORES_SQL.format(held_out_ids=held_out_ids)
    expected = run_sql(sample_site, sql).sort_by("doc_id")
    actual = (
        queries.language_model_scores(spark, sample_site).toArrow().sort_by("doc_id")
    )
    for name in expected.column_names:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-10
        )
    held_out = actual.filter(actual["held_out"]).to_pydict()
    assert sum(held_out["score"]) > sum(held_out["base_score"])
