"""Ordinal regression, and severity on held-out text. The insults are made up for the test."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyrepair.llm import queries
from keyrepair.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_ordinal,
    compute_gradients,
)
from keyrepair.llm.toxicity import (
    TrainingConfig,
    fit_from_flags,
    fit_severity_model,
    with_severity,
)
from keyrepair.scaling.scratch import materialize
from tests.llm.brute_force import tokenize
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted, read_stored_rows

INSULTS = ["", "dunderpate", "mudwhelp", "rotgrub"]
GRADES_SCHEMA = "doc_id long, grade int"


def make_comment(seed: int, grade: int) -> str:
    return (
        f"{random_text(seed, Random(seed).randrange(5, 60))} {INSULTS[grade].title()}!"
    )


@pytest.fixture(scope="module")
def model():
    documents = make_documents_df(
        [(100 + n, make_comment(n, n % 4)) for n in range(600)] + edge_case_rows()
    )
    grades = [(100 + n, n % 4) for n in range(600)]
    invalid_grades = [
        (None, 3),
        (1, None),
        (2, -1),
        (103, 0),
        (7, 0),
        (7, 0),
        (9999, 2),
    ]
    labels = make_df(grades + invalid_grades, GRADES_SCHEMA)
    return fit_severity_model(
        with_clashing_columns(documents), labels, TrainingConfig(max_per_grade=100)
    )


def test_gradients_match_finite_differences():
    generator = np.random.default_rng(0)
    scores = generator.normal(size=8)
    sample_weights = generator.random(8)
    thresholds = np.array([-1.0, 0.2, 0.5])
    grades = np.arange(8) % 4

    def log_likelihood(params: np.ndarray) -> float:
        exceedance = np.pad(
            exceedance_probabilities(params[:8], params[8:]),
            [(0, 0), (1, 1)],
            constant_values=(1, 0),
        )
        return sample_weights @ np.log(-np.diff(exceedance)[np.arange(8), grades])

    params = np.concatenate([scores, thresholds])
    steps = 1e-6 * np.eye(len(params))
    expected = [
        (log_likelihood(params + h) - log_likelihood(params - h)) / 2e-6 for h in steps
    ]
    actual = np.concatenate(
        compute_gradients(scores, thresholds, grades, sample_weights)
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_fit_recovers_weights_and_thresholds():
    generator = np.random.default_rng(1)
    shape = (6000, 3)
    rows, columns = np.nonzero(generator.random(shape) < 0.4)
    features = SparseMatrix(rows, columns, np.ones(len(rows)), shape)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-0.5, 1.0, 2.5])
    grades = np.searchsorted(
        thresholds, features.times(weights) + generator.logistic(size=6000)
    )
    fitted = fit_ordinal(features, grades, np.ones(6000), penalty=0.1, epochs=300)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_predicts_grades_of_held_out_comments(model):
    predictions = model.predict(
        pa.array([make_comment(-n, n % 4) for n in range(1, 101)])
    ).to_pylist()
    for n, row in enumerate(predictions, 1):
        assert row["grade"] == n % 4 == round(row["severity"])


def test_large_feature_vocabulary_is_not_truncated():
    insults = [f"{n}grub" for n in range(10_000)]
    texts = [" ".join(insults) if n % 2 else make_comment(n, 0) for n in range(40)]
    grades = make_df([(n, n % 2) for n in range(40)], GRADES_SCHEMA)
    fitted = fit_severity_model(
        make_documents_df(list(enumerate(texts))), grades, TrainingConfig(epochs=1)
    )
    assert {f"{insult} ".encode() for insult in insults} <= set(fitted.cues.to_pylist())


def test_severity_matches_reference_implementation(model):
    weights = dict(zip(model.cues.to_pylist(), model.weights))

    def expected_severity(text: str | None) -> float:
        words = [word.encode() for word in tokenize(text)]
        feature_counts = Counter(word + b" " for word in words)
        feature_counts.update(
            word[:size] for word in words for size in range(4, min(7, len(word)) + 1)
        )
        score = sum(
            weights.get(feature, 0) * (1 + np.log(count))
            for feature, count in feature_counts.items()
        )
        return sum(
            1 / (1 + np.exp(threshold - score)) for threshold in model.thresholds
        )

    rows = edge_case_rows() + [
        (n, f"{make_comment(-n, n % 4)} {make_comment(n, n % 3)}") for n in range(40)
    ]
    for text, actual in collect_sorted(
        with_severity(make_documents_df(rows), model), "text", "severity"
    ):
        assert actual == pytest.approx(expected_severity(text))


def test_detects_single_insult_at_end_of_long_text(model):
    long_text = random_text("long", 50_000)
    assert model.predict(pa.array([long_text, f"{long_text} rotgrub"])).field(
        "grade"
    ).to_pylist() == [0, 3]


def test_edge_cases_with_clashing_columns_are_graded_non_toxic(model):
    result = with_severity(
        with_clashing_columns(make_documents_df(edge_case_rows())), model
    )
    assert collect_sorted(result, "grade") == [(0,)] * len(edge_case_rows())
    assert collect_sorted(with_severity(make_documents_df([]), model)) == []


@pytest.mark.parametrize("flags", [[], [(1, 0)]])
def test_model_without_toxic_examples_predicts_non_toxic(flags):
    documents = make_documents_df([(1, make_comment(1, 3))])
    untrained_model = fit_from_flags(
        documents, make_df(flags, "doc_id long, toxic int")
    )
    scored = with_severity(documents, untrained_model)
    assert collect_sorted(scored, "severity", "p_toxic", "grade") == [(0, 0, 0)]


def test_report_predicts_held_out_labels(spark, large_sample_site, tmp_path):
    labels = queries.corpus_table(spark, large_sample_site, "labels")
    labels.filter("doc_id % 4 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{large_sample_site}/documents.parquet"
    )
    graded = queries.toxicity_severity(spark, str(tmp_path)).drop("toxic")
    held_out = materialize(graded.join(labels.filter("doc_id % 4 = 0"), "doc_id")).rows
    assert collect_sorted(held_out.select("grade").distinct()) == [(0,), (1,), (2,)]
    positive_rates = dict(
        collect_sorted(held_out.groupBy("toxic").agg(F.avg(F.sign("grade"))))
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_report_grades_every_document(spark, sample_site):
    predictions = dict(
        collect_sorted(queries.toxicity_severity(spark, sample_site), "doc_id", "toxic")
    )
    assert sorted(predictions) == [
        row[0] for row in read_stored_rows(sample_site, "documents")
    ]
    labels = read_stored_rows(sample_site, "labels")
    assert (
        np.mean([predictions[doc_id] == toxic for doc_id, _, toxic in labels]) >= 0.97
    )
