"""Test the CRF against brute force, and language ID on held-out and code-switched text."""

from __future__ import annotations

import base64
import string
import zlib
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from keyrepair.llm import language_id, queries
from keyrepair.llm.crf import Posterior
from keyrepair.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.llm.corpus import (
    make_documents_df,
    with_ids,
    edge_case_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted, read_stored_rows

# Three synthetic languages. All share the word "ma", so it can only be classified from context.
SYLLABLES = {
    "xa": "ka ki ku ta ti",
    "xb": "ström berg lund ö ä",
    "xc": "ва ни ко ло ми",
}


def random_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    words = ("".join(rng.choices(syllables, k=3)) for _ in range(num_words))
    return " ".join(
        "ma" if index % 5 == 2 else word for index, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model():
    rows = [
        (n, random_language_text(lang, 60, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [
        (90, None, "xd"),
        (91, "123", "xe"),
        (None, random_language_text("xa", 9), None),
    ]
    return fit_language_model(
        with_clashing_columns(make_documents_df(rows + rows[:3] + invalid_rows))
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = 3 * rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        paths = [np.array(path, int) for path in product(range(3), repeat=stop - start)]
        positions = np.arange(start, stop)
        weights = np.exp(
            [
                scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(scores, transitions, np.arange(11), offsets)
    assert posterior.labels() == pytest.approx(marginals)
    assert posterior.transitions() == pytest.approx(transition_counts)


def test_labels_each_word_of_code_switched_text(model):
    text = f"{random_language_text('xa', 10, 100)}, {random_language_text('xc', 25, 101).upper()}. {random_language_text('xb', 5, 102)}"
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    spans = [tuple(span.values()) for span in prediction["spans"]]
    assert spans == [("xa", 0, 10), ("xc", 10, 35), ("xb", 35, 40)]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "xc",
        pytest.approx(25 / 40, abs=0.02),
    )


def test_prediction_does_not_truncate_long_text(model):
    text = f"{random_language_text('xa', 20_000)} {random_language_text('xb', 30_000)}"
    (prediction,) = model.predict(pa.array([text])).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "xb",
        pytest.approx(0.6, abs=0.01),
    )


def test_handles_edge_case_rows_and_clashing_columns(model):
    assert model.languages == tuple(SYLLABLES)
    result = identify_languages(
        with_clashing_columns(make_documents_df(edge_case_rows())), model
    )
    predictions = collect_sorted(result, "text", "lang_pred", "score")
    assert len(predictions) == len(edge_case_rows())
    for text, language, score in predictions:
        if any(character.isalpha() for character in text or ""):
            assert language in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_filter_drops_non_alphabetic_and_evenly_mixed_documents(model):
    mixed_text = " ".join(random_language_text(language, 20) for language in SYLLABLES)
    documents = make_documents_df(
        with_ids([random_language_text("xb", 30), mixed_text, "42", None])
    )
    assert collect_sorted(
        filter_by_language_confidence(documents, model), "doc_id"
    ) == [(0,)]


def test_filter_drops_unseen_scripts_gibberish_and_base64_but_keeps_prose(
    spark, sample_site
):
    rng = Random(0)
    corpus = queries.corpus_table(spark, sample_site)
    # These texts are synthetic.
    unwanted_texts = [
        "Вчера мы долго гуляли по старому городу и говорили о книгах.",
        "今天天气很好，我们一起去公园散步。",
        " ".join("".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(60)),
        base64.b64encode(rng.randbytes(600)).decode(),
    ]
    fitted_model = fit_language_model(corpus)
    assert filter_by_language_confidence(
        make_documents_df(with_ids(unwanted_texts)), fitted_model
    ).isEmpty()
    high_quality_df = queries.corpus_table(spark, sample_site, "labels").filter(
        "quality = 1"
    )
    prose_df = corpus.join(high_quality_df, "doc_id", "left_semi")
    assert (
        filter_by_language_confidence(prose_df, fitted_model).count()
        >= 0.99 * prose_df.count()
    )


def test_chunked_prediction_matches_unchunked(model, monkeypatch):
    mixed_text = " — ".join(
        random_language_text(lang, 3 + n, n)
        for n, lang in enumerate(list(SYLLABLES) * 8)
    )
    for text in (mixed_text, "1 " * 200, "ka" * 200):
        (unchunked,) = model.predict(pa.array([text])).to_pylist()
        with monkeypatch.context() as patch:
            patch.setattr(language_id, "BLOCK_BYTES_TIMES_LANGUAGES", 4 * 16)
            (chunked,) = model.predict(pa.array([text])).to_pylist()
        assert chunked == unchunked | {
            "score": pytest.approx(unchunked["score"], abs=1e-5)
        }


def test_training_learns_from_end_of_long_text():
    rows = [
        (n, f"{'ma ' * 5000}{random_language_text(lang, 99)}", lang)
        for n, lang in enumerate(SYLLABLES)
    ]
    held_out = pa.array(
        [
            random_language_text(lang, 20, seed=5).replace(" ma ", " ")
            for lang in SYLLABLES
        ]
    )
    predictions = fit_language_model(make_documents_df(rows)).predict(held_out)
    assert predictions.field("lang_pred").to_pylist() == list(SYLLABLES)


def test_ties_are_broken_alphabetically(model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    (prediction,) = uniform_model.predict(
        pa.array([random_language_text("xc", 9)])
    ).to_pylist()
    assert (prediction["lang_pred"], prediction["score"]) == (
        "xa",
        pytest.approx(1 / 3),
    )


def test_filter_keeps_alphabetic_documents_in_unlabelled_corpus():
    documents = make_documents_df(with_ids([random_language_text("xa", 9), "42", None]))
    assert collect_sorted(
        filter_by_language_confidence(documents, fit_language_model(documents)),
        "doc_id",
    ) == [(0,)]


def test_empty_training_set_or_empty_input(model):
    untrained_model = fit_language_model(make_documents_df([]))
    result = identify_languages(make_documents_df([(1, "kata")]), untrained_model)
    assert collect_sorted(result, "lang_pred", "score") == [("und", 0)]
    assert collect_sorted(identify_languages(make_documents_df([]), model)) == []


def test_small_training_sample_covers_every_language():
    majority_rows = [(n, random_language_text("xa", 30, n), "xa") for n in range(300)]
    duplicate_rows = [
        (300 + n, random_language_text("xb", 30), "xb") for n in range(200)
    ]
    rows = [
        *majority_rows,
        *duplicate_rows,
        (999, random_language_text("xc", 30), "xc"),
    ]
    assert fit_language_model(
        make_documents_df(rows), max_documents=6
    ).languages == tuple(SYLLABLES)


def test_report_is_accurate_on_held_out_documents(spark, sample_site):
    labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_stored_rows(sample_site, "documents")
    }
    predictions = collect_sorted(queries.document_languages(spark, sample_site))
    expected_split = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    assert [row[:2] for row in predictions] == expected_split
    assert np.mean([labels[row[0]] == row[2] for row in predictions if row[1]]) >= 0.98
