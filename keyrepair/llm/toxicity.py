"""Toxicity severity scoring using ordinal regression on bag-of-words features.

Abuse is usually a few words in an otherwise ordinary text, so term counts are not normalized by
document length. Terms are words and their prefixes (stems), which generalize to unseen inflections.
L1 regularization zeroes most weights, so long non-toxic texts do not accumulate a high score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.arrays import (
    run_start_mask,
    mask_to_offsets,
    offsets_to_sequence_ids,
)
from keyrepair.llm.columns import deterministic_random
from keyrepair.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from keyrepair.llm.texts import (
    TokenizedTexts,
    split_normalized_words,
    iter_blocks,
    map_texts,
)
from keyrepair.scaling.scratch import materialize

MAX_GRADES = 16
STEM_LENGTHS = (4, 5, 6, 7)
# Feature selection thresholds. The minimum lift (rate in toxic vs. non-toxic texts) filters out
# common words, and the minimum evidence (a z-score) filters out chance associations.
MIN_TERM_LIFT = 3.0
MIN_TERM_EVIDENCE = 3.0
SEVERITY_SCHEMA = "struct<severity double, p_toxic double, grade int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training samples up to ``max_per_grade`` documents per grade and uses all selected terms."""

    max_per_grade: int = 15_000
    penalty: float = 0.3
    epochs: int = 300


@dataclass(frozen=True)
class SeverityModel:
    cues: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        p_exceed = exceedance_probabilities(
            _extract_features(texts, self.cues).times(self.weights), self.thresholds
        )
        median = np.count_nonzero(p_exceed > 0.5, axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [p_exceed.sum(axis=1), p_exceed[:, :1].sum(axis=1), median],
            ["severity", "p_toxic", "grade"],
        )


def fit_severity_model(
    documents: DataFrame, grades: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a model on ``doc_id, grade`` labels, where 0 is non-toxic and higher is more severe.

    Null ids and null or negative grades are ignored. Duplicate ids keep their highest grade.
    If no grade is above 0, the model predicts every text as non-toxic.
    """
    return _TrainingExamples.of(documents, grades, config).fit(config)


def fit_from_flags(
    documents: DataFrame, flags: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a three-grade model (non-toxic, mild, severe) on binary ``doc_id, toxic`` labels.

    A binary model scores the toxic examples, and those above the median are pseudo-labeled as
    severe. Only the boundary between non-toxic and toxic is therefore based on human labels.
    """
    examples = _TrainingExamples.of(
        documents, flags.selectExpr("doc_id", "toxic AS grade"), config
    )
    scores = examples.features.times(examples.fit(config).weights)
    is_toxic = examples.grades > 0
    is_severe = is_toxic & (
        scores > (np.median(scores[is_toxic]) if is_toxic.any() else 0)
    )
    return examples.fit(config, grades=is_toxic.astype(np.int64) + is_severe)


def with_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``p_toxic`` (P(grade > 0)) and ``grade`` (median grade).

    A null or empty text is scored like any other text that contains no selected terms.
    """
    prediction = map_texts(model.predict, F.make_valid_utf8("text"), SEVERITY_SCHEMA)
    return documents.withColumns(
        {name: prediction[name] for name in ("severity", "p_toxic", "grade")}
    )


@dataclass(frozen=True)
class _TrainingExamples:
    """Featurized sample. ``importance`` is the number of labeled documents each row represents."""

    cues: pa.Array
    features: SparseMatrix
    grades: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls, documents: DataFrame, grades: DataFrame, config: TrainingConfig
    ) -> _TrainingExamples:
        # Safe to broadcast: the sample has at most MAX_GRADES * max_per_grade rows.
        labels = F.broadcast(_sample_by_grade(grades, config.max_per_grade))
        texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
        deduplicated = (
            texts.join(labels, "doc_id")
            .groupBy(labels.columns)
            .agg(F.max("text").alias("text"))
        )
        sample = materialize(deduplicated).rows
        terms = _select_terms(sample)

        def featurize(block: pa.Array) -> pa.Array:
            matrix = _extract_features(block, terms)
            entries = pa.StructArray.from_arrays(
                [matrix.columns, matrix.values], ["cue", "value"]
            )
            offsets = np.searchsorted(matrix.rows, np.arange(len(block) + 1))
            return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

        features_col = map_texts(
            featurize, F.col("text"), "array<struct<cue long, value double>>"
        )
        table = sample.withColumn("text", features_col).toArrow().sort_by("doc_id")
        sparse_rows = table["text"].combine_chunks()
        columns, values = (
            field.to_numpy() for field in sparse_rows.flatten().flatten()
        )
        rows = sparse_rows.value_parent_indices().to_numpy()
        features = SparseMatrix(rows, columns, values, (len(table), len(terms)))
        return cls(
            terms, features, table["grade"].to_numpy(), table["importance"].to_numpy()
        )

    def fit(
        self, config: TrainingConfig, grades: np.ndarray | None = None
    ) -> SeverityModel:
        grades = self.grades if grades is None else grades
        sample_weights = self.importance / self.importance.min(initial=np.inf)
        params = fit_ordinal(
            self.features, grades, sample_weights, config.penalty, config.epochs
        )
        return SeverityModel(self.cues, *params)


def _sample_by_grade(grades: DataFrame, max_per_grade: int) -> DataFrame:
    valid = grades.filter(F.col("doc_id").isNotNull() & (F.col("grade") >= 0))
    max_grade = F.max("grade").cast("long").alias("grade")
    doc_grades = materialize(valid.groupBy("doc_id").agg(max_grade)).rows
    if not doc_grades.filter(F.col("grade") >= MAX_GRADES).isEmpty():
        raise ValueError(f"grades must be below {MAX_GRADES}")
    sample_weight = F.greatest(F.count("*") / max_per_grade, F.lit(1.0)).alias(
        "importance"
    )
    sample_key = deterministic_random("doc_id") * F.col("importance")
    weighted = doc_grades.join(
        F.broadcast(doc_grades.groupBy("grade").agg(sample_weight)), "grade"
    )
    return (
        weighted.filter(sample_key < 1)
        .orderBy(sample_key, "doc_id")
        .limit(MAX_GRADES * max_per_grade)
    )


def _select_terms(sample: DataFrame) -> pa.Array:
    """Return the sample's words and stems that are strongly associated with a grade above 0."""

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = split_normalized_words(block["text"])
            terms = (
                pa.chunked_array(_words_and_stems(words.vocabulary))
                .drop_null()
                .unique()
            )
            matrix = _term_counts(words, terms)
            toxic_term_ids = matrix.columns[block["grade"].to_numpy()[matrix.rows] > 0]
            counts = (
                np.bincount(ids, minlength=len(terms))
                for ids in (matrix.columns, toxic_term_ids)
            )
            yield pa.record_batch([terms, *counts], ["term", "texts", "toxic"])

    is_toxic = F.sign("grade")
    mean, stddev = sample.agg(F.avg(is_toxic), F.stddev_pop(is_toxic)).first()
    if not stddev:
        return pa.array([], pa.binary())
    doc_count = F.sum("texts")
    toxic_count = F.sum("toxic")
    z_score = (toxic_count - mean * doc_count) / (stddev * F.sqrt(doc_count))
    has_min_lift = toxic_count / mean >= MIN_TERM_LIFT * (doc_count - toxic_count) / (
        1 - mean
    )
    selected_terms = (
        sample.mapInArrow(compute_partial_counts, "term binary, texts long, toxic long")
        .groupBy("term")
        .agg(z_score.alias("evidence"), has_min_lift.alias("is_typical"))
        .filter(F.col("is_typical") & (F.col("evidence") >= MIN_TERM_EVIDENCE))
    )
    return selected_terms.select("term").toArrow()["term"].combine_chunks().sort()


def _extract_features(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Return sublinear term frequencies, ``1 + log(count)``, for the terms present in each text."""
    counts = _term_counts(split_normalized_words(texts), terms)
    return replace(counts, values=1 + np.log(counts.values))


def _words_and_stems(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, space-terminated, then their stems (null where the word is too short)."""
    lengths = pc.binary_length(vocabulary)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, size), pc.binary_slice(vocabulary, 0, size), None
        )
        for size in STEM_LENGTHS
    )
    return [pc.binary_join_element_wise(vocabulary, b" ", b""), *stems]


def _term_counts(words: TokenizedTexts, terms: pa.Array) -> SparseMatrix:
    text_ids = offsets_to_sequence_ids(words.offsets)
    num_terms = len(terms)
    flat_indices = []
    for form in _words_and_stems(words.vocabulary):
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[words.ids]
        flat_indices.append(
            text_ids[term_ids >= 0] * num_terms + term_ids[term_ids >= 0]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_offsets = mask_to_offsets(run_start_mask(flat_indices))
    shape = (len(words.offsets) - 1, num_terms)
    return SparseMatrix(
        *np.divmod(flat_indices[run_offsets[:-1]], max(num_terms, 1)),
        np.diff(run_offsets),
        shape,
    )
