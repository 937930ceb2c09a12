"""Word-level and document-level language identification with a linear-chain CRF.

Labels usually exist only for whole documents. The model is therefore trained on synthetic
code-switched text, spliced from segments of labelled documents so every word's language is known.
"""

from __future__ import annotations

import io
import logging
import math
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.arrays import (
    run_start_mask,
    mask_to_offsets,
    offsets_to_sequence_ids,
    ranges,
)
from keyrepair.llm.columns import deterministic_random
from keyrepair.llm.crf import Posterior
from keyrepair.llm.texts import (
    LETTERS,
    TokenizedTexts,
    chunk_at_word_boundaries,
    normalize_texts,
    split_normalized_words,
    map_texts,
    split_words,
)
from keyrepair.llm.word_features import (
    FEATURE_BITS,
    Lexicon,
    TrigramModel,
    feature_totals,
    extract_features,
    word_scores,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PREDICTION = {
    "lang_pred": "string",
    "score": "double",
    "familiarity": "double",
    "spans": "array<struct<lang string, start int, stop int>>",
}

# Mean length of a spliced segment and length of a training sequence, in words.
SPLICE_WORDS = 16
SEQUENCE_WORDS = 48
BATCH_WORDS = 1 << 17
MIN_STEPS = 25
LEARNING_RATE = 0.2
WEIGHT_PENALTY = 2.0
# Caps the size of a task's word-by-language matrices. Larger blocks need fewer CRF steps.
BLOCK_BYTES_TIMES_LANGUAGES = 4 << 20


@dataclass(frozen=True)
class _TaggingResult:
    """The most likely label of each word (``labels``), plus totals with one column per text.

    ``words`` holds the expected word count per language, and ``trigrams`` holds the counts of
    common trigrams and of all trigrams.
    """

    labels: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    trigrams: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    spelling: TrigramModel
    weights: np.ndarray
    transitions: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialise the model as a NumPy ``.npz`` archive."""
        lexicon_arrays = (self.lexicon.hashes, self.lexicon.languages)
        buffer = io.BytesIO()
        parameters = (self.spelling.trigrams, self.weights, self.transitions)
        np.savez(buffer, np.array(self.languages), *lexicon_arrays, *parameters)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LanguageModel:
        lang_names, *lexicon_arrays, trigrams, weights, transitions = np.load(
            io.BytesIO(data)
        ).values()
        languages = tuple(lang_names.tolist())
        return cls(
            languages,
            Lexicon(*lexicon_arrays),
            TrigramModel(trigrams),
            weights,
            transitions,
        )

    @property
    def block_bytes(self) -> int:
        return BLOCK_BYTES_TIMES_LANGUAGES // max(4, len(self.languages))

    def predict(self, texts: pa.Array) -> pa.StructArray:
        if len(texts) == 1 and texts.nbytes > self.block_bytes:
            tagging = self._read_in_pieces(texts)
        else:
            words = split_normalized_words(texts, LETTERS)
            tagging = self._read(words, self._chain(words))
        lang_fractions = tagging.words / np.maximum(np.diff(tagging.offsets), 1)
        common_trigrams, total_trigrams = tagging.trigrams

        lang_names = pa.array(self.languages, pa.string())
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        lang_pred = pc.if_else(
            has_letter, lang_names.take(lang_fractions.argmax(axis=0)), UNDETERMINED
        )
        score = pc.if_else(
            pc.equal(lang_pred, UNDETERMINED),
            0.0,
            lang_fractions.max(axis=0).clip(0, 1),
        )
        fields = [
            lang_pred,
            score,
            common_trigrams / np.maximum(total_trigrams, 1),
            _build_language_spans(tagging, lang_names),
        ]
        return pa.StructArray.from_arrays(fields, list(PREDICTION))

    def _chain(
        self, words: TokenizedTexts, **messages: np.ndarray | float
    ) -> Posterior:
        scores = word_scores(
            extract_features(words, self.lexicon), self.weights, len(words.vocabulary)
        )
        scores_f32 = scores.astype(np.float32)
        return Posterior(
            scores_f32, self.transitions, words.ids, words.offsets, **messages
        )

    def _read(self, words: TokenizedTexts, chain: Posterior) -> _TaggingResult:
        marginals = chain.labels()
        text_ids = offsets_to_sequence_ids(words.offsets)
        num_texts = len(words.offsets) - 1
        totals = (
            np.array([np.bincount(text_ids, row, num_texts) for row in per_word])
            for per_word in (
                marginals.T,
                self.spelling.usual_and_all(words)[:, words.ids],
            )
        )
        return _TaggingResult(
            marginals.argmax(axis=1).astype(np.uint8), words.offsets, *totals
        )

    def _read_in_pieces(self, text: pa.Array) -> _TaggingResult:
        """Tag one long text in chunks, giving the same result as ``_read`` in bounded memory.

        CRF messages are passed backward through the chunks, then forward.
        """
        chunk_array = chunk_at_word_boundaries(
            normalize_texts(text, LETTERS), LETTERS, self.block_bytes
        )
        chunks = [chunk_array[i : i + 1] for i in range(len(chunk_array))]
        forward_message = 1.0
        backward_messages = [1.0]
        results = []
        for chunk in chunks[:0:-1]:
            chain = self._chain(
                split_words(chunk, LETTERS), after=backward_messages[-1]
            )
            backward_messages.append(chain.message_to_previous())
        for words in (split_words(chunk, LETTERS) for chunk in chunks):
            chain = self._chain(
                words, before=forward_message, after=backward_messages.pop()
            )
            results.append(self._read(words, chain))
            if backward_messages:
                forward_message = chain.message_to_next()
        labels = np.concatenate([result.labels for result in results])
        return _TaggingResult(
            labels,
            np.array([0, len(labels)]),
            sum(result.words for result in results),
            sum(result.trigrams for result in results),
        )


def _build_language_spans(tagging: _TaggingResult, lang_names: pa.Array) -> pa.Array:
    text_ids = offsets_to_sequence_ids(tagging.offsets)
    boundaries = mask_to_offsets(
        run_start_mask(tagging.labels) | run_start_mask(text_ids)
    )
    text_starts = tagging.offsets[text_ids[boundaries[:-1]]]
    starts, stops = (
        (pos - text_starts).astype(np.int32)
        for pos in (boundaries[:-1], boundaries[1:])
    )
    spans = pa.StructArray.from_arrays(
        [lang_names.take(tagging.labels[boundaries[:-1]]), starts, stops],
        ["lang", "start", "stop"],
    )
    list_offsets = np.searchsorted(boundaries[:-1], tagging.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, spans)


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = 2000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Training uses every word in a sample of at most ``max_documents``, split evenly across
    languages. With no training data, the model predicts ``UNDETERMINED`` for every text.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """

    def fit(sample: pa.Table) -> pa.Table:
        return pa.table({"model": [_fit(sample).to_bytes()]})

    # Texts can be large, so train on the bounded sample in a task and collect only the model.
    model_rows = (
        _stratified_sample(labelled_df, max_documents)
        .groupBy()
        .applyInArrow(fit, "model binary")
        .collect()
    )
    if model_rows:
        return LanguageModel.from_bytes(model_rows[0]["model"])
    return _fit(pa.schema({"lang": pa.string(), "text": pa.string()}).empty_table())


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct with the ``PREDICTION`` fields; ``spans`` are runs of same-language words.

    ``score`` is the expected fraction of words in the predicted language, with ties between
    languages broken alphabetically. ``familiarity`` is the fraction of the text whose spelling
    resembles any trained language. A text that is null or has no letters is ``UNDETERMINED``
    with a score of 0.
    """
    fields_ddl = ", ".join(map(" ".join, PREDICTION.items()))
    return map_texts(
        model.predict,
        F.make_valid_utf8(text),
        f"struct<{fields_ddl}>",
        model.block_bytes,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``PREDICTION`` columns, as described in ``predict_language``."""
    prediction = predict_language(F.col("text"), model)
    return documents.withColumns({name: prediction[name] for name in PREDICTION})


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_familiarity: float = 0.6,
) -> DataFrame:
    """Keep documents that are mostly in a single language the model was trained on.

    Other scripts, gibberish and encoded data fall below ``min_familiarity``. If the model had no
    training data, log a warning and keep every text that contains a letter.
    """
    if model.languages == (UNDETERMINED,):
        logging.getLogger(__name__).warning(
            "no language was learned, so none is filtered out"
        )
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(F.col("text"), model)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["familiarity"] >= min_familiarity
    )
    return documents.filter((prediction["lang_pred"] != UNDETERMINED) & is_confident)


def _stratified_sample(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    valid_df = labelled_df.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    valid_df = valid_df.withColumn("draw", deterministic_random("text"))
    lang_stats_df = valid_df.groupBy("lang").agg(F.count("*"), F.min("draw"))
    lang_stats = lang_stats_df.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not lang_stats:
        return valid_df.limit(0)

    lang_names, counts, min_draws = map(list, zip(*lang_stats))
    rank = (
        F.col("draw")
        * F.map_from_arrays(F.lit(lang_names), F.lit(counts))[F.col("lang")]
    )
    # Keep each language's first document regardless of rank, in case all the others duplicate it.
    is_first = F.col("draw").isin(min_draws)
    sampled_df = valid_df.filter(is_first | (rank < max_documents / len(lang_stats)))
    ranked_df = (
        sampled_df.withColumn("rank", rank)
        .distinct()
        .orderBy(~is_first, "rank", "lang")
    )
    return ranked_df.limit(max_documents)


def _fit(sample: pa.Table) -> LanguageModel:
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = tuple(sample["lang"].unique().to_pylist()) or (UNDETERMINED,)
    words = split_normalized_words(sample["text"], LETTERS)
    text_labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    return _train(words, np.repeat(text_labels, np.diff(words.offsets)), languages)


def _train(
    words: TokenizedTexts, labels: np.ndarray, languages: tuple[str, ...]
) -> LanguageModel:
    """Maximise the L2-regularised conditional likelihood with mini-batch AdaGrad."""
    num_languages = len(languages)
    permutation = _shuffle_segments(len(labels))
    transition_counts = _count_transitions(labels[permutation], num_languages) + 1
    model = LanguageModel(
        languages,
        Lexicon.of(words, labels, num_languages),
        TrigramModel.of(words, labels, num_languages),
        np.zeros((num_languages, 1 << FEATURE_BITS)),
        np.log(transition_counts / transition_counts.sum(axis=1, keepdims=True)),
    )
    parameters = (model.weights, model.transitions)
    accumulators = list(map(np.ones_like, parameters))
    batches = np.array_split(
        permutation, max(1, math.ceil(len(permutation) / BATCH_WORDS))
    )
    for batch in islice(cycle(batches), max(MIN_STEPS, len(batches))):
        vocab_ids, ids = np.unique(words.ids[batch], return_inverse=True)
        offsets = np.append(np.arange(0, len(ids), SEQUENCE_WORDS), len(ids))
        batch_words = TokenizedTexts(
            words.vocabulary.take(vocab_ids), ids, offsets, words.starts[batch]
        )
        gradients = _compute_gradients(model, batch_words, labels[batch])
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators
        ):
            accumulator += gradient**2
            parameter += LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _compute_gradients(
    model: LanguageModel, words: TokenizedTexts, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the weight and transition gradients, based on observed minus expected counts."""
    vocab_size = len(words.vocabulary)
    features = list(extract_features(words, model.lexicon))
    scores = word_scores(features, model.weights, vocab_size)
    posterior = Posterior(scores, model.transitions, words.ids, words.offsets)
    residuals = [
        np.bincount(words.ids, (labels == label) - probabilities, vocab_size)
        for label, probabilities in enumerate(posterior.labels().T)
    ]
    return [
        feature_totals(features, np.array(residuals)) - WEIGHT_PENALTY * model.weights,
        _count_transitions(labels, len(model.languages)) - posterior.transitions(),
    ]


def _count_transitions(labels: np.ndarray, num_languages: int) -> np.ndarray:
    target_positions = np.flatnonzero(np.arange(len(labels)) % SEQUENCE_WORDS)
    counts = np.zeros((num_languages, num_languages))
    np.add.at(counts, (labels[target_positions - 1], labels[target_positions]), 1)
    return counts


def _shuffle_segments(size: int) -> np.ndarray:
    """Return the word positions, split into random-length segments and shuffled by segment."""
    rng = np.random.default_rng(0)
    boundaries = mask_to_offsets(
        (rng.random(size) < 1 / SPLICE_WORDS) | (np.arange(size) == 0)
    )
    permutation = rng.permutation(len(boundaries) - 1)
    return ranges(boundaries[:-1][permutation], np.diff(boundaries)[permutation])
