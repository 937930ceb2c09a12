"""Word-level features for language identification: affixes, byte n-grams and lexicon entries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from keyrepair.llm.arrays import (
    PrefixHashes,
    count_per_sequence,
    offsets_to_sequence_ids,
    rehash,
    window_starts,
)
from keyrepair.llm.texts import TokenizedTexts, flatten

FEATURE_BITS = 16
# Lengths are in UTF-8 bytes so that they apply to every script.
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (1, 2, 3)
MIN_LEXICON_COUNT = 3
# Each language's rarest trigrams, up to this fraction of all occurrences, are treated as noise.
NOISE_SHARE = 0.01

# Parallel arrays of word ids and feature ids.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of common words, each with the language in which it is most frequent."""

    hashes: np.ndarray
    languages: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, labels: np.ndarray, num_languages: int
    ) -> Lexicon:
        is_common = (
            np.bincount(words.ids, minlength=len(words.vocabulary)) >= MIN_LEXICON_COUNT
        )
        entry_ids = np.cumsum(is_common) - 1
        in_lexicon = is_common[words.ids]
        frequencies = np.zeros((np.count_nonzero(is_common), num_languages))
        token_weights = 1 / np.bincount(labels)[labels]
        np.add.at(
            frequencies,
            (entry_ids[words.ids[in_lexicon]], labels[in_lexicon]),
            token_weights[in_lexicon],
        )
        hashes = words.vocabulary_hashes()[is_common, 0]
        order = np.argsort(hashes)
        return cls(hashes[order], frequencies.argmax(axis=1)[order].astype(np.uint64))


@dataclass(frozen=True)
class TrigramModel:
    """Sorted byte trigrams that are common in at least one of the languages.

    The CRF only ranks languages against each other; this detects text that matches none of them.
    """

    trigrams: np.ndarray

    @classmethod
    def of(
        cls, words: TokenizedTexts, labels: np.ndarray, num_languages: int
    ) -> TrigramModel:
        trigrams, offsets = _trigrams(words)
        unique_trigrams, trigram_ids = np.unique(trigrams, return_inverse=True)
        is_common = np.zeros(len(unique_trigrams), bool)
        word_ids = offsets_to_sequence_ids(offsets)
        for language in range(num_languages):
            word_counts = np.bincount(
                words.ids[labels == language], minlength=len(words.vocabulary)
            )
            counts = np.bincount(trigram_ids, word_counts[word_ids])
            sorted_counts = np.sort(counts)
            counts_above_noise = sorted_counts[
                np.cumsum(sorted_counts) > NOISE_SHARE * counts.sum()
            ]
            is_common |= np.isin(counts, counts_above_noise)
        return cls(unique_trigrams[is_common])

    def usual_and_all(self, words: TokenizedTexts) -> np.ndarray:
        """Return the common and total trigram counts for each vocabulary entry."""
        trigrams, offsets = _trigrams(words)
        is_common = np.isin(trigrams, self.trigrams, kind="table")
        return np.array([count_per_sequence(is_common, offsets), np.diff(offsets)])


def _trigrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centered on each vocabulary byte (zero-padded), and the word offsets."""
    data, offsets = flatten(words.vocabulary)
    prev_bytes, next_bytes = (
        np.roll(data, shift).astype(np.int32) for shift in (1, -1)
    )
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
    return (prev_bytes << 8 | data) << 8 | next_bytes, offsets


def extract_features(words: TokenizedTexts, lexicon: Lexicon) -> Iterator[Features]:
    """Yield the vocabulary's hashed features, one feature family at a time."""
    for family, (word_ids, values) in enumerate(_iter_feature_families(words, lexicon)):
        yield word_ids, (rehash(values, family) >> 64 - FEATURE_BITS).view(np.int64)


def word_scores(
    features: Iterable[Features], weights: np.ndarray, num_words: int
) -> np.ndarray:
    """Sum ``weights[language]`` over each word's features, indexed ``[word, language]``."""
    scores = np.zeros((len(weights), num_words))
    for word_ids, feature_ids in features:
        for language_scores, language_weights in zip(scores, weights):
            language_scores += np.bincount(
                word_ids, language_weights[feature_ids], num_words
            )
    return np.ascontiguousarray(scores.T)


def feature_totals(features: Iterable[Features], word_values: np.ndarray) -> np.ndarray:
    """Sum ``word_values[language]`` over each feature's words; the transpose of ``word_scores``."""
    totals = np.zeros((len(word_values), 1 << FEATURE_BITS))
    for word_ids, feature_ids in features:
        for language_totals, values in zip(totals, word_values):
            language_totals += np.bincount(
                feature_ids, values[word_ids], len(language_totals)
            )
    return totals


def _iter_feature_families(
    words: TokenizedTexts, lexicon: Lexicon
) -> Iterator[Features]:
    data, offsets = flatten(words.vocabulary)
    prefix_hashes = PrefixHashes(data)
    lengths = np.diff(offsets)
    for size in AFFIX_BYTES:
        word_ids = np.flatnonzero(lengths >= size)
        yield word_ids, prefix_hashes.of(offsets[word_ids], size)
        yield word_ids, prefix_hashes.of(offsets[word_ids + 1] - size, size)
    for size in NGRAM_BYTES:
        starts, counts = window_starts(offsets, size)
        yield np.repeat(np.arange(len(counts)), counts), prefix_hashes.sliding(size)[
            starts
        ]

    hashes = words.vocabulary_hashes()[:, 0]
    entry_ids = np.searchsorted(lexicon.hashes, hashes)
    word_ids = np.flatnonzero(
        entry_ids < np.searchsorted(lexicon.hashes, hashes, "right")
    )
    yield word_ids, hashes[word_ids]
    yield word_ids, lexicon.languages[entry_ids[word_ids]]
