"""Deduplicate word sequences across documents, using a count-min sketch as a prefilter.

1. Merge the per-bundle sketches of word windows. This costs four bytes per window and filters out
   nearly all windows that occur only once.
2. Group the remaining candidates by 128-bit digest to find the first document containing each.
   A bundle emits each distinct window once, however many of its documents contain it.
3. In each bundle, remove the windows that occur in an earlier document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.arrays import (
    STRETCH,
    PrefixHashes,
    run_start_mask,
    count_per_sequence,
    coverage_mask,
    mask_to_offsets,
    splitmix64,
    offsets_to_sequence_ids,
    window_starts,
)
from keyrepair.llm.bundles import (
    BUNDLE_BYTES,
    Bundles,
    delta_varint_encode,
    repeat_bundle_id,
    unpack_numbers,
)
from keyrepair.llm.count_min import COUNTERS_PER_KEY, CountMinSketch
from keyrepair.llm.texts import (
    NOT_SPACE,
    TokenizedTexts,
    flatten,
    filter_bytes,
    split_words,
    to_binary_array,
)

# Used only to size the sketch; shorter words just let more false positives through to step 2.
TYPICAL_WORD_BYTES = 6
# In the worst case (every window is a candidate), a task groups about this many bundles' windows.
BUNDLES_PER_SHARD = 4
DIGEST_BYTES = 16
LAST_ID = np.iinfo(np.int64).max


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = 13,
    counters_per_window: float = COUNTERS_PER_KEY,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Each word is removed
    with its trailing whitespace; all other bytes are preserved. Adds ``n_words`` and ``n_removed``.
    Duplicates are detected on the original input, so the last two arguments only affect performance.

    Null texts become empty, and texts shorter than one window are unchanged. Rows with the same id
    are not deduplicated against each other. A null id is treated as the largest id.
    """
    bundles = Bundles.of(documents, bundle_bytes)
    sketch = CountMinSketch.sized_for(bundles, TYPICAL_WORD_BYTES, counters_per_window)
    num_shards = max(bundles.tasks, bundles.count // BUNDLES_PER_SHARD)

    def find_candidates(bundle: pa.Table, estimates: pa.Table) -> pa.Table:
        windows = _Windows(bundle, window_words)
        candidates = np.flatnonzero(sketch.repeats(windows.keys, estimates))
        messages = windows.messages(candidates, num_shards)
        return messages.append_column("bundle", repeat_bundle_id(bundle, len(messages)))

    def remove_duplicates(bundle: pa.Table, duplicates: pa.Table) -> pa.Table:
        duplicate_indices, _ = unpack_numbers(duplicates["windows"])
        return _Windows(bundle, window_words).without(duplicate_indices)

    estimates = sketch.merged(
        bundles, lambda bundle: _Windows(bundle, window_words).keys
    )
    message_schema = (
        "shard long, digests binary, doc_ids binary, windows binary, bundle long"
    )
    duplicates_df = (
        bundles.map_with(estimates, find_candidates, message_schema)
        .groupBy("shard")
        .applyInArrow(_find_duplicate_windows, "bundle long, windows binary")
    )
    cleaned_df = bundles.to_documents(
        duplicates_df, remove_duplicates, "text binary, n_words long, n_removed long"
    )
    return cleaned_df.withColumn("text", F.col("text").cast("string"))


class _Windows:
    """The sliding word windows of a bundle, indexed in document id order."""

    def __init__(self, bundle: pa.Table, width: int):
        self._texts = bundle["text"]
        self._width = width
        self._words = split_words(self._texts, NOT_SPACE)
        self._ids = bundle["doc_id"].fill_null(LAST_ID).to_numpy()
        starts, self._counts = window_starts(self._words.offsets, width)
        self._digests = _digests(self._words, starts, width)
        self.keys = self._digests[:, 0]

    def messages(self, candidates: np.ndarray, num_shards: int) -> pa.Table:
        """Pack the first occurrence of each distinct window in ``candidates``, one row per shard."""
        group_ids = _factorize_digests(self._digests[candidates])
        candidates = candidates[_min_per_group(group_ids, candidates) == candidates]
        shard_ids = (splitmix64(self._digests[candidates, 1]) % num_shards).view(
            np.int64
        )
        shard_ids, candidates = np.divmod(
            np.sort(shard_ids << 32 | candidates), 1 << 32
        )
        offsets = mask_to_offsets(run_start_mask(shard_ids))
        return pa.table(
            {
                "shard": shard_ids[offsets[:-1]],
                "digests": to_binary_array(
                    self._digests[candidates].ravel(), DIGEST_BYTES * offsets
                ),
                "doc_ids": delta_varint_encode(self._doc_ids()[candidates], offsets),
                "windows": delta_varint_encode(candidates, offsets),
            }
        )

    def without(self, duplicate_indices: np.ndarray) -> pa.Table:
        """Remove all occurrences of the given windows, plus duplicates within the bundle."""
        words = self._words
        is_removed = self._removed_words(duplicate_indices)
        data, offsets = flatten(self._texts)
        stops = np.append(words.starts, len(data))[1:]
        np.minimum(stops, np.repeat(offsets[1:], np.diff(words.offsets)), out=stops)
        keep_mask = ~coverage_mask(
            len(data), words.starts[is_removed], stops[is_removed]
        )
        return pa.table(
            {
                "text": filter_bytes(data, offsets, keep_mask),
                "n_words": np.diff(words.offsets),
                "n_removed": count_per_sequence(is_removed, words.offsets),
            }
        )

    def _doc_ids(self) -> np.ndarray:
        return np.repeat(self._ids, self._counts)

    def _removed_words(self, duplicate_indices: np.ndarray) -> np.ndarray:
        group_ids = _factorize_digests(self._digests)
        doc_ids = self._doc_ids()
        seen_earlier = np.zeros(len(group_ids), bool)
        seen_earlier[group_ids[duplicate_indices]] = True
        is_duplicate = seen_earlier[group_ids] | (
            _min_per_group(group_ids, doc_ids) < doc_ids
        )
        starts = window_starts(self._words.offsets, self._width)[0][is_duplicate]
        return coverage_mask(len(self._words.ids), starts, starts + self._width)


def _digests(words: TokenizedTexts, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute two polynomial hashes per window of ``width`` words. ``starts`` must be sorted."""
    digests = np.empty((len(starts), 2), np.uint64)
    hashes = words.vocabulary_hashes().T
    for chunk_start in range(0, len(words.ids), STRETCH):
        rows = slice(*np.searchsorted(starts, [chunk_start, chunk_start + STRETCH]))
        ids = words.ids[chunk_start : chunk_start + STRETCH + width - 1]
        positions = starts[rows] - chunk_start
        for column, word_hashes in enumerate(hashes):
            digests[rows, column] = PrefixHashes(word_hashes[ids]).sliding(width)[
                positions
            ]
    return digests


def _find_duplicate_windows(messages: pa.Table) -> pa.Table:
    """Return, per bundle, the windows in this shard that also occur under a smaller document id."""
    digests, _ = flatten(messages["digests"])
    doc_ids, offsets = unpack_numbers(messages["doc_ids"])
    windows, _ = unpack_numbers(messages["windows"])
    is_duplicate = _min_per_group(_factorize_digests(digests), doc_ids) < doc_ids
    message_ids = offsets_to_sequence_ids(offsets)[is_duplicate]
    run_offsets = mask_to_offsets(run_start_mask(message_ids))
    bundle_ids = messages["bundle"].take(message_ids[run_offsets[:-1]])
    return pa.table(
        {
            "bundle": bundle_ids,
            "windows": delta_varint_encode(windows[is_duplicate], run_offsets),
        }
    )


def _factorize_digests(digests: np.ndarray) -> np.ndarray:
    """Map equal digests to the same group id, bucketing large inputs to keep hash tables small."""
    data = digests.ravel().view(np.uint8)
    values = data.view(f"V{DIGEST_BYTES}")
    num_buckets = min(len(values) // STRETCH + 1, 255)
    bucket_ids = data[DIGEST_BYTES - 1 :: DIGEST_BYTES] % num_buckets
    group_ids = np.empty(len(values), np.int32)
    num_groups = 0
    for bucket_id in range(num_buckets):
        indices = np.flatnonzero(bucket_ids == bucket_id)
        buffers = [None, pa.py_buffer(values[indices].view(np.uint8))]
        bucket_digests = pa.Array.from_buffers(
            pa.binary(DIGEST_BYTES), len(indices), buffers
        )
        encoded = bucket_digests.dictionary_encode()
        group_ids[indices] = num_groups + encoded.indices.to_numpy()
        num_groups += len(encoded.dictionary)
    return group_ids


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_mins = np.full(len(group_ids), LAST_ID)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]
