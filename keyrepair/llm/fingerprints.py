"""Document fingerprints for estimating text overlap, regardless of where the shared text occurs.

A fingerprint is a hex string: the hash of the root phrase (the whole document), followed by a
MinHash signature of all phrase hashes in ``NUM_SLOTS`` slots. Each slot holds the minimum hash
assigned to it, or zeros if it is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.parsing import ParseLevel, parse
from keyrepair.llm.texts import block_slices, flatten, iter_blocks

NUM_SLOTS = 64
ROOT_DIGITS = 16
SLOT_DIGITS = 8
# Shorter phrases are about one word long, so unrelated texts in the same language share many.
MIN_PHRASE_BYTES = 10
# Parsing makes many passes over each chunk, so keep chunks small enough to fit in the CPU cache.
PARSE_CHUNK_BYTES = 1 << 17


def compute_fingerprints(*text_cols: Column) -> Column:
    """Return an array with one fingerprint per text column. Nulls are treated as empty strings.

    Texts are deduplicated across all columns of a batch, so each distinct text is parsed once.
    """

    def fingerprint_rows(rows: pa.Array) -> pa.Array:
        encoded = rows.flatten().fill_null("").dictionary_encode()
        chunks = block_slices(encoded.dictionary, PARSE_CHUNK_BYTES)
        fingerprints = pa.concat_arrays(
            [_fingerprint_batch(encoded.dictionary[chunk]) for chunk in chunks]
        )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * num_cols
        return pa.ListArray.from_arrays(offsets, fingerprints.take(encoded.indices))

    num_cols = len(text_cols)
    return F.arrow_udf(fingerprint_rows, "array<string>")(F.array(*text_cols))


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. Equal texts have equal fingerprints."""
    return documents.withColumn("fingerprint", compute_fingerprints(F.col("text"))[0])


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints (1 if equal)."""
    empty_slot = F.lit(b"0" * SLOT_DIGITS)
    slot_positions = F.lit(
        [1 + ROOT_DIGITS + slot * SLOT_DIGITS for slot in range(NUM_SLOTS)]
    )

    def compare_slot(pos: Column) -> Column:
        left_slot, right_slot = (
            F.substring(x.cast("binary"), pos, SLOT_DIGITS) for x in (left, right)
        )
        return F.when(left_slot != right_slot, 0).when(left_slot != empty_slot, 1)

    match_flags = F.array_compact(F.transform(slot_positions, compare_slot))
    match_ratio = F.try_divide(
        F.size(F.array_remove(match_flags, 0)), F.size(match_flags)
    )
    return F.when(left == right, 1.0).otherwise(F.zeroifnull(match_ratio))


def extract_phrases(documents: DataFrame, min_bytes: int = 256) -> DataFrame:
    """Return ``doc_id, level, start, stop, name`` for each phrase of at least ``min_bytes`` (UTF-8).

    ``name`` is the phrase hash; join on it to find passages shared between documents. Empty texts
    produce no rows.
    """

    def extract_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            data, offsets = flatten(block["text"])
            reached_root = np.zeros(len(block), bool)
            for level_number, level in enumerate(parse(data, offsets), 1):
                phrase_ids, text_ids = _select_long_phrases(level, offsets, min_bytes)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(text_ids),
                        "level": np.full(len(phrase_ids), level_number, np.int32),
                        "start": level.cuts[phrase_ids] - offsets[text_ids],
                        "stop": level.cuts[phrase_ids + 1] - offsets[text_ids],
                        "name": level.names[phrase_ids].view(np.int64),
                    }
                ).filter(~reached_root[text_ids])
                reached_root = np.diff(np.searchsorted(level.cuts, offsets)) == 1

    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        extract_from_batches, "doc_id long, level int, start long, stop long, name long"
    )


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    data, offsets = flatten(texts)
    empty_sentinel = np.iinfo(np.uint32).max
    slots = np.full((len(texts), NUM_SLOTS), empty_sentinel, np.uint32)
    for level in parse(data, offsets):
        phrase_ids, text_ids = _select_long_phrases(level, offsets, MIN_PHRASE_BYTES)
        hashes = level.names[phrase_ids]
        slot_indices = text_ids * NUM_SLOTS + (hashes % NUM_SLOTS).view(np.int64)
        np.minimum.at(slots.ravel(), slot_indices, (hashes >> 32).astype(np.uint32))
    slots[slots == empty_sentinel] = 0
    root_hashes = np.zeros((len(texts), 1), ">u8")
    root_hashes[np.diff(offsets) > 0, 0] = level.names
    packed = np.hstack([root_hashes.view(np.uint8), slots.astype(">u4").view(np.uint8)])
    return pa.array([row.tobytes().hex() for row in packed], pa.string())


def _select_long_phrases(
    level: ParseLevel, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase and text indices of the level's phrases of at least ``min_bytes``."""
    phrase_ids = np.flatnonzero(np.diff(level.cuts) >= min_bytes)
    counts = np.diff(np.searchsorted(level.cuts[phrase_ids], offsets))
    return phrase_ids, np.repeat(np.arange(len(counts)), counts)
