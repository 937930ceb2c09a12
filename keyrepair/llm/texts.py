"""Vectorized byte and word operations on Arrow text arrays, avoiding per-value Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from keyrepair.llm.arrays import (
    run_start_mask,
    count_per_sequence,
    mask_to_offsets,
    sizes_to_offsets,
)

# Tasks process about this much text at a time to bound memory usage.
BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 256

_BYTES = [bytes([value]) for value in range(256)]
NOT_SPACE = np.array([not byte.isspace() for byte in _BYTES])
LETTERS = np.array([byte.isalpha() or not byte.isascii() for byte in _BYTES])
LETTERS_AND_DIGITS = np.array([byte.isalnum() or not byte.isascii() for byte in _BYTES])

TextArray = pa.Array | pa.ChunkedArray


def flatten(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def filter_bytes(
    data: np.ndarray, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data[keep_mask], sizes_to_offsets(count_per_sequence(keep_mask, offsets))
    )


def block_slices(texts: TextArray, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` each. A longer text gets its own slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    boundaries = mask_to_offsets(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // block_bytes)
        | (sizes > block_bytes)
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[rows] for rows in block_slices(batch[column], block_bytes))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column,
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one block at a time."""

    def apply_by_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in block_slices(texts, block_bytes)]
        )

    return F.arrow_udf(apply_by_block, result_type)(text)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of multiple texts, dictionary-encoded as ``ids`` into ``vocabulary``.

    ``offsets`` marks the text boundaries in ``ids``, and ``starts`` holds each word's byte offset.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each vocabulary entry, as two 64-bit columns."""
        digests = map(
            xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def split_words(texts: TextArray, word_bytes: np.ndarray) -> TokenizedTexts:
    """Split texts into maximal runs of ``word_bytes``, without normalization."""
    data, offsets = flatten(texts)
    in_word = word_bytes[data]
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    encoded = to_binary_array(
        data[in_word], mask_to_offsets(is_word_start[in_word])
    ).dictionary_encode()
    starts = np.flatnonzero(is_word_start)
    ids = encoded.indices.to_numpy()
    return TokenizedTexts(
        encoded.dictionary, ids, np.searchsorted(starts, offsets), starts
    )


def normalize_texts(texts: TextArray, word_bytes: np.ndarray) -> TextArray:
    """Lowercase valid UTF-8 texts and replace non-ASCII word separators with spaces."""
    word_categories = r"\pL\pM\pN" if word_bytes[ord("0")] else r"\pL\pM"
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7f{word_categories}]", " "
    )


def split_normalized_words(
    texts: TextArray, word_bytes: np.ndarray = LETTERS_AND_DIGITS
) -> TokenizedTexts:
    """Split valid UTF-8 texts into lowercase words, dropping all Unicode punctuation."""
    return split_words(normalize_texts(texts, word_bytes), word_bytes)


def chunk_at_word_boundaries(
    text: pa.Array, word_bytes: np.ndarray, chunk_bytes: int
) -> pa.Array:
    """Split one text into chunks of about ``chunk_bytes``. Each has a word if the text has any."""
    data, _ = flatten(text)
    in_word = word_bytes[data]
    starts = np.flatnonzero(run_start_mask(in_word) & in_word)
    split_points = starts[run_start_mask(starts // chunk_bytes)][1:]
    return to_binary_array(data, np.concatenate([[0], split_points, [len(data)]]))
