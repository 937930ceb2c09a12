"""Tokenize texts and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from keyrepair.llm.arrays import mask_to_offsets, sizes_to_offsets, ranges
from keyrepair.llm.texts import BLOCK_BYTES, flatten, iter_blocks, to_binary_array

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# The split regex used by byte-level pre-tokenization.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Delimits words encoded in a single call. It contains a word boundary, so no word can contain it.
SEPARATOR, SEPARATOR_ID = "<\0a >", 2**31
# The fast encoder can take quadratic time or overflow its stack on longer words.
MAX_FAST_WORD_BYTES = 256


def default_tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str | Path, eos_id: int, max_tokens: int
) -> DataFrame:
    """Return ``doc_id, start, length, doc_tokens, ids`` for each chunk of up to ``max_tokens``.

    Each document is encoded without special tokens and terminated with ``eos_id``, so a null or
    empty text yields one chunk containing only that id. ``ids`` holds little-endian uint32 values.
    ``tokenizer_file`` is in the ``tokenizers`` library format and is read only on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    added = {token["content"]: token["id"] for token in config.get("added_tokens", [])}
    sc = documents.sparkSession.sparkContext
    broadcast_args = sc.broadcast((tokenizer_json, _byte_level_ranks(config), added))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*broadcast_args.value)
        for block in iter_blocks(batches, block_bytes=4 * BLOCK_BYTES):
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_tokens)
            doc_indices = np.repeat(np.arange(len(block)), chunk_counts)
            starts = max_tokens * ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(token_counts[doc_indices] - starts, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(
                        ids, ID_TYPE.itemsize * sizes_to_offsets(lengths)
                    ),
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    chunk_schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts_df.mapInArrow(tokenize_batches, chunk_schema)


class _Encoder:
    """Batch encoder that produces the same ids as running the tokenizer on each full text.

    Given the ``ranks`` of a plain byte-level BPE, it uses a path that is several times faster:
    each distinct word in a block is encoded once, using ``tiktoken`` with the same vocabulary.
    """

    def __init__(
        self, tokenizer_json: str, ranks: dict[bytes, int] | None, added: dict[str, int]
    ):
        # Load lazily: the tokenizer uses a lot of memory, and many tasks never need it.
        self._tokenizer = cache(lambda: _load(tokenizer_json))
        special_tokens = added | {SEPARATOR: SEPARATOR_ID}
        self._fast = ranks and tiktoken.Encoding(
            "corpus",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets."""
        data, offsets = flatten(texts)
        is_word_start = (
            _word_boundaries(data) if self._fast else np.zeros(len(data), bool)
        )
        is_word_start[offsets[offsets < len(data)]] = True
        word_offsets = mask_to_offsets(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_byte_offsets = flatten(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_byte_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self._fast:
            return self._one_by_one(words)
        is_long = pc.greater(pc.binary_length(words), MAX_FAST_WORD_BYTES)
        short_words = pc.if_else(is_long, b"", words)
        joined, _ = flatten(
            pc.binary_join_element_wise(short_words, b"", SEPARATOR.encode())
        )
        ids = self._fast.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        separator_indices = np.flatnonzero(ids == SEPARATOR_ID)
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        encoded = to_binary_array(
            np.delete(ids, separator_indices).astype(ID_TYPE),
            ID_TYPE.itemsize * offsets,
        )
        return pc.replace_with_mask(
            encoded, is_long, self._one_by_one(words.filter(is_long))
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = (
            self._tokenizer().encode(text, add_special_tokens=False) for text in strings
        )
        return pa.array(
            [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings],
            pa.binary(),
        )


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for ``tiktoken``, or return None if the tokenizer is incompatible.

    Words must be encodable independently, and token ids must follow the merge order.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token[option]
            for token in added
            for option in ("lstrip", "rstrip", "single_word")
        ),
        *(set(token["content"]) & set(" \n.,") for token in added),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported_options)
    ):
        return None

    # Printable bytes map to their own code points; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(zip(printable, printable))
    byte_decoder |= enumerate(
        (byte for byte in range(256) if byte not in printable), start=256
    )
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    merged_tokens = list(map("".join, merges))
    ids = {
        token: model["vocab"].get(token)
        for token in [*map(chr, byte_decoder), *merged_tokens]
    }
    if None in ids.values() or any(
        ids[a] >= ids[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    # tiktoken merges any adjacent pair that forms a token, so the BPE merges must do the same.
    tokenize = BPE(model["vocab"], merges).tokenize
    if any(len(tokenize(token)) > 1 for token in merged_tokens):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in ids.items()
    }


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where byte-level pre-tokenization splits regardless of context.

    These are a space or line feed after a non-whitespace character, and a period or comma after
    an ASCII letter. All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag3 = padded[:-3]
    lag2 = padded[1:-2]
    lag1 = padded[2:-1]
    after_non_space = (lag1 > ord(" ")) & (lag2 != 0xC2) & (lag3 - 0xE1 > 2)
    after_letter = (lag1 | 0x20) - ord("a") < 26
    is_space_or_newline = (data == ord(" ")) | (data == ord("\n"))
    return (
        is_space_or_newline & after_non_space
        | ((data == ord(".")) | (data == ord(","))) & after_letter
    )
