"""Locally consistent parsing: a hierarchy of hashed phrases that is independent of byte offsets.

Each level first collapses every run of a repeated symbol into a single symbol. Deterministic coin
tossing (Cole and Vishkin) then computes a 6-colouring in which adjacent symbols always differ, and
a phrase starts at each local maximum. A phrase's name is the hash of its symbols and becomes a
symbol of the next level.

Whether a phrase starts at a symbol depends on the five preceding symbols and the next one. Two
occurrences of a substring are therefore parsed identically at every level, except for a few
phrases at each end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from keyrepair.llm.arrays import (
    PrefixHashes,
    run_start_mask,
    mask_to_offsets,
    splitmix64,
)

# Coin-tossing rounds needed to reduce 64-bit names to six colours: 128, 14, 8, then 6.
TOSSES = 4
# Long texts are parsed in chunks of PIECE_SYMBOLS. Up to EDGE_PHRASES phrases at each chunk
# boundary may be parsed incorrectly.
PIECE_SYMBOLS = 1 << 18
EDGE_PHRASES = 4


@dataclass(frozen=True)
class ParseLevel:
    """Phrase ``i`` spans bytes ``cuts[i]:cuts[i + 1]``; ``first[i]`` is set if it starts a text."""

    names: np.ndarray
    cuts: np.ndarray
    first: np.ndarray

    def piece(self, start: int, size: int) -> ParseLevel:
        """Return up to ``size`` phrases from byte offset ``start`` as a standalone text."""
        index = np.searchsorted(self.cuts, start)
        names = self.names[index : index + size]
        return ParseLevel(
            names, self.cuts[index : index + size + 1], np.arange(len(names)) == 0
        )


def parse(data: np.ndarray, offsets: np.ndarray) -> Iterator[ParseLevel]:
    """Yield each level above the byte level until every non-empty text is a single phrase."""

    def get_byte_chunk(start: int, size: int) -> ParseLevel:
        return _build_byte_level(data[start : start + size], offsets[:1], start)

    use_chunks = len(offsets) == 2 and len(data) > PIECE_SYMBOLS
    level = (
        _build_next_level_chunked(get_byte_chunk, len(data))
        if use_chunks
        else _build_next_level(_build_byte_level(data, offsets))
    )
    yield level
    while not level.first.all():
        level = (
            _build_next_level_chunked(level.piece, len(data))
            if use_chunks
            else _build_next_level(level)
        )
        yield level


def _build_byte_level(
    data: np.ndarray, offsets: np.ndarray, origin: int = 0
) -> ParseLevel:
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    return ParseLevel(
        data.astype(np.uint64) + 1,
        np.arange(origin, origin + len(is_text_start)),
        is_text_start[:-1],
    )


def _build_next_level(level: ParseLevel) -> ParseLevel:
    return _group_phrases(_collapse_runs(level))


def _build_next_level_chunked(
    get_chunk: Callable[[int, int], ParseLevel], text_bytes: int
) -> ParseLevel:
    """Build the next level of one long text by concatenating overlapping chunks' interiors."""
    names = []
    cuts = []
    start = 0
    parsed_bytes = 0
    size = PIECE_SYMBOLS
    while parsed_bytes < text_bytes:
        next_level = _build_next_level(get_chunk(start, size))
        first = np.searchsorted(next_level.cuts, parsed_bytes)
        stop = len(next_level.names) - EDGE_PHRASES * (next_level.cuts[-1] < text_bytes)
        if stop <= first:
            # Long runs left this chunk with no interior phrases, so retry with a larger one.
            size *= 2
            continue
        names.append(next_level.names[first:stop])
        cuts.append(next_level.cuts[first:stop])
        start = next_level.cuts[max(0, stop - EDGE_PHRASES)]
        parsed_bytes = next_level.cuts[stop]
        size = PIECE_SYMBOLS
    cuts = np.concatenate([*cuts, [text_bytes]])
    return ParseLevel(np.concatenate(names), cuts, cuts[:-1] == 0)


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    is_run_start = run_start_mask(level.names) | level.first
    if is_run_start.all():
        return level
    offsets = mask_to_offsets(is_run_start)
    names = level.names[offsets[:-1]]
    lengths = np.diff(offsets)
    runs = np.flatnonzero(lengths > 1)
    names[runs] = splitmix64(splitmix64(names[runs]) + lengths[runs].view(np.uint64))
    return ParseLevel(names, level.cuts[offsets], level.first[offsets[:-1]])


def _group_phrases(level: ParseLevel) -> ParseLevel:
    text_starts = np.flatnonzero(level.first)
    colours = level.names
    for _ in range(TOSSES):
        colours = _deterministic_coin_toss(colours, text_starts)
    is_local_max = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    # Never start a phrase at a text's second or last symbol, so phrases have at least two symbols.
    is_phrase_start = level.first.copy()
    is_phrase_start[1:-1] |= is_local_max & ~level.first[:-2] & ~level.first[2:]

    offsets = mask_to_offsets(is_phrase_start)
    lengths = np.diff(offsets)
    names = splitmix64(PrefixHashes(level.names).of(offsets[:-1], lengths))
    # A fully parsed text keeps its name, regardless of how many more levels other texts need.
    finished = np.flatnonzero(lengths == 1)
    names[finished] = level.names[offsets[finished]]
    return ParseLevel(names, level.cuts[offsets], level.first[offsets[:-1]])


def _deterministic_coin_toss(
    colours: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Encode the index and value of the lowest bit where each colour differs from the previous."""
    difference = np.empty_like(colours)
    np.bitwise_xor(colours[1:], colours[:-1], out=difference[1:])
    difference[text_starts] = 1
    difference &= -difference
    return 2 * np.bitwise_count(difference - 1) + (colours & difference != 0)
