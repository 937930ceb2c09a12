"""Tests for chunked tokenization, histogram-based pack planning, and sequence packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from keyrepair.llm import queries
from keyrepair.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from keyrepair.llm.tokens import SEPARATOR, default_tokenizer_file, tokenize_into_chunks
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    read_documents,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

PIECES_SCHEMA = "doc_id long, start long, length long"


def expected_pieces(rows: list[tuple], tokenizer_file, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    return sort_rows(chunks)


def sequence_lengths(placements: list[tuple]) -> list[int]:
    """Return sorted sequence lengths from ``(sequence_id, offset, length)`` rows.

    Also asserts that sequence IDs, and the chunks within each sequence, are contiguous.
    """
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return sorted(lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 24) | st.integers(1, 4), max_size=120))
def test_plan_matches_worst_fit_decreasing(lengths):
    plan = shortest_pack_first(Counter(lengths), 24)
    packs = [Counter(dict(pattern)) for pattern, count in plan for _ in range(count)]
    assert sum(packs, Counter()) == Counter(lengths)
    assert len(plan) <= 3 * len(set(lengths))
    pack_lengths = sorted(sum(pack.elements()) for pack in packs)
    assert pack_lengths == brute_force.worst_fit_decreasing(lengths, 24)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_tokenizing_the_whole_text(name):
    parts = [
        *"ab7.,'!é玩😀",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    parts += [" ", "\u0085", " ", " ", " ", "　", "\x1c", "​", "..."]
    random = Random(0)
    tokenizer_file = default_tokenizer_file().with_name(name)
    rows = edge_case_rows() + [
        (100 + n, "".join(random.choices(parts, k=40))) for n in range(1500)
    ]
    rows += [(50, "a " + "é" * 3000 + " " * 3000 + "b"), (51, f"x{SEPARATOR}y")]
    chunks = tokenize_into_chunks(
        with_clashing_columns(make_documents_df(rows)), tokenizer_file, 1, 64
    )
    assert collect_sorted(chunks) == expected_pieces(rows, tokenizer_file, 64)


def test_packs_duplicate_chunks_and_skewed_lengths(like_a_cluster):
    lengths = [7] * 400 + [Random(n).randint(1, 32) for n in range(400)]
    rows = [(n % 500 or None, 0, length) for n, length in enumerate(lengths)] + [
        (5, 0, 7)
    ] * 3
    chunks = make_df(
        [(*row, "x", "y") for row in rows],
        f"{PIECES_SCHEMA}, rank string, offset string",
    )
    packed = pack_pieces(chunks, 32).filter("rank = 'x'")
    actual = sequence_lengths(collect_sorted(packed, "sequence_id", "offset", "length"))
    assert actual == brute_force.worst_fit_decreasing([row[2] for row in rows], 32)


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError):
        pack_pieces(make_df([(1, 0, length)], PIECES_SCHEMA), 32)


def test_assembled_sequences_contain_every_chunk_at_its_offset():
    chunks = tokenize_into_chunks(
        make_documents_df(edge_case_rows()), default_tokenizer_file(), 1, 512
    )
    packed = pack_pieces(chunks, 512)
    sequences = dict(collect_sorted(assemble_sequences(packed), "sequence_id", "ids"))
    placements = collect_sorted(packed, "sequence_id", "offset", "ids")
    assert sum(map(len, sequences.values())) == sum(
        len(ids) for _, _, ids in placements
    )
    assert all(
        sequences[sequence_id].startswith(ids, 4 * offset)
        for sequence_id, offset, ids in placements
    )


def test_empty_input():
    chunks = tokenize_into_chunks(make_documents_df([]), default_tokenizer_file(), 1, 8)
    assert collect_sorted(pack_pieces(chunks, 8)) == []


def test_report_packs_every_token_with_little_padding(spark, sample_site):
    actual = collect_sorted(queries.packed_sequences(spark, sample_site))
    expected = expected_pieces(
        read_documents(sample_site), default_tokenizer_file(), 2048
    )
    assert [row[:5] for row in actual] == [
        (*span, zlib.crc32(ids), doc_tokens) for *span, doc_tokens, ids in expected
    ]
    lengths = sequence_lengths([(row[5], row[6], row[2]) for row in actual])
    assert max(lengths) <= 2048 and np.mean(lengths) >= 0.99 * 2048


def test_token_unreachable_by_bpe_merges_is_not_emitted(tmp_path):
    # This synthetic vocabulary contains "abc", but "bc" always merges first.
    ids = {
        token: n for n, token in enumerate([*ByteLevel.alphabet(), "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(BPE(ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    chunks = tokenize_into_chunks(
        make_documents_df([(1, "abc")]), tmp_path / "tokenizer.json", 999, 8
    )
    assert np.frombuffer(chunks.first()["ids"], "<u4").tolist() == [
        ids["a"],
        ids["bc"],
        999,
    ]
