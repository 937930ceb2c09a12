"""Tests for the array helpers, bundle message encoding and the count-min sketch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyrepair.llm.arrays import PrefixHashes, splitmix64, sizes_to_offsets
from keyrepair.llm.bundles import (
    Bundles,
    pack_flags,
    delta_varint_encode,
    unpack_flags,
    unpack_numbers,
)
from keyrepair.llm.count_min import CountMinSketch
from keyrepair.llm.texts import NOT_SPACE, split_normalized_words, split_words
from tests.llm.corpus import make_documents_df
from tests.support import at, collect_sorted

property_settings = settings(max_examples=150, deadline=None, database=None)


def words_per_text(words) -> list[list[bytes]]:
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    return [
        flat_words[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ]


@property_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1)))
def test_delta_varint_encoding_round_trips(sequences):
    numbers = np.array([number for seq in sequences for number in seq], np.int64)
    offsets = sizes_to_offsets(np.array([len(seq) for seq in sequences], np.int64))
    decoded, decoded_offsets = unpack_numbers(delta_varint_encode(numbers, offsets))
    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        numbers.tolist(),
        offsets.tolist(),
    )


@property_settings
@given(st.lists(st.lists(st.booleans())))
def test_flag_packing_round_trips(sequences):
    flags = np.array([flag for seq in sequences for flag in seq], bool)
    offsets = sizes_to_offsets(np.array([len(seq) for seq in sequences], np.int64))
    assert unpack_flags(pack_flags(flags, offsets), offsets).tolist() == flags.tolist()


@property_settings
@given(st.lists(st.none() | st.text("aé  \t\n\x0b\x1c")), st.integers(0, 2))
def test_split_words_respects_text_boundaries(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:], NOT_SPACE)
    assert words_per_text(words) == [
        (text or "").encode().split() for text in texts[offset:]
    ]


def test_normalization_lowercases_and_strips_unicode_punctuation():
    (words,) = words_per_text(split_normalized_words(pa.array(["«ÉTÉ»—it’s 42,x。y"])))
    assert [word.decode() for word in words] == ["été", "it", "s", "42", "x", "y"]


def test_equal_windows_have_equal_hashes_at_any_offset():
    data = np.random.default_rng(0).integers(0, 2, 3000, np.uint8)
    windows = [data[start : start + 9].tobytes() for start in range(len(data) - 8)]
    hashes = PrefixHashes(data).sliding(9)
    assert hashes.tolist() == PrefixHashes(data).of(np.arange(len(windows)), 9).tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@pytest.mark.parametrize("fan_out", [1024, 4], ids=["direct", "two relays"])
def test_sketch_finds_all_duplicates_with_few_false_positives(
    spark, like_a_cluster, fan_out
):
    ids_df = (
        spark.range(20_000)
        .union(spark.range(500))
        .union(spark.range(3000).select(F.lit(7)))
    )
    documents = ids_df.selectExpr(
        "id AS doc_id", "hex(monotonically_increasing_id()) AS text"
    )
    bundles = Bundles.of(documents, bundle_bytes=500_000)
    sketch = CountMinSketch(width=160_000, shard_counters=7000, fan_out=fan_out)

    def hash_ids(bundle):
        return splitmix64(bundle["doc_id"].to_numpy().view(np.uint64))

    def filter_repeats(bundle, responses):
        return bundle.select(["doc_id"]).filter(
            sketch.repeats(hash_ids(bundle), responses)
        )

    candidates = bundles.map_with(
        sketch.merged(bundles, hash_ids), filter_repeats, "doc_id long"
    )
    candidate_ids = [doc_id for (doc_id,) in collect_sorted(candidates)]
    assert sum(doc_id < 500 for doc_id in candidate_ids) == 4000
    assert len(candidate_ids) < 4000 + 0.03 * 20_000


def test_bundling_preserves_extra_columns(like_a_cluster):
    extra_columns = {
        "seen": F.lit(at(5)),
        "tags": F.create_map(F.lit("a"), F.array(F.lit(1))),
    }
    bundles = Bundles.of(
        make_documents_df([(1, "abc", "en")]).withColumns(extra_columns)
    )
    result = bundles.to_documents(
        bundles.rows.select("bundle").limit(0),
        lambda bundle, _: pa.table({"lang": [len(bundle)]}),
        "lang long",
    )
    assert collect_sorted(result) == [(1, 1, at(5), [("a", [1])])]
