"""Corpus-wide key counts, delivered to every bundle that contains the key.

Each bundle pre-aggregates its keys and sends each one once to the shard that owns its key range.
The shard sums the counts it receives and responds to each message with the totals in the same
order. The count table grows with the corpus but is never collected in one place, and even a hot
key that occurs in a third of the texts costs only one entry per bundle.

With a very large number of shards, each message would carry very few keys. In that case,
intermediate relays aggregate a wide key range from a subset of the senders, then forward it to
the narrower ranges as if they were bundles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.arrays import run_start_mask, mask_to_offsets, sizes_to_offsets
from keyrepair.llm.bundles import Bundles
from keyrepair.llm.texts import TextArray

KEYS_PER_SHARD = 2_000_000
FAN_OUT_BITS = 14

MESSAGE_SCHEMA = "family long, shard long, bundle long, gaps binary, counts binary"
RESPONSE_SCHEMA = "family long, shard long, bundle long, totals binary"


@dataclass(frozen=True)
class KeyCounts:
    """Sorted distinct ``keys``, their ``counts``, and each item's index into them (``entry``)."""

    keys: np.ndarray
    counts: np.ndarray
    entry: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, weights: np.ndarray | None = None) -> KeyCounts:
        keys, inverse = np.unique(items, return_inverse=True)
        return cls(keys, np.bincount(inverse, weights).astype(np.int64), inverse)


@dataclass(frozen=True)
class ShardedCounts:
    """Distributed counters for several key families, range-partitioned into equal-width shards.

    A key is the leading ``key_bits`` of a hash, and its first ``shard_bits`` identify its shard.
    Each routing hop resolves at most ``fan_out_bits`` of the shard id.
    """

    key_bits: tuple[int, ...]
    shard_bits: int
    fan_out_bits: int = FAN_OUT_BITS

    @classmethod
    def sized_for(
        cls, bundles: Bundles, num_keys: float, spare_bits: Iterable[int]
    ) -> ShardedCounts:
        """Size each family for ``num_keys`` keys at a collision rate of ``2 ** -spare_bits``."""
        shard_bits = math.ceil(
            math.log2(max(2, bundles.tasks, num_keys / KEYS_PER_SHARD))
        )
        min_key_bits = max(shard_bits, math.ceil(num_keys).bit_length())
        return cls(
            tuple(min(64, min_key_bits + spare) for spare in spare_bits), shard_bits
        )

    def tally(
        self, family: int, hashes: np.ndarray, weights: np.ndarray | None = None
    ) -> KeyCounts:
        return KeyCounts.of(hashes >> 64 - self.key_bits[family], weights)

    def answers(
        self, bundles: Bundles, count_keys: Callable[[pa.Table], Iterable[KeyCounts]]
    ) -> DataFrame:
        """Sum the per-family counts of all bundles. Use ``totals`` to decode the responses."""

        def build_messages(bundle: pa.Table) -> pa.Table:
            return pa.concat_tables(
                self._messages(family, key_counts, prefix_bits, bundle["bundle"][0])
                for family, key_counts in enumerate(count_keys(bundle))
            )

        prefix_bits = min(self.shard_bits, self.fan_out_bits)
        return self._answered(
            bundles, bundles.map(build_messages, MESSAGE_SCHEMA), prefix_bits
        )

    @staticmethod
    def totals(family: int, key_counts: KeyCounts, responses: pa.Table) -> np.ndarray:
        """Return the corpus-wide count for each item in the previously sent ``key_counts``."""
        family_responses = responses.filter(
            responses["family"].to_numpy() == family
        ).sort_by("shard")
        totals, _ = decompress_numbers(family_responses["totals"])
        return totals.view(np.int64)[key_counts.entry]

    def _messages(
        self, family: int, key_counts: KeyCounts, prefix_bits: int, sender: pa.Scalar
    ) -> pa.Table:
        shards = (key_counts.keys >> self.key_bits[family] - prefix_bits).view(np.int64)
        offsets = mask_to_offsets(run_start_mask(shards))
        shard_starts = offsets[:-1]
        deltas = np.diff(key_counts.keys, prepend=np.uint64(0))
        deltas[shard_starts] = (
            key_counts.keys[shard_starts]
            & (1 << self.key_bits[family] - prefix_bits) - 1
        )
        return pa.table(
            {
                "family": pa.repeat(family, len(shard_starts)),
                "shard": shards[shard_starts],
                "bundle": pa.repeat(sender, len(shard_starts)),
                "gaps": compress_numbers(deltas, offsets),
                "counts": compress_numbers(key_counts.counts, offsets),
            }
        )

    def _received(
        self, messages: pa.Table, prefix_bits: int
    ) -> tuple[int, KeyCounts, np.ndarray]:
        """Decode one shard's messages into their family, merged counts and per-message offsets."""
        family, shard = (messages[name][0].as_py() for name in ("family", "shard"))
        deltas, offsets = decompress_numbers(messages["gaps"])
        keys = np.cumsum(deltas)
        keys -= np.repeat(keys[offsets[:-1]] - deltas[offsets[:-1]], np.diff(offsets))
        keys += np.uint64(shard << self.key_bits[family] - prefix_bits)
        counts, _ = decompress_numbers(messages["counts"])
        return family, KeyCounts.of(keys, counts), offsets

    def _answered(
        self, bundles: Bundles, messages: DataFrame, prefix_bits: int
    ) -> DataFrame:
        next_prefix_bits = min(self.shard_bits, prefix_bits + self.fan_out_bits)

        def merge_counts(received: pa.Table) -> pa.Table:
            _, key_counts, offsets = self._received(received, prefix_bits)
            return _build_response(
                received, key_counts.counts[key_counts.entry], offsets
            )

        def relay_messages(received: pa.Table) -> pa.Table:
            family, key_counts, _ = self._received(received, prefix_bits)
            return self._messages(
                family, key_counts, next_prefix_bits, received["relay"][0]
            )

        def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            family, key_counts, offsets = self._received(received, prefix_bits)
            return _build_response(
                received, self.totals(family, key_counts, responses), offsets
            )

        if prefix_bits == self.shard_bits:
            return bundles.grouped(messages, "family", "shard").applyInArrow(
                merge_counts, RESPONSE_SCHEMA
            )
        # Each relay receives about as many keys as one bundle sends.
        relays_per_shard = math.ceil(bundles.count / 2**prefix_bits)
        relay_id = (
            F.col("shard") * relays_per_shard + F.col("bundle") % relays_per_shard
        )
        relays = bundles.grouped(
            messages.withColumn("relay", relay_id), "family", "relay"
        )
        responses = self._answered(
            bundles,
            relays.applyInArrow(relay_messages, MESSAGE_SCHEMA),
            next_prefix_bits,
        )
        responses_by_relay = bundles.grouped(responses, "family", "bundle")
        return relays.cogroup(responses_by_relay).applyInArrow(
            relay_responses, RESPONSE_SCHEMA
        )


def _build_response(
    messages: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    routing_keys = messages.select(["family", "shard", "bundle"])
    return routing_keys.append_column("totals", compress_numbers(totals, offsets))


def compress_numbers(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of 64-bit integers as a byte width followed by compressed byte planes.

    Planes are ordered from least to most significant. Each is compressed as a separate block,
    since only the high-order planes are repetitive.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    encoded = []
    for start, stop in pairwise(offsets.tolist()):
        sequence = numbers[start:stop]
        byte_width = (int(sequence.max(initial=1)).bit_length() + 7) // 8
        stream = compressor.compressobj(byte_width * len(sequence))
        parts = [bytes([byte_width])]
        for plane in sequence.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        encoded.append(b"".join(parts) + stream.flush())
    return pa.array(encoded, pa.binary())


def decompress_numbers(values: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``compress_numbers`` into unsigned integers and sequence offsets."""
    decompressor = zstandard.ZstdDecompressor()
    sequences = [
        np.frombuffer(decompressor.decompress(value[1:]), np.uint8).reshape(
            value[0], -1
        )
        for value in values.to_numpy(zero_copy_only=False)
    ]
    offsets = sizes_to_offsets(
        np.array([planes.shape[1] for planes in sequences], np.int64)
    )
    numbers = np.zeros((offsets[-1], 8), np.uint8)
    for planes, (start, stop) in zip(sequences, pairwise(offsets.tolist())):
        for byte_index, plane in enumerate(planes):
            numbers[start:stop, byte_index] = plane
    return numbers.view(np.uint64).ravel(), offsets
