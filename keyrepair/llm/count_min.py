"""A distributed count-min sketch that scales with the corpus and is never held on a single node.

Each bundle sketches its own keys and sends the nonzero counters to the shards that own them. Each
shard sums the increments and tells every sender which of its counters reached two. Counters can
only overestimate, so a duplicate key is never reported as unique.

With a very large number of shards, each message would carry barely more than one counter. In that
case the sketches are merged by tree aggregation: a relay collects a wide counter range from a
subset of the bundles, then acts as a bundle itself when sending to the narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.arrays import run_start_mask, mask_to_offsets, rehash
from keyrepair.llm.bundles import (
    Bundles,
    pack_flags,
    delta_varint_encode,
    unpack_flags,
    unpack_numbers,
)
from keyrepair.llm.texts import block_slices

# These two settings give a false positive rate of about 1% when detecting duplicate keys.
DEPTH = 2
COUNTERS_PER_KEY = 8.0
MAX_SHARD_COUNTERS = 1 << 24
MIN_MESSAGE_COUNTERS = 16
MIN_FAN_OUT = 1024

MESSAGE_SCHEMA = "shard long, bundle long, increments binary"
RESPONSE_SCHEMA = "shard long, bundle long, reached_two binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of ``DEPTH`` rows by ``width`` counters, sharded by row-major index range.

    Each bundle or relay sends at most ``fan_out`` messages.
    """

    width: int
    shard_counters: int
    fan_out: int

    @classmethod
    def sized_for(
        cls,
        bundles: Bundles,
        bytes_per_key: float,
        counters_per_key: float = COUNTERS_PER_KEY,
    ) -> CountMinSketch:
        estimated_keys = bundles.text_bytes / bytes_per_key
        width = max(1, math.ceil(counters_per_key * estimated_keys))
        counters_per_task = math.ceil(DEPTH * width / bundles.tasks)
        fan_out = max(
            MIN_FAN_OUT,
            int(DEPTH * estimated_keys / bundles.count / MIN_MESSAGE_COUNTERS),
        )
        return cls(width, min(MAX_SHARD_COUNTERS, counters_per_task), fan_out)

    def merged(
        self, bundles: Bundles, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Sketch the 64-bit keys of all bundles and return the responses used by ``repeats``."""

        def sketch_bundle(bundle: pa.Table) -> pa.Table:
            return _messages(
                self._counters(extract_keys(bundle)), span, bundle["bundle"][0]
            )

        span = self._widest_span()
        return self._answers(
            bundles.map(sketch_bundle, MESSAGE_SCHEMA),
            span,
            -(-DEPTH * self.width // span),
        )

    def repeats(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return a mask of the bundle's sketched ``keys`` whose estimated count is at least two."""
        repeat_flags = _decode_repeat_flags(
            self._counters(keys), self._widest_span(), responses
        )
        return repeat_flags.reshape(DEPTH, len(keys)).all(axis=0)

    def _counters(self, keys: np.ndarray) -> np.ndarray:
        indices_by_row = [
            rehash(keys, row) % self.width + row * self.width for row in range(DEPTH)
        ]
        return np.concatenate(indices_by_row).view(np.int64)

    def _widest_span(self) -> int:
        span = self.shard_counters
        while span * self.fan_out < DEPTH * self.width:
            span *= self.fan_out
        return span

    def _answers(self, messages: DataFrame, span: int, num_shards: int) -> DataFrame:
        """Compute responses to messages sent to ``num_shards`` ranges of ``span`` counters each."""
        child_span = span // self.fan_out

        def merge_shard(received: pa.Table) -> pa.Table:
            increments = received["increments"]
            blocks = [increments[row_slice] for row_slice in block_slices(increments)]
            totals = np.zeros(span, np.uint32)
            for indices, _ in map(unpack_numbers, blocks):
                np.add.at(totals, indices, np.uint32(1))
            flags = [
                pack_flags(totals[idx] > 1, offsets)
                for idx, offsets in map(unpack_numbers, blocks)
            ]
            return _build_response(received, pa.chunked_array(flags, pa.binary()))

        def relay_requests(received: pa.Table) -> pa.Table:
            counter_indices, _ = _decode_counter_indices(received, span)
            return _messages(counter_indices, child_span, received["relay"][0])

        def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
            counter_indices, offsets = _decode_counter_indices(received, span)
            return _build_response(
                received,
                pack_flags(
                    _decode_repeat_flags(counter_indices, child_span, responses),
                    offsets,
                ),
            )

        if span == self.shard_counters:
            return messages.groupBy("shard").applyInArrow(merge_shard, RESPONSE_SCHEMA)
        # Each relay handles one counter range for a group of num_shards senders.
        relay_id = F.col("bundle") - F.col("bundle") % num_shards + F.col("shard")
        relays = messages.withColumn("relay", relay_id).groupBy("relay")
        child_messages = relays.applyInArrow(relay_requests, MESSAGE_SCHEMA)
        child_responses = self._answers(
            child_messages, child_span, num_shards * self.fan_out
        )
        return relays.cogroup(child_responses.groupBy("bundle")).applyInArrow(
            relay_responses, RESPONSE_SCHEMA
        )


def _messages(counter_indices: np.ndarray, span: int, sender: pa.Scalar) -> pa.Table:
    counter_indices = np.sort(counter_indices)
    shards, local_indices = np.divmod(
        counter_indices[_cap_counts_at_two(counter_indices)], span
    )
    offsets = mask_to_offsets(run_start_mask(shards))
    return pa.table(
        {
            "shard": shards[offsets[:-1]],
            "bundle": pa.repeat(sender, len(offsets) - 1),
            "increments": delta_varint_encode(local_indices, offsets),
        }
    )


def _decode_counter_indices(
    messages: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray]:
    local_indices, offsets = unpack_numbers(messages["increments"])
    return local_indices + span * messages["shard"][0].as_py(), offsets


def _build_response(messages: pa.Table, flags: pa.Array | pa.ChunkedArray) -> pa.Table:
    return messages.select(["shard", "bundle"]).append_column("reached_two", flags)


def _decode_repeat_flags(
    counter_indices: np.ndarray, span: int, responses: pa.Table
) -> np.ndarray:
    """Decode the ``responses`` to the requests that ``_messages`` built for these counters."""
    order = np.argsort(counter_indices)
    counter_indices = counter_indices[order]
    sent_mask = _cap_counts_at_two(counter_indices)
    offsets = mask_to_offsets(run_start_mask(counter_indices[sent_mask] // span))
    repeat_flags = np.ones(len(counter_indices), bool)
    repeat_flags[order[sent_mask]] = unpack_flags(
        responses.sort_by("shard")["reached_two"], offsets
    )
    return repeat_flags


def _cap_counts_at_two(sorted_indices: np.ndarray) -> np.ndarray:
    """Return a mask that keeps at most two occurrences of each index.

    Higher counts add no information and would let a hot key skew its shard.
    """
    keep_mask = np.ones(len(sorted_indices), bool)
    keep_mask[2:] = sorted_indices[2:] != sorted_indices[:-2]
    return keep_mask
