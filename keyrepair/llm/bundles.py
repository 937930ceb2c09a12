"""Hash-partitioned bundles of documents, and the message encodings for their key lookups.

A corpus has about as many windows as words, far too many for one row per window. Instead, each
bundle sends one packed request row to each shard of a distributed index and receives one response
row. Rows within a bundle are sorted deterministically, so a response can refer to a position in
the bundle that stays valid across task retries. All passes over the bundles reuse the same shuffle
of the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyrepair.llm.arrays import sizes_to_offsets, ranges
from keyrepair.llm.columns import text_or_empty
from keyrepair.llm.texts import ROW_BYTES, TextArray, flatten, to_binary_array

BUNDLE_BYTES = 2 << 20
# Use at least one task per this many bytes of text, regardless of the shuffle partition setting.
TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Bundles:
    """Documents grouped into bundles.

    ``rows`` has ``bundle``, ``doc_id``, binary ``text`` and ``rest``, a struct of non-text columns.
    """

    rows: DataFrame
    count: int
    text_bytes: int

    @classmethod
    def of(cls, documents: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> Bundles:
        """Assign bundles by a hash of ID and text, to avoid skew from sources or duplicates."""
        num_rows, text_bytes = documents.agg(
            F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
        ).first()
        min_bundles = math.ceil((text_bytes + num_rows * ROW_BYTES) / bundle_bytes)
        num_bundles = max(min_bundles, _shuffle_partitions(documents))
        bundled_df = documents.select(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_bundles)).alias("bundle"),
            F.col("doc_id").cast("long"),
            text_or_empty().cast("binary").alias("text"),
            F.struct("*").dropFields("text").alias("rest"),
        )
        return cls(bundled_df, num_bundles, text_bytes)

    @property
    def tasks(self) -> int:
        return max(
            _shuffle_partitions(self.rows), math.ceil(self.text_bytes / TASK_BYTES)
        )

    def dealt(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` into ``tasks`` partitions. AQE may coalesce a small corpus."""
        is_large = self.tasks > _shuffle_partitions(df)
        return df.repartition(self.tasks, *keys) if is_large else df.repartition(*keys)

    def grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        return self.dealt(df, *keys).groupBy(*keys)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        def apply_sorted(bundle: pa.Table) -> pa.Table:
            return func(_in_order(bundle))

        return self.grouped(self.rows, "bundle").applyInArrow(apply_sorted, schema)

    def map_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup each bundle with its ``responses`` and apply ``func`` to the pair."""

        def apply_sorted(bundle: pa.Table, bundle_responses: pa.Table) -> pa.Table:
            return func(_in_order(bundle), bundle_responses)

        cogrouped = self.grouped(self.rows, "bundle").cogroup(
            self.grouped(responses, "bundle")
        )
        return cogrouped.applyInArrow(apply_sorted, schema)

    def to_documents(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Return each document's non-text columns plus the columns computed by ``func``."""
        added_schema = StructType.fromDDL(schema)
        combined_schema = StructType([self.rows.schema["rest"]]).add(
            "added", added_schema
        )
        arrow_schema = to_arrow_schema(combined_schema)

        def apply_with_passthrough(
            bundle: pa.Table, bundle_responses: pa.Table
        ) -> pa.Table:
            results = func(bundle, bundle_responses).to_struct_array()
            return pa.table({"rest": bundle["rest"], "added": results}).cast(
                arrow_schema
            )

        row = F.col("rest")
        for name in added_schema.names:
            row = row.withField(name, F.col("added")[name])
        return (
            self.map_with(responses, apply_with_passthrough, combined_schema)
            .select(row.alias("row"))
            .select("row.*")
        )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_order(bundle: pa.Table) -> pa.Table:
    return bundle.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def repeat_bundle_id(bundle: pa.Table, num_messages: int) -> pa.Array:
    return pa.repeat(bundle["bundle"][0], num_messages)


def delta_varint_encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence as one message of varint deltas. Sequences must be non-empty."""
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    deltas = deltas.view(np.uint64)
    sizes = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        sizes += deltas >= 1 << bits
    varint_offsets = sizes_to_offsets(sizes)
    data = np.empty(varint_offsets[-1], np.uint8)
    positions = varint_offsets[:-1]
    while len(deltas):
        has_more = deltas > 127
        data[positions] = deltas.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        deltas = deltas[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, varint_offsets[offsets])


def unpack_numbers(messages: TextArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten(messages)
    varint_offsets = np.flatnonzero(np.append(True, data < 128))
    deltas = (data[varint_offsets[:-1]] & 127).astype(np.int64)
    pending = np.flatnonzero(data[varint_offsets[:-1]] > 127)
    byte_index = 1
    while len(pending):
        next_bytes = data[varint_offsets[pending] + byte_index]
        deltas[pending] |= (next_bytes & 127).astype(np.int64) << 7 * byte_index
        pending = pending[next_bytes > 127]
        byte_index = byte_index + 1
    offsets = np.searchsorted(varint_offsets, byte_offsets)
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def pack_flags(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of flags as one bit-packed message."""
    byte_offsets, bit_positions = _bit_layout(offsets)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[bit_positions] = flags
    return to_binary_array(np.packbits(bits), byte_offsets)


def unpack_flags(messages: TextArray, offsets: np.ndarray) -> np.ndarray:
    data, _ = flatten(messages)
    _, bit_positions = _bit_layout(offsets)
    return np.unpackbits(data).view(bool)[bit_positions]


def _bit_layout(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets)
    byte_offsets = sizes_to_offsets((sizes + 7) // 8)
    return byte_offsets, ranges(8 * byte_offsets[:-1], sizes)
