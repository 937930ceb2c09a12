"""Sequence packing with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths, whose size depends only on the
sequence capacity. The plan is a list of patterns, each with a sequence count. Each document piece
is then assigned to a sequence by its rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.scaling.scratch import materialize

# The (length, number of pieces) pairs that make up a sequence, longest first.
Pattern = tuple[tuple[int, int], ...]

SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
]


def shortest_pack_first(
    histogram: dict[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, count)`` pairs from adding pieces, longest first, to the emptiest pack."""
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            used, pattern, count = heapq.heappop(packs)
            num_assigned = min(count, remaining)
            if num_assigned < count:
                heapq.heappush(packs, (used, pattern, count - num_assigned))
            heapq.heappush(
                packs, (used + length, _extend_pattern(pattern, length), num_assigned)
            )
            remaining -= num_assigned
        full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, count in ((capacity // length, full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return sorted((pattern, count) for _, pattern, count in packs)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Duplicate pieces each get their own position.
    """
    spark = pieces.sparkSession
    # Rank within salted buckets (``lot``) to avoid skew, since most pieces may have one length.
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = materialize(
        pieces.select(
            F.col("length").cast("long"),
            F.pmod(F.xxhash64("doc_id", "start"), F.lit(num_buckets)).alias("lot"),
            F.struct("*").alias("piece"),
        )
    ).rows
    bucket_counts = materialize(salted.groupBy("length", "lot").count()).rows
    histogram = dict(
        bucket_counts.groupBy("length").sum("count").limit(capacity + 1).collect()
    )
    if any(length not in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    # Each length adds at most three patterns, so the slot table is also bounded by the capacity.
    slots = F.broadcast(
        spark.createDataFrame(
            _build_slot_table(shortest_pack_first(histogram, capacity))
        )
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    rank_offsets = bucket_counts.select(
        "length", "lot", (running_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked = salted.join(
        rank_offsets.hint("shuffle_hash"), ["length", "lot"]
    ).withColumn("rank", F.col("before") + F.row_number().over(bucket_window) - 1)
    assigned = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV repeats")
    offset = F.expr("first_offset + (rank - first_rank) % repeats * length")
    piece = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id``, its unpadded ``ids``, and its pieces' ``doc_ids, offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    last_length, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _build_slot_table(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Map each length in each pattern to its rank range and its starting sequence and offset."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in patterns:
        offset = 0
        for length, repeats in pattern:
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            rows.append(
                dict(
                    zip(
                        SLOT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            repeats,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += length * repeats
        sequence_id += count
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in SLOT_COLUMNS])
    )
