"""Split JSON documents of any size, in parallel, into parts that contain complete entries.

Spark reads each file split as comma-delimited fragments. Whether a comma separates two entries
depends on the parser state at that point: whether a string is open, and the nesting depth. Each
chunk of fragments is therefore scanned twice, once assuming it starts outside a string and once
inside, giving two structural summaries (outlines). Running sums over the outlines then locate the
first entry boundary in each chunk, and a part extends from one such split point to the next.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keyrepair.errors import CorruptTableError
from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.scratch import LARGE_ROW_WRITE_OPTIONS, materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 18
# Far larger than any valid entry. Catches unbounded parts caused by an unmatched quote or bracket.
MAX_PART_BYTES = 256 << 20

_CHUNK_ID = ["file_id", "split", "number"]
# A chunk's net change in nesting depth, and the offset of its first comma at each relative depth.
_OUTLINE = pa.struct(
    {"rise": pa.int64(), "first_commas": pa.map_(pa.int64(), pa.int32())}
)
_CHUNK = pa.schema(
    dict.fromkeys([*_CHUNK_ID, "bytes", "quotes"], pa.int64())
    | {"outlines": pa.list_(_OUTLINE), "text": pa.binary()}
)


def read_parts(
    spark: SparkSession, path: object, depth: int = 1, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split each file at commas at nesting ``depth`` into ``file, saved_at, part, parts, text``.

    Parts are numbered from 1, are about ``chunk_bytes`` long, and exclude the separating commas.
    Raises ``CorruptTableError`` if a file is empty or has unbalanced quotes or brackets.
    """
    file_id = F.xxhash64("_metadata.file_path").alias("file_id")
    fragments_df = spark.read.text(str(path), lineSep=",").select(
        file_id,
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary"),
    )
    scanned_df = fragments_df.mapInArrow(
        lambda batches: _iter_chunks(batches, chunk_bytes), from_arrow_schema(_CHUNK)
    )
    chunks_df = materialize(scanned_df, LARGE_ROW_WRITE_OPTIONS).rows
    files_df = spark.read.load(str(path), "binaryFile").select(
        file_id,
        F.col("path").alias("file"),
        F.col("modificationTime").alias("saved_at"),
        "length",
    )
    split_points_df = materialize(
        _find_split_points(chunks_df.drop("text"), depth).join(files_df, "file_id")
    ).rows
    _require_nonempty_files(split_points_df, len(fragments_df.inputFiles()), path)

    def build_segment(part_number: Column, text: Column) -> Column:
        return F.struct(part_number.alias("part"), text.cast("string").alias("text"))

    part_number = F.col("part")
    split_offset = F.col("cut")
    head = build_segment(part_number - 1, F.substring("text", 1, split_offset))
    tail = build_segment(
        part_number, F.substr("text", F.coalesce(split_offset + 2, F.lit(1)))
    )
    # A window buffers one part at a time, whereas an aggregation would buffer over a hundred.
    ordered_window = Window.partitionBy("file", "part").orderBy("split", "number")
    full_part_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    part_text = F.array_join(F.collect_list("text").over(full_part_window), "")
    return (
        chunks_df.join(broadcast_if_small(split_points_df), _CHUNK_ID)
        .select(
            "file",
            "saved_at",
            "parts",
            "split",
            "number",
            F.inline(F.array(head, tail)),
        )
        .where(F.col("text").isNotNull() & (part_number > 0))
        .withColumns(
            {
                "text": part_text,
                "is_first": F.lag("split").over(ordered_window).isNull(),
            }
        )
        .where("is_first")
        .select("file", "saved_at", "part", "parts", "text")
    )


def _find_split_points(chunks_df: DataFrame, depth: int) -> DataFrame:
    """Return each chunk's split offset (``cut``, null if none) and the ``part`` it ends in."""
    file_window = Window.partitionBy("file_id")
    running_window = file_window.orderBy("split", "number")
    starts_in_string = (F.sum("quotes").over(running_window) - F.col("quotes")) % 2
    start_depth = F.sum("outline.rise").over(running_window) - F.col("outline.rise")
    first_comma = F.try_element_at("outline.first_commas", depth - start_depth)
    is_balanced = (F.sum("quotes").over(file_window) % 2 == 0) & (
        F.sum("outline.rise").over(file_window) == 0
    )
    part_bytes = F.sum("bytes").over(Window.partitionBy("file_id", "part"))
    return (
        chunks_df.withColumn("outline", F.get("outlines", starts_in_string.cast("int")))
        .withColumn(
            "cut",
            F.when(F.row_number().over(running_window) == 1, 0).otherwise(first_comma),
        )
        .withColumn("part", F.count("cut").over(running_window))
        .select(
            *_CHUNK_ID,
            "cut",
            "part",
            F.count("cut").over(file_window).alias("parts"),
            F.sum("bytes").over(file_window).alias("bytes_read"),
            (is_balanced & (part_bytes <= MAX_PART_BYTES)).alias("closes"),
        )
    )


def _require_nonempty_files(
    split_points_df: DataFrame, expected_file_count: int, path: object
) -> None:
    # Each fragment is prefixed with a comma, so bytes_read exceeds the file length by one unless
    # the file has a trailing comma.
    is_corrupt = ~F.col("closes") | (F.col("bytes_read") == F.col("length"))
    file_count, corrupt_file = split_points_df.agg(
        F.count_if((F.col("part") == 1) & F.isnotnull("cut")),
        F.min(F.when(is_corrupt, F.col("file"))),
    ).first()
    if corrupt_file:
        raise CorruptTableError(f"corrupt document: {corrupt_file}")
    if file_count != expected_file_count:
        raise CorruptTableError(f"corrupt document: {path} holds an empty file")


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    runs = (run for batch in batches for run in _iter_fragment_runs(batch, chunk_bytes))
    for (file_id, split), split_runs in groupby(runs, itemgetter(0)):
        for chunk_index, text in enumerate(
            _coalesce_bytes(map(itemgetter(1), split_runs), chunk_bytes)
        ):
            chunk = {
                "file_id": file_id,
                "split": split,
                "number": chunk_index,
            } | _scan_chunk_structure(text)
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK)


def _iter_fragment_runs(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Yield ``((file_id, split), text)`` per run of fragments, prefixing each fragment with ","."""
    file_ids = batch["file_id"].to_numpy()
    splits = batch["split"].to_numpy()
    chunk_indices = (
        np.cumsum(pc.binary_length(batch["value"]).to_numpy() + 1) // chunk_bytes
    )
    run_starts = np.flatnonzero(
        np.diff([file_ids, splits, chunk_indices], prepend=-1).any(axis=0)
    )
    offsets = np.append(run_starts, len(batch)).astype(np.int32)
    runs = pa.ListArray.from_arrays(offsets, batch["value"].cast(pa.binary()))
    for start, text in zip(run_starts, pc.binary_join(runs, b",").to_pylist()):
        yield (file_ids[start], splits[start]), b"," + text


def _coalesce_bytes(texts: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    buffer = bytearray()
    for text in texts:
        buffer += text
        if len(buffer) >= min_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _scan_chunk_structure(text: bytes) -> dict:
    # Commas can't be escaped in JSON, so a chunk never starts inside an escape sequence.
    data = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    token_offsets = np.flatnonzero(np.isin(data, list(b'",[]{}')))
    tokens = data[token_offsets]
    quote_counts = np.cumsum(tokens == ord('"'))
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"]}")
    )
    outlines = []
    for starts_in_string in (False, True):
        outside_string = quote_counts % 2 == starts_in_string
        depths = np.cumsum(depth_deltas * outside_string)
        comma_mask = outside_string & (tokens == ord(","))
        comma_depths, first_indices = np.unique(depths[comma_mask], return_index=True)
        first_commas = list(
            zip(
                comma_depths.tolist(), token_offsets[comma_mask][first_indices].tolist()
            )
        )
        outlines.append({"rise": depths[-1], "first_commas": first_commas})
    return {
        "bytes": len(text),
        "quotes": quote_counts[-1],
        "outlines": outlines,
        "text": text,
    }
