"""Remove long byte strings that occur more than once in the corpus, using suffix sorting.

A global suffix array would shuffle each byte hundreds of times. However, only suffixes that share
their first ``min_bytes`` bytes matter, and those have the same anchor. The steps are:

1. Use a count-min sketch of the anchors to filter out suffixes that cannot have a duplicate.
2. Shuffle the remaining suffixes as segments, partitioned by anchor, and sort them. Equal suffixes
   become adjacent and are verified byte by byte.
3. Remove the repeated ranges from each bundle of documents.

A passage shared by many documents produces identical segments, which are deduplicated before and
after the shuffle. The segments at its boundaries all differ, so narrower anchors spread them out
to limit skew. Periodic text is reduced to its few distinct windows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.llm.anchors import Anchoring, Segments, extract_segment_bytes
from keyrepair.llm.arrays import (
    run_start_mask,
    count_per_sequence,
    coverage_mask,
    mask_to_offsets,
    splitmix64,
    sizes_to_offsets,
    window_starts,
)
from keyrepair.llm.bundles import BUNDLE_BYTES, Bundles, repeat_bundle_id
from keyrepair.llm.columns import deterministic_random
from keyrepair.llm.count_min import CountMinSketch
from keyrepair.llm.suffix_sort import find_first_equal_suffix, sort_suffixes
from keyrepair.llm.texts import TextArray, flatten, iter_blocks, filter_bytes
from keyrepair.scaling.scratch import materialize

# Hot key detection uses a sample in which an anchor at the threshold has about this many segments.
SAMPLED_CROWD = 32
# Sort cost is per suffix, so hot key detection counts a segment once per this many windows.
WINDOWS_PER_SEGMENT = 64
# Caps the hot key list sent to every task. Anchors beyond the cap are simply not split.
MAX_CROWDED_ANCHORS = 500_000
# Approximate batch size for map-side deduplication. Duplicates across batches are found later.
LOT_BYTES = 12 << 20

SEGMENT = (
    "key long, start long, windows long, bytes binary, bundle long, copied boolean"
)
REPEAT = ["bundle", "start", "windows"]


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    crowd: int = 1024,
    bundle_bytes: int = BUNDLE_BYTES,
    count_from: int | None = None,
) -> DataFrame:
    """Remove every window of ``min_bytes`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. ``text`` is replaced by the binary column ``kept``, the
    original length ``n_bytes``, and the removed ``spans`` as ``start, stop``. With
    ``whole_characters``, spans are widened so that ``kept`` remains valid UTF-8. An anchor with
    about ``crowd`` or more distinct segments is treated as a hot key and split; neither ``crowd``
    nor ``bundle_bytes`` affects the result.

    If ``count_from`` is set, the same shuffle of the texts is reused to find repeats of that
    length, and ``n_repeated`` reports how many bytes they cover.

    Texts that are null or too short have no spans. Duplicate rows count as repeats of each other.
    """
    bundles = Bundles.of(documents, bundle_bytes)

    def remove_repeats(bundle: pa.Table, repeats: pa.Table) -> pa.Table:
        def get_byte_ranges(length: int) -> tuple[np.ndarray, np.ndarray]:
            matches = repeats.filter(repeats["length"].to_numpy() == length)
            starts = matches["start"].to_numpy()
            return starts, starts + matches["windows"].to_numpy() + length - 1

        result = _remove_spans(
            bundle["text"], *get_byte_ranges(min_bytes), whole_characters
        )
        if not count_from:
            return result
        offsets = sizes_to_offsets(result["n_bytes"].to_numpy())
        repeated_counts = count_per_sequence(
            coverage_mask(offsets[-1], *get_byte_ranges(count_from)), offsets
        )
        return result.append_column("n_repeated", pa.array(repeated_counts))

    repeats_df = union_all(
        _find_repeated_windows(bundles, plan_anchors(documents, length, crowd))
        for length in {min_bytes, count_from or min_bytes}
    )
    schema = "kept binary, n_bytes long, spans array<struct<start long, stop long>>"
    return bundles.to_documents(
        repeats_df, remove_repeats, schema + (", n_repeated long" if count_from else "")
    )


def _find_repeated_windows(bundles: Bundles, anchoring: Anchoring) -> DataFrame:
    """Return ``bundle, start, windows, length`` for each run of repeated windows."""
    length = anchoring.window
    sketch = CountMinSketch.sized_for(bundles, bytes_per_key=length / 4)

    def get_anchor_keys(bundle: pa.Table) -> np.ndarray:
        return anchoring.segments(bundle["text"]).occurrences()

    def find_candidates(bundle: pa.Table, estimates: pa.Table) -> pa.Table:
        segments = anchoring.segments(bundle["text"])
        is_candidate = sketch.repeats(segments.occurrences(), estimates)
        return _to_segment_rows(
            bundle, segments, np.flatnonzero(is_candidate[: len(segments.keys)])
        )

    candidates_df = bundles.map_with(
        sketch.merged(bundles, get_anchor_keys), find_candidates, SEGMENT
    )
    return (
        bundles.dealt(candidates_df, "key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: _iter_repeated_runs(batches, length),
            "bundle long, start long, windows long",
        )
        .withColumn("length", F.lit(length))
    )


def _to_segment_rows(
    bundle: pa.Table, segments: Segments, candidates: np.ndarray
) -> pa.Table:
    """Convert candidate segments to ``SEGMENT`` rows. Only very long texts need multiple batches."""
    total_bytes = int((segments.sizes[candidates] + segments.window).sum())
    tables = []
    for batch in np.array_split(candidates, total_bytes // LOT_BYTES + 1):
        rows = segments.to_table(batch).append_column(
            "bundle", repeat_bundle_id(bundle, len(batch))
        )
        distinct, duplicates = _deduplicate_local_windows(rows, segments.window)
        tables += [distinct, _compact_duplicates(duplicates)]
    return pa.concat_tables(tables)


def plan_anchors(documents: DataFrame, min_bytes: int, crowd: int) -> Anchoring:
    """Narrow the anchors until a sample suggests none has ``crowd`` or more distinct segments."""
    sample_threshold = min(crowd, SAMPLED_CROWD)
    sampled_docs_df = documents.filter(
        deterministic_random("doc_id", "text") < sample_threshold / crowd
    )
    sample_df = materialize(sampled_docs_df.select("text")).rows
    anchoring = Anchoring(min_bytes)
    while anchoring.can_narrow and len(
        hot_keys := _find_hot_keys(sample_df, anchoring, sample_threshold)
    ):
        anchoring = anchoring.narrowed_at(hot_keys)
    return anchoring


def _find_hot_keys(texts_df: DataFrame, anchoring: Anchoring, crowd: int) -> np.ndarray:
    def extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            segments = anchoring.segments(block["text"]).to_table()
            distinct, _ = _deduplicate_local_windows(segments, anchoring.window)
            yield from distinct.select(["key", "windows", "bytes"]).to_batches()

    hot_keys_df = (
        texts_df.mapInArrow(extract_segments, "key long, windows long, bytes binary")
        .select("key", "windows", F.xxhash64("bytes"))
        .distinct()
        .groupBy("key")
        .agg(
            F.sum(F.greatest(F.col("windows") / WINDOWS_PER_SEGMENT, F.lit(1))).alias(
                "segments"
            )
        )
        .filter(F.col("segments") >= crowd)
        .orderBy(F.desc("segments"), "key")
        .limit(MAX_CROWDED_ANCHORS)
    )
    return hot_keys_df.toArrow()["key"].to_numpy()


def _deduplicate_local_windows(
    segments: pa.Table, min_bytes: int
) -> tuple[pa.Table, pa.Table]:
    """Like ``_deduplicate_segments``, but also deduplicate individual windows in periodic text."""
    unflagged = segments.append_column("copied", pa.repeat(False, len(segments)))
    is_periodic = unflagged["windows"].to_numpy() > min_bytes
    originals = [unflagged.filter(~is_periodic)]
    duplicates = []
    for block in iter_blocks(unflagged.filter(is_periodic).to_batches(), "bytes"):
        subsegments, is_duplicate = _split_at_duplicates(pa.table(block), min_bytes)
        originals.append(subsegments.filter(~is_duplicate))
        duplicates.append(subsegments.filter(is_duplicate))
    distinct, duplicate_segments = _deduplicate_segments(pa.concat_tables(originals))
    return distinct, pa.concat_tables([duplicate_segments, *duplicates])


def _split_at_duplicates(
    segments: pa.Table, min_bytes: int
) -> tuple[pa.Table, np.ndarray]:
    """Split segments into runs of unique windows, first occurrences (``copied``) or duplicates.

    Returns the subsegments and a mask of those that consist of duplicates.
    """
    data, offsets = flatten(segments["bytes"])
    starts, sizes = window_starts(offsets, min_bytes)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    ref_counts = np.bincount(
        find_first_equal_suffix(data, starts, min_bytes), minlength=len(starts)
    ).clip(max=2)
    run_offsets = mask_to_offsets(
        run_start_mask(ref_counts) | run_start_mask(segment_ids)
    )
    starts, segment_ids, ref_counts = (
        values[run_offsets[:-1]] for values in (starts, segment_ids, ref_counts)
    )
    subsegments = segments.take(segment_ids)
    updated_columns = {
        "start": subsegments["start"].to_numpy() + starts - offsets[segment_ids],
        "windows": np.diff(run_offsets),
        "bytes": extract_segment_bytes(data, starts, np.diff(run_offsets), min_bytes),
        "copied": ref_counts > 1,
    }
    return (
        pa.table(
            dict(zip(subsegments.column_names, subsegments.columns)) | updated_columns
        ),
        ref_counts == 0,
    )


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return first occurrences by ``bytes``, flagged ``copied`` if repeated, and the duplicates."""
    group_ids = (
        segments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_first = run_start_mask(np.maximum.accumulate(group_ids))
    has_duplicate = segments["copied"].to_numpy() | (
        np.bincount(group_ids)[group_ids] > 1
    )
    flagged = _replace_column(segments, "copied", pa.array(has_duplicate))
    return flagged.filter(is_first), flagged.filter(~is_first)


def _compact_duplicates(duplicates: pa.Table) -> pa.Table:
    """Merge adjacent duplicates, drop their bytes and salt their keys, as they need no sorting."""
    duplicates = duplicates.sort_by("start")
    offsets = sizes_to_offsets(duplicates["windows"].to_numpy())
    run_offsets = mask_to_offsets(
        run_start_mask(duplicates["start"].to_numpy() - offsets[:-1])
    )
    duplicates = _replace_column(
        duplicates.take(run_offsets[:-1]),
        "windows",
        pa.array(np.diff(offsets[run_offsets])),
    )
    positions = duplicates["bundle"].to_numpy() << 32 | duplicates["start"].to_numpy()
    salted = _replace_column(
        duplicates,
        "key",
        pa.array(splitmix64(positions.view(np.uint64)).view(np.int64)),
    )
    return _replace_column(salted, "bytes", pa.nulls(len(duplicates), pa.binary()))


def _replace_column(table: pa.Table, name: str, values: pa.Array) -> pa.Table:
    return table.set_column(table.schema.get_field_index(name), name, values)


def _iter_repeated_runs(
    sorted_batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, buffering only one key's distinct segments between blocks."""
    pending: list[pa.Table] = []
    for block in iter_blocks(sorted_batches, "bytes"):
        yield block.filter(block["bytes"].is_null()).select(REPEAT)
        incoming = pa.table(block.filter(block["bytes"].is_valid()))
        distinct, duplicates = _deduplicate_segments(
            pa.concat_tables([*pending, incoming])
        )
        yield from duplicates.select(REPEAT).to_batches()
        keys = distinct["key"].to_numpy()
        last_key_start = np.count_nonzero(keys != keys[-1:])
        yield _find_repeats_by_suffix_sort(distinct[:last_key_start], min_bytes)
        pending = [distinct[last_key_start:]]
    yield from (
        _find_repeats_by_suffix_sort(remaining, min_bytes) for remaining in pending
    )


def _find_repeats_by_suffix_sort(segments: pa.Table, min_bytes: int) -> pa.RecordBatch:
    data, offsets = flatten(segments["bytes"])
    starts, sizes = window_starts(offsets, min_bytes)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    group_ids = np.cumsum(run_start_mask(segments["key"].to_numpy()))
    has_duplicate = segments["copied"].to_numpy()

    needs_sort = np.isin(group_ids, group_ids[~has_duplicate])[segment_ids]
    suffixes, equals_previous = sort_suffixes(
        data, starts[needs_sort], group_ids[segment_ids[needs_sort]], min_bytes
    )
    has_match = np.zeros(len(data), bool)
    has_match[suffixes[equals_previous]] = has_match[
        suffixes[:-1][equals_previous[1:]]
    ] = True
    is_repeated = has_match[starts] | has_duplicate[segment_ids]

    run_offsets = mask_to_offsets(
        run_start_mask(is_repeated) | run_start_mask(segment_ids)
    )
    run_starts, windows = (
        values[is_repeated[run_offsets[:-1]]]
        for values in (run_offsets[:-1], np.diff(run_offsets))
    )
    offset_deltas = segments["start"].to_numpy() - offsets[:-1]
    bundle_ids = segments["bundle"].to_numpy()[segment_ids[run_starts]]
    return pa.record_batch(
        [
            bundle_ids,
            starts[run_starts] + offset_deltas[segment_ids[run_starts]],
            windows,
        ],
        REPEAT,
    )


def _remove_spans(
    texts: TextArray, starts: np.ndarray, stops: np.ndarray, whole_characters: bool
) -> pa.Table:
    data, offsets = flatten(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_removed = coverage_mask(len(data), starts, stops)
    if whole_characters:
        # A UTF-8 character is a lead byte followed by up to three continuation bytes (10xxxxxx).
        is_continuation = (data[1:] >> 6 == 0b10) & ~is_text_start[1:-1]
        for _ in range(3):
            is_removed[1:] |= is_removed[:-1] & is_continuation
            is_removed[:-1] |= is_removed[1:] & is_continuation

    run_offsets = mask_to_offsets(run_start_mask(is_removed) | is_text_start[:-1])
    starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    stops = run_offsets[1:][is_removed[run_offsets[:-1]]]
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, stops - text_starts], ["start", "stop"]
    )
    return pa.table(
        {
            "kept": filter_bytes(data, offsets, ~is_removed),
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    )
