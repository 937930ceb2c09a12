"""Write a result of any size as a single-file JSON document.

Executors sort and serialize the entries into part files. On a shared mount, they also copy those
files to their offsets in the output in parallel. Other file systems allow only one writer per
file, so the part files are streamed into the output sequentially.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import accumulate
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.scaling.scratch import get_checkpoint_dir
from keyrepair.sources.files import SharedPath

# Below this size, streaming the document is faster than scheduling a Spark job.
MIN_PARALLEL_BYTES = 32 << 20
ARCHIVE_FOLDER = ".replaced"
# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.txt")


@dataclass(frozen=True)
class _ByteRange:
    """The bytes of ``file`` from offset ``start`` to the end."""

    file: SharedPath
    start: int
    size: int


def elements(df: DataFrame, value: Column | str) -> DataFrame:
    """Serialize each row as a JSON array element, preserving null fields."""
    return _entries(df, F.array(value))


def object_members(df: DataFrame, key: Column | str, value: Column) -> DataFrame:
    """Serialize each row as a JSON object member."""
    return _entries(df, F.create_map(key, value))


def write_document(
    target: SharedPath,
    *contents: str | DataFrame,
    min_parallel_bytes: int = MIN_PARALLEL_BYTES,
) -> None:
    """Write literal brackets and ``elements`` or ``object_members`` output in order, as UTF-8.

    The file becomes visible only once complete. Any existing file is archived first with
    ``archive_document``.
    """
    temp_path = target.parent / f".{target.name}.{uuid4().hex}"
    target.parent.make_folder()
    with get_checkpoint_dir(target.spark).temporary_child("document") as scratch_dir:
        byte_ranges = [
            byte_range
            for index, content in enumerate(contents)
            for byte_range in _render_byte_ranges(content, scratch_dir / str(index))
        ]
        is_large = (
            sum(byte_range.size for byte_range in byte_ranges) >= min_parallel_bytes
        )
        if is_large and scratch_dir.mounted_at() and temp_path.mounted_at():
            _copy_in_parallel(byte_ranges, temp_path)
        else:
            temp_path.create_from(
                (byte_range.file, byte_range.start) for byte_range in byte_ranges
            )
    archive_document(target)
    temp_path.rename(target)


def archive_document(document: SharedPath) -> None:
    """Move a document, if it exists, to the archive subdirectory under a timestamped name."""
    if document.exists():
        archive_dir = document.parent / ARCHIVE_FOLDER
        archive_dir.make_folder()
        document.rename(
            archive_dir / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{document.name}"
        )


def _entries(df: DataFrame, container: Column) -> DataFrame:
    json_df = df.select(
        F.to_json(container, {"ignoreNullFields": "false"}).alias("json")
    )
    return json_df.select(
        F.concat(F.lit(","), F.substring("json", 2, F.length("json") - 2))
    )


def _render_byte_ranges(
    content: str | DataFrame, output_path: SharedPath
) -> Iterator[_ByteRange]:
    if isinstance(content, str):
        output_path.create_text(content)
        yield _ByteRange(output_path, 0, len(content.encode()))
        return
    content.write.text(str(output_path), compression="none")
    part_files = {
        tuple(map(int, name_match.groups())): file
        for file in output_path.children()
        if (name_match := _PART_FILE_PATTERN.fullmatch(file.name))
    }
    # Every entry is prefixed with a comma, so skip the first byte of the first entry.
    start = 1
    for _, file in sorted(part_files.items()):
        if size := file.size():
            yield _ByteRange(file, start, size - start)
            start = 0


def _copy_in_parallel(
    byte_ranges: Sequence[_ByteRange], output_path: SharedPath
) -> None:
    """Copy each byte range to its output offset on the executors. Task retries are idempotent."""
    local_path = output_path.mounted_at()

    def copy_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for byte_range in batch.to_pylist():
                with open(byte_range["file"], "rb") as source, open(
                    local_path, "r+b"
                ) as target:
                    source.seek(byte_range["start"])
                    target.seek(byte_range["offset"])
                    shutil.copyfileobj(source, target)
            yield batch

    *offsets, _ = accumulate((byte_range.size for byte_range in byte_ranges), initial=0)
    files, starts = zip(
        *(
            (byte_range.file.mounted_at(), byte_range.start)
            for byte_range in byte_ranges
        )
    )
    copy_plan = pa.table({"file": files, "start": starts, "offset": offsets})
    copy_plan_df = output_path.spark.createDataFrame(copy_plan)
    Path(local_path).touch(exist_ok=False)
    copy_plan_df.repartition(len(byte_ranges)).mapInArrow(
        copy_ranges, copy_plan_df.schema
    ).count()
