"""Output tables stored as plain Parquet or JSON folders, using write-audit-publish.

A table is a folder of numbered parts, each the output of one ``DataFrame.write``::

    main_uuid/00000001-full/
    main_uuid/00000002-more-load7/

A part is committed once its marker file exists. The table consists of the latest ``full`` part
and the parts after it, where a ``merged`` part supersedes the consecutive ``more`` parts before it.
Nothing is overwritten or deleted, so previously committed data stays readable if a job fails at
any point. Concurrent writers are not supported.

Two part types are zero-copy equivalents of a ``full`` part: a ``link`` references the parts of
another table, and a ``table`` is another table that was moved into this one.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile
from typing import Protocol, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyrepair.errors import CorruptTableError, MissingTableError
from keyrepair.sources.files import SharedPath
from keyrepair.sources.schemas import align_to_schema

Check = Callable[[DataFrame], None]

COMMIT_MARKER = "_FINISHED"
APPENDS_PER_COMPACTION = 100
_PART_NAME_PATTERN = re.compile(
    r"(?P<number>\d{8})-(?P<mode>full|more|merged|link|table)(?:-(?P<label>.+))?"
)
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST", "ignoreNullFields": "false"},
}


class SwappableTable(Protocol):
    """The table interface that a migration requires. Catalog tables also implement it."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def row_count(self) -> int: ...

    def current_folders(self) -> list[str]: ...

    def replace(self, df: DataFrame) -> DataFrame: ...

    def replace_like(self, template: Self, df: DataFrame) -> DataFrame: ...

    def rename(self, target: Self) -> None: ...

    def point_at(self, other: Self) -> None: ...

    def can_switch_to(self, replacement: Self) -> bool: ...

    def take_over(self, replacement: Self) -> None: ...


class TableStore(Protocol):
    def table(self, name: str) -> SwappableTable: ...


def validate_path_name(name: str) -> str:
    """Return ``name`` if it is safe to use in a folder name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w[\w.-]*", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits, '_', '.' and '-'")
    return name


def parquet_compression_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for key data: Zstandard, unless the session configures a codec.

    Spark's default, Snappy, has no entropy coding, so each hex digit of a UUID takes a full byte.
    """
    return {
        "compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
    }


@dataclass(frozen=True)
class _CommitMarker:
    schema: StructType
    bytes_written: int


@dataclass(frozen=True)
class _Part:
    folder: SharedPath
    number: int
    mode: str
    label: str | None

    def is_finished(self) -> bool:
        return self.mode == "table" or (self.folder / COMMIT_MARKER).exists()

    def resolved(self, home: SharedPath) -> list[_Part]:
        """Resolve this part to its underlying data parts. Links are relative to ``home``."""
        if self.mode == "full":
            return [self]
        if self.mode == "table":
            folders = [
                part.folder for part in Table(self.folder)._current_parts(home=home)
            ]
        else:
            with self._reading_marker() as text:
                folders = list(map(home.follow, json.loads(text)))
        return [_Part(folder, self.number, "full", None) for folder in folders]

    def marker(self) -> _CommitMarker:
        with self._reading_marker() as text:
            metadata = json.loads(text)
            return _CommitMarker(
                StructType.fromJson(metadata["schema"]), metadata["bytes"]
            )

    def is_whole(self) -> bool:
        return (
            self.marker().bytes_written
            == self.folder.size() - (self.folder / COMMIT_MARKER).size()
        )

    @contextmanager
    def _reading_marker(self) -> Iterator[str]:
        try:
            yield (self.folder / COMMIT_MARKER).read_text()
        except (Py4JJavaError, ValueError, KeyError) as error:
            raise CorruptTableError(
                f"the marker of {self.folder} can't be read"
            ) from error


class Table:
    """A file-based table, report or cached stage."""

    def __init__(self, folder: SharedPath, file_format: str = "parquet"):
        self.folder = folder
        self.file_format = file_format
        self.appends_per_merge = APPENDS_PER_COMPACTION

    def __str__(self) -> str:
        return str(self.folder)

    def exists(self) -> bool:
        return any(part.is_finished() for part in self._parts())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version of the table; later writes don't affect the DataFrame."""
        parts = self._current_parts()
        return self._load(
            [part.folder for part in parts], schema or parts[0].marker().schema
        )

    def read_as_of(self, label: str) -> DataFrame:
        """Read the table as it was immediately after the write with this label."""
        if (last_part := self._labelled(label)) is None:
            raise MissingTableError(f"{self} has no write {label}")
        parts = self._current_parts(last_part)
        return self._load([part.folder for part in parts], parts[0].marker().schema)

    def read_base_and_appended(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of the last full write and the rows appended since, if any."""
        base_part, *appended_parts = self._current_parts()
        schema = base_part.marker().schema
        appended_df = (
            self._load([part.folder for part in appended_parts], schema)
            if appended_parts
            else None
        )
        return self._load([base_part.folder], schema), appended_df

    def read_verified(self, schema: StructType | None = None) -> DataFrame:
        """Like ``read``, but first verify the size of each part and that all rows decode."""
        if not all(part.is_whole() for part in self._current_parts()):
            raise CorruptTableError(
                f"the files of {self} are not those that were written"
            )
        df = self.read(schema)
        try:
            df.write.format("noop").mode("append").save()
        except (Py4JJavaError, PySparkException) as error:
            raise CorruptTableError(f"{self} can't be read") from error
        return df

    def row_count(self) -> int:
        return self.read().count()

    def current_folders(self) -> list[str]:
        """Return the current data folders. Parts that no table references may be expired."""
        return [str(part.folder) for part in self._current_parts()]

    def replace(
        self, df: DataFrame, label: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows read back from the files.

        ``check`` validates the written rows before the commit and may raise to abort it.
        The write is skipped if the table already has a commit with this ``label``.
        """
        return self._write(df, "full", label, check)

    def replace_like(self, template: Table, df: DataFrame) -> DataFrame:
        """Equivalent to ``replace``, since all tables in a warehouse share the same layout."""
        return self.replace(df)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    ) -> DataFrame:
        """Like ``replace``, but align ``df`` to the table's schema and append it.

        To keep reads cheap, every ``appends_per_merge`` appends are compacted into one part.
        Appended rows are compacted at most once, and the last full write is never compacted.
        ``compact`` produces the compacted part's rows and may drop those the table doesn't need.
        """
        if not self.exists():
            return self.replace(df, label)
        schema = self._current_parts()[0].marker().schema
        written_df = self._write(align_to_schema(df, schema), "more", label, None)
        uncompacted_parts = takewhile(
            lambda part: part.mode == "more", reversed(self._current_parts())
        )
        if (
            len(append_folders := [part.folder for part in uncompacted_parts])
            >= self.appends_per_merge
        ):
            self._write(
                compact(self._load(append_folders, schema)), "merged", None, None
            )
        return written_df

    def written_as(self, label: str) -> DataFrame | None:
        """Return the rows of the write with this label, or None if it was never committed."""
        part = self._labelled(label)
        return None if part is None else self._load([part.folder], part.marker().schema)

    def has_label(self, label: str) -> bool:
        return self._labelled(label) is not None

    def rename(self, target: Table) -> None:
        self.folder.rename(target.folder)

    def point_at(self, other: Table, label: str | None = None) -> None:
        """Replace this table's contents with a zero-copy link to the current data of ``other``."""
        home = str(self.folder.parent)
        relative_paths = [
            posixpath.relpath(folder, home) for folder in other.current_folders()
        ]
        (self._next_part("link", label) / COMMIT_MARKER).create_text(
            json.dumps(relative_paths)
        )

    def can_switch_to(self, replacement: Table) -> bool:
        return self.file_format == replacement.file_format

    def take_over(self, replacement: Table) -> None:
        """Swap in the data of ``replacement`` with a single rename, which removes that table."""
        replacement.folder.rename(self._next_part("table", None))

    def _next_part(self, mode: str, label: str | None) -> SharedPath:
        number = 1 + max((part.number for part in self._parts()), default=0)
        suffix = f"-{validate_path_name(label)}" if label else ""
        return self.folder / f"{number:08d}-{mode}{suffix}"

    def _write(
        self, df: DataFrame, mode: str, label: str | None, check: Check | None
    ) -> DataFrame:
        if label and (existing_df := self.written_as(label)) is not None:
            return existing_df
        folder = self._next_part(mode, label)
        writer = df.write.options(**_FORMAT_OPTIONS[self.file_format])
        if self.file_format == "parquet":
            writer = writer.options(**parquet_compression_options(df.sparkSession))
        writer.save(str(folder), self.file_format)
        written_df = self._load([folder], df.schema)
        if check:
            check(written_df)
        marker = {"bytes": folder.size(), "schema": written_df.schema.jsonValue()}
        (folder / COMMIT_MARKER).create_text(json.dumps(marker))
        return written_df

    def _load(self, folders: list[SharedPath], schema: StructType) -> DataFrame:
        paths = [str(folder) for folder in folders]
        options = _FORMAT_OPTIONS[self.file_format]
        return self.folder.spark.read.load(paths, self.file_format, schema, **options)

    def _parts(self) -> list[_Part]:
        return [
            _Part(child, int(match["number"]), match["mode"], match["label"])
            for child in self.folder.children()
            if (match := _PART_NAME_PATTERN.fullmatch(child.name))
        ]

    def _labelled(self, label: str) -> _Part | None:
        # Swapping in another table resets the history, so ignore writes from before the swap.
        parts_since_swap = takewhile(
            lambda part: part.mode != "table", reversed(self._parts())
        )
        return next(
            (
                part
                for part in parts_since_swap
                if part.label == label and part.is_finished()
            ),
            None,
        )

    def _current_parts(
        self, last_part: _Part | None = None, home: SharedPath | None = None
    ) -> list[_Part]:
        appended_parts: list[_Part] = []
        seen_merged = False
        for part in reversed(self._parts()):
            is_superseded = seen_merged and part.mode == "more"
            if (
                is_superseded
                or (last_part and part.number > last_part.number)
                or not part.is_finished()
            ):
                continue
            if part.mode not in ("more", "merged"):
                return part.resolved(home or self.folder.parent) + appended_parts
            appended_parts.insert(0, part)
            seen_merged = seen_merged or part.mode == "merged"
        raise MissingTableError(f"{self} doesn't exist")


class Warehouse:
    """A folder of tables."""

    def __init__(self, spark: SparkSession, path: object):
        self.folder = SharedPath(spark, path)

    def table(self, name: str) -> Table:
        return Table(self.folder / validate_path_name(name))

    def create(self, name: str, df: DataFrame) -> Table:
        """Write ``df`` as the table ``name``."""
        table = self.table(name)
        table.replace(df)
        return table
