"""Exact top-k inner product search within score windows, over Parquet blocks with zone maps.

Vectors are written in Hilbert curve order with one column per dimension. Each row group (block)
therefore holds nearby vectors, and its Parquet min/max statistics form a bounding box. Interval
arithmetic on that box bounds a query's inner product with any vector in the block. A block is read
only for windows that overlap those bounds and whose top-k results it could still improve.

Each task processes (index file, query file) pairs, so candidate vectors are never shuffled.
Tasks open the files through PyArrow, which must be able to read ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyrepair.llm.hilbert import hilbert_keys
from keyrepair.llm.texts import to_binary_array
from keyrepair.scaling.scratch import materialize

CURVE_BITS = 4
PAIRS_PER_TASK = 8
MAX_TASKS = 1_000_000
MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)
# Column positions in a block: id, label, then one column per dimension.
_ID, _LABEL, _FIRST_DIMENSION = range(3)


@dataclass(frozen=True)
class IndexConfig:
    """Size limits that bound per-task memory and run time. They do not affect results."""

    block_rows: int = 1024
    file_rows: int = 1 << 20
    task_probes: int = 1024


@dataclass(frozen=True)
class VectorIndex:
    files: list[str]
    dimensions: int
    layout: IndexConfig

    @classmethod
    def build(
        cls, points: DataFrame, config: IndexConfig = IndexConfig()
    ) -> VectorIndex:
        """Build an index from ``vec_id, label, vector`` rows of non-null 64-bit integers.

        Shorter vectors are zero-padded to the longest length. Raises ``ValueError`` if inner
        products could overflow 64 bits.
        """
        num_rows, lows, highs = _compute_count_and_bounds(points)
        if sum(max(-low, high) ** 2 for low, high in zip(lows, highs)) > MAX_SCORE:
            raise ValueError("the vectors are too long for their scores to fit 64 bits")
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        components = (
            f"coalesce(get(vector, {i}), 0) AS x{i}" for i in range(len(lows))
        )
        sorted_points = (
            points.withColumn(
                "place", _space_filling_curve_key(np.array(lows), np.array(highs))
            )
            .repartitionByRange(
                max(parallelism, math.ceil(num_rows / config.file_rows)),
                "place",
                "vec_id",
            )
            .sortWithinPartitions("place", "vec_id")
            .selectExpr("vec_id", "label", *components)
        )
        materialized = materialize(
            sorted_points, {"parquet.block.row.count.limit": config.block_rows}
        )
        return cls(sorted(materialized.rows.inputFiles()), len(lows), config)

    def in_batches(self, queries: DataFrame, count: int) -> DataFrame:
        """Repartition ``count`` queries into as few partitions as ``task_probes`` allows."""
        return queries.repartition(count // self.layout.task_probes + 1)

    def search(self, queries: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return ``window, rank, vec_id, score`` for the top ``count`` points in each window.

        Each query has ``vec_id, label, vector`` and a ``windows`` array. Windows are unique
        structs whose fields include the ``low`` and ``high`` bounds of a score range. With
        ``same_label``, candidates must have the query's label and a different id; otherwise they
        must have a different label. Results are ranked by descending score, then ascending id.
        Every query partition is paired with every index file, so apply ``in_batches`` first.
        """
        write_options = {"maxRecordsPerFile": self.layout.task_probes}
        queries = materialize(queries, write_options).rows
        query_files = sorted(queries.inputFiles())
        index_files = self.files
        window_type = queries.schema["windows"].dataType.elementType
        schema = (
            StructType()
            .add("window", window_type)
            .add("vec_id", "long")
            .add("score", "long")
        )
        arrow_schema = to_arrow_schema(schema)
        dimensions = self.dimensions

        def scan_file_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair_id in (
                pair_id for batch in batches for pair_id in batch["id"].to_pylist()
            ):
                index_file_id, query_file_id = divmod(pair_id, len(query_files))
                with _open_parquet_file(query_files[query_file_id]) as file:
                    query_table = file.read(use_threads=False)
                search = TopKSearch(query_table, dimensions, count, same_label)
                with _open_parquet_file(index_files[index_file_id]) as file:
                    search.scan(file)
                yield search.found().cast(arrow_schema)

        spark = queries.sparkSession
        num_pairs = len(query_files) * len(index_files)
        num_tasks = max(
            spark.sparkContext.defaultParallelism, num_pairs // PAIRS_PER_TASK
        )
        rank_spec = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
        return (
            spark.range(
                0, num_pairs, numPartitions=min(num_pairs, num_tasks, MAX_TASKS)
            )
            .mapInArrow(scan_file_pairs, schema)
            .withColumn("rank", F.row_number().over(rank_spec))
            .where(F.col("rank") <= count)
        )


class TopKSearch:
    """Tracks the running top-k points for each score window in a batch of queries."""

    def __init__(
        self, queries: pa.Table, dimensions: int, count: int, same_label: bool
    ):
        self._ids, self._labels = (
            queries[name].to_numpy() for name in ("vec_id", "label")
        )
        self._vectors = _as_matrix(queries["vector"].combine_chunks(), dimensions)
        self._same_label = same_label
        windows = queries["windows"].combine_chunks()
        self._windows = windows.flatten()
        self._probe = windows.value_parent_indices().to_numpy()
        self._low, self._high = (
            self._windows.field(bound).to_numpy() for bound in ("low", "high")
        )
        self._best_scores = np.full((len(self._windows), count), NO_SCORE)
        self._best_ids = np.zeros_like(self._best_scores)

    def scan(self, file: pq.ParquetFile) -> None:
        """Scan blocks by descending mean upper bound, pruning any that cannot improve a result."""
        if not file.metadata.num_rows or not len(self._windows):
            return
        lows, highs = _read_zone_maps(file.metadata)
        lower_bounds, upper_bounds = score_bounds(
            self._vectors, lows[:, _FIRST_DIMENSION:], highs[:, _FIRST_DIMENSION:]
        )
        labels = self._labels[self._probe]
        for block in np.argsort(-upper_bounds.mean(axis=0)).tolist():
            min_label = lows[block, _LABEL]
            max_label = highs[block, _LABEL]
            label_in_range = (min_label <= labels) & (labels <= max_label)
            may_match = (
                label_in_range
                if self._same_label
                else ~label_in_range | (min_label < max_label)
            )
            thresholds = np.maximum(self._low, self._best_scores[:, -1])
            min_scores = np.maximum(thresholds, lower_bounds[self._probe, block])
            max_scores = np.minimum(self._high, upper_bounds[self._probe, block])
            if len(
                window_ids := np.flatnonzero(may_match & (min_scores <= max_scores))
            ):
                self._offer(
                    file.read_row_group(block, use_threads=False),
                    window_ids,
                    thresholds[window_ids],
                )

    def found(self) -> pa.RecordBatch:
        window_ids, _ = hits = np.nonzero(self._best_scores >= self._low[:, None])
        columns = [
            self._windows.take(window_ids),
            self._best_ids[hits],
            self._best_scores[hits],
        ]
        return pa.record_batch(columns, ["window", "vec_id", "score"])

    def _offer(
        self, block: pa.Table, window_ids: np.ndarray, thresholds: np.ndarray
    ) -> None:
        # Sort by id so that argmax breaks score ties in favor of the smallest id.
        columns = np.array(
            [column.to_numpy() for column in block.sort_by("vec_id").columns]
        )
        query_indices, inverse = np.unique(self._probe[window_ids], return_inverse=True)
        scores = _inner_products(
            self._vectors[query_indices], columns[_FIRST_DIMENSION:].T
        )
        excluded = (
            columns[_LABEL] == self._labels[query_indices, None]
        ) != self._same_label
        if self._same_label:
            excluded |= columns[_ID] == self._ids[query_indices, None]
        np.putmask(scores, excluded, NO_SCORE)

        may_improve = scores.max(axis=1)[inverse] >= thresholds
        window_ids = window_ids[may_improve]
        scores = scores[inverse[may_improve]]
        np.putmask(scores, scores > self._high[window_ids, None], NO_SCORE)
        count = self._best_scores.shape[1]
        row_indices = np.arange(len(window_ids))
        all_scores = [self._best_scores[window_ids]]
        all_ids = [self._best_ids[window_ids]]
        for _ in range(count):
            max_indices = scores.argmax(axis=1)
            all_scores.append(scores[row_indices, max_indices])
            all_ids.append(columns[_ID, max_indices])
            scores[row_indices, max_indices] = NO_SCORE
        all_scores = np.column_stack(all_scores)
        all_ids = np.column_stack(all_ids)
        top_k = row_indices[:, None], np.lexsort((all_ids, ~all_scores))[:, :count]
        self._best_scores[window_ids], self._best_ids[window_ids] = (
            all_scores[top_k],
            all_ids[top_k],
        )


def score_bounds(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max inner product over each bounding box, indexed ``[vector, box]``."""
    split_by_sign = np.hstack([np.maximum(vectors, 0), np.minimum(vectors, 0)])
    lower_bounds = _inner_products(split_by_sign, np.hstack([lows, highs]))
    return lower_bounds, _inner_products(split_by_sign, np.hstack([highs, lows]))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster floats if no partial sum can exceed 2**53."""
    if np.abs(left).max(axis=0) @ np.abs(right).max(axis=0).astype(float) < 2**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _read_zone_maps(metadata: pq.FileMetaData) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max column statistics, indexed ``[block, column]``."""
    blocks = map(metadata.row_group, range(metadata.num_row_groups))
    column_stats = [
        block.column(i).statistics
        for block in blocks
        for i in range(metadata.num_columns)
    ]
    bounds = np.array(
        [(stats.min_raw, stats.max_raw) for stats in column_stats], np.int64
    )
    lows, highs = bounds.T.reshape(2, -1, metadata.num_columns)
    return lows, highs


def _compute_count_and_bounds(points: DataFrame) -> tuple[int, list[int], list[int]]:
    """Return the point count and the per-dimension min and max, widened to include zero."""
    components = points.select(F.posexplode("vector").alias("dimension", "x"))
    stats = (
        components.groupBy("dimension")
        .agg(F.count("*"), F.min("x"), F.max("x"))
        .collect()
    )
    _, counts, lows, highs = zip(*sorted(stats or [(0, 0, 0, 0)]))
    return counts[0], [min(low, 0) for low in lows], [max(high, 0) for high in highs]


def _space_filling_curve_key(lows: np.ndarray, highs: np.ndarray) -> Column:
    @F.arrow_udf("binary")
    def compute_hilbert_key(vectors: pa.Array) -> pa.Array:
        cells = (_as_matrix(vectors, len(lows)) - lows << CURVE_BITS) // (
            highs - lows + 1
        )
        keys = hilbert_keys(cells, CURVE_BITS)
        return to_binary_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    return compute_hilbert_key("vector")


def _as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _open_parquet_file(uri: str) -> pq.ParquetFile:
    file_system, path = fs.FileSystem.from_uri(uri)
    return pq.ParquetFile(path, filesystem=file_system)
