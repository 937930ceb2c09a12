"""Split an ID column into ranges with similar row counts, regardless of skew.

Equal-width ranges handle gaps and outliers poorly, and Spark's percentiles round 64-bit IDs to
doubles. Instead, this builds a histogram and repeatedly subdivides oversized buckets. The counts
use plain SQL that a database can answer from its index without transferring table rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from keyrepair.errors import SchemaMismatchError

# A range exceeds its target size by at most one bucket: 1/N of that size, or a single ID's rows.
BUCKETS_PER_RANGE = 8
MIN_FAN_OUT = 64
# Limits the length of each SQL statement.
BUCKETS_PER_STATEMENT = 64

RunSql = Callable[[str], Sequence[Sequence]]


@dataclass(frozen=True)
class IdRange:
    """The ID range ``[low, high)``, where None is unbounded. The first range includes null IDs."""

    low: int | None
    high: int | None
    rows: int

    def predicate(self, column: str) -> str:
        if self.low is None:
            return (
                "1 = 1"
                if self.high is None
                else f"({column} < {self.high} OR {column} IS NULL)"
            )
        upper_clause = "" if self.high is None else f" AND {column} < {self.high}"
        return f"({column} >= {self.low}{upper_clause})"


@dataclass(frozen=True, order=True)
class _HistogramBucket:
    """A bucket's minimum ID (``first``), maximum ID (``last``) and row count (``rows``)."""

    first: int
    last: int
    rows: int


def compute_balanced_ranges(
    run_sql: RunSql, table: str, column: str, max_ranges: int
) -> list[IdRange]:
    """Return up to ``max_ranges`` disjoint ranges covering all possible IDs, with exact row counts.

    No range is empty, except the single range of an empty table. Most tables need two or three
    queries; each additional query narrows oversized buckets by a factor of ``MIN_FAN_OUT`` or more.
    """
    if max_ranges < 1:
        raise ValueError("at least one range is needed")
    stats_sql = (
        f"MIN({column}) AS first_id, MAX({column}) AS last_id, COUNT({column}) AS ids"
    )
    ((min_id, max_id, id_count, row_count),) = run_sql(
        f"SELECT {stats_sql}, COUNT(*) AS all_rows FROM {table}"
    )
    if not id_count:
        return [IdRange(None, None, int(row_count))]
    if min_id < -(2**63) or max_id >= 2**63:
        raise SchemaMismatchError(f"{table}.{column} has values that don't fit 64 bits")

    max_bucket_rows = int(id_count) / max_ranges / BUCKETS_PER_RANGE
    buckets = {_HistogramBucket(int(min_id), int(max_id), int(id_count))}
    while oversized := [
        bucket
        for bucket in buckets
        if bucket.rows > max_bucket_rows and bucket.first < bucket.last
    ]:
        to_split = sorted(oversized)[:BUCKETS_PER_STATEMENT]
        subquery = _split_buckets_sql(table, column, to_split, max_bucket_rows)
        sub_bucket_stats = run_sql(
            f"SELECT {stats_sql} FROM ({subquery}) numbered GROUP BY cell"
        )
        buckets = buckets.difference(to_split).union(
            _HistogramBucket(*map(int, row)) for row in sub_bucket_stats
        )
    return _merge_buckets(sorted(buckets), max_ranges, nulls=int(row_count - id_count))


def _split_buckets_sql(
    table: str, column: str, buckets: list[_HistogramBucket], max_bucket_rows: float
) -> str:
    """Build a query that assigns a sub-bucket index to each ID in ``buckets``.

    The index only has to be monotonic in the ID, so database-specific rounding doesn't matter.
    """
    cases, predicates, base_index = [], [], 0
    for bucket in buckets:
        fan_out = max(MIN_FAN_OUT, math.ceil(4 * bucket.rows / max_bucket_rows))
        width = (bucket.last - bucket.first) // fan_out + 1
        # Cast to decimal so the offset can't overflow, even if the bucket spans all 64-bit IDs.
        offset_sql = f"CAST({column} AS DECIMAL(20, 0)) - ({bucket.first})"
        index_sql = f"{base_index} + FLOOR(({offset_sql}) / {width})"
        base_index += fan_out + 1
        cases.append(f"WHEN {column} <= {bucket.last} THEN {index_sql}")
        predicates.append(f"{column} BETWEEN {bucket.first} AND {bucket.last}")
    case_sql = f"CASE {' '.join(cases)} END"
    return f"SELECT {column}, {case_sql} AS cell FROM {table} WHERE {' OR '.join(predicates)}"


def _merge_buckets(
    buckets: list[_HistogramBucket], max_ranges: int, nulls: int
) -> list[IdRange]:
    """Merge adjacent buckets into ranges, grouping them by the quantile of their first row."""
    *row_offsets, total_rows = accumulate(
        (bucket.rows for bucket in buckets), initial=0
    )
    by_quantile = groupby(
        zip(row_offsets, buckets), lambda pair: pair[0] * max_ranges // total_rows
    )
    bucket_groups = [[bucket for _, bucket in pairs] for _, pairs in by_quantile]
    boundaries = [group[0].first for group in bucket_groups[1:]]
    row_counts = [sum(bucket.rows for bucket in group) for group in bucket_groups] or [
        0
    ]
    row_counts[0] += nulls
    return list(map(IdRange, [None, *boundaries], [*boundaries, None], row_counts))
