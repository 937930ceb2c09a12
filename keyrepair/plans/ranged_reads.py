"""Plan a range-partitioned read and verify that it neither skips nor duplicates rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from keyrepair.errors import CountMismatchError
from keyrepair.sources.readers import RANGE_NO_COL, Source
from keyrepair.sources.schemas import BIGINT, columns

RANGE_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        RANGE_NO_COL: pa.int32(),
        "low_id": pa.int64(),
        "high_id": pa.int64(),
        "row_count": pa.int64(),
    }
)


def checked_ranges(
    source: Source, table: str, count: int, id_column: str = "id"
) -> DataFrame:
    """Return one ``RANGE_SCHEMA`` row for each of at most ``count`` balanced id ranges.

    The ranges are validated by reading the table through them: each must return its expected row
    count. Concurrent writes to the table can also fail this check.
    """
    schema = columns(**{id_column: BIGINT})
    ranges = dict(enumerate(source.id_ranges(table, schema, count), start=1))
    df = source.read_ranges(table, schema, list(ranges.values()))
    actual_counts = dict(df.groupBy(RANGE_NO_COL).count().collect())
    if actual_counts != {
        range_no: id_range.rows
        for range_no, id_range in ranges.items()
        if id_range.rows
    }:
        raise CountMismatchError(
            f"the ranges of {table} don't deliver the rows that were counted"
        )
    records = [
        (table, range_no, id_range.low, id_range.high, id_range.rows)
        for range_no, id_range in ranges.items()
    ]
    return df.sparkSession.createDataFrame(
        pa.table(list(zip(*records)), schema=RANGE_SCHEMA)
    )
