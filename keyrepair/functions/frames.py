"""Helpers for combining multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def tagged_union(tag_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``tag_col`` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(tag_col), "*") for label, df in dfs.items()
    )


def count_rows_per_frame(
    dfs: dict[str, DataFrame], label_col: str, count_col: str
) -> DataFrame:
    """Return each DataFrame's row count as ``label_col, count_col``, including empty ones."""
    tagged = tagged_union(label_col, {name: df.select() for name, df in dfs.items()})
    counts = tagged.agg(
        *(F.count_if(F.col(label_col) == name).alias(name) for name in dfs)
    )
    return counts.unpivot([], list(dfs), label_col, count_col)
