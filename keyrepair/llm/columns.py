"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def row_join_key() -> Column:
    """Return a non-null join key that matches only rows with the same ID and text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def deterministic_random(*columns: str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(F.lit("draw"), *columns), F.lit(2**52)) / 2**52
