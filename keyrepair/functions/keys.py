"""Column expressions for name and UUID keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# UUID formats that can be normalized. The first is the profile service's canonical format.
WELL_FORMED_UUID_PATTERN = r"\A[0-9a-f]{32}\z"
UNDASHED_UUID_PATTERN = r"\A\p{XDigit}{32}\z"
DASHED_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def all_not_null(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniformly distributed number between 0 and 1."""
    return hash_value / 2.0**64 + 0.5


def collation_key(column: str) -> Column:
    """Return a binary key that is equal exactly when values are equal under the column's collation.

    Spark joins collated strings on this key, but has no public function for it. Unicode collation
    keys can change between Spark versions, so don't persist them across an upgrade.
    """
    sql = SparkContext._jvm.org.apache.spark.sql
    converter = sql.classic.ExpressionUtils
    key = sql.catalyst.expressions.CollationKey(converter.expression(F.col(column)._jc))
    return Column(converter.column(key))


def classify_uuid_format(uuid: Column) -> Column:
    """Classify as ``missing``, ``well_formed``, ``upper_case``, ``dashed`` or ``invalid``."""
    return (
        F.when(uuid.isNull(), "missing")
        .when(uuid.rlike(WELL_FORMED_UUID_PATTERN), "well_formed")
        .when(uuid.rlike(UNDASHED_UUID_PATTERN), "upper_case")
        .when(uuid.rlike(DASHED_UUID_PATTERN), "dashed")
        .otherwise("invalid")
    )


def normalize_uuid(uuid: Column) -> Column:
    """Normalize a UUID to 32 lowercase hex digits, or return null if it is invalid."""
    is_valid = uuid.rlike(UNDASHED_UUID_PATTERN) | uuid.rlike(DASHED_UUID_PATTERN)
    return F.when(is_valid, F.lower(F.replace(uuid, F.lit("-"))))


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def strip_accents(text: Column) -> Column:
    """Apply NFD normalization (in pandas, as Spark lacks it) and remove nonspacing marks."""

    @F.pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    return F.regexp_replace(decompose(text), r"\p{Mn}", "")
