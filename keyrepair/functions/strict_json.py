"""Strict JSON validation. Spark's parser is too lenient to detect malformed responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value. The result is never null.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the
    text is parsed as the first of two array elements. The second is a sentinel: the text's own
    hash, which the text can't contain.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    elements = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def string_or_null(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    is_string = F.to_json(value).startswith('"')
    return F.when(is_string, F.variant_get(value, "$", "string"))
