"""Read results saved as JSON documents of any size, one document per file.

Each document is split into parts, and each part is wrapped in brackets to form a small document
with the same schema. The original is valid if and only if every wrapped part is valid and none has
an empty entry at a split point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from keyrepair.functions.strict_json import is_valid_json
from keyrepair.scaling.joins import broadcast_if_small
from keyrepair.scaling.ordering import latest_per_key
from keyrepair.scaling.scratch import LARGE_ROW_WRITE_OPTIONS, materialize
from keyrepair.sources.json_parts import CHUNK_BYTES, read_parts
from keyrepair.sources.schemas import BIGINT, PROFILES, TEXT


def read_saved_lookups(
    spark: SparkSession, path: object, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read JSON objects that map each key to a profile or null.

    Returns ``key_value, found, profile_uuid, profile_name``. Keys are deduplicated by keeping the
    last entry in the most recently modified file.
    """
    order_cols = ["saved_at", "file", "part", "place"]
    members = F.posexplode(_parse_part("{", "}", MapType(TEXT, PROFILES)))
    entries_df = read_parts(spark, path, 1, chunk_bytes).select(
        *order_cols[:-1], members.alias("place", "key_value", "profile")
    )
    profile = F.col("profile")
    validated_uuid = _raise_unless_valid(
        profile["uuid"], profile.isNull() | profile["uuid"].isNotNull()
    )
    lookups_df = entries_df.select(
        "key_value",
        profile.isNotNull().alias("found"),
        validated_uuid.alias("profile_uuid"),
        profile["name"].alias("profile_name"),
        *order_cols,
    )
    return latest_per_key(lookups_df, ["key_value"], order_cols).drop(*order_cols)


def read_saved_ids(
    spark: SparkSession, path: object, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read JSON arrays of integers, such as a deletion plan, into an ``id`` column."""
    return _parse_elements(read_parts(spark, path, 1, chunk_bytes), BIGINT).toDF("id")


def read_saved_rows(
    spark: SparkSession,
    path: object,
    schema: StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read JSON arrays of objects as one row per object. Missing fields are null."""
    return _parse_elements(read_parts(spark, path, 1, chunk_bytes), schema).select(
        "element.*"
    )


def read_saved_lists(
    spark: SparkSession, path: object, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read JSON objects whose values are arrays of nullable strings as ``list, key_value`` rows."""
    parsed_lists = _parse_part('{"":[', "]}", MapType(TEXT, ArrayType(TEXT)))
    members_df = read_parts(spark, path, 2, chunk_bytes).select(
        "file", "part", F.posexplode(parsed_lists).alias("place", "name", "elements")
    )
    parts_df = materialize(members_df, LARGE_ROW_WRITE_OPTIONS).rows
    # Forward-fill the list name into parts that start in the middle of a list.
    is_continuation = (F.col("part") > 1) & (F.col("place") == 0)
    running_window = Window.partitionBy("file").orderBy("part", "place")
    list_name = F.last(F.when(~is_continuation, F.col("name")), ignorenulls=True).over(
        running_window
    )
    names_df = materialize(
        parts_df.select("file", "part", "place", list_name.alias("list"))
    ).rows
    named_parts_df = parts_df.join(
        broadcast_if_small(names_df), ["file", "part", "place"]
    )
    return named_parts_df.select("list", F.explode("elements").alias("key_value"))


def _parse_elements(parts_df: DataFrame, element_type: DataType) -> DataFrame:
    exploded = F.explode(_parse_part("[", "]", ArrayType(element_type))).alias(
        "element"
    )
    validated_element = _raise_unless_valid(F.col("element"), F.isnotnull("element"))
    return parts_df.select("file", exploded).select(validated_element.alias("element"))


def _parse_part(prefix: str, suffix: str, data_type: DataType) -> Column:
    """Parse a part as ``data_type``. The expression fails on evaluation if the part is corrupt."""
    text = F.col("text")
    has_previous = F.col("part") > 1
    has_next = F.col("part") < F.col("parts")
    wrapped_json = F.concat_ws(
        "", F.when(has_previous, prefix), text, F.when(has_next, suffix)
    )
    has_stray_comma = (has_previous & text.rlike(r"\A\s*([\]}]|\z)")) | (
        has_next & text.rlike(r"[\[{]\s*\z")
    )
    is_valid = (
        wrapped_json.rlike(rf"\A\s*\{prefix[0]}")
        & ~has_stray_comma
        & F.is_valid_utf8(text)
        & is_valid_json(wrapped_json)
    )
    return F.from_json(
        _raise_unless_valid(wrapped_json, is_valid), data_type, {"mode": "FAILFAST"}
    )


def _raise_unless_valid(value: Column, is_valid: Column) -> Column:
    error_message = F.concat(F.lit("corrupt document: "), F.col("file"))
    return F.when(is_valid, value).otherwise(F.raise_error(error_message))
