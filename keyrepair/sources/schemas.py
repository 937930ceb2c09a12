"""Required schemas for each type of input. Extra columns are passed through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from keyrepair.errors import SchemaMismatchError

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
INSTANT = TimestampType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


MAPPING = columns(id=BIGINT, name=TEXT, uuid=TEXT, created_at=INSTANT, origin=TEXT)
PLAYERS = columns(player_id=BIGINT, account_id=BIGINT, name=TEXT, updated_at=INSTANT)
PROFILES = columns(uuid=TEXT, name=TEXT)
WRITES = columns(
    write_id=BIGINT,
    batch_id=BIGINT,
    op=TEXT,
    id=BIGINT,
    name=TEXT,
    uuid=TEXT,
    written_at=INSTANT,
    received_at=INSTANT,
)
RESPONSES = columns(
    request_id=BIGINT,
    kind=TEXT,
    lookup_key=TEXT,
    status=INT,
    body=TEXT,
    requested_at=INSTANT,
    latency_ms=INT,
)
REVIEWS = columns(review_id=BIGINT, id=BIGINT, verdict=TEXT, reviewed_at=INSTANT)
API_CALLS = columns(
    call_id=BIGINT, kind=TEXT, name=TEXT, uuid=TEXT, lookup_key=TEXT, called_at=INSTANT
)
NAME_REVIEWS = columns(review_id=BIGINT, name=TEXT, verdict=TEXT, reviewed_at=INSTANT)
IDS = columns(id=BIGINT)

# Stored types that can be cast losslessly to each declared type.
_COMPATIBLE_TYPES = {
    BIGINT: (IntegerType, ShortType, ByteType),
    INT: (ShortType, ByteType),
    TEXT: (StringType,),
    INSTANT: (TimestampNTZType,),
}


def conform_schema(
    stored_schema: StructType, declared_schema: StructType, table: str
) -> StructType:
    """Apply the declared types to the stored schema; raise on a missing or incompatible column."""
    types = {field.name: field.dataType for field in stored_schema}
    for field in declared_schema:
        if field.name not in types:
            raise SchemaMismatchError(f"{table} has no column {field.name}")
        source_type = types[field.name]
        target_type = field.dataType
        is_lossless = source_type == target_type or isinstance(
            source_type, _COMPATIBLE_TYPES.get(target_type, ())
        )
        if not is_lossless and not _may_overflow(source_type, target_type):
            raise SchemaMismatchError(
                f"{table}.{field.name} is {source_type.simpleString()}, not {target_type.simpleString()}"
            )
        types[field.name] = target_type
    return columns(**types)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with null.

    A scale-0 decimal that overflows its 64-bit column fails the job, regardless of ANSI mode.
    """
    types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        value = df[field.name] if field.name in types else F.lit(None)
        if _may_overflow(types.get(field.name), field.dataType):
            overflows = value.isNotNull() & value.try_cast(BIGINT).isNull()
            error_message = F.concat(
                F.lit(f"{field.name} doesn't fit 64 bits: "), value.cast(TEXT)
            )
            value = F.when(overflows, F.raise_error(error_message)).otherwise(value)
        return value.cast(field.dataType).alias(field.name)

    return df.select([cast_field(field) for field in schema])


def _may_overflow(source_type: DataType | None, target_type: DataType) -> bool:
    """Return True for a cast from a scale-0 decimal to BIGINT.

    Databases report unsigned 64-bit integers as scale-0 decimals.
    """
    return (
        target_type == BIGINT
        and isinstance(source_type, DecimalType)
        and source_type.scale == 0
    )
