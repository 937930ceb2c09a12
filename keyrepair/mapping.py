"""The mapping table being audited: a row id and two keys that should map one-to-one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyrepair.scaling.joins import broadcast_if_small, lookup_join

KeyNormalizer = Callable[[Column], Column]


@dataclass(frozen=True)
class KeySide:
    """One of the two keys. ``kind`` names its raw column and ``key`` its normalized column."""

    kind: str
    key: str
    partner: str
    partner_key: str


NAME = KeySide(kind="name", key="name_key", partner="uuid", partner_key="uuid_key")
UUID = KeySide(kind="uuid", key="uuid_key", partner="name", partner_key="name_key")
SIDES = (NAME, UUID)
PAIR_KEYS = (NAME.key, UUID.key)
KIND_AND_KEY = ["kind", "key_value"]


@dataclass(frozen=True)
class MappingSpec:
    """Column names for the id and the two keys, and the key normalization function.

    ``fold`` emulates the database collation: string keys are equal if they normalize to the same
    value. Keys of other types are compared as is.
    """

    id: str = "id"
    name: str = "name"
    uuid: str = "uuid"
    fold: KeyNormalizer = F.lower


DEFAULT_SPEC = MappingSpec()


class Mapping:
    """A mapping table. Its ids must be unique and non-null.

    Operators work on ``rows``, a narrow projection that aliases the keys to ``name`` and ``uuid``
    regardless of their source names. Other columns are only involved when filtering whole rows.
    ``hot_groups`` holds statistics for the largest groups, if saved by ``with_hot_groups``.
    """

    def __init__(
        self,
        table: DataFrame,
        spec: MappingSpec = DEFAULT_SPEC,
        hot_groups: DataFrame | None = None,
    ):
        self.table = table
        self.spec = spec
        self.hot_groups = hot_groups

    @cached_property
    def rows(self) -> DataFrame:
        """The raw ``id, name, uuid`` columns and the normalized keys ``name_key, uuid_key``."""
        return self.rows_with()

    def rows_with(self, *columns: str) -> DataFrame:
        """Return ``rows`` with additional columns from the source table."""
        return self.table.select(
            F.col(self.spec.id).cast("long").alias("id"),
            self._spelling(self.spec.name).alias("name"),
            self._spelling(self.spec.uuid).alias("uuid"),
            self._folded(self.spec.name).alias(NAME.key),
            self._folded(self.spec.uuid).alias(UUID.key),
            *columns,
        )

    def attach(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``lookup`` (one row per key) to ``df``, which must derive from ``self.rows``."""
        return lookup_join(df, lookup, keys, how, sample_from=self.rows)

    def like(self, table: DataFrame) -> Mapping:
        """Wrap another table using the same column names and collation."""
        return Mapping(table, self.spec)

    def complete(self) -> Mapping:
        """Return a mapping of the rows where both keys are non-null."""
        has_both_keys = (
            F.col(self.spec.name).isNotNull() & F.col(self.spec.uuid).isNotNull()
        )
        return self.like(self.table.filter(has_both_keys))

    def only(self, ids: DataFrame) -> DataFrame:
        """Return the source rows whose id is in the ``id`` column of ``ids``."""
        return self.join_by_id(ids.select("id"), "left_semi")

    def without(self, ids: DataFrame) -> DataFrame:
        """Return the source rows whose id is not in the ``id`` column of ``ids``."""
        return self.join_by_id(ids.select("id"), "left_anti")

    def join_by_id(self, lookup: DataFrame, how: str) -> DataFrame:
        """Join the source table to ``lookup``, which must have one row per ``id``."""
        lookup = broadcast_if_small(lookup.withColumnRenamed("id", "_row_id"))
        return self.table.join(
            lookup, F.col(self.spec.id) == F.col("_row_id"), how
        ).drop("_row_id")

    def to_stored_names(self, df: DataFrame) -> DataFrame:
        """Rename ``id, name, uuid`` to the source table's column names."""
        source_names = {
            "id": self.spec.id,
            "name": self.spec.name,
            "uuid": self.spec.uuid,
        }
        return df.toDF(*(source_names.get(column, column) for column in df.columns))

    def _is_text(self, column: str) -> bool:
        return isinstance(self.table.schema[column].dataType, StringType)

    def _spelling(self, column: str) -> Column:
        # The cast drops any column collation so that raw values are compared exactly.
        return (
            F.col(column).cast(StringType()) if self._is_text(column) else F.col(column)
        )

    def _folded(self, column: str) -> Column:
        raw_key = self._spelling(column)
        return self.spec.fold(raw_key) if self._is_text(column) else raw_key


def unpivot_normalized_keys(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Unpivot to one row per normalized key: ``kind, key_value, partner`` and ``extra_columns``.

    Null keys are dropped. Unpivoting lets both keys share a single scan and shuffle.
    """
    unpivoted = _unpivot_keys(df, NAME.key, UUID.key, extra_columns)
    return unpivoted.filter(F.col("key_value").isNotNull())


def unpivot_raw_keys(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Like ``unpivot_normalized_keys``, but use the raw keys and keep nulls."""
    return _unpivot_keys(df, NAME.kind, UUID.kind, extra_columns)


def _unpivot_keys(
    df: DataFrame,
    name_column: str,
    uuid_column: str,
    extra_columns: Sequence[Column | str],
) -> DataFrame:
    def cast_to_string(column: str) -> Column:
        is_string = isinstance(df.schema[column].dataType, StringType)
        return F.col(column) if is_string else F.col(column).cast("string")

    name = cast_to_string(name_column)
    uuid = cast_to_string(uuid_column)
    is_name = F.col("kind") == NAME.kind
    return df.withColumn("kind", F.explode(F.lit([NAME.kind, UUID.kind]))).select(
        "kind",
        F.when(is_name, name).otherwise(uuid).alias("key_value"),
        F.when(is_name, uuid).otherwise(name).alias("partner"),
        *extra_columns,
    )
