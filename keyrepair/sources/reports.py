"""Human-readable reports, written as sorted JSON Lines in files numbered in sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyrepair.scaling.ordering import number_rows_across_slices
from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import Table, validate_path_name

# Spark part file names contain the task number and a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*-c(\d+)\.json"


class ReportFolder:
    """A folder of reports, created on the first save."""

    def __init__(self, spark: SparkSession, path: object):
        self.folder = SharedPath(spark, path)

    def save(self, name: str, df: DataFrame, order_by: Sequence[Column | str]) -> str:
        """Write UTF-8 JSON, including null fields, replacing any existing report of that name.

        Returns the path of the output folder.
        """
        report = self._table(name)
        report.replace(df.orderBy(*order_by))
        return report.current_folders()[0]

    def load(self, name: str, schema: StructType) -> DataFrame | None:
        """Return the report with a leading ``position`` column in file order, or None if missing.

        An empty report returns no rows, and a corrupt one raises ``CorruptTableError``.
        """
        report = self._table(name)
        if not report.exists():
            return None
        file_number_cols = (
            F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group)
            .cast("long")
            .alias(col_name)
            for group, col_name in enumerate(["_task", "_file"], start=1)
        )
        lines_df = report.read_verified(schema).select(
            "*",
            *file_number_cols,
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
        )
        numbered_df = number_rows_across_slices(
            lines_df, ["_task", "_file", "_block"], ["_line"], "position"
        )
        return numbered_df.select("position", *schema.names)

    def _table(self, name: str) -> Table:
        return Table(self.folder / validate_path_name(name), "json")
