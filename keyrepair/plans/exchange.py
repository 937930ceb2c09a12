"""Export and import precheck results as a folder of JSON documents, as single-machine tools use.

This lets a cluster run the precheck and leave the migration to a tool running next to the
database, or load the results of such a tool.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrepair.authority.lookups import has_profile
from keyrepair.errors import CorruptTableError
from keyrepair.functions.frames import union_all
from keyrepair.mapping import NAME, UUID
from keyrepair.plans.export import report_sort_keys
from keyrepair.plans.precheck import Precheck
from keyrepair.plans.saved_plan import PLAN_STAGE
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources import documents
from keyrepair.sources.document_writer import (
    elements,
    object_members,
    archive_document,
    write_document,
)
from keyrepair.sources.files import SharedPath
from keyrepair.sources.schemas import BIGINT, TEXT, align_to_schema, columns
from keyrepair.sources.tables import TableStore

# Folder layout: maps each document name to the precheck stage it contains.
PLAN = "ids_to_delete"
AFFECTED = "affected_uuids_names"
DOCUMENT_STAGES = {
    "duplicates": "duplicates",
    "uuid_conflicts": "by_name",
    "name_conflicts": "by_uuid",
    AFFECTED: "affected",
    "dangling_uuids": "orphans",
    "case_inconsistent_names": "case_drift",
    "uuid2profile": "uuid_answers",
    "name2profile": "name_answers",
    PLAN: PLAN_STAGE,
}
# Schemas of the documents that are arrays of objects, and field names of the affected-key lists.
DOCUMENT_SCHEMAS = {
    "duplicates": columns(id=BIGINT, uuid=TEXT, name=TEXT, count=BIGINT),
    "uuid_conflicts": columns(
        id=BIGINT, name=TEXT, uuid=TEXT, count=BIGINT, unique_count=BIGINT
    ),
    "name_conflicts": columns(
        id=BIGINT, uuid=TEXT, name=TEXT, count=BIGINT, unique_count=BIGINT
    ),
    "dangling_uuids": columns(id=BIGINT, uuid=TEXT, name=TEXT),
    "case_inconsistent_names": columns(name1=TEXT, name2=TEXT),
}
KEY_LIST_FIELDS = {UUID.kind: "affectedUuids", NAME.kind: "affectedNames"}

ENTRY_SCHEMA = columns(
    section=TEXT,
    key_value=TEXT,
    id=BIGINT,
    name=TEXT,
    uuid=TEXT,
    count=BIGINT,
    unique_count=BIGINT,
)
_ENTRY_COLUMN_RENAMES = {
    "list": "section",
    "name1": "key_value",
    "name2": "name",
    "profile_name": "name",
    "profile_uuid": "uuid",
}
_CORRUPTION_ERROR_MARKERS = ("corrupt document", "MALFORMED_RECORD")


def export_documents(precheck: Precheck, folder: SharedPath) -> list[str]:
    """Write each saved precheck stage as a document and return the document names.

    All documents from an earlier export are archived. The plan is archived first and written last,
    so the folder never holds a plan that is inconsistent with its reports. The format can't
    represent a name with several profiles; if there is one, the name lookups are omitted.
    """
    sort_keys = report_sort_keys(precheck.installation.spec.fold)
    stage_dfs = {
        name: table.read().orderBy(sort_keys[stage])
        for name, stage in DOCUMENT_STAGES.items()
        if (table := precheck.stages.table(stage)).exists()
    }
    if (
        "name2profile" in stage_dfs
        and not stage_dfs["name2profile"].filter("matches > 1").isEmpty()
    ):
        del stage_dfs["name2profile"]

    def export_document(name: str) -> None:
        write_document(
            _document_path(folder, name), *_build_document_parts(name, stage_dfs[name])
        )

    for name in reversed(DOCUMENT_STAGES):
        archive_document(_document_path(folder, name))
    run_concurrently(
        folder.spark,
        *(partial(export_document, name) for name in stage_dfs if name != PLAN),
    )
    if PLAN in stage_dfs:
        export_document(PLAN)
    return list(stage_dfs)


def load_document(folder: SharedPath, name: str) -> DataFrame | None:
    """Load a document listed in ``DOCUMENT_STAGES``, or return None if it is missing.

    The document may have been written by any tool. An empty document yields no rows, and a corrupt
    one raises ``CorruptTableError``.
    """
    path = _document_path(folder, name)
    if not path.exists():
        return None
    try:
        return materialize(_reader(name)(folder.spark, path)).rows
    except (Py4JJavaError, PySparkException) as error:
        if any(marker in str(error) for marker in _CORRUPTION_ERROR_MARKERS):
            raise CorruptTableError(f"corrupt document: {path}") from error
        raise


def import_documents(folder: SharedPath, warehouse: TableStore) -> dict[str, DataFrame]:
    """Write a table for each document in the folder. Write nothing if any document is corrupt."""
    spark = folder.spark
    loaded_dfs = run_concurrently(
        spark, *(partial(load_document, folder, name) for name in DOCUMENT_STAGES)
    )
    document_dfs = {
        name: df for name, df in zip(DOCUMENT_STAGES, loaded_dfs) if df is not None
    }
    write_tasks = (
        partial(warehouse.table(name).replace, df) for name, df in document_dfs.items()
    )
    return dict(zip(document_dfs, run_concurrently(spark, *write_tasks)))


def list_entries(spark: SparkSession, document_dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the imported rows as ``ENTRY_SCHEMA``. ``section`` names the document or key list."""
    entries = [align_to_schema(spark.range(0), ENTRY_SCHEMA)]
    for name, df in document_dfs.items():
        labelled_df = df if name == AFFECTED else df.withColumn("list", F.lit(name))
        entries.append(
            align_to_schema(
                labelled_df.withColumnsRenamed(_ENTRY_COLUMN_RENAMES), ENTRY_SCHEMA
            )
        )
    return union_all(entries)


def _document_path(folder: SharedPath, name: str) -> SharedPath:
    return folder / f"{name}.json"


def _build_document_parts(name: str, df: DataFrame) -> list[str | DataFrame]:
    if name in DOCUMENT_SCHEMAS:
        return ["[", elements(df, F.struct(*DOCUMENT_SCHEMAS[name].names)), "]"]
    if name == PLAN:
        return ["[", elements(df, "id"), "]"]
    if name == AFFECTED:
        parts, prefix = [], "{"
        for kind, field_name in KEY_LIST_FIELDS.items():
            keys = elements(df.filter(F.col("kind") == kind), "key_value")
            parts += [f"{prefix}{json.dumps(field_name)}:[", keys]
            prefix = "],"
        return [*parts, "]}"]
    profile = F.struct(
        F.col("profile_uuid").alias("uuid"), F.col("profile_name").alias("name")
    )
    return ["{", object_members(df, "key_value", F.when(has_profile(), profile)), "}"]


def _reader(name: str) -> Callable[[SparkSession, SharedPath], DataFrame]:
    if name in DOCUMENT_SCHEMAS:
        return partial(documents.read_saved_rows, schema=DOCUMENT_SCHEMAS[name])
    readers = {PLAN: documents.read_saved_ids, AFFECTED: documents.read_saved_lists}
    return readers.get(name, documents.read_saved_lookups)
