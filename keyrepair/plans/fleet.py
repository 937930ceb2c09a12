"""Precheck and migrate multiple installations in a single run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from keyrepair.authority.lookups import Authority
from keyrepair.errors import Refusal
from keyrepair.functions.frames import union_all
from keyrepair.plans.installation import Installation
from keyrepair.plans.migration import Migration, find_started_swap_snapshot
from keyrepair.plans.precheck import Precheck
from keyrepair.plans.saved_plan import PLAN_STAGE
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.readers import WarehouseSource
from keyrepair.sources.results import Results
from keyrepair.sources.schemas import TEXT, align_to_schema, columns
from keyrepair.sources.tables import SwappableTable, TableStore

log = logging.getLogger(__name__)

MIGRATED = "migrated"
OUTCOME_SCHEMA = pa.schema(
    {
        "prefix": pa.string(),
        "outcome": pa.string(),
        "rows_before": pa.int64(),
        "planned": pa.int64(),
        "rows_after": pa.int64(),
        "backup_rows": pa.int64(),
    }
)
EXPLANATION_SCHEMA = columns(
    prefix=TEXT,
    kind=TEXT,
    key_value=TEXT,
    source=TEXT,
    answer=TEXT,
    violates=BooleanType(),
    outcome=TEXT,
)


def migrate_installations(
    warehouse: TableStore,
    installations: Sequence[Installation],
    get_authority: Callable[[Installation], Authority],
    results: Results,
) -> DataFrame:
    """Precheck each installation, migrate those that pass, and return a summary row for each.

    Rows follow ``OUTCOME_SCHEMA``. The outcome is ``migrated`` or that of the ``Refusal``.
    An aborted installation doesn't stop the others. A count is null if its plan or table doesn't
    exist. An interrupted precheck is resumed, and an interrupted table swap is completed using the
    plan from the run that started it.
    """

    def migrate(installation: Installation) -> dict[str, object]:
        precheck = _open_precheck(warehouse, installation, results)
        outcome = _migrate(warehouse, precheck, get_authority, results)
        rows_after = _row_count_if_exists(warehouse.table(installation.mapping_table))
        backup_rows = _row_count_if_exists(warehouse.table(installation.backup_table))
        return {
            "prefix": installation.prefix,
            "outcome": outcome,
            "rows_before": backup_rows if outcome == MIGRATED else rows_after,
            "planned": _row_count_if_exists(precheck.stages.table(PLAN_STAGE)),
            "rows_after": rows_after,
            "backup_rows": backup_rows,
        }

    spark = results.folder.spark
    outcomes = run_concurrently(
        spark, *(partial(migrate, installation) for installation in installations)
    )
    return spark.createDataFrame(pa.Table.from_pylist(outcomes, OUTCOME_SCHEMA))


def migrate_and_explain(
    warehouse: TableStore,
    installations: Sequence[Installation],
    get_authority: Callable[[Installation], Authority],
    results: Results,
) -> DataFrame:
    """Like ``migrate_installations``, but return an ``EXPLANATION_SCHEMA`` row per affected key.

    Keys are looked up even when conflicts overlap, so that staff can see all blocking lookup
    results at once. An installation that aborts before all its lookups complete gets a single
    row with a null key.
    """

    def explain(installation: Installation) -> DataFrame:
        precheck = _open_precheck(warehouse, installation, results)
        try:
            authority = get_authority(installation)
            if not find_started_swap_snapshot(warehouse, installation, results):
                precheck.violations(authority)
            keys_df = precheck.judged_keys()
            outcome = _migrate(warehouse, precheck, lambda _: authority, results)
        except Refusal as error:
            keys_df, outcome = spark.range(1), _handle_refusal(installation, error)
        labelled_df = keys_df.withColumns(
            {"prefix": F.lit(installation.prefix), "outcome": F.lit(outcome)}
        )
        return align_to_schema(labelled_df, EXPLANATION_SCHEMA)

    spark = results.folder.spark
    return union_all(
        run_concurrently(
            spark, *(partial(explain, installation) for installation in installations)
        )
    )


def _open_precheck(
    warehouse: TableStore, installation: Installation, results: Results
) -> Precheck:
    snapshot_id = find_started_swap_snapshot(warehouse, installation, results)
    return Precheck(WarehouseSource(warehouse), installation, results, snapshot_id)


def _migrate(
    warehouse: TableStore,
    precheck: Precheck,
    get_authority: Callable[[Installation], Authority],
    results: Results,
) -> str:
    installation = precheck.installation
    try:
        if not find_started_swap_snapshot(warehouse, installation, results):
            precheck.run(get_authority(installation))
        Migration(warehouse, installation, results, precheck.stages.snapshot_id).run()
    except Refusal as error:
        return _handle_refusal(installation, error)
    return MIGRATED


def _handle_refusal(installation: Installation, error: Refusal) -> str:
    log.warning("%s was not migrated: %s", installation.mapping_table, error)
    return error.outcome


def _row_count_if_exists(table: SwappableTable) -> int | None:
    return table.row_count() if table.exists() else None
