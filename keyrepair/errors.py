"""Exceptions that abort a job, and helpers for raising and logging them."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

MAX_EXAMPLE_ROWS = 3


class Refusal(Exception):
    """A job aborted deliberately, leaving the live tables unchanged.

    For row-level failures, ``evidence`` holds every offending row.
    """

    outcome = "refused"

    def __init__(self, message: str, evidence: DataFrame | None = None):
        super().__init__(message)
        self.evidence = evidence


class MissingTableError(Refusal):
    """A table or report was never written, or was only partially written."""

    outcome = "missing_table"


class CorruptTableError(Refusal):
    """A table or report was fully written, but its files no longer match what was written."""

    outcome = "damaged_table"


class SchemaMismatchError(Refusal):
    """A column is missing or has an incompatible type."""

    outcome = "wrong_schema"


class InvalidIdsError(Refusal):
    """Row ids are null or duplicated, so they can't identify the rows to delete."""

    outcome = "bad_ids"


class OverlappingConflictsError(Refusal):
    """Some keys have conflicts in both directions, so keeping the lowest ids could lose keys."""

    outcome = "overlap"


class AuthorityMismatchError(Refusal):
    """The profile service contradicts rows that the repair would keep."""

    outcome = "authority"


class IncompleteLookupsError(Refusal):
    """The profile service returned no conclusive response for some keys."""

    outcome = "lookups_incomplete"


class MissingPlanError(Refusal):
    """No usable deletion plan was saved."""

    outcome = "no_plan"


class PlanMismatch(Refusal):
    """The deleted rows don't match the expected deletions."""

    outcome = "plan_mismatch"


class RowsChangedError(Refusal):
    """Rows that would go live were inserted or updated after the precheck and are unvalidated."""

    outcome = "rows_changed"


class DuplicateKeyError(Refusal):
    """A table has duplicate keys, or would have after a load."""

    outcome = "not_unique"


class BackupExistsError(Refusal):
    """Continuing would overwrite an existing backup."""

    outcome = "backup_exists"


class CountMismatchError(Refusal):
    """Two independent counts of the same rows don't match."""

    outcome = "counts_differ"


def raise_if_not_empty(
    invalid_df: DataFrame, error_type: type[Refusal], message: str
) -> None:
    """Raise ``error_type`` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_EXAMPLE_ROWS)
    if examples:
        examples_text = ", ".join(str(row.asDict()) for row in examples)
        raise error_type(f"{message}, for example {examples_text}", invalid_df)


@contextmanager
def reported(*error_types: type[Refusal]) -> Iterator[None]:
    """Suppress any of ``error_types`` raised in the block and log it as a warning."""
    try:
        yield
    except error_types as error:
        log.warning("refused: %s", error)
