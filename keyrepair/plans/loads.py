"""Load rows while enforcing the unique constraints. The table must have no concurrent writers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import DEFAULT_SPEC, PAIR_KEYS, Mapping, MappingSpec
from keyrepair.operators.admission import validate_batches
from keyrepair.operators.constraints import (
    find_load_violations,
    require_sound_ids,
    require_unique_keys,
)
from keyrepair.operators.merging import plan_merge_actions, assign_unused_ids
from keyrepair.operators.policies import keep_first_by_both_keys
from keyrepair.operators.write_log import to_table_rows, get_distinct_inserts
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.tables import Table


def guarded_append(
    live: Table, log: DataFrame, spec: MappingSpec = DEFAULT_SPEC
) -> DataFrame:
    """Append the log's inserts atomically. Returns the violations; if any, nothing is appended."""
    mapping = Mapping(live.read(), spec)
    inserts = materialize(get_distinct_inserts(log, spec.fold)).rows
    violations = materialize(find_load_violations(mapping, inserts))
    if not violations.size:
        live.append(to_table_rows(mapping, inserts))
    return violations.rows


def guarded_append_batches(
    live: Table,
    outcomes_table: Table,
    quarantine: Table,
    log: DataFrame,
    load_id: str,
    spec: MappingSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Append or quarantine each batch of inserts as a unit. Returns this load's batch outcomes.

    The outcomes are saved first and determine the other writes. An interrupted load can therefore
    be resumed by rerunning it with the same ``load_id``, and later loads skip batches that already
    have an outcome.
    """
    mapping = Mapping(live.read(), spec)
    inserts = materialize(get_distinct_inserts(log, spec.fold)).rows

    def join_on_batch_id(batches: DataFrame, how: str) -> DataFrame:
        return lookup_join(inserts, batches, ["batch_id"], how, spread_by="write_id")

    outcomes = outcomes_table.written_as(load_id)
    if outcomes is None:
        pending_inserts = (
            join_on_batch_id(outcomes_table.read(), "left_anti")
            if outcomes_table.exists()
            else inserts
        )
        outcomes = outcomes_table.append(
            validate_batches(mapping, pending_inserts), load_id
        )
    classified_inserts = join_on_batch_id(
        outcomes.select("batch_id", "outcome"), "inner"
    ).drop(*PAIR_KEYS)
    is_accepted = F.col("outcome") == "accepted"
    run_concurrently(
        log.sparkSession,
        partial(
            live.append,
            to_table_rows(mapping, classified_inserts.filter(is_accepted)),
            load_id,
        ),
        partial(quarantine.append, classified_inserts.filter(~is_accepted), load_id),
    )
    return outcomes


def merge_installations(main: Mapping, secondary: Mapping, target: Table) -> DataFrame:
    """Merge two tables with the same schema and return the action taken for each secondary row.

    Each table is first deduplicated to the complete rows that rank first for both keys. Main rows
    keep their ids; secondary rows that conflict on neither key are added with unused ids.
    """
    spark = main.table.sparkSession

    def deduplicate(mapping: Mapping) -> DataFrame:
        return materialize(
            keep_first_by_both_keys(mapping.complete().rows.select("id", *PAIR_KEYS))
        ).rows

    def verify(written: DataFrame) -> None:
        run_concurrently(
            spark,
            partial(require_sound_ids, written, main.spec.id),
            partial(require_unique_keys, main.like(written)),
        )

    main_df, secondary_df = run_concurrently(
        spark, partial(deduplicate, main), partial(deduplicate, secondary)
    )
    actions = materialize(plan_merge_actions(main_df, secondary_df)).rows
    added_rows = assign_unused_ids(
        secondary.only(actions.filter(F.col("action") == "added")), main
    )
    target.replace(main.only(main_df).unionByName(added_rows), check=verify)
    return actions.withColumnRenamed("id", "annex_id")
