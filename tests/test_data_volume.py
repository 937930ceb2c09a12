"""How much a precheck and its lookups shuffle and write. All keys are made up for the test."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyrepair.authority.lookups import SnapshotAuthority
from keyrepair.authority.service import RetryPolicy, ServiceAuthority
from keyrepair.errors import IncompleteLookupsError
from keyrepair.mapping import NAME, Mapping, MappingSpec
from keyrepair.operators.orphans import case_drift, find_orphan_rows
from keyrepair.plans.installation import Installation
from keyrepair.plans.precheck import Precheck
from keyrepair.scaling.ordering import with_global_row_number
from keyrepair.sources.readers import WarehouseSource
from tests.support import (
    list_data_files,
    make_df,
    collect_ids,
    make_mapping,
    plan_of,
    make_players_df,
    make_profiles_df,
    recorded_writes,
    collect_sorted,
)


def make_keys_df(*keys: str):
    return make_df([(key,) for key in keys], "key_value string")


def test_precheck_joins_names_to_players_once(warehouse, results, like_a_cluster):
    warehouse.create(
        "uuid", make_mapping((1, "a", "u"), (2, "A", "u"), (3, "gone", "v")).table
    )
    warehouse.create("players", make_players_df("a"))
    precheck = Precheck(WarehouseSource(warehouse), Installation(), results)
    with recorded_writes() as writes:
        assert precheck.violations(
            SnapshotAuthority(make_profiles_df(("u", "a")))
        ).isEmpty()
    player_files = set(precheck.snapshot.players.inputFiles())
    assert (
        len([path for df, path in writes if player_files & set(df.inputFiles())]) == 1
    )
    reports = precheck.fault_reports()
    assert (collect_ids(reports["orphans"]), collect_sorted(reports["case_drift"])) == (
        [3],
        [("a", "A")],
    )


@pytest.mark.parametrize("fold", [F.lower, lambda name: F.collate(name, "UTF8_LCASE")])
@pytest.mark.parametrize(
    ("names", "orphan_ids", "drift"),
    [
        (["ab", "Ab", "Ab", "x"], [3, 4], [("Ab", "AB"), ("Ab", "ab"), ("ab", "AB")]),
        (["ab", None], [], [("ab", "AB")]),
        ([], [1, 2, 3, 4, 5], []),
    ],
)
def test_prefiltering_large_table_finds_all_orphans(
    like_a_cluster, fold, names, orphan_ids, drift
):
    mapping_df = make_mapping(
        (1, "ab"), (2, "AB"), (3, "gone"), (4, "Gone"), (5, None)
    ).table
    mapping = Mapping(mapping_df, MappingSpec(fold=fold))
    players_df = make_players_df(*names)
    assert collect_ids(find_orphan_rows(mapping, players_df)) == orphan_ids
    assert collect_sorted(case_drift(mapping, players_df)) == drift


def test_global_row_number_shuffles_once(spark, like_a_cluster):
    input_df = spark.range(100).select((-F.col("id")).alias("down"))
    with recorded_writes() as writes:
        numbered_df = with_global_row_number(input_df, ["down"], "place")
    plans = "".join(plan_of(df) for df, _ in [*writes, (numbered_df, None)])
    assert re.findall(r"\bExchange (\w+)", plans) == ["rangepartitioning"]
    assert collect_sorted(numbered_df) == [(n - 100, n) for n in range(1, 101)]


def test_lookup_joins_results_to_keys_only_when_resumed(warehouse, like_a_cluster):
    authority = ServiceAuthority(lambda kind, key: [], 1)
    lookup_results = warehouse.table("answers")
    initial_df = authority.answer(NAME, make_keys_df("a", "b"), lookup_results)
    assert "Join" not in plan_of(initial_df)
    assert collect_sorted(initial_df, "key_value") == [("a",), ("b",)]
    resumed_df = authority.answer(NAME, make_keys_df("b", "c"), lookup_results)
    assert collect_sorted(resumed_df, "key_value") == [("b",), ("c",)]


def test_early_lookup_failure_raises_after_last_batch(warehouse):
    def failing_service(kind: str, key: str) -> list:
        if key == "a":
            raise TimeoutError
        return []

    authority = ServiceAuthority(failing_service, 1, 1, RetryPolicy(1))
    lookup_results = warehouse.table("answers")
    with pytest.raises(IncompleteLookupsError) as exc_info:
        authority.answer(NAME, make_keys_df("a", "b"), lookup_results)
    assert collect_sorted(exc_info.value.evidence) == [("a",)]
    assert collect_sorted(lookup_results.read(), "key_value") == [("b",)]


@pytest.mark.parametrize(("chosen", "used"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_session_sets_codec(spark, warehouse, chosen, used):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    (file,) = list_data_files(
        warehouse.create("ids", session.range(0, 10, numPartitions=1))
    )
    assert pq.read_metadata(file).row_group(0).column(0).compression == used
