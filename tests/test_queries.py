"""Compare every exact query with its reference SQL or brute-force implementation.

The sample and empty sites run with Spark's defaults. The edge-case site (`odd_site`) runs with
cluster-like settings: no broadcast joins, multiple partitions and a non-UTC time zone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from keyrepair.cli import discover_queries
from keyrepair.queries import (
    audit_sql,
    changes_sql,
    migrations_sql,
    profiles_sql,
    repairs_sql,
    streams_sql,
)
from tests import brute_force
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    sort_rows,
    plan_of,
    recorded_writes,
    run_sql,
    read_stored_rows,
    to_tuples,
)

QUERIES = discover_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        audit_sql,
        repairs_sql,
        profiles_sql,
        changes_sql,
        migrations_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE = {
    "conflict_components": (brute_force.conflict_components, "main_uuid"),
    "replay_under_constraints": (brute_force.replay, "main_uuid"),
    "fewest_deletions_repair": (brute_force.fewest_deletions, "main_uuid"),
    "collation_collisions": (brute_force.collation_collisions, "main_uuid"),
    "orphan_match_suggestions": (
        brute_force.match_suggestions,
        "main_uuid",
        "main_players",
    ),
    "guarded_append_batches": (brute_force.guarded_batches, "main_uuid", "uuid_writes"),
    "stream_guarded_append": (brute_force.guarded_inserts, "main_uuid", "uuid_writes"),
    "migrate_while_live": (brute_force.migrated_while_live, "main_uuid", "uuid_writes"),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
SITES = {"sample_site": {}, "odd_site": CLUSTER_LIKE_SETTINGS, "empty_site": {}}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected queries concurrently, since one query on small tables leaves most cores idle.

    Each future returns the result rows and the query plans of the result and its intermediate writes.
    """

    def run_query(name: str, data_dir: str, settings: dict[str, str]):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        written_dfs = [df for df, _ in list(writes) if df.sparkSession is session]
        return result_df.toArrow(), "".join(map(plan_of, [*written_dfs, result_df]))

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if "runs" in test.fixturenames
    ]
    with recorded_writes() as writes, ThreadPoolExecutor(4) as pool:
        yield {
            (name, site): pool.submit(
                run_query, name, request.getfixturevalue(site), SITES[site]
            )
            for name, site in (
                (params["name"], params["site"]) for params in selected_params
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("site", SITES)
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(runs, request, name, site):
    result, plan = runs[name, site].result()
    expected = run_sql(request.getfixturevalue(site), SQL[name])
    assert result.column_names == expected.column_names
    assert sort_rows(to_tuples(result)) == sort_rows(to_tuples(expected))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("site", SITES)
@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_brute_force(runs, request, name, site):
    result, _ = runs[name, site].result()
    reference_impl, *tables = BRUTE_FORCE[name]
    expected = reference_impl(
        *(read_stored_rows(request.getfixturevalue(site), table) for table in tables)
    )
    assert expected or site == "empty_site"
    assert sort_rows(to_tuples(result)) == expected
