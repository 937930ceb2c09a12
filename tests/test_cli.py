"""End-to-end CLI tests, from copying a source directory through migration and rollback."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest

from keyrepair import cli
from keyrepair.cli import main
from keyrepair.plans.installation import Installation
from keyrepair.plans.saved_plan import load_plan
from keyrepair.queries.inputs import LOOKUP_LOG, SiteData
from keyrepair.sources.tables import Warehouse
from keyrepair.streaming.lookups import LookupCache
from tests.odd_site import write_site
from tests.support import (
    at,
    collect_ids,
    make_mapping,
    make_players_df,
    collect_sorted,
    read_stored_rows,
)


def test_copy_precheck_migrate_and_roll_back(odd_site, warehouse, results):
    warehouse_dir = str(warehouse.folder)
    site_args = ["--warehouse", warehouse_dir, "--prefix", "annex_"]
    results_args = ["--results", str(results.folder)]
    original_rows = read_stored_rows(odd_site, "annex_uuid")
    live = warehouse.table("annex_uuid")

    assert main(["copy", "--source", odd_site, *site_args]) == 0
    assert main(["copy", "--source", odd_site, *site_args]) == 1
    assert main(["migrate", *site_args, *results_args]) == 1
    assert (
        main(["precheck", "--source", odd_site, "--prefix", "annex_", *results_args])
        == 0
    )
    assert main(["migrate", *site_args, *results_args]) == 0
    assert collect_sorted(live.read()) == original_rows[:-7]
    assert main(["rollback", *site_args]) == 0
    assert collect_sorted(live.read()) == original_rows


def test_migrate_all_continues_after_missing_installation(
    odd_site, warehouse, results, capsys
):
    warehouse_dir = str(warehouse.folder)
    main(
        [
            "copy",
            "--source",
            odd_site,
            "--warehouse",
            warehouse_dir,
            "--prefix",
            "annex_",
        ]
    )
    args = [
        "--warehouse",
        warehouse_dir,
        "--results",
        str(results.folder),
        "--profiles",
        odd_site,
    ]
    assert main(["migrate-all", *args, "--prefixes", "nowhere_", "annex_"]) == 1
    assert "missing_table" in capsys.readouterr().out
    assert warehouse.table("annex_uuid_old").exists()


def test_failed_precheck_still_exports_reports(odd_site, results, tmp_path):
    args = ["--source", odd_site, "--prefix", "main_", "--results", str(results.folder)]
    assert main(["precheck", *args, "--export", str(tmp_path / "json")]) == 1
    report_names = {report_dir.name for report_dir in (tmp_path / "json").iterdir()}
    assert len(report_names) == 7 and "plan" not in report_names
    json_lines = b"".join(
        file.read_bytes() for file in sorted(tmp_path.glob("json/overlap/*/part-*"))
    )
    keys = [tuple(json.loads(line).values()) for line in json_lines.splitlines()]
    assert keys and keys == sorted(keys)


def test_precheck_results_round_trip_through_json_documents(
    odd_site, warehouse, results, tmp_path
):
    args = [
        "--source",
        odd_site,
        "--prefix",
        "annex_",
        "--results",
        str(results.folder),
    ]
    assert main(["precheck", *args, "--compare", "--documents", f"{tmp_path}/out"]) == 0
    assert (
        main(
            [
                "import-documents",
                f"{tmp_path}/out",
                "--warehouse",
                str(warehouse.folder),
            ]
        )
        == 0
    )
    planned_ids = collect_ids(load_plan(results, Installation("annex_")))
    assert (
        json.loads((tmp_path / "out/ids_to_delete.json").read_text())
        == planned_ids
        != []
    )
    assert collect_ids(warehouse.table("ids_to_delete").read()) == planned_ids


def test_ranges_command_prints_id_ranges(odd_site, capsys):
    args = ["--source", odd_site, "--ranges", "3", "--id-column", "write_id"]
    assert main(["ranges", "uuid_writes", *args]) == 0
    assert capsys.readouterr().out.count("uuid_writes") == 3


def test_imports_external_plan(results, tmp_path):
    ids_file = tmp_path / "ids.json"
    ids_file.write_text("[10, 2]")
    assert (
        main(["import-plan", "--ids", str(ids_file), "--results", str(results.folder)])
        == 0
    )
    assert collect_ids(load_plan(results, Installation())) == [2, 10]


def test_query_command_writes_full_result(spark, odd_site, tmp_path):
    output_path = str(tmp_path / "out")
    assert main(["query", "removed_ids", "--data", odd_site, "--out", output_path]) == 0
    assert collect_sorted(spark.read.parquet(output_path)) == [(-77,)]


@pytest.mark.parametrize("command", ["precheck", "migrate-all"])
def test_skips_requests_for_cached_keys(
    spark, warehouse, results, tmp_path, monkeypatch, command
):
    pairs = [("a", "u"), ("b", "v"), ("c", "w")]
    warehouse.create(
        "x_uuid", make_mapping(*((n, *pairs[n % 3]) for n in range(6))).table
    )
    warehouse.create("x_players", make_players_df("a", "b", "c").select("name"))
    # The response and saved lookups are synthetic, and the service is a fake.
    response = (1, "name", "a", 200, '[{"id": "u", "name": "a"}]', at(0))
    site_data = SiteData(spark, write_site(tmp_path / "logs", {LOOKUP_LOG: [response]}))
    LookupCache(Warehouse(spark, tmp_path / "x_cache")).catch_up(
        site_data.response_stream()
    )
    (tmp_path / "x_names.json").write_text(
        '{"a": null, "b": {"uuid": "v", "name": "b"}}'
    )
    (tmp_path / "x_uuids.json").write_text('{"w": {"uuid": "w", "name": "c"}}')

    def fake_service(kind: str, key: str) -> list[tuple[str, str]]:
        (tmp_path / f"{key}.{uuid4().hex}.request").touch()
        return [(uuid, name) for name, uuid in pairs if key in (name, uuid)]

    monkeypatch.setattr(cli, "HttpProfileService", lambda *urls: fake_service)
    args = {
        "precheck": f"--source warehouse:{warehouse.folder} --prefix x_",
        "migrate-all": f"--warehouse {warehouse.folder} --prefixes x_",
    }[command].split()
    args += ["--results", str(results.folder), "--service", "uuids", "names"]
    caches = {
        "stream-cache": "cache",
        "saved-names": "names.json",
        "saved-uuids": "uuids.json",
    }
    args += [f"--{flag}={tmp_path}/{{prefix}}{name}" for flag, name in caches.items()]
    for _ in range(2):
        assert main([command, *args, f"--answers={tmp_path}/answers"]) == 0
        assert sorted(file.name[0] for file in tmp_path.glob("*.request")) == [
            "c",
            "u",
            "v",
        ]
