"""Command-line interface: ``python -m keyrepair --help``.

The exit status is 0 on success and 1 if a job aborted. In a service URL or cache path,
``{prefix}`` is replaced with the installation's table prefix.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyrepair.authority.cache import CachedAuthority, build_cache_from_lookups
from keyrepair.authority.lookups import Authority, SnapshotAuthority
from keyrepair.authority.service import ServiceAuthority
from keyrepair.authority.web import HttpProfileService
from keyrepair.errors import PlanMismatch, Refusal, raise_if_not_empty, reported
from keyrepair.mapping import NAME, UUID, MappingSpec
from keyrepair.plans.exchange import export_documents, import_documents
from keyrepair.plans.export import export_precheck
from keyrepair.plans.fleet import migrate_installations
from keyrepair.plans.installation import Installation, copy_installation
from keyrepair.plans.migration import MIGRATION_STEPS, Migration, roll_back
from keyrepair.plans.precheck import Precheck
from keyrepair.plans.ranged_reads import checked_ranges
from keyrepair.plans.recheck import recheck
from keyrepair.plans.saved_plan import save_plan
from keyrepair.queries import (
    audit,
    changes,
    estimates,
    migrations,
    profiles,
    repairs,
    streams,
)
from keyrepair.session import build_session
from keyrepair.sources import schemas
from keyrepair.sources.catalog import CatalogWarehouse
from keyrepair.sources.documents import read_saved_ids, read_saved_lookups
from keyrepair.sources.files import SharedPath
from keyrepair.sources.readers import (
    CatalogSource,
    DatabaseSource,
    FolderSource,
    Source,
    WarehouseSource,
)
from keyrepair.sources.reports import ReportFolder
from keyrepair.sources.results import Results
from keyrepair.sources.tables import TableStore, Warehouse
from keyrepair.streaming.lookups import LookupCache

log = logging.getLogger(__name__)

QUERY_MODULES = (migrations, audit, repairs, profiles, changes, streams, estimates)
# JDBC options read from environment variables, to keep credentials off the command line.
CREDENTIAL_VARIABLES = {
    "user": "KEYREPAIR_DB_USER",
    "password": "KEYREPAIR_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keyrepair").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except Refusal as error:
        log.error("refused (%s): %s", error.outcome, error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy an installation's mapping and player tables into a warehouse that doesn't have them."""
    warehouse = _open_warehouse(spark, args.warehouse)
    copy_installation(
        _open_source(spark, args.source),
        _build_installation(args, args.prefix),
        warehouse,
    )


def _precheck(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report violations, check that a repair is safe, and save the deletion plan."""
    source = _open_source(spark, args.source)
    installation = _build_installation(args, args.prefix)
    precheck = Precheck(
        source, installation, Results(spark, args.results), args.snapshot_id
    )
    log.info("checking snapshot %s", precheck.stages.snapshot_id)
    try:
        precheck.summary().show(truncate=False)
        authority = _authority(spark, args, source, installation)
        if args.compare:
            change_counts = (
                recheck(precheck, authority).groupBy("check_name", "change").count()
            )
            change_counts.orderBy("check_name", "change").show(truncate=False)
        log.info("the plan deletes %d rows", precheck.run(authority).count())
        with reported(PlanMismatch):
            raise_if_not_empty(
                precheck.disagreements(), PlanMismatch, "a migration will refuse"
            )
    finally:
        if args.export:
            for folder in export_precheck(precheck, ReportFolder(spark, args.export)):
                log.info("exported %s", folder)
        if args.documents:
            document_names = export_documents(
                precheck, SharedPath(spark, args.documents)
            )
            log.info("wrote the documents %s", ", ".join(document_names))


def _import_documents(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each precheck JSON document in a folder into a table of the same name."""
    imported = import_documents(
        SharedPath(spark, args.folder), _open_warehouse(spark, args.warehouse)
    )
    for name, df in imported.items():
        log.info("%s has %d entries", name, df.count())


def _ranges(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split a table into id ranges with similar row counts, and validate them by reading it."""
    ranges = checked_ranges(
        _open_source(spark, args.source), args.table, args.ranges, args.id_column
    )
    ranges.show(args.ranges, truncate=False)


def _import_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an externally generated JSON array of ids as the deletion plan."""
    ids = read_saved_ids(spark, args.ids)
    save_plan(Results(spark, args.results), Installation(args.prefix), ids)


def _put_behind_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put a catalog table behind a view of the same name, so it can be swapped atomically."""
    backing_table = (
        CatalogWarehouse(spark, args.namespace).table(args.table).put_behind_view()
    )
    log.info("readers keep using %s; writers must use %s", args.table, backing_table)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the mapping using the saved plan and swap it in, or resume an unfinished migration."""
    warehouse = _open_warehouse(spark, args.warehouse)
    results = Results(spark, args.results)
    migration = Migration(
        warehouse, _build_installation(args, args.prefix), results, args.snapshot_id
    )
    migration.run(args.stop_after)


def _migrate_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Precheck several installations, and migrate those that pass."""
    warehouse = _open_warehouse(spark, args.warehouse)
    source = (
        _open_source(spark, args.profiles)
        if args.profiles
        else WarehouseSource(warehouse)
    )
    outcomes = migrate_installations(
        warehouse,
        [_build_installation(args, prefix) for prefix in args.prefixes],
        lambda installation: _authority(spark, args, source, installation),
        Results(spark, args.results),
    )
    outcomes.show(len(args.prefixes), truncate=False)
    raise_if_not_empty(
        outcomes.filter("outcome <> 'migrated'"), Refusal, "not all were migrated"
    )


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the backup as the live table."""
    displaced = roll_back(
        _open_warehouse(spark, args.warehouse), _build_installation(args, args.prefix)
    )
    log.info("rolled back; %d displaced rows were saved", displaced.count())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query over a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _build_installation(args: argparse.Namespace, prefix: str) -> Installation:
    return Installation(prefix, MappingSpec(*args.columns), args.player_id)


def _open_warehouse(spark: SparkSession, location: str) -> TableStore:
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return Warehouse(spark, location.removeprefix("warehouse:"))


def _open_source(spark: SparkSession, location: str) -> Source:
    if location.startswith("jdbc:"):
        credentials = {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
        return DatabaseSource(spark, location, options=credentials)
    if location.startswith("catalog:"):
        return CatalogSource(spark, location.removeprefix("catalog:"))
    if location.startswith("warehouse:"):
        return WarehouseSource(_open_warehouse(spark, location))
    return FolderSource(spark, location)


def _authority(
    spark: SparkSession,
    args: argparse.Namespace,
    source: Source,
    installation: Installation,
) -> Authority:
    def expand_prefix(template: str) -> str:
        return template.replace("{prefix}", installation.prefix)

    caches = []
    if args.stream_cache:
        caches.append(
            LookupCache(Warehouse(spark, expand_prefix(args.stream_cache))).entries()
        )
    for side, path in ((NAME, args.saved_names), (UUID, args.saved_uuids)):
        if path:
            caches.append(
                build_cache_from_lookups(
                    read_saved_lookups(spark, expand_prefix(path)), side
                )
            )

    if not args.service:
        snapshot = source.read(installation.profiles_table, schemas.PROFILES)
        return CachedAuthority(SnapshotAuthority(snapshot), caches)
    client = HttpProfileService(*map(expand_prefix, args.service))
    service = ServiceAuthority(client, args.connections, requests_per_second=args.rate)
    response_store = args.answers and Warehouse(
        spark, f"{args.answers}/{installation.mapping_table}"
    )
    return CachedAuthority(service, caches, response_store)


def _build_parser() -> argparse.ArgumentParser:
    source_help = "a folder of <table>.parquet, warehouse:FOLDER, catalog:NAMESPACE or a jdbc: URL"
    options = {
        "--source": {"required": True, "help": source_help},
        "--warehouse": {"required": True, "help": "a folder, or catalog:NAMESPACE"},
        "--results": {"required": True, "help": "the folder for reports and plans"},
        "--prefix": {
            "default": "",
            "help": "what the installation's table names begin with",
        },
        "--prefixes": {"nargs": "+", "required": True},
        "--columns": {
            "nargs": 3,
            "default": ("id", "name", "uuid"),
            "metavar": ("ID", "NAME", "UUID"),
            "help": "what the mapping calls its id and its two keys",
        },
        "--player-id": {
            "help": "the id column of the player table, if it should be checked"
        },
        "--snapshot-id": {
            "help": "a frozen snapshot; by default the latest, if it still holds"
        },
        "--compare": {
            "action": "store_true",
            "help": "make every check, and tell which violations opened or closed since the last",
        },
        "--profiles": {"help": "the source of <prefix>profiles, if not the warehouse"},
        "--service": {
            "nargs": 2,
            "metavar": ("UUID_URL", "NAME_URL"),
            "help": "ask a live service instead of <prefix>profiles; UUID_URL holds {uuid}",
        },
        "--connections": {
            "type": int,
            "default": 8,
            "help": "requests in flight at once",
        },
        "--rate": {
            "type": float,
            "default": 100,
            "help": "requests a second to each service",
        },
        "--stream-cache": {
            "help": "the workspace of a job that caches the service's responses"
        },
        "--saved-names": {"help": "JSON documents of earlier lookups by name"},
        "--saved-uuids": {"help": "JSON documents of earlier lookups by uuid"},
        "--answers": {
            "help": "a folder that keeps the service's answers from run to run"
        },
        "--export": {
            "help": "a folder in which to write every saved stage as ordered JSON"
        },
        "--documents": {
            "help": "a folder in which to write each result as one JSON document"
        },
        "folder": {"help": "a folder of JSON documents"},
        "table": {"help": "the table's name in the source"},
        "--namespace": {"required": True, "help": "a namespace of the catalog"},
        "--ranges": {"type": int, "default": 32, "help": "the most ranges to make"},
        "--id-column": {"default": "id"},
        "--ids": {"required": True, "help": "a JSON file"},
        "--stop-after": {"choices": MIGRATION_STEPS},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--data": {"required": True, "help": "a folder of <table>.parquet"},
        "--out": {
            "help": "a new folder for the whole result; otherwise its first rows are shown"
        },
    }
    schema_flags = "--columns --player-id"
    lookup_flags = "--service --connections --rate --stream-cache --saved-names --saved-uuids --answers"
    commands = {
        "copy": (_copy, f"--source --warehouse --prefix {schema_flags}"),
        "precheck": (
            _precheck,
            "--source --results --prefix --snapshot-id --compare --export --documents "
            f"{lookup_flags} {schema_flags}",
        ),
        "import-documents": (_import_documents, "folder --warehouse"),
        "ranges": (_ranges, "table --source --ranges --id-column"),
        "import-plan": (_import_plan, "--ids --results --prefix"),
        "put-behind-view": (_put_behind_view, "table --namespace"),
        "migrate": (
            _migrate,
            f"--warehouse --results --prefix --snapshot-id --stop-after {schema_flags}",
        ),
        "migrate-all": (
            _migrate_all,
            f"--warehouse --results --prefixes --profiles {lookup_flags} {schema_flags}",
        ),
        "rollback": (_rollback, f"--warehouse --prefix {schema_flags}"),
        "query": (_query, "name --data --out"),
    }
    parser = argparse.ArgumentParser(prog="keyrepair")
    subparsers = parser.add_subparsers(required=True)
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags.split():
            subparser.add_argument(flag, **options[flag])
    return parser
