"""Load profile lookup results into tables from the service, its response log or saved files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.lookups import Authority, get_lookup_keys, outcome
from keyrepair.authority.responses import (
    is_conclusive,
    parse_responses,
    refresh_profiles,
)
from keyrepair.functions.frames import tagged_union
from keyrepair.mapping import SIDES, KeySide
from keyrepair.scaling.scratch import materialize
from keyrepair.scaling.threads import run_concurrently
from keyrepair.sources.documents import read_saved_lookups
from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import Table, Warehouse


def answers_table(cache: Warehouse, side: KeySide) -> Table:
    return cache.table(f"{side.kind}_answers")


def fetch_and_cache_answers(
    affected_keys: DataFrame, authority: Authority, cache: Warehouse
) -> dict[KeySide, DataFrame]:
    """Look up and cache the affected keys that are not cached yet, then return all answers."""
    # Query the sides sequentially to stay within the service's concurrency limit.
    return {
        side: authority.answer(
            side, get_lookup_keys(affected_keys, side), answers_table(cache, side)
        )
        for side in SIDES
    }


def fetch_profiles(
    affected_keys: DataFrame, authority: Authority, cache: Warehouse
) -> DataFrame:
    """Fetch and cache answers. Returns ``kind, key_value, outcome, profile_uuid, profile_name``."""
    answers = {
        side.kind: df
        for side, df in fetch_and_cache_answers(affected_keys, authority, cache).items()
    }
    return tagged_union("kind", answers).select(
        "kind", "key_value", outcome().alias("outcome"), "profile_uuid", "profile_name"
    )


def import_lookup_documents(documents_path: SharedPath, lookups: Table) -> DataFrame:
    """Import saved lookup cache files into a table. A corrupt file fails the import."""
    return lookups.replace(read_saved_lookups(documents_path.spark, documents_path))


def route_responses(log: DataFrame, answers: Table, quarantine: Table) -> DataFrame:
    """Save the conclusive responses, and quarantine the rest with their raw status and body.

    Returns the outcome of every request, read back from the two tables.
    """
    # Drop the bodies of conclusive responses before the deduplication shuffle.
    parsed = parse_responses(log).withColumn(
        "body", F.when(~is_conclusive(), F.col("body"))
    )
    responses = materialize(parsed.distinct()).rows
    inconclusive = responses.filter(~is_conclusive()).select(*log.columns, "outcome")
    conclusive, quarantined = run_concurrently(
        log.sparkSession,
        partial(
            answers.replace, responses.filter(is_conclusive()).drop("status", "body")
        ),
        partial(quarantine.replace, inconclusive),
    )
    return conclusive.unionByName(quarantined, allowMissingColumns=True).select(
        "request_id", "kind", "lookup_key", "outcome", "profile_uuid", "profile_name"
    )


def refresh_profile_snapshot(profiles: Table, log: DataFrame) -> DataFrame:
    """Merge the latest responses into the profiles table and return the updated table."""
    return profiles.replace(refresh_profiles(profiles.read(), log))
