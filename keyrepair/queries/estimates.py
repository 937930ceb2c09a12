"""Queries with approximate results: estimates, samples and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrepair.authority.responses import compute_latency_percentiles
from keyrepair.learning import abnormal_names, row_models
from keyrepair.operators import estimates, sampling, screening
from keyrepair.operators.write_log import get_distinct_inserts
from keyrepair.queries.inputs import ANNEX, BACKUP_TABLE, MAIN, SiteData
from keyrepair.scaling.scratch import create_workspace
from keyrepair.sources import schemas


def estimate_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the key cardinality of each mapping table, to size a repair in advance."""
    site = SiteData(spark, data_dir)
    mappings = {
        installation.mapping_table: site.mapping(installation)
        for installation in (MAIN, ANNEX)
    }
    return estimates.estimate_key_cardinality(mappings | {BACKUP_TABLE: site.backup()})


def estimate_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which keys account for at least 0.5% of rows, without counting every key."""
    return estimates.estimate_frequent_keys(SiteData(spark, data_dir).mapping())


def estimate_installation_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keys the two installations share, to assess a potential merge."""
    site = SiteData(spark, data_dir)
    return estimates.estimate_shared_keys(site.mapping(), site.mapping(ANNEX))


def prescreen_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of existing keys and flag inserts that may conflict with them."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "screening")
    bloom_filter_table = workspace.create(
        "key_summary", screening.build_bloom_filter(site.mapping())
    )
    return screening.screen_inserts(
        bloom_filter_table.read(), get_distinct_inserts(site.writes())
    )


def lookup_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile service's daily latency percentiles, to estimate total lookup time."""
    return compute_latency_percentiles(SiteData(spark, data_dir).responses())


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 200 rows per issue class for manual review."""
    return sampling.draw_stratified_sample(SiteData(spark, data_dir).mapping())


def learn_row_to_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual reviews and predict the probability that each duplicate row is kept."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "keep-model")
    reviews = site.read("row_reviews", schemas.REVIEWS)
    return row_models.train_survivor_model(
        site.mapping(), site.players(), reviews, workspace
    )


def learn_authority_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past lookups and predict each pair's probability of a profile service mismatch."""
    site = SiteData(spark, data_dir)
    workspace = create_workspace(spark, "mismatch-model")
    mapping, players = site.mapping(), site.players()
    return row_models.train_authority_mismatch_model(
        mapping, players, site.responses(), workspace
    )


def detect_abnormal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names whose writes and lookups suggest a bot or account takeover, with reasons."""
    site = SiteData(spark, data_dir)
    call_log = abnormal_names.build_call_log(site.writes(), site.responses())
    return abnormal_names.detect_abnormal_names(site.mapping(), call_log)


def detect_api_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag names targeted by flooding, polling or takeover attempts through the public API."""
    site = SiteData(spark, data_dir)
    return abnormal_names.detect_abnormal_names(site.mapping(), site.api_calls())


def measure_abuse_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names flagged by ``detect_api_abuse`` for each manual review label."""
    reviews = SiteData(spark, data_dir).read("name_reviews", schemas.NAME_REVIEWS)
    return abnormal_names.evaluate_detection(detect_api_abuse(spark, data_dir), reviews)
