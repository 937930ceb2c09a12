"""Deterministic sampling of rows, stratified by type of key violation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.functions.keys import hash_to_unit_interval
from keyrepair.mapping import NAME, UUID, Mapping
from keyrepair.operators.key_groups import repeats, rows_with_key_stats
from keyrepair.scaling.scratch import materialize


def draw_stratified_sample(
    mapping: Mapping, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Sample ``per_stratum`` rows from each stratum: ``both``, ``name``, ``uuid`` or ``clean``.

    The stratum indicates which of a row's keys are duplicated. Rows with the lowest id hashes
    are selected, so the sample doesn't depend on row order. ``weight`` is the number of rows in
    the stratum that each sampled row represents.
    """
    stratum = (
        F.when(repeats(NAME) & repeats(UUID), "both")
        .when(repeats(NAME), "name")
        .when(repeats(UUID), "uuid")
        .otherwise("clean")
    )
    strata = materialize(
        rows_with_key_stats(mapping).select("id", stratum.alias("stratum"))
    ).rows
    stratum_counts = strata.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))

    # Rank only an oversampled subset. The probability that it is too small is below 1 in 10^40.
    oversample_size = 4 * per_stratum + 100
    sample_key = hash_to_unit_interval(F.xxhash64(F.lit(seed), "id"))
    stratum_window = Window.partitionBy("stratum").orderBy(sample_key, "id")
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_stratum))
    sampled_df = (
        strata.join(F.broadcast(stratum_counts), "stratum")
        .filter(sample_key * F.col("stratum_rows") <= oversample_size)
        .withColumn("draw", F.row_number().over(stratum_window))
        .filter(F.col("draw") <= per_stratum)
        .select("id", "stratum", "stratum_rows", weight.alias("weight"))
    )
    return mapping.rows.select("id", "name", "uuid").join(F.broadcast(sampled_df), "id")
