"""Exact prefix filter for text pairs whose probability Jaccard index may reach a threshold.

If the shingles shared by two texts have total weight ``x`` in one and ``y`` in the other, their
index is at most ``1 / (1 / x + 1 / y - 1)``. Sort all shingles by ascending document frequency,
and define a shingle's slack in a text as ``1 / suffix_weight - 1``, where ``suffix_weight`` is the
weight of that shingle and all later ones. Two texts with index ``t`` then share a shingle whose
two slacks sum to at most ``1 / t - 1``. Boilerplate sorts last, so its slack exceeds this bound
unless it makes up nearly the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.llm.arrays import splitmix64, offsets_to_sequence_ids
from keyrepair.llm.bundles import Bundles
from keyrepair.llm.shared_counts import ShardedCounts, KeyCounts
from keyrepair.llm.shingles import Shingles
from keyrepair.scaling.joins import lookup_join
from keyrepair.scaling.scratch import materialize

BYTES_PER_SHINGLE = 6
# Counter collisions only overestimate shingle frequencies, which causes no false negatives.
SPARE_BITS = 10
ROUNDING_TOLERANCE = 1e-6

ENTRY_SCHEMA = "node long, class long, bucket long, slack float, least_slack float"


def prefix_buckets(texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return ``node, bucket, least_slack``; similar texts in different clusters share a bucket.

    ``texts`` must have ``node, class, text``. A text that cannot match any text outside its own
    cluster gets no bucket.
    """
    bundles = Bundles.of(texts.select(F.col("node").alias("doc_id"), "class", "text"))
    doc_freq_counter = ShardedCounts.sized_for(
        bundles, bundles.text_bytes / BYTES_PER_SHINGLE, [SPARE_BITS]
    )

    def count_shingles(bundle: pa.Table) -> tuple[Shingles, KeyCounts]:
        shingles = Shingles.of(bundle["text"].cast(pa.string()), shingle_words)
        return shingles, doc_freq_counter.tally(0, splitmix64(shingles.hashes))

    def extract_prefixes(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, local_counts = count_shingles(bundle)
        text_ids, hashes, slacks = prefixes(
            shingles, doc_freq_counter.totals(0, local_counts, responses), threshold
        )
        return pa.table(
            {
                "node": bundle["doc_id"].take(text_ids),
                "class": pc.struct_field(bundle["rest"], "class").take(text_ids),
                "bucket": hashes.view(np.int64),
                "slack": slacks,
                "least_slack": slacks[np.searchsorted(text_ids, text_ids)],
            }
        )

    responses = doc_freq_counter.answers(
        bundles, lambda bundle: count_shingles(bundle)[1:]
    )
    entries = materialize(
        bundles.map_with(responses, extract_prefixes, ENTRY_SCHEMA)
    ).rows
    joined = lookup_join(
        entries, _top_two_class_slacks(entries), ["bucket"], spread_by="node"
    )
    min_other_slack = F.when(
        F.col("class") == F.col("best_class"), F.col("second")
    ).otherwise(F.col("best"))
    candidates = joined.filter(F.col("slack") + min_other_slack <= max_slack(threshold))
    return materialize(candidates.select("node", "bucket", "least_slack")).rows


def max_slack(threshold: float) -> float:
    return (1 + ROUNDING_TOLERANCE) / threshold - 1


def prefixes(
    shingles: Shingles, doc_freqs: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and slack of each prefix shingle.

    A prefix shingle is one that could be the first shared by two similar texts. ``doc_freqs`` is
    the number of texts containing each shingle. Slacks are in ascending order within each text.
    """
    text_ids = offsets_to_sequence_ids(shingles.offsets)
    order = np.lexsort((doc_freqs, text_ids))
    cumulative_weight = np.cumsum(shingles.weights[order])
    suffix_weight = (
        cumulative_weight[shingles.offsets[text_ids + 1] - 1]
        - cumulative_weight
        + shingles.weights[order]
    )
    slacks = (1 / suffix_weight - 1).astype(np.float32)
    in_prefix = (slacks <= max_slack(threshold)) & (doc_freqs[order] > 1)
    return text_ids[in_prefix], shingles.hashes[order][in_prefix], slacks[in_prefix]


def _top_two_class_slacks(entries: DataFrame) -> DataFrame:
    """Return the two lowest per-cluster slacks (``best, second``) of each multi-cluster bucket."""
    slack_window = Window.partitionBy("bucket").orderBy("slack", "class")
    top_two = (
        entries.groupBy("bucket", "class")
        .agg(F.min("slack").alias("slack"))
        .withColumn("place", F.row_number().over(slack_window))
        .filter(F.col("place") <= 2)
        .groupBy("bucket")
        .agg(
            F.min_by("class", "place").alias("best_class"),
            F.min("slack").alias("best"),
            F.max(F.when(F.col("place") == 2, F.col("slack"))).alias("second"),
        )
    )
    return materialize(top_two.dropna()).rows
