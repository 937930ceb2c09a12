"""Hard negative mining: find rows with a different label that score almost as high as a positive.

A negative that outscores its positive is likely mislabelled, and one that scores far lower gives
no training signal. Each positive therefore defines a score window, and the top-scoring rows in it
are selected. Vectors are quantised to integers first, so scores are exact and results reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.vector_blocks import MAX_SCORE, IndexConfig, VectorIndex
from keyrepair.scaling.scratch import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A negative must score between ``min_percent`` and ``max_percent`` (inclusive) of its positive's
    score. Each vector component ``x`` is quantised to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be wanted")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("the percentages must ascend from 0 to 100")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    index_config: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` rows.

    ``embeddings`` must have ``vec_id``, an integer ``label`` and ``embedding``. Candidates are
    ranked by inner product with the anchor, descending, with ties broken by smallest id. An
    anchor's positives are the top-ranked rows with the same label and a different id. A positive
    that scores below zero has an empty score window and yields no negatives.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored.
    Shorter vectors are zero-padded, and duplicate rows are not deduplicated. Other columns are
    only available to ``is_anchor``. The result is empty if there are no anchors.
    """
    index = VectorIndex.build(
        _quantise_embeddings(embeddings, config.scale), index_config
    )
    anchor_vectors = _quantise_embeddings(embeddings.filter(is_anchor), config.scale)
    anchors = materialize(
        anchor_vectors.withColumn("anchor", F.monotonically_increasing_id())
    )

    unbounded_window = F.struct(
        "anchor", F.lit(-MAX_SCORE).alias("low"), F.lit(MAX_SCORE).alias("high")
    )
    queries = index.in_batches(
        anchors.rows.withColumn("windows", F.array(unbounded_window)), anchors.size
    )
    positives = index.search(queries, config.positives, same_label=True)

    windows = F.transform(
        "positives", lambda positive: _negative_score_window(positive, config)
    )
    matched_anchors = anchors.rows.join(
        _group_by_anchor(positives), "anchor"
    ).withColumn("windows", windows)
    queries = index.in_batches(matched_anchors.drop("positives"), anchors.size)
    return index.search(queries, config.negatives, same_label=False).select(
        "window.anchor_id",
        F.col("window.positive.vec_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("window.positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    # Spark orders NaN above infinity, so a single comparison excludes both.
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    ).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        vector.alias("vector"),
    )


def _group_by_anchor(positives: DataFrame) -> DataFrame:
    positive_list = F.collect_list(F.struct("rank", "vec_id", "score"))
    return positives.groupBy("window.anchor").agg(positive_list.alias("positives"))


def _negative_score_window(positive: Column, config: MiningConfig) -> Column:
    one_percent = positive["score"].cast("decimal(19)") / 100
    return F.struct(
        "anchor",
        F.col("vec_id").alias("anchor_id"),
        positive.alias("positive"),
        F.ceil(one_percent * config.min_percent).cast("long").alias("low"),
        F.floor(one_percent * config.max_percent).cast("long").alias("high"),
    )
