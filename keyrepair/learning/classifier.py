"""Train a binary classifier and evaluate it on a held-out test split."""

from __future__ import annotations

import logging

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.scaling.scratch import materialize
from keyrepair.sources.files import SharedPath
from keyrepair.sources.tables import Table

log = logging.getLogger(__name__)

# Labelled rows whose id is a multiple of this are held out as the test set.
TEST_SPLIT_MODULUS = 5
RANDOM_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 8,
    "minInstancesPerNode": 3,
    "seed": 0,
}
# Number of histogram bins used to compute the AUC.
SCORE_BINS = 10_000


def train_and_score(examples: DataFrame, model_path: SharedPath) -> DataFrame:
    """Train a model and add ``split`` and ``score``, the probability that ``target`` is true.

    Each example has ``id``, ``features`` and a boolean ``target``, null if unlabelled. The model is
    saved to ``model_path``, which must not exist yet, and reloaded for scoring. If the training set
    lacks either class, no model is trained and every example gets the smoothed base rate.
    """
    target = F.col("target")
    is_test = F.col("id") % TEST_SPLIT_MODULUS == 0
    split = (
        F.when(target.isNull(), "unlabelled").when(is_test, "test").otherwise("train")
    )
    examples = materialize(examples.withColumn("split", split)).rows
    train_df = examples.filter(F.col("split") == "train")
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(target)).first()
    if num_positives in (0, num_rows):
        return examples.withColumn("score", F.lit((num_positives + 1) / (num_rows + 2)))

    labelled_df = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        target.cast("double").alias("label"),
    )
    RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(labelled_df).save(
        str(model_path)
    )
    return score(examples, model_path)


def score(examples: DataFrame, model_path: SharedPath) -> DataFrame:
    """Load a saved model and add its predicted probability to each example as ``score``."""
    model = RandomForestClassificationModel.load(str(model_path)).setFeaturesCol(
        "vector"
    )
    predictions = model.transform(
        examples.withColumn("vector", array_to_vector(F.col("features")))
    )
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )


def compute_auc(scored_df: DataFrame, scorers: dict[str, Column]) -> DataFrame:
    """Return ``scorer, test_rows, auc``: each scorer's area under the ROC curve on the test set.

    Scores must be between 0 and 1. The AUC is null unless the test set contains both classes.
    """
    score_bins = {
        name: F.floor(score_col.cast("double") * SCORE_BINS)
        for name, score_col in scorers.items()
    }
    histogram = (
        scored_df.filter(F.col("split") == "test")
        .withColumns(score_bins)
        .unpivot("target", list(scorers), "scorer", "step")
        .groupBy("scorer", "step")
        .agg(
            F.count_if("target").alias("hits"),
            F.count_if(~F.col("target")).alias("misses"),
        )
    )
    cumulative_window = Window.partitionBy("scorer").orderBy("step")
    negatives_below = F.sum("misses").over(cumulative_window) - F.col("misses") / 2
    total_pairs = F.sum("hits").cast("double") * F.sum("misses")
    return (
        histogram.withColumn("well_ordered", F.col("hits") * negatives_below)
        .groupBy("scorer")
        .agg(
            (F.sum("hits") + F.sum("misses")).alias("test_rows"),
            F.try_divide(F.sum("well_ordered"), total_pairs).alias("auc"),
        )
    )


def save_quality_report(
    scored_df: DataFrame, scorers: dict[str, Column], report_table: Table
) -> None:
    """Save and log the result of ``compute_auc``, one row per scorer."""
    for row in report_table.replace(compute_auc(scored_df, scorers)).take(len(scorers)):
        log.info(
            "%s: area under ROC %s on %d test rows", row.scorer, row.auc, row.test_rows
        )
