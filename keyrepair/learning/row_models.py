"""Two classifiers for mapping rows. Each writes ``model`` and ``quality`` to a fresh workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrepair.authority.responses import get_latest_answers, filter_uuid_lookups
from keyrepair.learning.classifier import save_quality_report, train_and_score
from keyrepair.learning.features import build_row_features
from keyrepair.mapping import Mapping
from keyrepair.scaling.ordering import latest_per_key
from keyrepair.sources.tables import Warehouse


def train_survivor_model(
    mapping: Mapping, players: DataFrame, verdicts: DataFrame, workspace: Warehouse
) -> DataFrame:
    """Train the model and return ``id, label, split, keep_score`` for rows with a duplicate key.

    The label is the row's latest ``keep`` or ``drop`` verdict from staff. The quality report
    compares the model with the repair's baseline rule of keeping the lowest ids.
    """
    valid_verdicts = verdicts.filter(F.col("verdict").isin("keep", "drop"))
    labels = latest_per_key(
        valid_verdicts, ["id"], ["reviewed_at", "review_id"]
    ).select(
        "id",
        F.col("verdict").alias("label"),
        (F.col("verdict") == "keep").alias("target"),
    )
    duplicates_df = (
        build_row_features(mapping, players).filter("repeats").drop("name", "uuid")
    )
    scored_df = train_and_score(
        duplicates_df.join(labels, "id", "left"), workspace.folder / "model"
    )
    scorers = {"model": F.col("score"), "lowest_id_rule": F.col("repair_keeps")}
    save_quality_report(scored_df, scorers, workspace.table("quality"))
    return scored_df.select("id", "label", "split", F.col("score").alias("keep_score"))


def train_authority_mismatch_model(
    mapping: Mapping, players: DataFrame, responses: DataFrame, workspace: Warehouse
) -> DataFrame:
    """Train the model and return ``id, contradicted, split, risk`` per exact (name, uuid) pair.

    Each pair is represented by its lowest id. It is contradicted if the latest response for its
    uuid has no profile or a different name. Responses are used only for labels, so pairs that have
    never been looked up can still be scored.
    """
    first_ids = (
        mapping.complete().rows.groupBy("name", "uuid").agg(F.min("id").alias("id"))
    )
    pair_features = build_row_features(mapping, players).join(
        first_ids, "id", "left_semi"
    )
    latest_responses = get_latest_answers(filter_uuid_lookups(responses)).select(
        F.col("lookup_key").alias("uuid"), "found", "profile_name"
    )
    is_contradicted = ~F.col("found") | (F.lower("profile_name") != F.lower("name"))
    examples = mapping.attach(pair_features, latest_responses, ["uuid"], "left").select(
        "id", "features", is_contradicted.alias("target")
    )
    scored_df = train_and_score(examples, workspace.folder / "model")
    save_quality_report(
        scored_df, {"model": F.col("score")}, workspace.table("quality")
    )
    return scored_df.select(
        "id",
        F.col("target").alias("contradicted"),
        "split",
        F.col("score").alias("risk"),
    )
