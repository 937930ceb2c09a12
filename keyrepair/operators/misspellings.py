"""Match names at edit distance 1 without a cross join.

Two such names become equal when the character at the same position is deleted from both, or when
one character is deleted from the longer name. An equi-join on hashes of these deletion variants
therefore finds every pair once. A string's hash is the XOR of its (position, character) hashes,
so all variants are hashed in one pass: cost scales with the name lengths and the result size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrepair.mapping import NAME, Mapping
from keyrepair.scaling.joins import salted_join
from keyrepair.scaling.scratch import materialize


def orphan_match_suggestions(mapping: Mapping, players: DataFrame) -> DataFrame:
    """Pair names found only in the mapping with names found only in players, at edit distance 1.

    An edit inserts, deletes or replaces one code point. ``player_id`` is the lowest id of the
    players with that name.
    """
    mapping_names = mapping.rows.select(
        F.col(NAME.key).alias("name"), "id", F.lit(True).alias("mapped")
    )
    player_names = players.select(
        mapping.spec.fold(F.col("name")), "player_id", F.lit(False)
    )
    is_mapped = F.col("mapped")
    unmatched_names = materialize(
        mapping_names.union(player_names)
        .dropna()
        .groupBy("name")
        .agg(
            F.min("id").alias("id"),
            F.max(is_mapped).alias("mapped"),
            F.min(is_mapped).alias("always"),
        )
        .filter(is_mapped == F.col("always"))
    ).rows

    signatures = materialize(_deletion_signatures(unmatched_names)).rows
    candidate_pairs = salted_join(
        signatures.filter(is_mapped).select("signature", "id", "cut"),
        signatures.filter(~is_mapped).select(
            "signature",
            F.col("id").alias("player_id"),
            F.col("cut").alias("player_cut"),
        ),
        ["signature"],
    )
    orphans = unmatched_names.filter(is_mapped).select(
        "id", F.col("name").alias("orphan_name")
    )
    unmapped_players = (
        unmatched_names.filter(~is_mapped)
        .select("id", "name")
        .toDF("player_id", "player_name")
    )
    # Compare the actual strings to rule out hash collisions.
    return (
        candidate_pairs.join(orphans, "id")
        .join(unmapped_players, "player_id")
        .filter(
            _delete_char_at("orphan_name", "cut")
            == _delete_char_at("player_name", "player_cut")
        )
        .select("orphan_name", "player_name", "player_id")
    )


def _deletion_signatures(names: DataFrame) -> DataFrame:
    """Return one row per join signature of a name. ``cut`` is the deleted position, 0 for none."""
    is_mapped = F.col("mapped")
    cut_position = F.col("cut")
    char = F.col("letter")
    name_window = Window.partitionBy("mapped", "id").orderBy("cut")
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    char_hash, shifted_hash = (
        F.when(cut_position > 0, F.xxhash64(position, char)).otherwise(0)
        for position in (cut_position, cut_position - 1)
    )
    full_hash = F.bit_xor(char_hash).over(full_window)
    prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    # Deleting any character in a run of equal characters gives the same string, so use the last.
    is_run_end = ~char.eqNullSafe(F.lead(char).over(name_window))

    # For names of different lengths, the signature encodes whether the mapping's name is longer.
    shorter_signature = F.xxhash64(~is_mapped, full_hash)
    longer_signature = F.when(
        is_run_end, F.xxhash64(is_mapped, prefix_hash.bitwiseXOR(suffix_hash))
    )
    replacement_signature = F.xxhash64(
        F.lit("replaced"), cut_position, full_hash.bitwiseXOR(char_hash)
    )
    signatures = F.when(cut_position == 0, F.array(shorter_signature)).otherwise(
        F.array(longer_signature, replacement_signature)
    )

    chars = F.split(F.concat(F.lit(" "), "name"), "")
    return (
        names.repartition("mapped", "id")
        .select("mapped", "id", F.posexplode(chars).alias("cut", "letter"))
        .withColumn("ways", signatures)
        .select("mapped", "id", "cut", F.explode("ways").alias("signature"))
        .dropna()
    )


def _delete_char_at(name_col: str, position_col: str) -> Column:
    shortened = F.overlay(F.col(name_col), F.lit(""), F.col(position_col), F.lit(1))
    return F.when(F.col(position_col) > 0, shortened).otherwise(F.col(name_col))
