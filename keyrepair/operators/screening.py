"""A blocked Bloom filter of existing keys, stored as a table so that it scales with the mapping.

Each key sets eight bits within one 256-bit block, and each block is a row. Building the filter is
a group-by and probing it is a join, so it never has to fit on one machine. At two bytes per key,
the false positive rate is about 1 in 700; there are no false negatives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.mapping import KIND_AND_KEY, PAIR_KEYS, Mapping, unpivot_normalized_keys
from keyrepair.scaling.joins import lookup_join

WORD_COLUMNS = ("word0", "word1", "word2", "word3")
BITS_PER_KEY = 16


def build_bloom_filter(mapping: Mapping, bits_per_key: int = BITS_PER_KEY) -> DataFrame:
    """Return the non-empty blocks: ``block``, ``WORD_COLUMNS`` and the total count ``blocks``."""
    num_keys = sum(
        mapping.rows.agg(*(F.approx_count_distinct(key) for key in PAIR_KEYS)).first()
    )
    num_blocks = max(1, math.ceil(num_keys * bits_per_key / (64 * len(WORD_COLUMNS))))
    return (
        _with_block_and_pattern(mapping.rows, num_blocks)
        .groupBy("block")
        .agg(*(F.bit_or(_bit_mask(word)).alias(word) for word in WORD_COLUMNS))
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def screen_inserts(bloom_filter: DataFrame, inserts: DataFrame) -> DataFrame:
    """Return ``write_id, maybe_taken`` for distinct inserts. False means neither key is in use."""
    first_block = bloom_filter.select("blocks").first()
    probes = _with_block_and_pattern(
        inserts, first_block["blocks"] if first_block else 1, "write_id"
    )
    all_bits_set = F.least(
        *(
            F.col(word).bitwiseAND(_bit_mask(word)) == _bit_mask(word)
            for word in WORD_COLUMNS
        )
    )
    hits = lookup_join(probes, bloom_filter, ["block"], spread_by="write_id").filter(
        all_bits_set
    )
    return (
        inserts.select("write_id", F.lit(False).alias("hit"))
        .union(hits.select("write_id", F.lit(True)))
        .groupBy("write_id")
        .agg(F.bool_or("hit").alias("maybe_taken"))
    )


def _with_block_and_pattern(
    df: DataFrame, num_blocks: int, *passthrough_cols: str
) -> DataFrame:
    """Return each key's ``block`` index and the ``pattern`` hash that selects its bits there."""
    return unpivot_normalized_keys(df, *passthrough_cols).select(
        F.pmod(F.xxhash64(*KIND_AND_KEY), F.lit(num_blocks)).alias("block"),
        F.xxhash64(F.lit("pattern"), *KIND_AND_KEY).alias("pattern"),
        *passthrough_cols,
    )


def _bit_mask(word: str) -> Column:
    """Return the mask of a key's two bits in one word, each selected by six bits of ``pattern``."""
    offset = 12 * WORD_COLUMNS.index(word)
    return F.expr(
        f"shiftleft(1L, int(shiftright(pattern, {offset}) & 63))"
        f" | shiftleft(1L, int(shiftright(pattern, {offset + 6}) & 63))"
    )
