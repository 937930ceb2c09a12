"""Exact set-similarity join between word blocks and templates, using built-in Spark functions.

A block contains a template if it has at least a given fraction of the template's distinct words.
Words are ordered by ascending block frequency, and three filters (Xiao et al., 2008) prune only
pairs that cannot match:

* prefix: a block must have one of the template's rarest words, since only a few may be missing;
* length: a block must have at least as many template words as the minimum overlap;
* position: the overlap so far plus the remainder of the shorter list must reach that minimum.

Only blocks that pass the first two filters are shuffled. Collected and broadcast data is limited
to one row per template word, regardless of corpus size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = (
    "array<struct<template int, wanted array<int>, needed int, rank int, place int>>"
)


def containment_join(
    blocks: DataFrame,
    templates: Sequence[frozenset[str]],
    threshold: float,
    window_sizes: Sequence[int] | None = None,
    frequency_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``block, template, containment`` for every pair at or above ``threshold``.

    ``blocks`` has a ``block`` identifier and a ``words`` array. Templates are identified by their
    list index, and an empty template matches nothing. If ``window_sizes`` is given (one per
    template), words count toward the overlap only if they fall within one window of that size.
    ``frequency_df`` is an optional, cheaper source of ``words`` for estimating word frequencies;
    it does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ranked_words = _sort_by_frequency(
        blocks if frequency_df is None else frequency_df, frozenset().union(*templates)
    )
    entries = _build_prefix_entries(templates, ranked_words, threshold)
    prefix_words = sorted({ranked_words[entry["rank"]] for entry in entries})
    min_overlap = min((entry["needed"] for entry in entries), default=1)

    # Put the most frequent words first so that the linear search usually ends early.
    frequent_first = F.lit(ranked_words[::-1]).cast("array<string>")
    vocab_words = filter_to_vocabulary(ranked_words)
    ranks = F.transform(
        vocab_words,
        lambda word: len(ranked_words) - F.array_position(frequent_first, word),
    )
    probes = (
        blocks.filter(F.exists("words", lambda word: word.isin(prefix_words)))
        .select("block", "words", F.sort_array(ranks).cast("array<int>").alias("ranks"))
        .select("*", F.posexplode_outer("ranks").alias("position", "rank"))
        .filter(F.col("position") <= F.size("ranks") - min_overlap)
    )
    candidates = (
        probes.join(F.broadcast(_build_index(blocks.sparkSession, entries)), "rank")
        .filter(F.size("ranks") >= F.col("needed"))
        .groupBy("block", "words", "ranks", "template", "wanted", "needed")
        .agg(
            F.count("*").alias("shared"),
            F.min(F.size("ranks") - F.col("position") - 1).alias("left_in_block"),
            F.min(F.size("wanted") - F.col("place") - 1).alias("left_in_template"),
        )
        .filter("shared + least(left_in_block, left_in_template) >= needed")
    )
    overlap = F.size(F.array_intersect("ranks", "wanted"))
    if window_sizes is not None:
        template_words = F.transform(
            "wanted", lambda rank: F.element_at(frequent_first, -1 - rank)
        )
        window_size = F.lit(list(window_sizes)).cast("array<int>")[F.col("template")]
        overlap = F.when(
            overlap >= F.col("needed"),
            _max_matches_in_window(window_size, template_words),
        )
    return candidates.filter(overlap >= F.col("needed")).select(
        "block", "template", (overlap / F.size("wanted")).alias("containment")
    )


def filter_to_vocabulary(vocabulary: Iterable[str]) -> Column:
    """Return the distinct ``words`` that are in the vocabulary."""
    return F.array_distinct(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )


def _max_matches_in_window(window_size: Column, template_words: Column) -> Column:
    """Return the maximum number of ``template_words`` in any sliding window over ``words``.

    Only windows that start with a template word are checked, since one of them is always optimal.
    """

    def max_matches(target_words: Column) -> Column:
        def count_matches_at(word: Column, position: Column) -> Column:
            matches = F.array_intersect(
                target_words, F.slice("words", position + 1, window_size)
            )
            return F.when(F.array_contains(target_words, word), F.size(matches))

        return F.array_max(F.transform("words", count_matches_at))

    # Bind the template words to a lambda argument so they are evaluated once, not per position.
    return F.transform(F.array(template_words), max_matches)[0]


def _sort_by_frequency(blocks: DataFrame, vocabulary: frozenset[str]) -> list[str]:
    vocab_words = filter_to_vocabulary(vocabulary)
    counts = dict(
        blocks.select(F.explode(vocab_words).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_entries(
    templates: Sequence[frozenset[str]], ranked_words: list[str], threshold: float
) -> list[dict]:
    word_to_rank = {word: rank for rank, word in enumerate(ranked_words)}
    entries = []
    for template_id, words in enumerate(templates):
        ranks = sorted(word_to_rank[word] for word in words)
        min_overlap = math.ceil(round(threshold * len(ranks), 9))
        entries += (
            {
                "template": template_id,
                "wanted": ranks,
                "needed": min_overlap,
                "rank": rank,
                "place": position,
            }
            for position, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
        )
    return entries


def _build_index(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), INDEX_SCHEMA))
    )
