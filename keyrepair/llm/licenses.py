"""Detect license mentions and notices in documents using only built-in Spark functions."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.columns import row_join_key, text_or_empty
from keyrepair.llm.containment import containment_join, filter_to_vocabulary
from keyrepair.llm.license_catalog import LICENSE_PHRASES, LICENSE_TEMPLATES
from keyrepair.scaling.scratch import materialize

# Word separators in lowercased text: all non-alphanumeric ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split at blank lines and sentence-ending lines, so a line-wrapped notice stays in one block.
BLOCK_SEPARATOR_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|\s*\n)"
# Maximum length of a notice relative to its template. Longer spans are treated as coincidental.
MAX_SPAN_RATIO = 1.25


def find_license_notices(
    documents: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id, block, label, containment`` for each template matched in a text block.

    ``templates`` maps notice text to labels. Blocks are numbered from 0. A block matches if it
    contains at least a ``threshold`` fraction of the template's distinct words, in any order,
    within a span of roughly the template's length. Duplicate rows are reported once.
    """
    notices = _match_notices(documents, templates, threshold)
    return notices.select("key.doc_id", "block", "label", "containment")


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return ``doc_id, n_words, mentions, labels, score`` for every input row.

    ``mentions`` holds the 0-based start position (``word``) and ``label`` of each occurrence of
    the ``phrases``. ``labels`` is the sorted set of labels from the mentions and from
    ``find_license_notices``. ``score`` is the highest containment, with a phrase match counting
    as 1. Texts with no license, including null or empty ones, get empty arrays and a score of 0.
    """
    tokenized_df = documents.select(row_join_key().alias("key"), _tokenize_text())
    # The pass that finds mentions also supplies the word usage the join needs to pick rare words.
    vocabulary_words = filter_to_vocabulary(
        {word for template in templates for word in _words(template)}
    )
    mentions_df = materialize(
        tokenized_df.select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            _find_mentions(phrases).alias("mentions"),
            vocabulary_words.alias("words"),
        )
    ).rows
    notices_df = (
        _match_notices(documents, templates, threshold, usage=mentions_df)
        .groupBy("key")
        .agg(
            F.collect_set("label").alias("quoted"),
            F.max("containment").alias("containment"),
        )
    )
    labels = F.array_union("mentions.label", F.coalesce("quoted", F.array()))
    score = F.when(F.size("mentions") > 0, 1.0).otherwise(F.zeroifnull("containment"))
    return mentions_df.join(notices_df, "key", "left").select(
        "key.doc_id",
        "n_words",
        "mentions",
        F.sort_array(labels).alias("labels"),
        score.alias("score"),
    )


def _match_notices(
    documents: DataFrame,
    templates: Mapping[str, str],
    threshold: float,
    usage: DataFrame | None = None,
) -> DataFrame:
    exploded_blocks = F.posexplode(
        F.split(text_or_empty(), BLOCK_SEPARATOR_PATTERN)
    ).alias("block", "text")
    blocks_df = documents.select(row_join_key().alias("key"), "text").select(
        "key", exploded_blocks
    )
    tokenized_df = blocks_df.select(
        F.struct("key", "block").alias("block"), _tokenize_text()
    )
    template_words = list(map(_words, templates))
    max_spans = [math.ceil(MAX_SPAN_RATIO * len(words)) for words in template_words]
    matches_df = containment_join(
        tokenized_df, list(map(frozenset, template_words)), threshold, max_spans, usage
    )
    label = F.lit(list(templates.values())).cast("array<string>")[F.col("template")]
    return matches_df.select("block.*", label.alias("label"), "containment")


def _find_mentions(phrases: Mapping[str, str]) -> Column:
    """Return the start position and label of each phrase match in the ``words`` column."""
    tokenized_phrases = [
        (_words(phrase), label) for phrase, label in phrases.items() if _words(phrase)
    ]

    def match_phrases_at(pos: Column) -> Column:
        matches = (
            F.when(
                F.slice("words", pos + 1, len(words)) == F.lit(words),
                F.struct(pos.cast("long").alias("word"), F.lit(label).alias("label")),
            )
            for words, label in tokenized_phrases
        )
        return F.array_compact(
            F.array(*matches).cast("array<struct<word long, label string>>")
        )

    first_words = [words[0] for words, _ in tokenized_phrases]
    positions = F.transform(
        "words", lambda word, i: F.when(word.isin(first_words), i).otherwise(-1)
    )
    has_candidate = F.exists("words", lambda word: word.isin(first_words))
    candidate_starts = F.when(has_candidate, F.array_remove(positions, -1)).otherwise(
        F.array()
    )
    return F.flatten(F.transform(candidate_starts, match_phrases_at))


def _tokenize_text() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty()), WORD_SEPARATOR_PATTERN), ""
    ).alias("words")


def _words(text: str) -> list[str]:
    return [word for word in re.split(WORD_SEPARATOR_PATTERN, text.lower()) if word]
