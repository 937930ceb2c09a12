"""Test the containment join against brute force, and the license scan built on it."""

from __future__ import annotations

import re
import string
from random import Random

import pytest

from keyrepair.llm import queries
from keyrepair.llm.containment import containment_join
from keyrepair.llm.license_catalog import LICENSE_PHRASES, LICENSE_TEMPLATES
from keyrepair.llm.licenses import find_license_notices, scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    with_ids,
    edge_case_rows,
    random_text,
    read_documents,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, plan_of, collect_sorted


def tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_mentions(text: str | None) -> list[tuple]:
    words = tokenize(text)
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(threshold):
    rng, weights = Random(0), range(1, 27)
    blocks = [
        rng.choices(string.ascii_lowercase, weights, k=n % 40) for n in range(400)
    ]
    templates = [
        frozenset(rng.choices(string.ascii_lowercase, weights, k=n)) for n in range(20)
    ]
    result = containment_join(
        make_df(list(enumerate(blocks)), "block int, words array<string>"),
        templates,
        threshold,
    )
    assert collect_sorted(result) == [
        (block, template_id, pytest.approx(containment))
        for block, words in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if template
        and (containment := len(template.intersection(words)) / len(template))
        >= threshold
    ]


def test_containment_join_with_spans_matches_brute_force():
    rng = Random(1)
    blocks = [rng.choices("abcdefghijkl", k=n % 30) for n in range(200)]
    templates = [frozenset(rng.sample("abcdefghijkl", size)) for size in range(1, 9)]
    spans = [len(template) + 1 for template in templates]
    blocks_df = make_df(list(enumerate(blocks)), "block int, words array<string>")

    def max_containment(words: list[str], template: frozenset, span: int) -> float:
        overlaps = (
            len(template.intersection(words[i : i + span])) for i in range(len(words))
        )
        return max(overlaps, default=0) / len(template)

    assert collect_sorted(containment_join(blocks_df, templates, 0.7, spans)) == [
        (block, template_id, pytest.approx(containment))
        for block, words in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if (containment := max_containment(words, template, spans[template_id])) >= 0.7
    ]


def test_distant_common_words_do_not_match_a_notice():
    texts = [
        "We reserved a table for all the guests, who argued about voting rights.",
        "Creative Commons Attribution 4.0 International License",
    ]
    result = scan_licenses(make_documents_df(with_ids(texts)))
    assert collect_sorted(result, "doc_id", "labels", "score") == [
        (0, [], 0),
        (1, ["cc-by"], 1),
    ]


def test_detects_wrapped_and_edited_notice_but_not_scattered_words():
    wrapped = (
        "Some code.\n * REDISTRIBUTION and use in source and object forms, with or without\r\n"
        " * modification, are permitted provided that the following conditions\n * are met:"
    )
    scattered = "That is all.\nWe know our rights\n\nThe table is reserved."
    notices = find_license_notices(make_documents_df(with_ids([wrapped, scattered])))
    assert collect_sorted(notices) == [(0, 1, "bsd", pytest.approx(18 / 19))]


def test_templates_do_not_match_unrelated_licenses():
    labels = list(LICENSE_TEMPLATES.values())
    notices = collect_sorted(
        find_license_notices(make_documents_df(with_ids(list(LICENSE_TEMPLATES)))),
        "doc_id",
        "label",
    )
    assert set(notices) >= set(enumerate(labels))
    assert all(labels[doc_id].startswith(label) for doc_id, label in notices)


def test_handles_edge_case_rows_and_clashing_columns(like_a_cluster):
    notice = "Licensed under CC BY-NC 4.0; cc_by, MIT\nLicense, émit license, apache"
    rows = edge_case_rows() + [
        (None, notice),
        (8, f"{random_text(1, 30_000)} {notice}"),
        *[(20, notice)] * 2,
    ]
    actual = scan_licenses(with_clashing_columns(make_documents_df(rows))).collect()
    assert sort_rows(
        (r.doc_id, r.n_words, list(map(tuple, r.mentions))) for r in actual
    ) == sort_rows(
        (doc_id, len(tokenize(text)), find_mentions(text)) for doc_id, text in rows
    )
    for row in actual:
        expected = (["cc-by", "cc-by-nc", "mit"], 1) if row.mentions else ([], 0)
        assert (row.labels, row.score) == expected


def test_empty_documents_or_empty_catalog():
    assert collect_sorted(scan_licenses(make_documents_df([]))) == []
    result = scan_licenses(
        make_documents_df([(1, "MIT License")]), phrases={}, templates={}
    )
    assert collect_sorted(result) == [(1, 2, [], [], 0)]


def test_report_matches_brute_force_without_python_udfs(spark, sample_site):
    result = queries.license_scan(spark, sample_site)
    for row, (doc_id, text) in zip(
        collect_sorted(result), read_documents(sample_site), strict=True
    ):
        starts = [start for start, _ in find_mentions(text)]
        mentioned_labels = (
            sorted({label for _, label in find_mentions(text)}) if starts else []
        )
        mention_stats = (
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row[:6] == (
            doc_id,
            len(tokenize(text)),
            *mention_stats,
            ",".join(mentioned_labels),
        )
        assert set(mentioned_labels) <= set(row[6].split(","))
        assert ("all-rights-reserved" in row[6]) == ("All rights reserved" in text)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan_of(result))
