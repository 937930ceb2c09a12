"""Tests for the five pipeline stages, using a synthetic corpus with a targeted case for each."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from keyrepair.llm.tokens import default_tokenizer_file
from keyrepair.scaling.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

PASSAGE = random_text("passage", 51)
QUESTION = random_text("question", 20)
CLEAN_DOCS = {n: random_text(n, 80) for n in range(100, 110)}
DIRTY_DOCS = {
    200: "12345 !!!",
    201: CLEAN_DOCS[100],
    202: replace_words(CLEAN_DOCS[101], [40]),
    203: f"{random_text(203, 60)}.{PASSAGE}",
    204: f"{PASSAGE}!{random_text(204, 60)}",
    205: PASSAGE,
    206: f"{random_text(206, 60)} {replace_words(QUESTION, [5, 12])}",
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = make_documents_df(
        [(*row, "xx") for row in (CLEAN_DOCS | DIRTY_DOCS).items()]
    )
    with_n_chars = documents.withColumn("n_chars", F.length("text").cast("long"))
    with_n_chars.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def stage_results(spark, docs, corpus: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, corpus)).rows
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_removes_only_its_target_documents(spark, corpus):
    results = stage_results(
        spark, spark.read.parquet(f"{corpus}/documents.parquet"), corpus
    )
    remaining_ids = CLEAN_DOCS.keys() | DIRTY_DOCS.keys()
    for result, removed_ids in zip(
        results, [{200}, {201, 202}, {205}, {206}, set()], strict=True
    ):
        remaining_ids -= removed_ids
        assert collect_sorted(result, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
    assert results[3].filter("n_chars <> length(text)").isEmpty()


def test_packed_token_ids_decode_to_cleaned_texts(spark, corpus):
    ids_by_doc = defaultdict(list)
    for doc_id, _, chunk in collect_sorted(
        corpus_pipeline.run(spark, corpus), "doc_id", "start", "ids"
    ):
        ids_by_doc[doc_id] += np.frombuffer(chunk, "<u4").tolist()
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    trimmed_docs = {
        doc_id: DIRTY_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (203, 204)
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == CLEAN_DOCS | trimmed_docs


@pytest.mark.parametrize(("number", "rows"), list(enumerate([8, 10, 10, 14])))
def test_filtering_stage_handles_edge_cases_and_clashing_columns(
    spark, corpus, number, rows
):
    docs = with_clashing_columns(
        make_documents_df([(*row, "xx") for row in edge_case_rows()])
    )
    result = materialize(corpus_pipeline.STAGES[number][1](spark, docs, corpus)).rows
    assert result.dtypes == docs.dtypes and result.count() == rows
    assert set(collect_sorted(result.drop("text"))) <= set(
        collect_sorted(docs.drop("text"))
    )
    # This row uses a script found nowhere else in the corpus; only the first stage filters on that.
    assert result.filter("doc_id = 5").isEmpty() == (number == 0)


def test_packing_stage_handles_edge_cases_and_clashing_columns(spark, corpus):
    docs = with_clashing_columns(make_documents_df(edge_case_rows()))
    chunks = corpus_pipeline.pack_into_sequences(spark, docs, corpus)
    assert collect_sorted(chunks.filter("start = 0"), "doc_id") == collect_sorted(
        docs, "doc_id"
    )
    assert chunks.filter("offset + length > 2048").isEmpty()


def test_empty_input(spark, corpus):
    assert all(
        result.isEmpty()
        for result in stage_results(spark, make_documents_df([]), corpus)
    )
