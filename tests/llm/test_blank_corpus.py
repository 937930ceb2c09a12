"""Run every report on a corpus with only null or empty text, and on a corpus with no rows."""

from __future__ import annotations

import pytest

from keyrepair.llm import queries
from tests.support import make_df

TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [(1, None, "en"), (2, ""), (None,)],
    ),
    "pages": ("page_id long, url string, html string", [(1,), (2, "", ""), (None,)]),
    "labels": ("doc_id long, toxic int", [(1, 1), (2, 0), (None,)]),
    "benchmark": ("item_id long, text string", [(1,), (None, "")]),
}
REPORT_QUERIES = [
    queries.license_scan,
    queries.archive_pages,
    queries.repeated_windows,
    queries.near_duplicates,
    queries.document_languages,
    queries.toxicity_severity,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.language_model_scores,
]


@pytest.fixture(scope="module", params=[3, 0], ids=["blank", "empty"])
def corpus(request, tmp_path_factory) -> tuple[str, int]:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in TABLES.items():
        make_df(rows[: request.param], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir), request.param


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_report_returns_one_row_per_input_row(spark, corpus, report):
    corpus_dir, row_count = corpus
    assert len(report(spark, corpus_dir).collect()) == row_count
