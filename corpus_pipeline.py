"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its
output is written to Parquet and read back as the next stage's ``docs``. Every stage except the
last preserves its input columns, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrepair.llm.decontamination import drop_contaminated
from keyrepair.llm.language_id import fit_language_model, filter_by_language_confidence
from keyrepair.llm.near_dedup import drop_near_duplicates
from keyrepair.llm.packing import assemble_sequences, pack_pieces
from keyrepair.llm.queries import (
    END_OF_DOCUMENT,
    MIN_PASSAGE_BYTES,
    SEQUENCE_TOKENS,
    corpus_table,
)
from keyrepair.llm.suffix_dedup import remove_repeated_bytes
from keyrepair.llm.tokens import default_tokenizer_file, tokenize_into_chunks
from keyrepair.scaling.scratch import materialize
from keyrepair.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half written in one of the languages labeled in ``lang``.

    Unlabeled documents are classified too, and long ones are not truncated. Documents in other
    scripts, gibberish, encoded data, and texts that are null or have no letters are dropped. If
    there are no training labels, only null and letterless texts are dropped and a warning is logged.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster.

    Texts are compared without truncation. Null and empty texts are duplicates of each other, as
    are identical rows. A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and update ``n_chars`` for modified documents.

    Documents made up entirely of duplicate passages are dropped. Those with none are unchanged,
    even if their text is null or empty. Long texts are searched without truncation, and identical
    rows count as duplicates of each other.
    """
    metadata = F.struct("*").dropFields("text").alias("others")
    input_df = docs.select(
        "doc_id", "text", F.isnull("text").alias("was_null"), metadata
    )
    deduped_df = remove_repeated_bytes(
        input_df, MIN_PASSAGE_BYTES, whole_characters=True
    )
    text = F.col("kept").cast("string")
    is_unchanged = F.size("spans") == 0
    columns = {name: F.col("others")[name] for name in docs.columns}
    columns["text"] = F.when(~F.col("was_null"), text)
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length(text)
        )
    filtered_df = deduped_df.filter(is_unchanged | text.rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the corpus's ``benchmark`` table.

    Each row is checked independently on its full text, regardless of id. Null and empty texts
    are kept.
    """
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    A null or empty text produces a chunk containing only the end-of-document token.
    """
    chunks_df = tokenize_into_chunks(
        docs, default_tokenizer_file(), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the corpus's ``documents`` table."""
    docs = corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.out)


if __name__ == "__main__":
    main()
