"""Predefined reports on a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrepair.llm.decontamination import flag_contamination
from keyrepair.llm.language_id import fit_language_model, identify_languages
from keyrepair.llm.licenses import scan_licenses
from keyrepair.llm.lm_scoring import score_documents
from keyrepair.llm.near_dedup import cluster_near_duplicates
from keyrepair.llm.packing import pack_pieces
from keyrepair.llm.substring_dedup import remove_repeated_windows
from keyrepair.llm.suffix_dedup import remove_repeated_bytes
from keyrepair.llm.tokens import default_tokenizer_file, tokenize_into_chunks
from keyrepair.llm.toxicity import fit_from_flags, with_severity
from keyrepair.llm.warc import read_archives, write_archives
from keyrepair.scaling.scratch import get_checkpoint_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# A 50-word prose passage is about 300 bytes and rarely shorter than this.
MIN_PASSAGE_BYTES = 250


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions where it mentions well-known ones."""
    mentioned_labels = F.sort_array(F.array_distinct("mentions.label"))
    return scan_licenses(corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(mentioned_labels, ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return the verified records."""
    archive_dir = get_checkpoint_dir(spark).new_child_until_exit("archives")
    files = write_archives(
        corpus_table(spark, data_dir, "pages"), archive_dir.qualified()
    )
    return read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows seen in an earlier document."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_windows(
        corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    return cluster_near_duplicates(corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the ``held_out`` third."""
    documents = corpus_table(spark, data_dir).withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity, from 0 (harmless) to 2, trained on ``labels``."""
    documents = corpus_table(spark, data_dir)
    model = fit_from_flags(documents, corpus_table(spark, data_dir, "labels"))
    return with_severity(documents, model).select(
        "doc_id", (F.col("grade") > 0).alias("toxic"), "p_toxic", "severity", "grade"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings repeated anywhere in the corpus.

    A 50-word passage is often shorter than that and is not removed, so ``n_repeated`` also
    reports the total bytes in repeats of at least ``MIN_PASSAGE_BYTES``.
    """
    documents = corpus_table(spark, data_dir).select("doc_id", "text")
    return remove_repeated_bytes(documents, count_from=MIN_PASSAGE_BYTES).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_repeated") > 0).alias("has_repeated_passage"),
        "n_repeated",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item's 13-gram with at most two words changed."""
    flagged = flag_contamination(
        corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.withColumn(
        "item_ids", F.array_join(F.col("item_ids").cast("array<string>"), ",")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within 2,048-token training sequences."""
    pieces = tokenize_into_chunks(
        corpus_table(spark, data_dir),
        default_tokenizer_file(),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model.

    One seventh of the documents are ``held_out`` from training.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    documents = corpus_table(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    scored = score_documents(documents, training=~F.col("held_out"))
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
