"""Score texts with an n-gram language model trained on the corpus itself.

1. Annotate each token with the training-set counts of the n-grams that end at it.
2. Hold out each training text in turn by subtracting its own counts (leave-one-out). Aggregate the
   held-out tokens and fit each bucket's mixture weights in a task.
3. Score the texts from the same counts. Only the weights are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyrepair.llm.arrays import (
    BASE,
    run_start_mask,
    mask_to_offsets,
    splitmix64,
    sizes_to_offsets,
    offsets_to_sequence_ids,
    ranges,
)
from keyrepair.llm.bundles import Bundles
from keyrepair.llm.interpolation import (
    MAX_ORDER,
    Mixture,
    fit_weights,
    pool_token_counts,
)
from keyrepair.llm.shared_counts import (
    ShardedCounts,
    KeyCounts,
    compress_numbers,
    decompress_numbers,
)
from keyrepair.llm.texts import NOT_SPACE, flatten, split_words, to_binary_array
from keyrepair.scaling.scratch import materialize

# Sentinel hashes for the end-of-text token and the padding before the start of a text.
END, BEFORE_START = 0, 1
BYTES_PER_TOKEN = 6
BLOCK_TOKENS = 1 << 18
SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class NgramConfig:
    """Settings for n-gram counting.

    Words are keyed by 64-bit hashes, and n-grams up to ``order`` by narrower ones. The hash width
    grows with the corpus, keeping the collision rate at about one in ``2 ** spare_bits`` n-grams.
    ``bundle_bytes`` doesn't affect the result.
    """

    order: int = 3
    spare_bits: int = 17
    bundle_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")


def score_documents(
    documents: DataFrame, training: Column, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Score all documents with a model trained on the rows where ``training`` is true.

    Texts are split on whitespace, with ASCII letters lowercased and an end-of-text token appended.
    The ``text`` column is replaced by:

    * ``n_tokens``, the token count, and ``n_known``, the number of those seen in training;
    * ``train_tokens``, the total token count of the training set;
    * ``score``, the text's log10 probability, with all unknown words treated as a single word;
    * ``base_score``, the same under an add-one smoothed unigram model, as a baseline.

    A null or empty text has only the end-of-text token, and a null ``training`` is treated as
    false. Duplicate rows are each counted and scored. With no training data, both scores are 0.
    """
    # Both passes read the cached counts. Evicted or lost partitions are rebuilt from shuffle files.
    counts_df = _with_ngram_counts(documents, training, config).persist(
        StorageLevel.MEMORY_ONLY
    )
    try:
        stats = _CorpusStats.of(counts_df)
        mixture = _fit(counts_df.filter("training"), stats, config.order)
        return materialize(_compute_scores(counts_df, stats, mixture)).rows
    finally:
        counts_df.unpersist()


@dataclass(frozen=True)
class _CorpusStats:
    """Text count, token count and vocabulary size of the training set."""

    texts: int
    tokens: int
    vocabulary: int

    @classmethod
    def of(cls, counts_df: DataFrame) -> _CorpusStats:
        totals = (
            F.zeroifnull(F.sum(column)) for column in ("n_tokens", "vocabulary_share")
        )
        num_texts, num_tokens, vocab_size = (
            counts_df.filter("training").agg(F.count("*"), *totals).first()
        )
        return cls(num_texts, num_tokens, round(vocab_size))


@dataclass(frozen=True)
class _NgramCounts:
    """N-gram counts by order and token, over the training set and within the token's own text."""

    in_training: np.ndarray
    in_text: np.ndarray
    offsets: np.ndarray

    @classmethod
    def unpacked(cls, block: pa.RecordBatch) -> _NgramCounts:
        values, _ = decompress_numbers(block["counts"])
        offsets = sizes_to_offsets(block["n_tokens"].to_numpy())
        row_indices = _text_major_indices(offsets, len(values) // offsets[-1])
        return cls(
            *np.split(
                np.array([values[indices] for indices in row_indices]).view(np.int64), 2
            ),
            offsets,
        )

    def packed(self) -> pa.Array:
        rows = [*self.in_training, *self.in_text]
        values = np.empty(len(rows) * self.offsets[-1], np.int64)
        for row, indices in zip(rows, _text_major_indices(self.offsets, len(rows))):
            values[indices] = row
        return compress_numbers(values, len(rows) * self.offsets)

    def as_trained(self, stats: _CorpusStats) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram and context counts over the full training set."""
        return self._with_contexts(self.in_training, stats.texts, stats.tokens)

    def held_out(self, stats: _CorpusStats) -> tuple[np.ndarray, np.ndarray]:
        """Return leave-one-out n-gram and context counts, excluding each token's own text."""
        sizes = np.diff(self.offsets)
        remaining_tokens = stats.tokens - np.repeat(sizes, sizes)
        return self._with_contexts(
            self.in_training - self.in_text, stats.texts - 1, remaining_tokens
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])

    def _with_contexts(
        self, counts: np.ndarray, num_texts: int, num_tokens: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        # The context is the (n-1)-gram ending at the previous token, or the start of the text.
        context_counts = np.empty_like(counts)
        context_counts[0] = num_tokens
        context_counts[1:, 1:] = counts[:-1, :-1]
        context_counts[1:, self.offsets[:-1]] = num_texts
        return counts, context_counts


def _text_major_indices(offsets: np.ndarray, num_rows: int) -> Iterator[np.ndarray]:
    """Yield each row's indices in a flat layout that stores all rows of a text contiguously."""
    sizes = np.diff(offsets)
    first_row = ranges(num_rows * offsets[:-1], sizes)
    stride = np.repeat(sizes, sizes)
    return (first_row + row * stride for row in range(num_rows))


def _with_ngram_counts(
    documents: DataFrame, training: Column, config: NgramConfig
) -> DataFrame:
    """Return each document as a ``row`` struct with ``training``, ``n_tokens`` and packed ``counts``."""
    row = F.struct("*").dropFields("text").alias("row")
    wrapped_df = documents.select(
        "doc_id", "text", training.eqNullSafe(True).alias("training"), row
    )
    bundles = Bundles.of(wrapped_df, config.bundle_bytes)
    spare_bits = [64, *[config.spare_bits] * (config.order - 1)]
    count_table = ShardedCounts.sized_for(
        bundles, bundles.text_bytes / BYTES_PER_TOKEN, spare_bits
    )

    def iter_local_counts(
        bundle: pa.Table, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[KeyCounts]:
        weights = pc.struct_field(bundle["rest"], "training").to_numpy()[
            offsets_to_sequence_ids(offsets)
        ]
        for order_index, hashes in zip(
            range(config.order), _ngram_hashes(tokens, offsets)
        ):
            yield count_table.tally(order_index, hashes, weights)

    def build_count_columns(bundle: pa.Table, global_counts: pa.Table) -> pa.Table:
        tokens, offsets = _hash_tokens(bundle)
        ngram_counts = _NgramCounts(
            *np.empty((2, config.order, len(tokens)), np.int64), offsets
        )
        for order_index, local_counts in enumerate(
            iter_local_counts(bundle, tokens, offsets)
        ):
            ngram_counts.in_training[order_index] = count_table.totals(
                order_index, local_counts, global_counts
            )
            ngram_counts.in_text[order_index] = _counts_within_text(
                local_counts.entry, offsets
            )
        # Each word's 1 / count terms sum to 1 over the training set, giving the vocabulary size.
        vocabulary_share = ngram_counts.per_text(
            1 / np.maximum(ngram_counts.in_training[0], 1)
        )
        return pa.table(
            {
                "n_tokens": np.diff(offsets),
                "vocabulary_share": vocabulary_share,
                "counts": ngram_counts.packed(),
            }
        )

    global_counts = count_table.answers(
        bundles, lambda bundle: iter_local_counts(bundle, *_hash_tokens(bundle))
    )
    counts_schema = "n_tokens long, vocabulary_share double, counts binary"
    return bundles.to_documents(global_counts, build_count_columns, counts_schema)


def _hash_tokens(bundle: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and the token offsets of each text."""
    data, byte_offsets = flatten(bundle["text"])
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    words = split_words(to_binary_array(lowercased, byte_offsets), NOT_SPACE)
    hashes = np.insert(words.vocabulary_hashes()[words.ids, 0], words.offsets[1:], END)
    return hashes, words.offsets + np.arange(len(words.offsets))


def _ngram_hashes(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for order 1, 2 and so on."""
    hashes = tokens
    while True:
        yield hashes
        context_hashes = np.roll(hashes, 1)
        context_hashes[offsets[:-1]] = BEFORE_START
        hashes = splitmix64(context_hashes * np.uint64(BASE) + tokens)


def _counts_within_text(key_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_ids, positions = np.divmod(
        np.sort(key_ids << 32 | np.arange(len(key_ids))), 1 << 32
    )
    run_lengths = np.diff(
        mask_to_offsets(
            run_start_mask(sorted_ids)
            | run_start_mask(offsets_to_sequence_ids(offsets)[positions])
        )
    )
    counts = np.empty(len(key_ids), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts


def _iter_count_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _NgramCounts]]:
    for batch in batches:
        boundaries = mask_to_offsets(
            run_start_mask(
                sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1] // BLOCK_TOKENS
            )
        )
        blocks = map(batch.slice, boundaries[:-1], np.diff(boundaries))
        yield from ((block, _NgramCounts.unpacked(block)) for block in blocks)


def _fit(counts_df: DataFrame, stats: _CorpusStats, order: int) -> Mixture:
    """Fit the mixture weights of each bucket on held-out counts.

    The number of buckets and of cells per bucket are both bounded by the bit widths of their ids.
    """
    uniform = 1 / (stats.vocabulary + 1)

    def aggregate_held_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, ngram_counts in _iter_count_blocks(batches):
            yield pa.record_batch(
                [*pool_token_counts(*ngram_counts.held_out(stats))],
                ["bucket", "cell", "tokens"],
            )

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket_ids, cell_ids, token_counts = (
            column.to_numpy() for column in cells.columns
        )
        weights = fit_weights(bucket_ids[0], cell_ids, token_counts, order, uniform)
        return pa.table({"bucket": bucket_ids[:1], "weights": [weights]})

    weights_df = (
        counts_df.select("n_tokens", "counts")
        .mapInArrow(aggregate_held_out, "bucket long, cell long, tokens long")
        .groupBy("bucket", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    return Mixture(
        {bucket: np.array(weights) for bucket, weights in weights_df.collect()}, uniform
    )


def _compute_scores(
    counts_df: DataFrame, stats: _CorpusStats, mixture: Mixture
) -> DataFrame:
    score_fields = StructType.fromDDL(SCORES_SCHEMA)
    schema = StructType([counts_df.schema["row"], *score_fields])

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ngram_counts in _iter_count_blocks(batches):
            unigram_counts = ngram_counts.in_training[0]
            baseline_probs = (unigram_counts + 1) / (
                stats.tokens + stats.vocabulary + 1
            )
            interpolated_probs = mixture.probabilities(*ngram_counts.as_trained(stats))
            columns = [
                block["row"],
                block["n_tokens"],
                ngram_counts.per_text(np.sign(unigram_counts)),
                pa.repeat(stats.tokens, len(block)),
                ngram_counts.per_text(np.log10(baseline_probs)),
                ngram_counts.per_text(np.log10(interpolated_probs)),
            ]
            yield pa.record_batch(columns, schema.names)

    row = F.col("row")
    for name in score_fields.names:
        row = row.withField(name, F.col(name))
    return (
        counts_df.mapInArrow(score_batches, schema)
        .select(row.alias("row"))
        .select("row.*")
    )
