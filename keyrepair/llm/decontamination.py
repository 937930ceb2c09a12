"""Detect benchmark passages in training text with spaced seeds, using built-in Spark functions.

A seed is the hash of the words at a mask's 1 positions, so it is unaffected by substitutions at
the 0 positions. Documents and benchmark items are joined on their seeds, and each hit is verified
by comparing the surrounding words. The masks are validated to be lossless: wherever the allowed
substitutions fall in a window, at least one mask placement avoids them all. The result is
therefore identical to a brute-force comparison of all windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.llm.columns import row_join_key, text_or_empty
from keyrepair.scaling.joins import salted_join
from keyrepair.scaling.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Use a shuffle join instead of a broadcast join when the benchmark index exceeds this size.
MAX_BROADCAST_BYTES = 64 << 20
# Estimated memory overhead of the index, per word and per row.
INDEX_WORD_BYTES = 16
INDEX_ROW_BYTES = 96


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Windows of ``words`` words overlap if they differ in at most ``substitutions`` positions."""

    words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.words - len(mask) + 1)
        ]
        for changed in combinations(range(self.words), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {changed}"
                )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, start, item_id, substitutions`` for each window overlapping the benchmark.

    ``benchmark`` has ``item_id, text``. Matching ignores case and punctuation, and ``start`` is a
    zero-based word index. If several items match, the one with the fewest substitutions is
    reported, with ties broken by smallest ID. Documents and items that are null or shorter than a
    window never match. Duplicate rows are reported once.
    """
    best_match = F.min(F.struct("substitutions", F.isnull("item_id"), "item_id")).alias(
        "closest"
    )
    return (
        _find_matching_windows(documents, benchmark, config, max_broadcast_bytes)
        .groupBy("key", "start")
        .agg(best_match)
        .select("key.doc_id", "start", "closest.item_id", "closest.substitutions")
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_windows, item_ids`` for every input row.

    ``n_windows`` counts the windows reported by ``find_benchmark_overlaps``. ``item_ids`` lists
    the non-null IDs of all items that overlap any of them, not just the closest matches.
    """
    matches = _find_matching_windows(documents, benchmark, config, MAX_BROADCAST_BYTES)
    matches = materialize(matches.select("key", "start", "wording").distinct()).rows
    match_stats = (
        salted_join(
            matches, _items_by_wording(benchmark, config), ["wording"], spread_by="key"
        )
        .groupBy("key")
        .agg(
            F.size(F.collect_set("start")).cast("long").alias("n_windows"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        documents.select(row_join_key().alias("key"))
        .join(match_stats, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_windows").isNotNull().alias("contaminated"),
            F.zeroifnull("n_windows").alias("n_windows"),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents that have no benchmark overlap, preserving all columns."""
    contaminated_keys = (
        _find_matching_windows(documents, benchmark, config, MAX_BROADCAST_BYTES)
        .select("key")
        .distinct()
    )
    keyed_df = documents.select(row_join_key().alias("key"), F.struct("*").alias("row"))
    # Materialize the keys so Spark knows their size and can broadcast them if they are small,
    # which avoids shuffling the text.
    return keyed_df.join(
        materialize(contaminated_keys).rows, "key", "left_anti"
    ).select("row.*")


def _find_matching_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return each matching window once per seed hit.

    Each row has the benchmark window's hash (``wording``) and one item that contains that window.
    """
    index = materialize(_build_seed_index(benchmark, config)).rows
    tokenized_df = documents.select(
        row_join_key().alias("key"), _words().alias("words")
    )
    if _estimate_index_bytes(index) <= max_broadcast_bytes:
        hits = _explode_seeds(tokenized_df, config).join(F.broadcast(index), "seed")
        hits = hits.withColumn("ours", _seed_context(config))
    else:
        hits = _shuffle_join_seeds(tokenized_df, index, config)
    candidates = hits.select(
        "key", "item_id", "position", "ours", "item_position", "theirs"
    )
    return candidates.select("key", "item_id", F.inline(_verify_overlaps(config)))


def _items_by_wording(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    last_start = F.size("words") - config.words + 1
    starts = F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    window_hash = F.xxhash64(F.slice("words", F.col("start"), config.words))
    items = benchmark.select("item_id", _words().alias("words")).withColumn(
        "start", starts
    )
    return items.select(window_hash.alias("wording"), "item_id").distinct()


def _build_seed_index(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Index each ``seed`` with its context words, deduplicating contexts shared across items."""
    seeds = _explode_seeds(benchmark.select("item_id", _words().alias("words")), config)
    return seeds.groupBy(
        "seed",
        _seed_context(config).alias("theirs"),
        F.least("position", F.lit(_max_seed_offset(config))).alias("item_position"),
    ).agg(F.min("item_id").alias("item_id"))


def _estimate_index_bytes(index: DataFrame) -> int:
    context_bytes = F.octet_length(
        F.array_join("theirs", "")
    ) + INDEX_WORD_BYTES * F.size("theirs")
    return index.agg(F.zeroifnull(F.sum(context_bytes + INDEX_ROW_BYTES))).first()[0]


def _shuffle_join_seeds(
    tokenized_df: DataFrame, index: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Semi-join the seeds with the index first, then shuffle context words only for the hits."""
    seeds = _explode_seeds(tokenized_df, config).drop("words")
    matched_seeds = salted_join(
        seeds, index.select("seed").distinct(), ["seed"], "left_semi", "key"
    )
    hits_by_doc = matched_seeds.groupBy("key").agg(
        F.collect_set(F.struct("position", "seed")).alias("hits")
    )
    hits = tokenized_df.join(hits_by_doc, "key").select(
        "key", "words", F.inline("hits")
    )
    contexts = materialize(
        hits.withColumn("ours", _seed_context(config)).drop("words")
    ).rows
    return salted_join(contexts, index, ["seed"], spread_by="key")


def _words() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)


def _explode_seeds(tokenized_df: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode ``words`` into one row per ``position`` and mask, with the resulting ``seed``."""
    position = F.col("position")
    num_words = F.size("words")
    last_position = num_words - min(map(len, config.masks))
    positions = F.when(num_words >= config.words, F.sequence(F.lit(0), last_position))
    seeds = (
        F.when(
            position + len(mask) <= num_words,
            F.xxhash64(
                F.lit(mask_id),
                *(
                    F.get("words", position + offset)
                    for offset in _mask_positions(mask)
                ),
            ),
        )
        for mask_id, mask in enumerate(config.masks)
    )
    exploded_df = tokenized_df.withColumn("position", F.explode(positions))
    return exploded_df.withColumn("seed", F.explode(F.array(*seeds))).filter(
        F.col("seed").isNotNull()
    )


def _max_seed_offset(config: OverlapConfig) -> int:
    """Return the maximum offset, in words, of a seed within a window that contains it."""
    return config.words - min(map(len, config.masks))


def _seed_context(config: OverlapConfig) -> Column:
    """Return the slice of ``words`` covering every window containing the seed at ``position``."""
    lookback = F.least("position", F.lit(_max_seed_offset(config)))
    return F.slice("words", F.col("position") - lookback + 1, lookback + config.words)


def _verify_overlaps(config: OverlapConfig) -> Column:
    """Return ``start, substitutions, wording`` for each overlapping window around a seed hit.

    Compares the document context (``ours``) with the benchmark context (``theirs``).
    """
    doc_seed_pos = F.least("position", F.lit(_max_seed_offset(config)))
    item_seed_pos = F.col("item_position")

    def compare_window(offset: Column) -> Column:
        doc_window = F.slice("ours", doc_seed_pos - offset + 1, config.words)
        item_window = F.slice("theirs", item_seed_pos - offset + 1, config.words)
        mismatches = F.array_remove(
            F.zip_with(doc_window, item_window, lambda x, y: x == y), True
        )
        return F.struct(
            (F.col("position") - offset).alias("start"),
            F.size(mismatches).alias("substitutions"),
            F.xxhash64(item_window).alias("wording"),
        )

    lookahead = F.least(F.size("ours") - doc_seed_pos, F.size("theirs") - item_seed_pos)
    min_offset = config.words - lookahead
    max_offset = F.least(doc_seed_pos, item_seed_pos)
    windows = F.transform(
        F.when(min_offset <= max_offset, F.sequence(min_offset, max_offset)),
        compare_window,
    )
    return F.filter(
        windows, lambda window: window["substitutions"] <= config.substitutions
    )
