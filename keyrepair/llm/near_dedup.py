"""Near-duplicate clustering with ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into one node. The smallest node in an LSH bucket is its
pivot, and nodes that share a pivot form a neighbourhood, so every candidate pair falls within a
neighbourhood. Pairs are never materialized: each task receives a tile of texts, computes their
exact similarities, and returns a spanning forest of the resulting edges.

A neighbourhood too large for one tile is split into blocks that each include the pivot. This
resolves a group of true near duplicates in linear time. If several clusters remain, the
neighbourhood is regrouped with an exact prefix filter, which prunes texts that only share
boilerplate. In any neighbourhood still unresolved, the texts outside the largest cluster are
compared against all the others.

The corpus is scanned twice. Only candidate texts are shuffled and written, and only once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrepair.functions.frames import union_all
from keyrepair.graph.components import connected_components
from keyrepair.llm.arrays import BASE, sizes_to_offsets
from keyrepair.llm.columns import row_join_key, text_or_empty
from keyrepair.llm.prefix_filter import prefix_buckets
from keyrepair.llm.shingles import Shingles
from keyrepair.llm.texts import map_texts
from keyrepair.scaling.groups import with_group_aggregates
from keyrepair.scaling.joins import lookup_join, split_by_bloom_filter
from keyrepair.scaling.scratch import materialize

# Minimum size attributed to a text. Bounds the texts per tile, and so the size of its matrices.
MIN_TEXT_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the probability Jaccard index of their shingles is at least ``threshold``.
    Words are lowercased and stripped of punctuation. With the default bands, the false negative
    rate is 1 in 20,000 for a pair exactly at the threshold, and 1 in 2 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    tile_bytes: int = 2 << 20


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` for every row.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and is null only if all its ids are
    null. Identical texts always share a cluster, including null and empty ones. A text with no
    words matches only its exact duplicates.
    """
    assignments, clusters = _assign_clusters(documents, config)
    joined = lookup_join(assignments, clusters, ["class"], spread_by="key")
    return joined.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest id, preserving all columns."""
    assignments, clusters = _assign_clusters(documents, config)
    clusters = materialize(clusters).rows
    duplicates = lookup_join(
        assignments, clusters.filter("class_size > 1"), ["class"], "left_semi", "key"
    )
    keyed = documents.select(row_join_key().alias("key"), F.struct("*").alias("row"))
    # Rows that the Bloom filter proves to be unique bypass the shuffle.
    candidates, singletons = split_by_bloom_filter(
        keyed, materialize(duplicates).rows, "key"
    )
    canonical_keys = clusters.select(F.col("first").alias("key")).hint("shuffle_hash")
    return singletons.union(
        candidates.dropDuplicates(["key"]).join(canonical_keys, "key")
    ).select("row.*")


def _assign_clusters(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``key, class`` for every row and ``class, first, class_size`` for every cluster."""
    texts = documents.select(row_join_key().alias("key"), text_or_empty().alias("text"))
    # Cap the size at half a tile: two texts must share a tile to be compared, however long they
    # are, so adding tiles would not help.
    capped_bytes = F.least(F.octet_length("text"), F.lit(config.tile_bytes // 2))
    rows = materialize(
        texts.select(
            "key",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.greatest(capped_bytes, F.lit(MIN_TEXT_BYTES)).alias("bytes"),
            _lsh_buckets(config).alias("buckets"),
        )
    ).rows
    representative = F.min_by(F.struct("key", "bytes", "buckets"), "key").alias("copy")
    deduplicated = rows.groupBy("digest").agg(representative).select("digest", "copy.*")
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    ).rows

    labelled = _with_class(
        nodes.select("digest", "node"), _link_similar_nodes(nodes, texts, config)
    )
    rows = lookup_join(
        rows.select("key", "digest"), labelled, ["digest"], spread_by="key"
    )
    rows = materialize(rows.select("key", "class")).rows
    canonical_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    return rows, rows.groupBy("class").agg(
        canonical_key.alias("first"), F.count("*").alias("class_size")
    )


def _link_similar_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for each node that has at least one near duplicate."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    singletons = nodes.select("node", "bytes", F.col("node").alias("class"))
    members = _build_neighbourhoods(singletons, node_buckets, F.min("node"), config)
    links = _VerifiedLinks(
        _fetch_node_texts(nodes.join(members, "node", "left_semi"), texts), config
    )
    unresolved = links.settle(members)
    if not unresolved.isEmpty():
        unresolved_nodes = materialize(
            unresolved.select(singletons.columns).distinct()
        ).rows
        unresolved_texts = materialize(links.with_texts(unresolved_nodes)).rows
        buckets = prefix_buckets(
            unresolved_texts, config.shingle_words, config.threshold
        )
        # Pivot on the text with the least unique content, since it matches the most other texts.
        pivot_expr = F.min_by("node", F.struct("least_slack", "node"))
        unresolved = links.settle(
            _build_neighbourhoods(unresolved_nodes, buckets, pivot_expr, config)
        )
    if not unresolved.isEmpty():
        links.verify(_assign_outsider_tiles(unresolved))
    return links.components


class _VerifiedLinks:
    """Accumulates verified similarity edges among ``candidates``, which has ``node, text``."""

    def __init__(self, candidates: DataFrame, config: SimilarityConfig):
        self._candidates = candidates
        self._likeness = config
        self._found: list[DataFrame] = []
        self.components: DataFrame | None = None

    def settle(self, members: DataFrame) -> DataFrame:
        """Verify each neighbourhood block by block and return those that may have more edges."""
        self.verify(_assign_diagonal_tiles(members))
        multi_block = members.filter(F.col("blocks") > 1)
        if multi_block.isEmpty():
            return multi_block
        return materialize(
            _find_unresolved_neighbourhoods(
                _with_class(multi_block, self.components), self._likeness
            )
        ).rows

    def verify(self, tiles: DataFrame) -> None:
        """Merge clusters with matching texts in each tile and update the connected components."""
        shingle_words = self._likeness.shingle_words
        threshold = self._likeness.threshold

        def find_edges(tile: pa.Table) -> pa.Table:
            _, unique_indices = np.unique(tile["node"].to_numpy(), return_index=True)
            labels = tile["class"].to_numpy()[unique_indices]
            merged_labels = Shingles.of(
                tile["text"].take(unique_indices), shingle_words
            ).classes(threshold, labels)
            return pa.table({"a": labels, "b": merged_labels}).filter(
                labels != merged_labels
            )

        edges = (
            self.with_texts(tiles)
            .groupBy("tile")
            .applyInArrow(find_edges, "a long, b long")
        )
        self._found.append(materialize(edges).rows)
        self.components = connected_components(union_all(self._found))

    def with_texts(self, df: DataFrame) -> DataFrame:
        filtered_texts, _ = split_by_bloom_filter(self._candidates, df, "node")
        # The input grows with the corpus, so never broadcast it. A shuffle hash join avoids a sort.
        return df.hint("shuffle_hash").join(filtered_texts, "node")


def _fetch_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    keys = materialize(nodes.select("key", "node")).rows
    filtered_texts, _ = split_by_bloom_filter(texts, keys, "key")
    matched = filtered_texts.dropDuplicates(["key"]).join(
        keys.hint("shuffle_hash"), "key"
    )
    return materialize(
        matched.select("node", F.make_valid_utf8("text").alias("text"))
    ).rows


def _lsh_buckets(config: SimilarityConfig) -> Column:
    """Return one LSH bucket per signature band of ``text``, or an empty array if it has no words."""
    shape = (config.bands, config.band_rows)
    multipliers = np.cumprod(np.full(math.prod(shape), BASE, np.uint64))

    def hash_bands(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        has_words = np.diff(shingles.offsets) > 0
        signatures = shingles.signatures(len(multipliers))[has_words]
        buckets = (signatures * multipliers).reshape(-1, *shape).sum(axis=2)
        offsets = sizes_to_offsets(has_words * config.bands).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))

    return map_texts(hash_bands, F.make_valid_utf8("text"), "array<long>")


def _build_neighbourhoods(
    nodes: DataFrame, buckets: DataFrame, pivot_expr: Column, config: SimilarityConfig
) -> DataFrame:
    """Pair each node with its buckets' pivots and add each neighbourhood's number of ``blocks``."""
    pivots = (
        with_group_aggregates(
            buckets, ["bucket"], {"pivot": pivot_expr}, spread_by="node"
        )
        .filter(F.col("pivot").isNotNull())
        .groupBy("node")
        .agg(F.collect_set("pivot").alias("pivots"))
    )
    members = nodes.join(pivots, "node").withColumn("pivot", F.explode("pivots"))
    members = materialize(members.drop("pivots")).rows
    block_counts = members.groupBy("pivot").agg(
        _blocks(F.sum("bytes"), config).alias("blocks")
    )
    return materialize(
        lookup_join(members, block_counts, ["pivot"], spread_by="node")
    ).rows


def _assign_diagonal_tiles(members: DataFrame) -> DataFrame:
    is_pivot = F.col("node") == F.col("pivot")
    block_ids = F.when(is_pivot, _index_range("blocks")).otherwise(
        F.array(_hash_node_to_block("blocks"))
    )
    assigned = members.withColumn("block", F.explode(block_ids))
    return assigned.select("node", "class", F.struct("pivot", "block").alias("tile"))


def _find_unresolved_neighbourhoods(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return multi-cluster neighbourhoods; ``outsider`` flags nodes outside the largest cluster."""
    members = materialize(members).rows
    pivot_stats = (
        members.groupBy("pivot", "class")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy("pivot")
        .agg(
            F.max_by("class", F.struct("bytes", "class")).alias("main"),
            _blocks(F.sum("bytes") - F.max("bytes"), config).alias("outsider_blocks"),
        )
        .filter(F.col("outsider_blocks") > 0)
    )
    unresolved = lookup_join(
        members, materialize(pivot_stats).rows, ["pivot"], spread_by="node"
    )
    return unresolved.withColumn("outsider", F.col("class") != F.col("main"))


def _assign_outsider_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign tiles that pair each outsider block with every block of its neighbourhood."""

    def tile_key(block: Column, outsider_block: Column) -> Column:
        return F.struct(
            "pivot", block.alias("block"), outsider_block.alias("outsider_block")
        )

    member_tiles = F.transform(
        _index_range("outsider_blocks"),
        lambda i: tile_key(_hash_node_to_block("blocks"), i),
    )
    outsider_tiles = F.transform(
        _index_range("blocks"),
        lambda i: tile_key(i, _hash_node_to_block("outsider_blocks")),
    )
    tiles = F.when(F.col("outsider"), F.concat(member_tiles, outsider_tiles)).otherwise(
        member_tiles
    )
    return unresolved.select("node", "class", F.explode(tiles).alias("tile"))


def _with_class(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("class", F.coalesce("component", "node")).drop(
        "component"
    )


def _blocks(total_bytes: Column, config: SimilarityConfig) -> Column:
    return F.ceil(total_bytes / config.tile_bytes)


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)


def _hash_node_to_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))
