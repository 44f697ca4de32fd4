"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute a MinHash signature per text and split it into bands. Texts with identical n-gram sets (*copies*) are
   deduplicated to a single representative.
2. Shuffle on the band hashes to find the *buckets* of texts that collide in a band.
3. In each large group of near-duplicates, compare every full n-gram set with a pivot of the group's majority n-grams.
   Texts close enough to the pivot are provably all linked. They form a *clique*, whose links are counted without
   pairwise comparisons.
4. Partition texts that share buckets into *blocks* of bounded size. A *tile* is a single block, or the texts of two
   blocks that share a bucket. This splits a hot bucket into many small tasks, and every candidate pair outside the
   cliques belongs to exactly one tile.
5. Verify each tile's pairs on the full n-gram sets with one matrix product. A tile returns a link count and a
   component root per text, so pairs are only materialized as rows on request.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from ebbmark.llm.batches import apply_arrow_udf
from ebbmark.llm.frames import deduplicate_by_id, materialize, tidy, exclude_ids
from ebbmark.llm.hashing import mixed
from ebbmark.llm.ngram_sets import (
    majority_ngrams,
    is_close_to_pivot,
    ngram_sets,
    pairwise_jaccard,
)
from ebbmark.operators.skew.components import connected_components
from ebbmark.operators.skew.joins import join_aggregate

# Number of n-grams hashed per batch. Bounds the size of the hash matrix regardless of text length.
_SIGNATURE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and sizing parameters for the similarity join.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    ``max_hashes`` caps the signature length. A block holds about ``block_texts`` texts or ``block_ngrams``
    n-grams, whichever limit is reached first. Groups larger than one block are treated as hot.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 128
    block_ngrams: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return the most selective ``(bands, rows per band)`` that meets the target recall within ``max_hashes``."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            if 1 - (1 - match_prob) ** (self.max_hashes // rows) >= self.recall:
                return (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-self.recall) / math.log1p(-match_prob))
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


@tidy
def similarity_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` for each document.

    ``n_links`` counts the other documents at or above the similarity threshold, including exact duplicates.
    ``class_id`` is the minimum id in the document's connected component. A text shorter than the n-gram size is
    treated as a single n-gram. A null or blank text has no n-grams and forms a singleton cluster. Texts are never
    truncated. Rows are deduplicated by id, keeping the minimum text, and rows with a null id are dropped. Empty
    input gives empty output. Other columns are ignored.
    """
    texts, members, originals = _build_sketches(docs, config)
    collisions, candidates = _find_candidates(texts, originals, config)
    blocks = materialize(_assign_blocks(_with_cliques(candidates, config), config))

    def summarise_tile(tile: pa.Table) -> pa.Table:
        adjacency = _tile_similarities(tile, config.ngram) >= config.threshold
        ids = tile["doc_id"].to_numpy()
        columns = {
            "original": ids,
            "root": _find_component_roots(ids, adjacency),
            "links": adjacency @ tile["copies"].to_numpy(),
        }
        return pa.table(columns).filter(adjacency.any(axis=1))

    tile_links = _group_by_tile(collisions, blocks, candidates).applyInArrow(
        summarise_tile, "original long, root long, links long"
    )
    verified = materialize(tile_links.unionByName(_links_in_cliques(blocks)))
    roots = connected_components(verified.select("original", "root")).toDF(
        "original", "root"
    )
    link_counts = verified.groupBy("original").agg(F.sum("links").alias("links"))
    classes = originals.selectExpr("doc_id AS original", "copies").join(
        link_counts, "original", "left"
    )
    return join_aggregate(
        members, classes.join(roots, "original", "left"), "original", how="left"
    ).select(
        "doc_id",
        coalesce("root", "original").alias("class_id"),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs and a mapping from each document to its representative.

    The first DataFrame has ``doc_id`` < ``other_id`` and their ``similarity``, for representatives only (the minimum
    id per distinct n-gram set). The second maps every ``doc_id`` to its representative, ``original``. Edge cases are
    handled as in :func:`similarity_classes`.
    """
    texts, members, originals = _build_sketches(docs, config)
    collisions, candidates = _find_candidates(texts, originals, config)
    blocks = materialize(
        _assign_blocks(candidates.withColumn("in_clique", lit(False)), config)
    )

    def list_pairs(tile: pa.Table) -> pa.Table:
        scores = _tile_similarities(tile, config.ngram)
        ids = tile["doc_id"].to_numpy()
        left, right = np.nonzero((scores >= config.threshold) & (ids[:, None] < ids))
        return pa.table(
            {
                "doc_id": ids[left],
                "other_id": ids[right],
                "similarity": scores[left, right],
            }
        )

    tiles = _group_by_tile(collisions, blocks, candidates)
    return (
        tiles.applyInArrow(list_pairs, "doc_id long, other_id long, similarity double"),
        members,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping the minimum id per cluster. All columns and rows with a null id are preserved."""
    return exclude_ids(
        docs, similarity_classes(docs, config).where("doc_id != class_id")
    )


def _build_sketches(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute MinHash sketches and deduplicate identical n-gram sets.

    Returns the texts, a mapping from each document to its representative (``original``), and the representatives
    with their ``copies``, ``size`` and ``buckets``.
    """
    bands, rows = config.banding()
    multipliers = (mixed(np.arange(bands * rows)).astype(np.uint32) | 1)[:, None]
    weights = mixed(np.arange(bands * rows) + 2**32) | 1

    def sketch_batch(texts: pa.Array) -> Iterator[tuple]:
        for ngrams in ngram_sets(texts, config.ngram):
            signature = np.full(bands * rows, 2**32 - 1, np.uint32)
            hashes32 = ngrams.astype(np.uint32)
            for start in range(0, len(hashes32), _SIGNATURE_BATCH_SIZE):
                signature = np.minimum(
                    signature,
                    (multipliers * hashes32[start : start + _SIGNATURE_BATCH_SIZE]).min(
                        axis=1
                    ),
                )
            buckets = (
                (signature * weights).reshape(bands, rows).sum(axis=1).view(np.int64)
            )
            yield xxhash.xxh3_128_digest(ngrams.tobytes()), len(ngrams), buckets

    texts = deduplicate_by_id(docs)
    sketches = texts.withColumn(
        "sketch",
        apply_arrow_udf(
            sketch_batch, "digest binary, size long, buckets array<long>", "text"
        ),
    )
    sketches = materialize(sketches.select("doc_id", "sketch.*"))
    dedup_aggs = [
        F.min("doc_id").alias("doc_id"),
        *(first(name).alias(name) for name in ("size", "buckets")),
    ]
    originals = materialize(
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(count("*").alias("copies"), *dedup_aggs)
    )
    members = sketches.join(
        originals.selectExpr("digest", "doc_id AS original"), "digest", "left"
    )
    return (
        texts,
        members.select("doc_id", coalesce("original", "doc_id").alias("original")),
        originals,
    )


def _find_candidates(
    texts: DataFrame, originals: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of buckets with multiple texts, and those candidate texts with a ``home`` grouping key.

    ``home`` is the minimum id in a text's largest buckets, with bucket sizes capped at ``block_texts``, so
    near-duplicates tend to share it. It only affects how the work is partitioned.
    """
    entries = originals.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("texts"), F.min("doc_id").alias("least")
    )
    collisions = materialize(
        join_aggregate(entries, bucket_stats.where("texts > 1"), "bucket")
    )

    capped_size = least("texts", lit(config.block_texts))
    group_keys = collisions.groupBy("doc_id").agg(
        min_by("least", struct(-capped_size, "least")).alias("home"),
        collect_set(when(col("texts") >= config.block_texts, col("least"))).alias(
            "crowds"
        ),
    )
    # An unrelated low id in one bucket would split a hot group, so remap its other buckets to the same key.
    key_mapping = group_keys.select(
        explode("crowds").alias("home"), col("home").alias("lower")
    )
    remapped = join_aggregate(
        group_keys,
        key_mapping.groupBy("home").agg(F.min("lower").alias("lower")),
        "home",
        how="left",
    )
    assignments = remapped.select("doc_id", coalesce("lower", "home").alias("home"))
    return collisions, materialize(
        assignments.join(originals.select("doc_id", "copies", "size"), "doc_id").join(
            texts, "doc_id"
        )
    )


def _split_groups(
    texts: DataFrame, keys: list[str], config: SimilarityConfig
) -> DataFrame:
    """Salt oversized groups: add the number of block-sized ``parts`` per group and each row's hash-assigned ``part``."""
    num_parts = greatest(
        count("*") / config.block_texts, F.sum("size") / config.block_ngrams
    )
    large_groups = materialize(
        texts.groupBy(keys).agg(ceil(num_parts).alias("parts")).where("parts > 1")
    )
    with_part_counts = texts.join(large_groups, keys, "left").fillna(1, ["parts"])
    return with_part_counts.withColumn("part", pmod(xxhash64("doc_id"), "parts"))


def _with_cliques(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add the ``in_clique`` flag. Results are exact for any pivot, so it is computed from one part of each hot group."""

    def compute_pivot(part: pa.Table) -> pa.Table:
        pivot = majority_ngrams(list(ngram_sets(part["text"], config.ngram)))
        return (
            part.slice(0, 1)
            .select(["home", "parts"])
            .append_column("pivot", [[pivot.tobytes()]])
        )

    def flag_clique_members(part: pa.Table, pivot_table: pa.Table) -> pa.Table:
        pivot = np.frombuffer(b"".join(pivot_table["pivot"].to_pylist()), np.uint64)
        in_clique = [
            is_close_to_pivot(ngrams, pivot, config.threshold)
            for ngrams in ngram_sets(part["text"], config.ngram)
        ]
        return pa.table(
            {"doc_id": part["doc_id"], "in_clique": pa.array(in_clique, pa.bool_())}
        )

    hot_groups = _split_groups(candidates, ["home"], config).where("parts > 1")
    pivots = (
        hot_groups.where("part = 0")
        .groupBy("home")
        .applyInArrow(compute_pivot, "home long, parts long, pivot binary")
    )
    replicated_pivots = materialize(pivots).select(
        "home", expr("explode(sequence(0, parts - 1)) AS part"), "pivot"
    )
    cogrouped = hot_groups.groupBy("home", "part").cogroup(
        replicated_pivots.groupBy("home", "part")
    )
    clique_flags = materialize(
        cogrouped.applyInArrow(flag_clique_members, "doc_id long, in_clique boolean")
    )
    return candidates.join(clique_flags, "doc_id", "left").fillna(False, ["in_clique"])


def _assign_blocks(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each text a ``block`` and a ``side`` (its clique, or else its block). Tiles only pair different sides."""
    block = xxhash64("home", "in_clique", "part")
    side = when(col("in_clique"), xxhash64("home")).otherwise(block)
    salted = _split_groups(candidates, ["home", "in_clique"], config)
    return salted.select(
        "doc_id", "copies", "in_clique", block.alias("block"), side.alias("side")
    )


def _links_in_cliques(blocks: DataFrame) -> DataFrame:
    members = blocks.where("in_clique")
    cliques = members.groupBy("side").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    return join_aggregate(members, cliques, "side").selectExpr(
        "doc_id AS original", "root", "total - copies AS links"
    )


def _group_by_tile(
    collisions: DataFrame, blocks: DataFrame, candidates: DataFrame
) -> GroupedData:
    """Group the candidates by tile, with their ``doc_id``, ``copies``, ``block`` and ``text``."""
    # Each collected list holds texts from a single block, so it is bounded by the block size.
    bucket_blocks = collisions.join(blocks, "doc_id").groupBy("bucket", "side", "block")
    bucket_blocks = materialize(
        bucket_blocks.agg(collect_list(struct("doc_id", "copies")).alias("texts"))
    )
    partners = bucket_blocks.selectExpr(
        "bucket", "side AS other_side", "block AS partner"
    )
    cross_block_rows = (
        join_aggregate(bucket_blocks, partners.drop("partner").distinct(), "bucket")
        .where("side != other_side")
        .join(partners, ["bucket", "other_side"])
        .groupBy("block", "partner")
        .agg(array_distinct(flatten(collect_list("texts"))).alias("texts"))
        .select("block", "partner", inline("texts"))
    )
    tile_rows = (
        blocks.where("NOT in_clique")
        .selectExpr("block", "block AS partner", "doc_id", "copies")
        .union(cross_block_rows)
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return (
        tile_rows.join(candidates.select("doc_id", "text"), "doc_id")
        .withColumns(tile_keys)
        .groupBy(*tile_keys)
    )


def _tile_similarities(tile: pa.Table, ngram_size: int) -> np.ndarray:
    """Return the exact Jaccard similarity matrix, with 0 for pairs that do not belong to this tile."""
    mask_keys = tile[
        "doc_id" if tile["low"][0] == tile["high"][0] else "block"
    ].to_numpy()
    return pairwise_jaccard(list(ngram_sets(tile["text"], ngram_size))) * (
        mask_keys[:, None] != mask_keys
    )


def _find_component_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum id in each text's connected component within a tile."""
    while not np.array_equal(
        min_ids := np.minimum(ids, np.where(adjacency, ids, ids.max()).min(axis=1)), ids
    ):
        ids = min_ids
    return ids
