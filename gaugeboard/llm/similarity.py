"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Exact duplicates are collapsed, and each distinct text becomes a node with one hash per band.
2. The band hashes are shuffled without the texts to find buckets that contain multiple nodes.
3. Nodes in shared buckets are partitioned into blocks of bounded size, with neighbours co-located. A tile is a pair
   of blocks that share a bucket, or a block paired with itself.
4. Each tile compares the full n-gram sets of its nodes with a matrix product.

Each pair is therefore verified once, however many bands it shares, and a large cluster of near-duplicates is split
into evenly sized tiles. Tiles return link counts and a spanning forest, which avoids emitting one row per pair.

Counting a cluster's links requires all its tiles. Deduplication does not: it first connects a large cluster using a
linear number of tiles, then skips tiles whose nodes are already known to be in the same connected component.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeboard.llm.batches import (
    ROW_KEY_COLUMNS,
    counts_to_offsets,
    mark_run_starts,
    apply_text_udf,
    counts_to_group_ids,
    concat_ranges,
    build_row_key,
    sanitize_text,
)
from gaugeboard.llm.stars import find_roots
from gaugeboard.llm.words import TokenizedTexts, rolling_hashes
from gaugeboard.session import get_shuffle_partitions
from gaugeboard.workspace import materialize_and_release

# Approximate block size in n-grams, including a fixed overhead per node. This bounds the memory used by a tile.
BLOCK_NGRAMS = 500_000
NODE_OVERHEAD_NGRAMS = 700

_MATRIX_CELLS = 1 << 22
# Below this fraction of a full block, the cost of replicating texts to more tiles outweighs the extra parallelism.
_MIN_BLOCK_FRACTION = 1 / 6
# Up to this many blocks per group, comparing all block pairs takes barely more than a linear number of tiles.
_FEW_BLOCKS = 4
_NO_FAMILY = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``ngram``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold are never linked. N-grams are compared by their 64-bit hashes.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self):
        if not (self.ngram >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "ngram must be at least 1, threshold in (0, 1] and recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return the LSH ``(bands, rows)`` that meet the target recall, maximising rows to reduce false positives."""
        for rows in range(self.max_hashes, 0, -1):
            band_match_prob = self.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - band_match_prob) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


class JaccardJoin:
    """A similarity self-join that links near-duplicate documents in a table.

    Texts are lowercased and split on ASCII whitespace; equal word sequences are exact duplicates. A text shorter than
    an n-gram counts as a single n-gram, so null and blank texts are duplicates of each other. Every row is a
    document, even if its id is null or duplicated. Null ids sort last, and other columns are ignored.
    """

    def __init__(
        self, documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self.documents = documents
        self.similarity = similarity
        bands, rows = similarity.banding()
        signature = apply_text_udf(
            lambda texts: _compute_signatures(texts, similarity.ngram, bands, rows),
            "digest BINARY, n_grams LONG, buckets ARRAY<LONG>",
            sanitize_text(),
        )
        self._keyed = documents.select("doc_id", "text").withColumns(build_row_key())
        signatures_df = self._keyed.select(
            "doc_id", *ROW_KEY_COLUMNS, signature.alias("signature")
        )
        self._signed = materialize_and_release(
            signatures_df.select("doc_id", *ROW_KEY_COLUMNS, "signature.*")
        )

        distinct_texts = self._signed.groupBy("digest").agg(
            F.min(
                struct(
                    col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY_COLUMNS
                )
            ).alias("first"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_grams", "buckets")),
        )
        # Number nodes in the order of their first rows, so a cluster's smallest node has its smallest doc_id.
        ordered = (
            distinct_texts.select("*", "first.*")
            .orderBy("unnamed", *ROW_KEY_COLUMNS)
            .drop("first", "unnamed")
        )
        self._nodes = materialize_and_release(
            ordered.withColumn("node", monotonically_increasing_id())
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for every row.

        ``class_id`` is the smallest id in the row's cluster (connected component). ``n_links`` counts the other rows
        linked to it, including exact duplicates.
        """
        stars = self._stars(_with_candidate_blocks(_assign_blocks(self._candidates())))
        link_counts = stars.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        roots = _merge_star_roots(stars)
        cluster_ids = self._nodes.select(
            col("node").alias("root"), col("doc_id").alias("class_id")
        )
        nodes = self._nodes.join(link_counts, "node", "left").join(
            roots, "node", "left"
        )
        n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
        text_clusters = nodes.select(
            "digest", coalesce("root", "node").alias("root"), n_links
        ).join(cluster_ids, "root")
        # Checkpointing forces a new shuffle on both sides, so Spark can split partitions skewed by exact duplicates.
        members = self._signed.select("doc_id", "digest").join(
            materialize_and_release(text_clusters), "digest"
        )
        return members.select("doc_id", "class_id", "n_links")

    def deduplicated(self) -> DataFrame:
        """Keep the row with the smallest id in each cluster, preserving all columns."""
        blocks = _assign_blocks(self._candidates())
        stars = []
        if not (large_groups := blocks.where(col("parts") > _FEW_BLOCKS)).isEmpty():
            stars.append(self._stars(_with_tree_neighbours(large_groups)))
            blocks = _assign_blocks(_with_families(blocks, _merge_star_roots(stars[0])))
        stars.append(self._stars(_with_candidate_blocks(blocks)))
        root_keys = self._nodes.join(
            _merge_star_roots(*stars), "node", "left_anti"
        ).select(*ROW_KEY_COLUMNS)
        rows = self.documents.select(
            struct("*").alias("row"),
            *(key.alias(name) for name, key in build_row_key().items()),
        )
        return (
            rows.dropDuplicates(ROW_KEY_COLUMNS)
            .join(root_keys.hint("shuffle_hash"), ROW_KEY_COLUMNS)
            .select("row.*")
        )

    def pairs(self) -> DataFrame:
        """Return linked pairs of distinct texts as ``doc_a``, ``doc_b`` and ``jaccard``.

        Exact duplicates are represented by their smallest id. Prefer ``classes`` when clusters may be large.
        """
        similarity = self.similarity

        def list_pairs(tile: pa.Table) -> pa.Table:
            a, b, jaccard = _find_similar_pairs(tile, similarity)
            return pa.table(
                {
                    "doc_a": tile["doc_id"].take(a),
                    "doc_b": tile["doc_id"].take(b),
                    "jaccard": jaccard,
                }
            )

        tiles = self._tiles(_with_candidate_blocks(_assign_blocks(self._candidates())))
        return tiles.applyInArrow(list_pairs, "doc_a LONG, doc_b LONG, jaccard DOUBLE")

    def _candidates(self) -> DataFrame:
        """Return nodes that share a bucket, with the shared ``buckets`` and the smallest node in them as ``anchor``."""
        node_buckets = self._nodes.select("node", explode("buckets").alias("bucket"))
        shared_buckets = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("least"), count("*").alias("size")
        )
        shared_buckets = materialize_and_release(shared_buckets.where(col("size") > 1))
        candidates = (
            node_buckets.join(shared_buckets.hint("shuffle_hash"), "bucket")
            .groupBy("node")
            .agg(
                F.min("least").alias("anchor"),
                collect_list("bucket").alias("buckets"),
                lit(_NO_FAMILY).alias("family"),
            )
        )
        return candidates.join(self._nodes.drop("digest", "buckets", "doc_id"), "node")

    def _tiles(self, assignments: DataFrame) -> GroupedData:
        """Group texts by tile, replicating each node for every pairing of its ``block`` with a block in ``others``."""
        assignments = assignments.select(
            *ROW_KEY_COLUMNS, "node", "copies", "block", "others"
        )
        texts = self._keyed.join(
            assignments.hint("shuffle_hash"), ROW_KEY_COLUMNS
        ).dropDuplicates(["node"])
        other = explode("others").alias("other")
        replicated = texts.select(
            "node",
            col("doc_id").cast("long"),
            "copies",
            "block",
            sanitize_text().alias("text"),
            other,
        )
        tile_key = {"low": least("block", "other"), "high": greatest("block", "other")}
        return replicated.withColumns(tile_key).groupBy(*tile_key)

    def _stars(self, assignments: DataFrame) -> DataFrame:
        similarity = self.similarity

        def build_tile_stars(tile: pa.Table) -> pa.Table:
            return _build_spanning_stars(
                tile, *_find_similar_pairs(tile, similarity)[:2]
            )

        stars = self._tiles(assignments).applyInArrow(
            build_tile_stars, "node LONG, parent LONG, n_links LONG"
        )
        return materialize_and_release(stars)


def _total_load() -> Column:
    return F.sum(col("n_grams") + NODE_OVERHEAD_NGRAMS)


def _block(part: Column) -> Column:
    return xxhash64("family", "anchor", part)


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each anchor's nodes into ``parts`` blocks, using smaller blocks if tasks would be left idle."""
    candidates = materialize_and_release(candidates)
    group_keys = ["family", "anchor"]
    load_per_task = (
        candidates.agg(_total_load()).first()[0] or 0
    ) / get_shuffle_partitions(candidates.sparkSession)
    n_parts = ceil(
        _total_load()
        / min(max(load_per_task, BLOCK_NGRAMS * _MIN_BLOCK_FRACTION), BLOCK_NGRAMS)
    ).alias("parts")
    with_parts = candidates.join(
        materialize_and_release(candidates.groupBy(*group_keys).agg(n_parts)),
        group_keys,
    )
    part = pmod("_row_hash", "parts")
    return materialize_and_release(
        with_parts.withColumns({"part": part, "block": _block(part)})
    )


def _with_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Add ``others``, the blocks that share a bucket with each node, excluding its own ``family`` if it has one."""
    node_buckets = blocks.select(
        "node", "family", "block", explode("buckets").alias("bucket")
    )
    members = node_buckets.groupBy("bucket").agg(
        collect_set(struct("family", "block")).alias("members")
    )
    shared_buckets = members.where(F.size("members") > 1).withColumn(
        "family", explode(array_distinct("members.family"))
    )
    eligible_members = F.filter(
        "members",
        lambda member: (member.family != col("family")) | (member.family == _NO_FAMILY),
    )
    shared_buckets = materialize_and_release(
        shared_buckets.select(
            "bucket", "family", eligible_members["block"].alias("others")
        )
    )

    others = array_distinct(flatten(collect_list("others"))).alias("others")
    candidate_blocks = (
        node_buckets.join(shared_buckets, ["bucket", "family"])
        .groupBy("node")
        .agg(others)
    )
    return blocks.join(candidate_blocks, "node", "left").withColumn(
        "others", coalesce("others", array("block"))
    )


def _with_tree_neighbours(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and with its neighbours in a binary tree of its anchor's blocks."""
    part = col("part")
    neighbours = array_distinct(
        array(part, shiftright(part, 1), 2 * part, 2 * part + 1)
    )
    return blocks.withColumn(
        "others",
        transform(F.filter(neighbours, lambda other: other < col("parts")), _block),
    )


def _with_families(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Set ``family`` and ``anchor`` to the root for each known component that is large enough to fill a block."""
    nodes = blocks.drop("family", "parts", "part", "block").join(roots, "node", "left")
    nodes = materialize_and_release(nodes.withColumn("root", coalesce("root", "node")))
    component_id = when(
        _total_load() > BLOCK_NGRAMS * _MIN_BLOCK_FRACTION, col("root")
    ).alias("family")
    large_components = nodes.groupBy("root").agg(component_id).dropna()
    labelled = nodes.join(
        materialize_and_release(large_components), "root", "left"
    ).drop("root")
    return labelled.withColumn("anchor", coalesce("family", "anchor")).fillna(
        {"family": _NO_FAMILY}
    )


def _merge_star_roots(*stars: DataFrame) -> DataFrame:
    return find_roots(
        reduce(DataFrame.union, stars)
        .select("node", "parent")
        .where(col("node") != col("parent"))
    )


def _hash_ngrams(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram hashes, concatenated in text order, and the n-gram count of each text."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    lengths = np.maximum(words.counts, size)
    offsets = counts_to_offsets(lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes
    counts = lengths - size + 1
    return rolling_hashes(padded, size)[concat_ranges(offsets[:-1], counts)], counts


def _compute_signatures(texts: pa.Array, size: int, bands: int, rows: int) -> pa.Array:
    ngram_hashes, counts = _hash_ngrams(texts, size)
    offsets = counts_to_offsets(counts)
    digests = [
        xxhash.xxh3_128_digest(ngram_hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]

    # The n-gram hashes are well mixed, so multiplying them by odd numbers gives independent permutations.
    values = ngram_hashes.astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    minhashes = np.empty((len(texts), bands * rows), np.uint64)
    for column in range(bands * rows):
        np.multiply(
            values, np.uint32(xxhash.xxh32_intdigest(b"", column) | 1), out=permuted
        )
        minhashes[:, column] = np.minimum.reduceat(permuted, offsets[:-1])
    minhashes |= np.arange(bands * rows, dtype=np.uint64) << np.uint64(32)
    band_hashes = rolling_hashes(minhashes.ravel(), rows)[::rows].astype(np.int64)
    buckets = pa.ListArray.from_arrays(np.arange(len(texts) + 1) * bands, band_hashes)
    return pa.StructArray.from_arrays(
        [pa.array(digests), counts, buckets], ["digest", "n_grams", "buckets"]
    )


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's linked pairs, smaller node first, and their Jaccard similarities."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    ngram_hashes, counts = _hash_ngrams(tile["text"].combine_chunks(), similarity.ngram)
    cells = np.sort(
        pd.factorize(ngram_hashes)[0] * len(tile) + counts_to_group_ids(counts)
    )
    columns, rows = np.divmod(cells[mark_run_starts(cells)], len(tile))
    set_sizes = np.bincount(rows)

    # N-grams that occur in only one node cannot contribute to an intersection.
    is_shared = np.bincount(columns)[columns] > 1
    columns = np.cumsum(mark_run_starts(columns[is_shared])) - 1
    rows = rows[is_shared]
    chunk_width = math.ceil(_MATRIX_CELLS / len(tile))
    intersection_sizes = np.zeros((len(left), len(right)))
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(columns // chunk_width)), len(columns)]
    ):
        incidence = np.zeros(
            (len(tile), columns[end - 1] % chunk_width + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % chunk_width] = 1
        intersection_sizes += incidence[left] @ incidence[right].T

    jaccard = intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
    is_pair = (nodes[left, None] < nodes[right]) | (blocks[left, None] != blocks[right])
    rows_left, rows_right = np.nonzero(is_pair & (jaccard >= similarity.threshold))
    a, b = left[rows_left], right[rows_right]
    is_ordered = nodes[a] < nodes[b]
    return (
        np.where(is_ordered, a, b),
        np.where(is_ordered, b, a),
        jaccard[rows_left, rows_right],
    )


def _build_spanning_stars(tile: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return each linked node with its count of linked rows and the smallest node of its component in the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = np.r_[a, b], np.r_[b, a]
    n_links = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    while (ranks[a] != ranks[b]).any():
        np.minimum.at(ranks, src, ranks[dst])
        ranks = ranks[order[ranks]]
    return pa.table(
        {"node": nodes, "parent": nodes[order[ranks]], "n_links": n_links}
    ).filter(n_links > 0)
