"""Jaccard similarity self-join over word n-gram sets, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each run
starts with all sets in one bucket. An oversized bucket is split on an average of 1 / threshold
sampled shingles, so a similar pair is expected to share one child bucket. Small buckets are
searched by brute force, and runs are repeated until the target recall is reached.

Identical sets are deduplicated first. Buckets that are still oversized after the last split hold
dense groups of near-duplicates (the ``crowd`` column). These are compared tile by tile and produce
edge counts and a spanning forest instead of all pairs. Every edge is verified on the full sets.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from airstrata.llm import shingles
from airstrata.llm.arrays import Ragged
from airstrata.llm.frames import (
    MAX_DOC_ID,
    get_block_bytes,
    checkpoint_to_table,
    document_key,
    map_texts,
    text_bytes,
)
from airstrata.llm.shingles import (
    NUM_SAMPLES,
    are_similar,
    build_shingle_sets,
    similarity_matrix,
    build_sketches,
)
from airstrata.operators.components import connected_components
from airstrata.operators.joins import prefilter_by_bitmap

# Splits between bucket size checks. Buckets still oversized at the end are compared in tiles.
STRIDES = (1, 1, 2, 4)

SKETCH_BITS = ("high_bits", "low_bits")

# Fraction of the false-negative budget allocated to the sketch-bit prefilter.
SKETCH_MISS_SHARE = 0.01

# Lower bound on a set's estimated size, which limits the number of sets per tile.
MIN_TILE_BYTES_PER_SET = 4096
BYTES_PER_SHINGLE = BYTES_PER_LINK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``shingle_words``-gram sets reach the Jaccard ``threshold``.

    ``recall`` is the worst-case probability of finding a match: a pair exactly at the threshold
    whose buckets need every split. Buckets with at most ``bucket_size`` sets are not split.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 12

    def __post_init__(self) -> None:
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.3 to 1, and the recall between 0 and 1"
            )

    def runs(self) -> int:
        """Return how many independent runs reach the recall, modeled as a branching process."""
        agreement = np.arange(NUM_SAMPLES + 1) / NUM_SAMPLES
        min_splits, extra_split_prob = divmod(1 / self.threshold, 1)
        survival = np.ones(NUM_SAMPLES + 1)
        for _ in range(sum(STRIDES)):
            child_prob = agreement * survival
            survival = 1 - (1 - child_prob) ** min_splits * (
                1 - extra_split_prob * child_prob
            )
        max_miss_rate = (1 - self.recall) * (1 - SKETCH_MISS_SHARE)
        pmf = _binomial_pmf(self.threshold)
        return next(
            runs for runs in count(1) if pmf @ (1 - survival) ** runs <= max_miss_rate
        )

    def max_differing_bits(self) -> int:
        """Return the maximum sketch Hamming distance at which a pair is still a candidate."""
        cdf = np.cumsum(_binomial_pmf((1 - self.threshold) / 2))
        return int(cdf.searchsorted(1 - (1 - self.recall) * SKETCH_MISS_SHARE))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, cluster (``class_id``) and number of matches (``n_links``).

    A cluster is a connected component of the similarity graph, identified by its smallest id. Text
    is split on ASCII whitespace without normalization. A text shorter than one shingle is treated
    as a single shingle.

    Null and blank texts match nothing. Duplicate rows match each other. Null ids sort last, so
    ``class_id`` is null only if the cluster has no other id. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    class_id = nullif(col("root.id"), lit(MAX_DOC_ID)).alias("class_id")
    return _build_clusters(docs, config).select("doc_id", class_id, "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest-id row of each :func:`cluster_near_duplicates` cluster, unchanged."""
    duplicates = (
        _build_clusters(docs, config).where(col("doc") != col("root")).select("doc")
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    canonical_docs = keyed_docs.join(
        checkpoint_to_table(duplicates, "near-duplicates"), "doc", "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc"]).select("row.*")


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, key (``doc``), cluster key (``root``) and ``n_links``."""
    texts = docs.select(
        document_key().alias("doc"), "doc_id", text_bytes().alias("text")
    )
    sketches = _compute_sketches(texts, config.shingle_words)
    sketch_aggs = (
        first(name).alias(name) for name in ("size", "samples", *SKETCH_BITS)
    )
    by_digest = sketches.where(col("size") > 0).groupBy("digest")
    sets = by_digest.agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies"), *sketch_aggs
    )
    sets = checkpoint_to_table(sets, "sets")

    edges = _build_edges(sets, texts.drop("doc_id"), config)
    n_links = col("copies") - 1 + zeroifnull("rows")
    clustered_sets = (
        sets.join(edges.groupBy("doc").agg(F.sum("rows").alias("rows")), "doc", "left")
        .join(_find_components(edges, edges.count()), "doc", "left")
        .select(
            "digest", coalesce("root", "doc").alias("root"), n_links.alias("n_links")
        )
        .where(col("n_links") > 0)
    )
    return sketches.join(clustered_sets, "digest", "left").select(
        "doc_id",
        "doc",
        coalesce("root", "doc").alias("root"),
        zeroifnull("n_links").alias("n_links"),
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_block(block: Ragged) -> pa.Array:
        return build_sketches(build_shingle_sets(block, shingle_words))

    sketches = texts.withColumn(
        "sketch",
        map_texts(sketch_block, shingles.SKETCH_SCHEMA, get_block_bytes(texts)),
    )
    return checkpoint_to_table(sketches.select("doc", "doc_id", "sketch.*"), "sketches")


def _build_edges(
    sets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc``-``partner`` edges, each adding ``rows`` to the match count of ``doc``."""
    small_buckets, large_buckets = _split_buckets(sets, config)
    representatives = (
        large_buckets.groupBy("path")
        .agg(F.min("doc").alias("partner"))
        .hint("rebalance")
    )
    dense_groups = _find_components(
        large_buckets.join(representatives, "path"), large_buckets.count()
    ).toDF("doc", "crowd")

    # Exclude pairs within the same dense group, since the tile comparison already counts them.
    pairs = _join_pair_details(
        _find_candidate_pairs(small_buckets, config), dense_groups, "left"
    )
    pairs = pairs.where(~coalesce(col("of_a.crowd") == col("of_b.crowd"), lit(False)))
    pairs = checkpoint_to_table(pairs.select("a", "b"), "pairs")

    candidate_keys = pairs.select(explode(array("a", "b")).alias("doc")).union(
        dense_groups.select("doc")
    )
    candidates = (
        prefilter_by_bitmap(texts, candidate_keys, "doc")
        .dropDuplicates(["doc"])
        .join(sets.select("doc", "size", "copies"), "doc")
        .join(dense_groups, "doc", "left")
    )
    candidates = checkpoint_to_table(candidates, "candidates")
    dense_edges = _build_large_bucket_edges(
        candidates.where(col("crowd").isNotNull()), config
    )
    return checkpoint_to_table(
        _verify_candidate_pairs(pairs, candidates, config).union(dense_edges), "links"
    )


def _split_buckets(
    sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split buckets repeatedly and return the members of the small and still-oversized buckets.

    The bucket key, ``path``, is a hash of the run number and the shingles split on so far.
    """
    run_ids = sequence(lit(1), lit(config.runs())).cast("array<long>")
    frontier = sets.withColumn("paths", run_ids)
    small_buckets = []
    for stride in STRIDES:
        nodes = frontier.withColumn("path", explode("paths"))
        for _ in range(stride):
            nodes = _split_into_child_buckets(nodes, config.threshold)
        nodes = nodes.select("path", "doc", *SKETCH_BITS)
        # Give the counts their own shuffle so Spark can split skewed partitions in the join.
        oversized = (
            nodes.groupBy("path").count().where(col("count") > config.bucket_size)
        )
        nodes = checkpoint_to_table(
            nodes.join(oversized.hint("rebalance"), "path", "left"), "buckets"
        )
        small_buckets.append(nodes.where(col("count").isNull()))
        large_buckets = nodes.where(col("count").isNotNull())
        if large_buckets.isEmpty():
            break
        if len(small_buckets) == 1:
            # Most sets need only the first split. Filter them out to avoid shuffling them again.
            sets = checkpoint_to_table(
                prefilter_by_bitmap(sets, large_buckets, "doc"), "crowded-sets"
            )
        paths = large_buckets.groupBy("doc").agg(collect_list("path").alias("paths"))
        frontier = paths.join(sets, "doc")
    return reduce(DataFrame.union, small_buckets), large_buckets


def _split_into_child_buckets(nodes: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket, seeding by its path so all of its sets use the same sample indices."""

    def hash_mod(salt: Column, modulus: int) -> Column:
        return pmod(xxhash64("path", salt), lit(modulus)).cast("int")

    n_splits = floor(1 / threshold + hash_mod(lit(0), 2**20) / 2**20).cast("int")
    shingle = col("samples")[hash_mod(col("split"), NUM_SAMPLES)]
    nodes = nodes.withColumn("split", explode(sequence(lit(1), n_splits)))
    return nodes.withColumn("path", xxhash64("path", "split", shingle)).drop("split")


def _find_candidate_pairs(
    small_buckets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Search the small buckets by brute force for sets ``a`` and ``b`` with similar sketches."""
    hamming_distance = sum(
        bit_count(col("a")[x].bitwiseXOR(col("b")[x])) for x in SKETCH_BITS
    )
    return (
        small_buckets.repartition("path")
        .groupBy("path")
        .agg(collect_list(struct("doc", *SKETCH_BITS)).alias("members"))
        .where(size("members") > 1)
        .withColumn("a", explode("members"))
        .withColumn(
            "b", explode(F.filter("members", lambda b: b["doc"] > col("a.doc")))
        )
        .where(hamming_distance <= config.max_differing_bits())
        .select(col("a.doc").alias("a"), col("b.doc").alias("b"))
        .distinct()
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame, how: str) -> DataFrame:
    """Join ``details`` on ``doc`` to both sides of each pair, as structs ``of_a`` and ``of_b``."""
    for side in "ab":
        side_details = details.select(
            col("doc").alias(side), struct("*").alias(f"of_{side}")
        )
        pairs = pairs.join(side_details, side, how)
    return pairs


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify pairs on their full shingle sets and emit an edge in each direction per match."""
    shingle_words = config.shingle_words
    threshold = config.threshold
    block_bytes = get_block_bytes(pairs)

    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        masks, offset = [], 0
        for left_block in Ragged.of_binary(left).pieces(block_bytes):
            right_block = Ragged.of_binary(right[offset : offset + len(left_block)])
            offset = offset + len(left_block)
            sets = build_shingle_sets(left_block, shingle_words), build_shingle_sets(
                right_block, shingle_words
            )
            masks.append(are_similar(*sets, threshold))
        return pa.array(np.concatenate(masks))

    def build_edge(src: str, dst: str) -> Column:
        row_count = col(f"of_{dst}.copies").alias("rows")
        return struct(col(src).alias("doc"), col(dst).alias("partner"), row_count)

    return (
        _join_pair_details(pairs, candidates, "inner")
        .where(arrow_udf(verify, "boolean")("of_a.text", "of_b.text"))
        .select(inline(array(build_edge("a", "b"), build_edge("b", "a"))))
    )


def _build_large_bucket_edges(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Partition each dense group into tiles that fit in memory and compare all tile pairs."""
    shingle_words = config.shingle_words
    threshold = config.threshold
    group_bytes = F.sum(
        greatest(col("size") * BYTES_PER_SHINGLE, lit(MIN_TILE_BYTES_PER_SET))
    )
    tile_counts = members.groupBy("crowd").agg(
        ceil(group_bytes / get_block_bytes(members)).alias("tiles")
    )
    key_type = members.schema["doc"].dataType.simpleString()
    schema = f"doc {key_type}, partner {key_type}, rows long"
    return (
        members.join(tile_counts.hint("rebalance"), "crowd")
        .withColumn("tile", pmod(xxhash64("doc"), col("tiles")))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        # Otherwise Spark reuses the join's partitioning and runs a whole group in one task.
        .repartition("crowd", "low", "high")
        .groupBy("crowd", "low", "high")
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, shingle_words, threshold),
            schema,
        )
    )


def _compare_tiles(
    tile_pair: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Count each set's matches in the other tile and map it to its component's representative."""
    tile_pair = tile_pair.sort_by("tile")
    split = np.count_nonzero(
        tile_pair["tile"].to_numpy() == tile_pair["low"].to_numpy()
    )
    left_rows = slice(0, split)
    right_rows = (
        left_rows
        if tile_pair["low"][0] == tile_pair["high"][0]
        else slice(split, len(tile_pair))
    )
    left = build_shingle_sets(
        Ragged.of_binary(tile_pair["text"][left_rows]), shingle_words
    )
    right = (
        left
        if right_rows is left_rows
        else build_shingle_sets(
            Ragged.of_binary(tile_pair["text"][right_rows]), shingle_words
        )
    )
    adjacency = similarity_matrix(left, right, threshold)

    copies = tile_pair["copies"].to_numpy()
    degrees = np.zeros(len(tile_pair), np.int64)
    degrees[left_rows], degrees[right_rows] = (
        adjacency @ copies[right_rows],
        copies[left_rows] @ adjacency,
    )

    labels = np.arange(len(tile_pair), dtype=np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        for side, other, matrix in (
            (right_rows, left_rows, adjacency.T),
            (left_rows, right_rows, adjacency),
        ):
            neighbor_min = np.where(matrix, labels[other], len(tile_pair)).min(
                axis=1, initial=len(tile_pair)
            )
            labels[side] = np.minimum(labels[side], neighbor_min)
        labels = labels[labels]
    edges = pa.table(
        {
            "doc": tile_pair["doc"],
            "partner": tile_pair["doc"].take(labels),
            "rows": degrees,
        }
    )
    return edges.filter(degrees > 0)


def _find_components(links: DataFrame, n_edges: int) -> DataFrame:
    """Map each ``doc`` in the edge list to ``root``, the smallest key in its connected component.

    Edges are first flattened within each partition, which saves most of the distributed iterations.
    """
    n_partitions = max(math.ceil(n_edges * BYTES_PER_LINK / get_block_bytes(links)), 1)
    links = links.select("doc", "partner")
    partitions = links.withColumn(
        "part", pmod(xxhash64("doc"), lit(n_partitions))
    ).groupBy("part")
    flattened_edges = partitions.applyInArrow(
        _flatten_edges, links.schema.simpleString()
    )
    return connected_components(flattened_edges).toDF("doc", "root")


def _flatten_edges(links: pa.Table) -> pa.Table:
    """Map each vertex directly to the smallest vertex in its local component, using union-find."""
    partners = links["partner"].cast(links["doc"].type)
    endpoints = pa.concat_arrays([*links["doc"].chunks, *partners.chunks])
    keys = np.stack([field.to_numpy() for field in endpoints.flatten()], axis=1)
    _, first_indices, vertex_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_indices))
    pairs = vertex_ids.reshape(2, -1)
    while not np.array_equal(*(pairs := roots[pairs])):
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return pa.table(
        {
            "doc": endpoints.take(first_indices),
            "partner": endpoints.take(first_indices[roots]),
        }
    )


def _binomial_pmf(p: float) -> np.ndarray:
    """Return the binomial PMF for ``NUM_SAMPLES`` trials with success probability ``p``."""
    counts = range(NUM_SAMPLES + 1)
    return np.array(
        [
            math.comb(NUM_SAMPLES, n) * p**n * (1 - p) ** (NUM_SAMPLES - n)
            for n in counts
        ]
    )
