"""MinHash signatures (Broder, 1997) and near-duplicate clustering with LSH banding.

Each text is represented as a set of word shingles, split on ASCII whitespace with A-Z lowercased.
A text shorter than the shingle size yields one shingle, so all null or blank texts are equal.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    min_by,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from arqueo.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    build_translation_table,
    to_list_array,
    map_chunks,
    mix64,
    counts_to_offsets,
    expand_ranges,
    window_hashes,
)
from arqueo.llm.frames import stage_lookup_table, null_to_empty
from arqueo.operators.graphs import connected_components
from arqueo.operators.joins import lookup
from arqueo.sources.scratch import stage, stage_with_metrics, stage_result

_WORD_TRANSLATION_TABLE = build_translation_table(b"\t\n\v\f\r")
# Tolerance so that rounding error does not drop a pair exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bands * rows`` permutations. The defaults miss 1 in 14,000 pairs at similarity 0.8."""

    shingle_words: int = 5
    bands: int = 24
    rows: int = 5

    def signature(self, text: Column | str) -> Column:
        """Return an int array of the minimum shingle hash under each permutation ``(a * x + b) mod 2**32``."""

        def compute_signatures(texts: list[bytes]) -> pa.Array:
            return to_list_array(
                [self.bands * self.rows] * len(texts),
                self._signatures(texts).view(np.int32).ravel(),
            )

        return map_chunks(text, compute_signatures, "array<int>")

    def buckets(self, text: Column | str) -> Column:
        """Return the LSH bucket hash for each band of the signature."""

        def hash_bands(texts: list[bytes]) -> pa.Array:
            position_salts = np.arange(self.bands * self.rows, dtype=np.uint64) << 32
            hashes = (
                mix64(self._signatures(texts) + position_salts)
                .reshape(-1, self.rows)
                .sum(axis=1)
            )
            return to_list_array([self.bands] * len(texts), hashes.view(np.int64))

        return map_chunks(text, hash_bands, "array<bigint>")

    def shingles(self, text: Column | str) -> Column:
        """Return the 64-bit hashes of the distinct shingles."""

        def hash_shingles(texts: list[bytes]) -> pa.Array:
            shingle_sets = self._sets(texts)
            return to_list_array(
                list(map(len, shingle_sets)),
                np.concatenate(shingle_sets).view(np.int64),
            )

        return map_chunks(text, hash_shingles, "array<bigint>")

    def jaccard(self, left: Column, right: Column) -> Column:
        """Return the exact Jaccard similarity of two texts' shingle sets."""

        @arrow_udf("double")
        def jaccard_udf(lefts: pa.Array, rights: pa.Array) -> pa.Array:
            sides = (
                (
                    shingles
                    for chunk in iter_chunks(side)
                    for shingles in self._sets(chunk)
                )
                for side in (lefts, rights)
            )
            counts = (
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in zip(*sides)
            )
            return pa.array(
                [overlap / (total - overlap) for overlap, total in counts], pa.float64()
            )

        return jaccard_udf(left.cast("binary"), right.cast("binary"))

    def _hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and each text's start offset. Short texts are zero-padded to one shingle."""
        words = TokenizedTexts(texts, _WORD_TRANSLATION_TABLE)
        padding = np.arange(len(texts) + 1) * self.shingle_words
        padded = np.zeros(len(words.starts) + padding[-1], np.uint64)
        padded[np.arange(len(words.starts)) + np.repeat(padding[:-1], words.counts)] = (
            words.hashes()
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, 1)
        _, starts = expand_ranges((words.firsts + padding)[:-1], counts)
        return (
            mix64(window_hashes(padded, self.shingle_words)[starts]),
            counts_to_offsets(counts)[:-1],
        )

    def _sets(self, texts: list[bytes]) -> list[np.ndarray]:
        hashes, starts = self._hashes(texts)
        sorted_hashes = map(np.sort, np.split(hashes, starts[1:]))
        return [
            text_hashes[np.append(True, text_hashes[1:] != text_hashes[:-1])]
            for text_hashes in sorted_hashes
        ]

    def _signatures(self, texts: list[bytes]) -> np.ndarray:
        hashes, starts = self._hashes(texts)
        hashes = hashes.astype(np.uint32)
        n_perm = self.bands * self.rows
        factors, offsets = (
            mix64(np.arange(1, 2 * n_perm + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(n_perm, 2)
            .T
        )
        signatures = np.empty((n_perm, len(texts)), np.uint32)
        permuted = np.empty_like(hashes)
        for factor, offset, min_hashes in zip(factors | 1, offsets, signatures):
            np.multiply(hashes, factor, out=permuted)
            permuted += offset
            np.minimum.reduceat(permuted, starts, out=min_hashes)
        return np.ascontiguousarray(signatures.T)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two signatures match."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as lowercase hex, with eight digits per value."""
    hex_values = transform(
        signature,
        lambda value: F.hex(value.cast("bigint").bitwiseOR(-1 << 32)).substr(9, 8),
    )
    return lower(array_join(hex_values, ""))


def cluster_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its transitive near-duplicate cluster.

    Every pair that shares a band and has a Jaccard similarity of at least ``threshold`` ends up in the
    same cluster, and no edge is added below that similarity. Buckets are never expanded into all pairs:

    1. Identical texts are deduplicated into one node, which is verified against one of its bucket leaders.
    2. Nodes whose buckets still span clusters are rebucketed by their rarest shingles, which similar
       texts must share (prefix filtering; Xiao, Wang, Lin and Yu, 2008). This prunes nodes that only
       share a common passage, and the rest are verified against leaders again.
    3. Nodes still outside their bucket leader's cluster are verified against the rest of that bucket.

    Rows with a null or duplicate id are clustered by their own text, and a cluster with only null ids
    has a null ``class_id``. Empty input returns no rows.
    """
    return stage_result(
        documents.sparkSession, lambda: _classes(documents, minhash, threshold)
    )


def _classes(documents: DataFrame, minhash: MinHash, threshold: float) -> DataFrame:
    hashed = documents.select(
        "doc_id", xxhash64(null_to_empty("text")).alias("node"), "text"
    )
    banded = stage(
        hashed.select("doc_id", "node", minhash.buckets("text").alias("buckets"))
    )
    members = banded.select(
        "node", explode("buckets").alias("bucket"), lit(0).alias("rank")
    )
    members = stage(
        _filter_unresolved_buckets(members.withColumn("class", col("node"))).distinct()
    )
    candidates = hashed.join(
        stage_lookup_table(members.select("node").distinct()), "node", "left_semi"
    )
    verifier = _PairVerifier(
        stage(candidates.select("node", "text").distinct()), minhash, threshold
    )

    verifier.link(_pair_with_leaders(members))
    unresolved_nodes = (
        _filter_unresolved_buckets(verifier.classed(members)).select("node").distinct()
    )
    members = stage(
        _filter_unresolved_buckets(_select_prefix_shingles(verifier, unresolved_nodes))
    )
    verifier.link(_pair_with_leaders(members))
    verifier.link(_find_cross_cluster_pairs(verifier.classed(members), threshold))

    clustered = stage(verifier.classed(banded.select("doc_id", "node")))
    cluster_ids = clustered.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return lookup(clustered, cluster_ids, ["class"]).select("doc_id", "class_id")


class _PairVerifier:
    """Verifies candidate pairs by exact Jaccard similarity and tracks the clusters of the nodes in ``texts``."""

    def __init__(self, texts: DataFrame, minhash: MinHash, threshold: float):
        self.texts = texts
        self.minhash = minhash
        self.threshold = threshold - _EPSILON
        self._links: DataFrame | None = None
        self._classes: DataFrame | None = None

    def link(self, pairs: DataFrame) -> None:
        for endpoint in ("source", "target"):
            pairs = pairs.join(self.texts.toDF(endpoint, f"{endpoint}_text"), endpoint)
        matches = pairs.filter(
            self.minhash.jaccard(col("source_text"), col("target_text"))
            >= self.threshold
        )
        edges, metrics = stage_with_metrics(
            matches.select("source", "target"), found=count("*")
        )
        if metrics["found"]:
            self._links = edges if self._links is None else self._links.union(edges)
            self._classes = stage(connected_components(self._links))

    def classed(self, nodes: DataFrame) -> DataFrame:
        """Set the ``class`` column to the current cluster of each row's ``node``."""
        if self._classes is None:
            return nodes.withColumn("class", col("node"))
        joined = nodes.join(self._classes, "node", "left")
        return joined.withColumn("class", coalesce("component", "node")).drop(
            "component"
        )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple clusters, adding the lowest-``rank`` node as ``leader``."""
    # Break ties by adding the node as a fraction, since ordering by a struct would force a sort-based aggregation.
    buckets = members.groupBy("bucket").agg(
        min_by("node", col("rank") + col("node") / 2.0**65).alias("leader"),
        (F.min("class") != F.max("class")).alias("open"),
    )
    return members.drop("leader").join(
        stage_lookup_table(buckets.filter("open").drop("open")), "bucket"
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each node with its most frequent bucket leader, excluding itself."""
    counts = members.filter("node <> leader").groupBy("node", "leader").count()
    return (
        counts.groupBy("node")
        .agg(F.max(struct("count", "leader"))["leader"])
        .toDF("source", "target")
    )


def _select_prefix_shingles(verifier: _PairVerifier, nodes: DataFrame) -> DataFrame:
    """Return each node's prefix shingles as ``bucket``. The first shingle shared with a similar node is among them.

    Shingles unique to one cluster sort first and are dropped; the rest are ordered by ascending frequency.
    ``remaining`` counts the shingles from the current one onward, and bounds the overlap if it is the first match.
    """
    texts = verifier.classed(verifier.texts.join(nodes, "node", "left_semi"))
    shingled = texts.select(
        "node", "class", verifier.minhash.shingles("text").alias("shingles")
    )
    postings = stage(
        shingled.selectExpr(
            "node",
            "class",
            "size(shingles) AS size",
            "explode_outer(shingles) AS bucket",
        )
    )
    stats = postings.groupBy("bucket").agg(
        count("*").alias("holders"), (F.min("class") != F.max("class")).alias("open")
    )
    shared = postings.join(
        stage_lookup_table(stats.filter("open").drop("open")), "bucket"
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("bucket")
    )
    ranked = shared.withColumn("remaining", row_number().over(frequency_window))
    prefixes = ranked.filter(col("remaining") >= verifier.threshold * col("size"))
    return stage(
        prefixes.selectExpr(
            "bucket", "node", "class", "size", "remaining", "size - remaining AS rank"
        )
    )


def _find_cross_cluster_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return cross-cluster pairs that share a bucket and can still reach the threshold (positional filtering).

    A pair's required overlap is the sum of both sides' ``need``, so each side's ``spare`` must be at least
    the other's ``need``. Members with no possible match in their bucket are pruned before the join.
    """
    required_overlap = col("size") * (threshold / (1 + threshold) - _EPSILON)
    with_bounds = members.withColumns(
        {"need": required_overlap, "spare": col("remaining") - required_overlap}
    )
    buckets = with_bounds.groupBy("bucket").agg(
        expr("max(IF(node = leader, class, NULL)) AS main_class"),
        F.min("need").alias("least_need"),
        F.max("spare").alias("most_spare"),
    )
    candidates = stage(
        lookup(with_bounds, buckets, ["bucket"]).filter(
            "spare >= least_need AND need <= most_spare"
        )
    )
    pairs = (
        candidates.filter("class <> main_class")
        .alias("a")
        .join(candidates.alias("b"), "bucket")
    )
    feasible = pairs.filter(
        "a.class <> b.class AND a.spare >= b.need AND b.spare >= a.need"
    )
    return feasible.selectExpr(
        "least(a.node, b.node) AS source", "greatest(a.node, b.node) AS target"
    ).distinct()
