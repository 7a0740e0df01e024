"""Link 64-bit fingerprints within a Hamming radius using sharded BK-trees (Burkhard and Keller, 1973).

If the bits are split into ``radius + 1`` blocks, two fingerprints that differ in at most ``radius``
bits match on at least one block. Each fingerprint therefore only searches the buckets that share
one of its blocks. A bucket is indexed as one tree, or as several of bounded size if it is large,
and trees are packed into shards. The shards are broadcast if their measured size allows, and are
otherwise shuffled to the tasks that search them.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from arqueo.llm.arrays import to_list_array, expand_ranges
from arqueo.llm.frames import stage_lookup_table
from arqueo.operators.joins import lookup
from arqueo.sources.scratch import stage_with_metrics

# An edge's key is parent * _NUM_DISTANCES + distance, so edges sort by parent and then by distance.
_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 1 << 16


class Forest(NamedTuple):
    """Array-backed BK-trees. The sorted ``trees`` align with ``roots``, and the sorted ``edges`` with ``children``."""

    nodes: np.ndarray
    trees: np.ndarray
    roots: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, tree_ids: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build all trees level by level. The first fingerprint to reach an unused edge becomes its child node."""
        unique_tree_ids, roots, tree_idx = np.unique(
            tree_ids, return_index=True, return_inverse=True
        )
        pending = np.arange(len(fingerprints))
        parents = roots[tree_idx]
        edges, children = [], []
        while len(pending):
            pending, parents = pending[pending != parents], parents[pending != parents]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distances(
                fingerprints[pending], fingerprints[parents]
            )
            unique_keys, first_idx, edge_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges.append(unique_keys)
            children.append(pending[first_idx])
            parents = children[-1][edge_idx]
        order = np.argsort(np.concatenate(edges))
        return cls(
            fingerprints,
            unique_tree_ids,
            roots,
            np.concatenate(edges)[order],
            np.concatenate(children)[order],
        )

    def search(
        self, tree_ids: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each probe's tree and yield bounded batches of probe and node indices that match within ``radius``.

        By the triangle inequality, only edges within ``radius`` of the probe's distance to a node can lead to a match.
        """
        pending = [
            (np.arange(len(probes)), self.roots[np.searchsorted(self.trees, tree_ids)])
        ]
        while pending:
            probe_idx, node_idx = pending.pop()
            if len(probe_idx) > _VISITS_AT_ONCE:
                pending.extend(
                    zip(np.array_split(probe_idx, 2), np.array_split(node_idx, 2))
                )
                continue
            distance = _hamming_distances(probes[probe_idx], self.nodes[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            min_distance = np.maximum(distance - radius, 0)
            max_distance = np.minimum(distance + radius, 64)
            lo = np.searchsorted(self.edges, node_idx * _NUM_DISTANCES + min_distance)
            pair_idx, edge_idx = expand_ranges(
                lo,
                np.searchsorted(
                    self.edges, node_idx * _NUM_DISTANCES + max_distance, "right"
                )
                - lo,
            )
            if len(edge_idx):
                pending.append((probe_idx[pair_idx], self.children[edge_idx]))


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 50_000
) -> DataFrame:
    """Return ``source`` and ``target`` edges between the distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``radius`` would. Each task emits
    fewer edges than it has fingerprints, regardless of how many pairs match.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    buckets = (
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
        for mask in _block_masks(radius + 1)
    )
    members = fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    members = lookup(
        members,
        shared_buckets.selectExpr("bucket", f"ceil(count / {shard_size}) AS parts"),
        ["bucket"],
        "inner",
    )
    members, metrics = stage_with_metrics(
        members.withColumn("part", pmod(xxhash64("fingerprint"), "parts")),
        size=count("*"),
    )
    shard = pmod("tree", lit(max(ceil(metrics["size"] / shard_size), 1))).alias("shard")

    def build_shard(rows: pa.Table) -> pa.Table:
        forest = Forest.build(rows["tree"].to_numpy(), rows["fingerprint"].to_numpy())
        columns = {
            name: to_list_array([len(values)], values)
            for name, values in forest._asdict().items()
        }
        return pa.table({"shard": rows["shard"][:1], **columns})

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                forest = Forest(
                    *(batch[name][row].values.to_numpy() for name in Forest._fields)
                )
                tree_ids, probes = (
                    column.to_numpy()
                    for column in batch["probes"][row].values.flatten()
                )
                yield _find_spanning_edges(forest, tree_ids, probes, radius)

    tree_members = members.select(
        "fingerprint", xxhash64("bucket", "part").alias("tree")
    ).select("*", shard)
    forest_columns = ", ".join(f"{name} array<bigint>" for name in Forest._fields)
    shards = tree_members.groupBy("shard").applyInArrow(
        build_shard, f"shard bigint, {forest_columns}"
    )
    shards = stage_lookup_table(shards, 8 * sum(map(size, Forest._fields)))
    # Hamming distance is symmetric, so a fingerprint only searches its own part of a bucket and the later parts.
    probe_rows = members.select(
        "*", explode(sequence("part", col("parts") - 1)).alias("visited")
    )
    probe_rows = probe_rows.select(
        "fingerprint", "part", xxhash64("bucket", "visited").alias("tree")
    )
    probe_batches = probe_rows.groupBy(shard, "part").agg(
        collect_list(struct("tree", "fingerprint")).alias("probes")
    )
    return probe_batches.join(shards, "shard").mapInArrow(
        search_shards, "source bigint, target bigint"
    )


def _block_masks(blocks: int) -> list[int]:
    """Return signed bitmasks that partition the 64 bits into ``blocks`` blocks."""
    masks = (
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _find_spanning_edges(
    forest: Forest, tree_ids: np.ndarray, probes: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Merge search matches with union-find and link each fingerprint to the smallest in its connected component."""
    values, value_idx = np.unique(
        np.concatenate([probes, forest.nodes]), return_inverse=True
    )
    roots = np.arange(len(values))
    for probe_idx, node_idx in forest.search(tree_ids, probes, radius):
        left = value_idx[probe_idx]
        right = value_idx[len(probes) + node_idx]
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, compressed := roots[roots]):
                roots = compressed
    non_roots = np.flatnonzero(roots != np.arange(len(values)))
    return pa.record_batch(
        {"source": values[non_roots], "target": values[roots[non_roots]]}
    )
