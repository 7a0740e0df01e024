"""Connected components and temporal reachability.

Both use distributed joins and aggregations over the whole graph. Edges are processed in a single
task only after a count confirms that they fit within ``get_rows_per_task``.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when, xxhash64

from arqueo.operators.joins import lookup
from arqueo.operators.slicing import (
    range_slice_id,
    estimate_slice_count,
    estimate_task_count,
)
from arqueo.sources.scratch import stage, stage_with_metrics

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given edges with bigint ``source`` and ``target``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash. Each iteration removes a constant fraction of the nodes, regardless of the
    graph's diameter or degree distribution.
    """
    spark, merges = edges.sparkSession, []
    while True:
        neighbours = edges.selectExpr(
            "stack(4, source, target, target, source, source, source, target, target) AS (node, other)"
        )
        representative = min_by("other", xxhash64("other", lit(len(merges))))
        merges.append(
            stage(neighbours.groupBy("node").agg(representative.alias("component")))
        )
        for endpoint in ("source", "target"):
            relabelled = lookup(
                edges, merges[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("component", endpoint)
        undirected = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, metrics = stage_with_metrics(
            undirected.filter("source <> target").distinct(), size=count("*")
        )
        if estimate_task_count(spark, metrics["size"]) <= 1:
            break
    labels = edges.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
    for merge in reversed(merges):
        roots = labels.toDF("component", "merged_into")
        labels = lookup(merge, roots, ["component"]).selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the earliest time each ``node`` is ``reached`` from ``seeds``, along paths with strictly increasing times.

    ``seeds`` has the same schema as the result. ``edges`` has bigint columns ``source``, ``target``, ``at``
    and a unique ``edge``, and is range-partitioned into time slices. Each iteration scans the slices in
    parallel, each in time order, propagating the known arrivals until convergence. An iteration advances
    at least one hop and one slice, so a long path needs no more iterations than there are slices.
    """
    edge_count = edges.count()
    n_slices = estimate_slice_count(edges.sparkSession, edge_count)
    edges = stage(
        edges.withColumn(
            "slice", range_slice_id(edges, ["at", "edge"], n_slices, edge_count)
        ).drop("edge")
    )
    reached = seeds.groupBy("node").agg(F.min("reached").alias("reached"))
    while True:
        joined = lookup(
            edges, reached.selectExpr("node AS source", "reached"), ["source"]
        )
        arrivals = joined.groupBy("slice").applyInArrow(
            _propagate_arrivals, "target bigint, at bigint"
        )
        earliest_update = F.min(when(col("is_new"), col("reached")))
        reached, metrics = stage_with_metrics(
            _merge_arrivals(reached, arrivals), earliest_news=earliest_update
        )
        if metrics["earliest_news"] is None:
            return reached.drop("is_new")
        edges = edges.filter(col("at") > metrics["earliest_news"])


def _merge_arrivals(reached: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return each node's earliest arrival time, with ``is_new`` set if ``arrivals`` added or improved it."""
    previous = reached.selectExpr("node", "reached", "reached AS before")
    combined = previous.union(arrivals.select("target", "at", lit(None)))
    return combined.groupBy("node").agg(
        F.min("reached").alias("reached"),
        (~F.min("reached").eqNullSafe(F.min("before"))).alias("is_new"),
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for source, target in _iter_tuples(batches):
        parents[find_root(source)] = find_root(target)
    nodes = list(parents)
    yield _to_bigint_batch(node=nodes, component=list(map(find_root, nodes)))


def _propagate_arrivals(edges: pa.Table) -> pa.Table:
    arrivals: dict[int, int] = {}
    sorted_edges = edges.select(["source", "target", "at", "reached"]).sort_by("at")
    for source, target, edge_time, source_arrival in _iter_tuples(
        sorted_edges.to_batches()
    ):
        if (source_arrival is not None and source_arrival < edge_time) or arrivals.get(
            source, edge_time
        ) < edge_time:
            arrivals.setdefault(target, edge_time)
    return pa.Table.from_batches(
        [_to_bigint_batch(target=list(arrivals), at=list(arrivals.values()))]
    )


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_bigint_batch(**columns: list[int]) -> pa.RecordBatch:
    return pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
