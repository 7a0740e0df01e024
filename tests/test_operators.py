"""Tests comparing the generic operators with brute-force results on skewed inputs."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lit,
    struct,
)
from arqueo.operators.graphs import connected_components, earliest_arrivals
from arqueo.operators.joins import enrich_where, lookup, find_duplicate_candidates
from arqueo.operators.paging import get_page
from arqueo.operators.ranking import top_per_key
from arqueo.operators.running import (
    group_size,
    latest,
    previous_non_null,
    row_number,
    with_running_measures,
    cumulative_sum,
)
from arqueo.operators.slicing import range_slice_id, hot_key_slice_id
from tests.compare import assert_same_records, collect_records


@pytest.fixture
def skewed(spark):
    """Return rows with tied timestamps, where a third have key 0 and a third have a null key."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END AS key",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, 0, 0, hash(id) % 40 * 0.000001) AS at",
        "IF(id % 97 = 0, hash(id) % 100, NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("descending", [False, True])
def test_running_measures_match_window_functions(skewed, small_tasks, keys, descending):
    value = col("value")
    measures = dict(
        total=cumulative_sum(value),
        place=row_number(),
        size=group_size(),
        now=latest(value),
        was=previous_non_null(value),
    )
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if descending else asc, ["at", "id"])
    )
    expected = {
        "total": F.sum(coalesce(value, lit(0))).over(window),
        "place": F.row_number().over(window),
        "size": count("*").over(Window.partitionBy(*keys)),
        "now": last(value, True).over(window),
        "was": lag(last(value, True).over(window)).over(window),
    }
    result_df = with_running_measures(
        skewed, keys, ["at", "id"], descending, **measures
    )
    assert_same_records(
        collect_records(result_df), collect_records(skewed.withColumns(expected))
    )


def test_hot_key_slice_size_is_bounded(skewed, small_tasks):
    sizes_df = skewed.groupBy(
        "key", hot_key_slice_id(skewed, ["key"], ["at", "id"])
    ).count()
    assert sizes_df.agg(F.max("count")).first()[0] <= 2 * small_tasks


def test_range_slices_are_balanced_and_ordered(skewed):
    sort_key = struct("at", "id")
    slices_df = skewed.groupBy(
        range_slice_id(skewed, ["at", "id"], 4).alias("slice")
    ).agg(F.min(sort_key), F.max(sort_key), count("*"))
    _, min_keys, max_keys, sizes = zip(*sorted(slices_df.collect()))
    assert len(sizes) == 4 and min(sizes) > 400
    assert all(
        max_key < next_min_key for max_key, next_min_key in zip(max_keys, min_keys[1:])
    )


def test_hot_key_lookup_uses_skew_join_even_against_aggregate(spark):
    session = spark.newSession()
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(name, value)
    df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "IF(id % 10 > 0, 0, nullif(id, 10)) AS key"
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"], spread_nulls_by="id")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        27_001: 27_001,
        1: 2998,
        None: 1,
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_enrich_where_passes_through_unmatched_rows(spark):
    condition = expr("nullif(id, 0) > 1")
    enriched_df = enrich_where(
        spark.range(3), condition, lambda df: df.withColumn("twice", 2 * col("id"))
    )
    assert sorted(enriched_df.collect()) == [(0, None), (1, None), (2, 4)]


def test_duplicate_candidates_only_include_values_shared_with_new_rows(spark):
    new_df, stored_df = (
        spark.createDataFrame(zip(values), "value string")
        for values in ("aabc", "cdde")
    )
    candidates = find_duplicate_candidates("value", new_df, stored_df)
    assert [
        "".join(sorted(row.value for row in df.collect())) for df in candidates
    ] == ["aac", "c"]


def expected_rejected_ids(requests: list[tuple]) -> set[int]:
    totals, rejected_ids = Counter(), set()
    for _, request_id, claims in sorted(requests, key=lambda row: row[:2]):
        if all(
            (lower is None or totals[key, name] >= lower)
            and (upper is None or totals[key, name] <= upper)
            for key, name, _, lower, upper in claims
        ):
            totals.update({(key, name): delta for key, name, delta, _, _ in claims})
        else:
            rejected_ids.add(request_id)
    return rejected_ids


def test_top_per_key_handles_large_limit(spark):
    top_df = top_per_key(
        spark.range(20_000).selectExpr("id", "id < 5 AS key"),
        ["key"],
        [desc("id")],
        1001,
    )
    expected = [(4 - index, index + 1) for index in range(5)] + [
        (19_999 - index, index + 1) for index in range(1001)
    ]
    assert sorted((row.id, row.position) for row in top_df.collect()) == sorted(
        expected
    )


def test_deep_pagination_avoids_single_task_sort(spark, small_tasks):
    page = get_page(spark.range(3000), ["id"], 100, 20, descending=True)
    assert [row.id for row in page.rows.collect()] == list(range(999, 979, -1))
    assert (
        "TakeOrdered" not in page.rows._jdf.queryExecution().executedPlan().toString()
    )


def test_connected_components_finds_long_path_star_and_isolated_pairs(
    spark, small_tasks
):
    path = Random(7).sample(range(1000), 1000)
    groups = [
        set(path),
        set(range(2000, 2600)),
        *({3000 + pair, -pair - 1} for pair in range(50)),
    ]
    edges = [
        *zip(path, path[1:]),
        *((leaf, 2300) for leaf in groups[1]),
        *(tuple(pair) for pair in groups[2:] * 2),
    ]
    actual = defaultdict(list)
    for node, component in connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, groups))


@pytest.mark.parametrize("chain", [0, 300])
def test_earliest_arrivals_follow_edges_in_time_order(spark, small_tasks, chain):
    rng = Random(8)
    edges = [
        (rng.choice([1, rng.randrange(400)]), rng.randrange(400), rng.randrange(40))
        for _ in range(300)
    ]
    edges += [(1000 + step, 1001 + step, step + 1) for step in range(chain)] + [
        (1005, 5000, 5)
    ]
    seeds = [(1, 30), (1, 35), (1000, 0)]
    expected = {1: 30, 1000: 0}
    for source, target, edge_time in sorted(edges, key=lambda edge: edge[2]):
        if expected.get(source, edge_time) < edge_time:
            expected[target] = min(expected.get(target, edge_time), edge_time)
    edges_df = spark.createDataFrame(
        [(*edge, edge_id) for edge_id, edge in enumerate(edges)],
        "source long, target long, at long, edge long",
    )
    assert (
        dict(
            earliest_arrivals(
                edges_df, spark.createDataFrame(seeds, "node long, reached long")
            ).collect()
        )
        == expected
    )
