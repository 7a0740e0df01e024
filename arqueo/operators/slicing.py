"""Range partitioning of skewed groups into slices, so that ordered operations on them run in parallel.

Slice boundaries come from a sample whose size depends on the number of slices, never on the number of
rows. They only affect load balancing: results are the same for any choice of boundaries.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from arqueo.functions.dates import JSON_TIMESTAMP_OPTIONS

ROWS_PER_TASK_CONF = "spark.arqueo.rowsPerTask"
SLICE_COLUMN = "_slice"
MAX_SLICES = 20_000

_MIN_SLICES = 8
_SAMPLES_PER_SLICE = 32
# Below this row count, the overhead of slicing outweighs the benefit.
_SMALL_INPUT_ROWS = 100_000
# A binary search over at most this many boundaries is unrolled, so that it runs as generated code.
_MAX_UNROLLED_BOUNDARIES = 8


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to process sequentially."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "250000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, at ``get_rows_per_task`` rows each."""
    return ceil(row_count / get_rows_per_task(spark))


def estimate_slice_count(spark: SparkSession, row_count: int) -> int:
    """Choose a slice count, up to ``MAX_SLICES``, that uses the cores and keeps slices within ``get_rows_per_task``."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism,
        row_count * _MIN_SLICES // _SMALL_INPUT_ROWS,
    )
    return min(
        max(_MIN_SLICES, useful_parallelism, estimate_task_count(spark, row_count)),
        MAX_SLICES,
    )


def hot_key_slice_id(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> Column | None:
    """Build a slice ID expression that splits hot keys into ranges of ``order_by`` and is null for other keys.

    Returns ``None`` if there are no hot keys. Without ``keys``, all rows form one group. The input is
    counted (unless ``row_count`` is given) and sampled, so it should be cheap to recompute.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    if row_count <= min(_SMALL_INPUT_ROWS, get_rows_per_task(spark)):
        return None
    num_slices = estimate_slice_count(spark, row_count)
    key_hash = xxhash64(lit(0), *keys)
    sort_key = struct(*keys, *order_by)
    sample = _sample_points(
        df.select(key_hash.alias("group"), sort_key.alias("point")),
        num_slices,
        row_count,
    )
    bounds = expr(f"filter(points, (p, i) -> i > 0 AND i % {_SAMPLES_PER_SLICE} = 0)")
    hot_keys = (
        sample.groupBy("group")
        .agg(sort_array(collect_list("point")).alias("points"))
        .filter(size("points") > 1.5 * _SAMPLES_PER_SLICE)
        .select(
            "group",
            to_json(bounds, JSON_TIMESTAMP_OPTIONS).alias("cuts"),
            size(bounds).alias("cut_count"),
        )
        .collect()
    )
    if not hot_keys:
        return None
    all_bounds = _sorted_literal(
        "[" + ",".join(row.cuts[1:-1] for row in hot_keys) + "]", sample
    )
    slice_id = _search_boundaries(
        sort_key, all_bounds, sum(row.cut_count for row in hot_keys)
    )
    return when(key_hash.isin([row.group for row in hot_keys]), slice_id)


def with_slices(df: DataFrame, slice_id: Column | None) -> DataFrame:
    """Add the result of ``hot_key_slice_id`` as ``SLICE_COLUMN``, if it found any hot keys."""
    return df if slice_id is None else df.withColumn(SLICE_COLUMN, slice_id)


def range_slice_id(
    df: DataFrame,
    order_by: Sequence[str],
    num_slices: int,
    row_count: int | None = None,
) -> Column:
    """Build a slice ID expression for at most ``num_slices`` contiguous, similarly sized ranges of ``order_by``."""
    sort_key = struct(*order_by)
    sample = _sample_points(
        df.select(sort_key.alias("point")),
        num_slices,
        df.count() if row_count is None else row_count,
    )
    bounds = expr(
        f"filter(points, (p, i) -> i > 0 AND (i * {num_slices}L) % size(points) < {num_slices})"
    )
    sorted_sample = sample.agg(sort_array(collect_list("point")).alias("points"))
    bounds_json = sorted_sample.select(
        to_json(bounds, JSON_TIMESTAMP_OPTIONS)
    ).collect()[0][0]
    return _search_boundaries(
        sort_key, _sorted_literal(bounds_json, sample), num_slices
    )


def _sample_points(df: DataFrame, num_slices: int, row_count: int) -> DataFrame:
    return df.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=0
    )


def _sorted_literal(bounds_json: str, sample: DataFrame) -> Column:
    return sort_array(
        from_json(lit(bounds_json), ArrayType(sample.schema["point"].dataType))
    )


def _search_boundaries(
    sort_key: Column, bounds: Column, max_bound_count: int
) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``sort_key``, using binary search."""
    if max_bound_count <= _MAX_UNROLLED_BOUNDARIES:
        return _unrolled_binary_search(sort_key, bounds, 0, max_bound_count)
    strides = lit(
        [1 << power for power in reversed(range(max_bound_count.bit_length()))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(bounds, acc + stride - 1) <= sort_key, acc + stride
        ).otherwise(acc),
    )


def _unrolled_binary_search(
    sort_key: Column, bounds: Column, low: int, high: int
) -> Column:
    if low == high:
        return lit(low)
    mid = (low + high) // 2
    left = _unrolled_binary_search(sort_key, bounds, low, mid)
    right = _unrolled_binary_search(sort_key, bounds, mid + 1, high)
    return when(get(bounds, mid) <= sort_key, right).otherwise(left)
