"""Join helpers that handle null keys and data skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from arqueo.operators.ranking import first_per_key
from arqueo.operators.slicing import get_rows_per_task
from arqueo.sources.scratch import stage_with_metrics

# Number of 64-bit hashes that take as much memory as one typical row.
_HASHES_PER_ROW = 4


def shuffle_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a sort-merge join if ``row_count``, an upper bound on the size of ``df``, exceeds the rows per task.

    Spark estimates a scan's size from its compressed bytes, scaled down to the selected columns. Millions
    of keys can then look small enough to broadcast, although their hash table is many times larger.
    """
    return df.hint("merge") if row_count > get_rows_per_task(df.sparkSession) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one row per key.

    Adaptive execution splits a skewed partition only when both sides come directly from a shuffle,
    which is not the case for a table just grouped by the key. Adding a hash of the key to the join
    keys forces a shuffle on that side, and allows null keys to be salted with ``spread_nulls_by``.
    """
    key_hash = f"hash({', '.join(keys)})"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salted_hash = (
        f"IF({has_null_key}, hash({spread_nulls_by}), {key_hash})"
        if spread_nulls_by
        else key_hash
    )
    hashed_df = df.selectExpr("*", f"{salted_hash} AS _route")
    return hashed_df.join(
        lookup_df.selectExpr("*", f"{key_hash} AS _route"), [*keys, "_route"], how
    ).drop("_route")


def enrich_where(
    df: DataFrame, condition: Column, enrich: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``enrich`` to rows matching ``condition``. Other rows skip its shuffles and get nulls in the new columns.

    The input is scanned twice.
    """
    condition = condition.eqNullSafe(True)
    return enrich(df.filter(condition)).unionByName(
        df.filter(~condition), allowMissingColumns=True
    )


def filter_by_key_hashes(
    hashes: DataFrame, keys: Sequence[str], *dfs: DataFrame
) -> list[DataFrame]:
    """Filter each DataFrame to rows whose ``xxhash64`` of ``keys`` is in the single column of ``hashes``."""
    staged_hashes, metrics = stage_with_metrics(hashes.toDF("_hash"), size=count("*"))
    if not metrics["size"]:
        return [df.filter("false") for df in dfs]
    staged_hashes = shuffle_if_large(staged_hashes, metrics["size"] // _HASHES_PER_ROW)
    return [
        df.join(staged_hashes, xxhash64(*keys) == col("_hash"), "left_semi")
        for df in dfs
    ]


def find_duplicate_candidates(
    column: str, new_df: DataFrame, *stored_dfs: DataFrame
) -> list[DataFrame]:
    """Filter each DataFrame to the ``column`` values that a new row may share with another new or stored row.

    Only hashes are shuffled to find them. No duplicate is missed, but hash collisions may add false positives.
    """
    hashed_dfs = (
        df.select(xxhash64(column).alias("hash"), lit(index == 0).alias("is_new"))
        for index, df in enumerate((new_df, *stored_dfs))
    )
    flagged = (
        reduce(DataFrame.union, hashed_dfs)
        .groupBy("hash")
        .agg(expr("count(*) > 1 AND any(is_new) AS repeats"))
    )
    return filter_by_key_hashes(
        flagged.filter("repeats").select("hash"), [column], new_df, *stored_dfs
    )


def deduplicate_against(df: DataFrame, journal: DataFrame, key: str) -> DataFrame:
    """Return one row for each ``key`` missing from ``journal``, keeping the first when ordered by all columns.

    Keys increase over time, so filtering the journal to the input's key range lets the scan skip older files.
    """
    min_key, max_key, has_duplicates = (
        df.groupBy(key).count().agg(F.min(key), F.max(key), F.max("count") > 1).first()
    )
    new_df = df.join(
        journal.filter(col(key).between(min_key, max_key)), key, "left_anti"
    )
    return first_per_key(new_df, [key], df.columns) if has_duplicates else new_df
