"""Top-N rows per key.

Spark applies a filter on ``row_number`` both before and after the shuffle, so a hot key shuffles at
most ``limit`` rows per map task. This pushdown only applies to small limits; for larger ones the
key is salted, and each salt bucket is reduced to its top N first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pmod,
    row_number,
    sort_array,
    struct,
)

_MAX_PUSHDOWN_LIMIT = 1000


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based row number in ``position``."""
    if limit > _MAX_PUSHDOWN_LIMIT:
        salt = pmod(
            F.hash(*df.columns), df.sparkSession.sparkContext.defaultParallelism
        )
        bucket_position = row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order_by)
        )
        df = df.withColumn("position", bucket_position).filter(col("position") <= limit)
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, treating null keys as equal."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def collect_by_position(item: Column) -> Column:
    """Aggregate items into an array sorted by ``position``. Use only on bounded groups, such as a top N or a page."""
    return sort_array(collect_list(struct("position", item.alias("item"))))["item"]
