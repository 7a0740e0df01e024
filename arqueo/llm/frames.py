"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    create_map,
    from_json,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    row_number,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from arqueo.sources.scratch import stage_with_metrics

BROADCAST_BYTES_CONF = "spark.arqueo.llm.broadcastBytes"
MAX_LABELS = 1000

_ROW_BYTES = 96
_UNIFORM_RESOLUTION = 1 << 53


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. ASCII-only text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_UNIFORM_RESOLUTION)) / _UNIFORM_RESOLUTION


def row_key(*content_cols: str) -> Column:
    """Build a compact, non-null key that distinguishes rows by content even when ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(*content_cols).alias("content"),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Embed a few rows as a literal in the query plan. ``createDataFrame`` would run Python on the executors."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def stage_lookup_table(table: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Stage a lookup table and add a broadcast hint if its measured size allows.

    Broadcasting avoids shuffling the texts joined to it. A table above ``spark.arqueo.llm.broadcastBytes``
    (default 32 MB) uses a shuffle join, where adaptive query execution splits skewed keys.
    ``extra_bytes`` is the size of each row beyond a few numeric columns.
    """
    staged, metrics = stage_with_metrics(
        table, size=F.sum(lit(_ROW_BYTES).cast("bigint") + extra_bytes)
    )
    can_broadcast = (metrics["size"] or 0) <= int(
        table.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(32 << 20))
    )
    return broadcast(staged) if can_broadcast else staged


def sample_per_label(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample at most ``max_per_label`` documents per ``label``, joining that column from ``labels`` on ``doc_id``.

    Ids are selected by hash, so the sample does not depend on partitioning and only sampled texts are
    shuffled. Null ids and labels are dropped, and the smallest row is kept for a duplicate id.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = (
        labels.groupBy("label")
        .agg(approx_count_distinct("doc_id"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    count_by_label = create_map(
        *(lit(value) for row in label_counts for value in row)
    ).cast("map<string,bigint>")
    # Downsample before the shuffle so that a dominant label does not cause skew.
    candidates = labels.filter(
        hash_uniform("doc_id") * count_by_label[col("label")] <= 2 * max_per_label + 100
    ).distinct()
    rank = row_number().over(
        Window.partitionBy("label").orderBy(hash_uniform("doc_id"), "doc_id")
    )
    sampled_ids = candidates.withColumn("place", rank).filter(
        col("place") <= max_per_label
    )
    sampled_docs = documents.select("doc_id", struct("*").alias("row")).join(
        broadcast(sampled_ids), "doc_id"
    )
    return (
        sampled_docs.groupBy("label", "place")
        .agg(F.min("row").alias("row"))
        .select("row.*", "label", "place")
    )
