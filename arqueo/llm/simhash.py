"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from arqueo.llm.arrays import map_chunks
from arqueo.llm.bk_trees import find_hamming_edges
from arqueo.llm.frames import stage_lookup_table, row_key
from arqueo.operators.graphs import connected_components
from arqueo.operators.joins import lookup
from arqueo.sources.scratch import stage, stage_with_metrics

# Matches the seed of Spark's xxhash64, so fingerprints can be reproduced in SQL.
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the fingerprint as a signed bigint. A bit is set if it is set in over half the shingles' XXH64 hashes.

    Text is split on ASCII whitespace with A-Z lowercased. Each shingle is ``shingle_words`` consecutive
    words joined by spaces, and duplicate shingles are counted. Shorter text yields one shingle. Null
    or blank text has fingerprint zero.
    """
    return map_chunks(
        text,
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "bigint",
    )


def find_simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. They are deduplicated
    first, so exact duplicates add no search cost. Texts without words are duplicates of each other.
    Rows with a null or duplicate id are grouped by their own text, and a group with only null ids has
    a null ``component_id``. Empty input returns no rows.
    """
    fingerprints = stage(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return _with_component_min(fingerprints, "doc_id", radius, shard_size).select(
        "doc_id", "fingerprint", col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = 50_000,
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_simhash_groups``.

    The row with the minimum id is kept, with nulls ordered last. Ties on id are broken
    deterministically by content, and identical rows are deduplicated to one.
    """
    hashed = documents.select(
        row_key("text").alias("key"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    counts = hashed.groupBy("key", "fingerprint").agg(count("*").alias("copies"))
    distinct_keys, metrics = stage_with_metrics(
        counts, repeated=count_if(col("copies") > 1)
    )
    ranked = distinct_keys.withColumn(
        "rank", struct(isnull("key.doc_id").alias("nameless"), "key")
    )
    flagged = _with_component_min(ranked, "rank", radius, shard_size).withColumn(
        "stays", expr("rank = smallest")
    )
    duplicates = stage_lookup_table(
        flagged.filter("NOT stays OR copies > 1").select("key", "stays")
    )
    joined = documents.select(
        struct("*").alias("row"), row_key("text").alias("key")
    ).join(duplicates, "key", "left")
    deduped = joined.filter("stays IS NULL")
    if metrics["repeated"]:
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
        )
        deduped = deduped.union(
            joined.filter("stays")
            .withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )
    return deduped.select("row.*")


def _with_component_min(
    df: DataFrame, column: str, radius: int, shard_size: int
) -> DataFrame:
    """Add ``smallest``, the minimum of ``column`` within each connected component of fingerprints."""
    distinct = stage(df.groupBy("fingerprint").agg(F.min(column).alias("own")))
    components = connected_components(
        stage(find_hamming_edges(distinct, radius, shard_size))
    )
    members = stage(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    members = lookup(
        members,
        members.groupBy("component").agg(F.min("own").alias("shared")),
        ["component"],
    )
    minima = distinct.join(
        members.select("fingerprint", "shared"), "fingerprint", "left"
    )
    return lookup(
        df,
        minima.select("fingerprint", coalesce("shared", "own").alias("smallest")),
        ["fingerprint"],
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    hashes = [_hash_shingles(text, shingle_words) for text in texts]
    counts = np.array([len(text_hashes) for text_hashes in hashes])
    hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    fingerprints = np.empty((len(texts), 8), np.uint8)
    for byte_index in range(8):
        histograms = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts = histograms.astype(np.float64) @ _BITS_OF_BYTE
        fingerprints[:, byte_index] = np.packbits(
            2 * bit_counts > counts[:, None], axis=1
        )[:, 0]
    return fingerprints.view(np.int64)[:, 0]


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
