"""Exact SentencePiece token counts, cached per word to avoid repeated tokenisation.

A pre-token is a run of spaces and the following word. No piece spans two pre-tokens, so a text's token
count is the sum over its pre-tokens. Lookups are map-side: first in a broadcast table of frequent
pre-tokens, then in the worker's cache. A pre-token is encoded only if both miss.
"""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from sentencepiece import SentencePieceProcessor

from arqueo.llm.arrays import (
    SPACE,
    pack_uint64,
    iter_chunks,
    map_chunks,
    mix64,
    counts_to_offsets,
)

# SentencePiece's whitespace marker, which it also treats as a space in the input.
_SPACE_MARK = "▁"
# Slots store the full pre-token, so hash collisions cannot cause false hits. Longer pre-tokens fall back to the cache.
_SLOT_DTYPE = np.dtype([("low", np.uint64), ("high", np.uint64), ("tokens", np.uint8)])
_LONGEST_IN_TABLE, _LONGEST_IN_CACHE = 16, 64
_COUNTING_TASKS = 8


def count_tokens(
    documents: DataFrame,
    model_path: str,
    table_bits: int = 19,
    table_documents: int = 20_000,
    cache_entries: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_bytes`` and ``n_tokens`` of its full ``text``, without special tokens.

    The broadcast table has ``2 ** table_bits`` slots of 17 bytes and is built from a random sample of
    about ``table_documents`` texts. Each worker caches up to ``cache_entries`` other pre-tokens.
    These three parameters only affect performance. The model file is read on the driver, and is
    rejected if it normalises text or has pieces that span words.

    Null or empty text has zero bytes and tokens. Ids pass through unchanged, including nulls and
    duplicates. Empty input returns no rows.
    """
    model = Path(model_path).read_bytes()
    _require_separable(model)
    table = _build_pre_token_table(documents, model, table_bits, table_documents)
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"model": model, "table": table}
    )

    def count_chunk_tokens(texts: list[bytes]) -> pa.Array:
        # Workers reuse broadcast values across tasks, so a cache stored there is reused too.
        if "cache" not in broadcast.value:
            broadcast.value["cache"] = _TokenCountCache(
                broadcast.value["model"], cache_entries
            )
        return pa.array(
            _count_tokens_per_text(
                _PreTokens(texts), broadcast.value["table"], broadcast.value["cache"]
            )
        )

    return documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        map_chunks("text", count_chunk_tokens, "bigint").alias("n_tokens"),
    )


class _PreTokens:
    """Flattened pre-tokens for a batch of texts. Text ``t`` spans indices ``firsts[t]`` to ``firsts[t + 1]``."""

    def __init__(self, texts: list[bytes]):
        prefixed = [
            b" " + text.replace(_SPACE_MARK.encode(), b" ") if text else b""
            for text in texts
        ]
        self._data = b"".join([*prefixed, bytes(_LONGEST_IN_TABLE + 1)])
        offsets = counts_to_offsets(list(map(len, prefixed)))
        is_start = np.frombuffer(self._data, np.uint8) == SPACE
        is_start[1:] &= ~is_start[:-1]
        is_start[offsets] = True
        self._edges = np.flatnonzero(is_start)
        self.lengths, self.firsts = np.diff(self._edges), np.searchsorted(
            self._edges, offsets
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each pre-token into two uint64 keys holding the 15 bytes after its leading space and its length."""
        starts = self._edges[:-1]
        lengths = np.minimum(self.lengths, 255).view(np.uint64)
        high_bytes = pack_uint64(
            self._data, starts + 9, np.minimum(self.lengths - 9, 7)
        )
        return (
            pack_uint64(self._data, starts + 1, self.lengths - 1),
            high_bytes | lengths << 56,
        )

    def spellings(self, indices: np.ndarray) -> list[bytes]:
        data = self._data
        starts = self._edges[indices].tolist()
        ends = self._edges[indices + 1].tolist()
        return [data[start:end] for start, end in zip(starts, ends)]


class _TokenCountCache:
    """Per-worker cache of token counts by pre-token, cleared when it exceeds its capacity."""

    def __init__(self, model: bytes, capacity: int):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._known: dict[bytes, int] = {}
        self._capacity = capacity

    def token_counts(self, pre_tokens: list[bytes]) -> list[int]:
        counts = list(map(self._known.get, pre_tokens))
        misses = list(
            {pre_token for pre_token, count in zip(pre_tokens, counts) if count is None}
        )
        # The processor restores the leading space except on empty input, so count a lone space as one token.
        pieces = (
            self._processor.encode(
                [pre_token[1:] for pre_token in misses], num_threads=1
            )
            if misses
            else []
        )
        new_counts = {
            pre_token: len(ids) or 1 for pre_token, ids in zip(misses, pieces)
        }
        self._known.update(
            entry for entry in new_counts.items() if len(entry[0]) <= _LONGEST_IN_CACHE
        )
        if len(self._known) > self._capacity:
            self._known.clear()
        return [
            count or new_counts[pre_token]
            for pre_token, count in zip(pre_tokens, counts)
        ]


def _count_tokens_per_text(
    pre_tokens: _PreTokens, table: np.ndarray, cache: _TokenCountCache
) -> np.ndarray:
    low, high = pre_tokens.keys()
    slots = table.take(_hash_to_slots(low, high, len(table)))
    counts = slots["tokens"].astype(np.int64)
    misses = np.flatnonzero((slots["low"] != low) | (slots["high"] != high))
    counts[misses] = cache.token_counts(pre_tokens.spellings(misses))
    return np.diff(counts_to_offsets(counts)[pre_tokens.firsts])


def _hash_to_slots(low: np.ndarray, high: np.ndarray, table_size: int) -> np.ndarray:
    return (mix64(low + mix64(high)) & table_size - 1).view(np.int64)


def _build_pre_token_table(
    documents: DataFrame, model: bytes, table_bits: int, sample_size: int
) -> np.ndarray:
    """Build a hash table of each task's most frequent sampled pre-tokens, keeping the more frequent on a collision."""
    max_per_task = (1 << table_bits) // 4

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter: Counter[bytes] = Counter()
        for batch in batches:
            for pre_tokens in map(_PreTokens, iter_chunks(batch["text"])):
                is_eligible = (pre_tokens.lengths > 1) & (
                    pre_tokens.lengths <= _LONGEST_IN_TABLE
                )
                counter.update(pre_tokens.spellings(np.flatnonzero(is_eligible)))
                if len(counter) > 4 * max_per_task:
                    counter = Counter(dict(counter.most_common(max_per_task)))
        frequent = {
            pre_token: count
            for pre_token, count in counter.most_common(max_per_task)
            if count > 1
        }
        entries = np.zeros(len(frequent), _SLOT_DTYPE)
        entries["low"], entries["high"] = _PreTokens(
            [pre_token[1:] for pre_token in frequent]
        ).keys()
        entries["tokens"] = _TokenCountCache(model, 0).token_counts(list(frequent))
        frequencies = np.fromiter(frequent.values(), np.int64)
        yield pa.record_batch(
            {"entries": [entries.tobytes()], "times": [frequencies.tobytes()]}
        )

    texts = documents.select(col("text").cast("binary"))
    sample = texts.sample(
        min(1.0, sample_size / max(texts.count(), 1)), seed=0
    ).repartition(_COUNTING_TASKS)
    task_results = sample.mapInArrow(
        find_frequent_pre_tokens, "entries binary, times binary"
    ).collect()
    entries = np.frombuffer(b"".join(row.entries for row in task_results), _SLOT_DTYPE)
    entries = entries[
        np.argsort(
            -np.frombuffer(b"".join(row.times for row in task_results), np.int64)
        )
    ]
    table = np.zeros(1 << table_bits, _SLOT_DTYPE)
    slots, first_indices = np.unique(
        _hash_to_slots(entries["low"], entries["high"], len(table)), return_index=True
    )
    table[slots] = entries[first_indices]
    return table


def _require_separable(model: bytes) -> None:
    processor = SentencePieceProcessor(model_proto=model)
    probe = " Ａ  ﬁ\té́ \n "
    if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError(
            "the model must put a space before a text and otherwise leave it as it is"
        )
    if any(
        _SPACE_MARK in processor.id_to_piece(piece_id).lstrip(_SPACE_MARK)
        for piece_id in range(len(processor))
    ):
        raise ValueError("the model has pieces that reach across words")
