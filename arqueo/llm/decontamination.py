"""Find benchmark passages in training documents, and remove the passages or drop the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The hashes
of the benchmark's word windows (n-grams) are broadcast, so every document window is looked up
without a shuffle. Hash matches are verified word by word to rule out collisions.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from arqueo.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    span_mask,
    build_translation_table,
    to_list_array,
    expand_ranges,
    window_hashes,
)
from arqueo.operators.projection import evaluate_once
from arqueo.sources.scratch import stage

_WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_SPANS_TYPE = "array<struct<first_word bigint, n_words bigint>>"
_MATCHES_SCHEMA = (
    f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>, cleaned binary"
)
# Prefilter slots per window, sized so that few false positives reach the binary search.
_PREFILTER_RATIO = 16


class _WindowIndex(NamedTuple):
    """Distinct windows of one ``width``, sorted by hash. ``item_bounds[w]`` is window ``w``'s offset into ``items``."""

    width: int
    sieve: np.ndarray
    hashes: np.ndarray
    first_words: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_text_bytes: int = 16 << 20,
) -> DataFrame:
    """Find the overlap between each document (``doc_id``, ``text``) and a ``benchmark`` (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all the words of a shorter item. The result
    has ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a matching window), the matched
    ``spans``, the sorted ``item_ids`` of matching items (as strings), and ``text`` with the spans removed.

    A benchmark larger than ``broadcast_text_bytes`` is broadcast in parts of about that size, and the
    documents are scanned once per part. This does not affect the result.

    A null or empty text has no words and is returned unchanged. Items that share an id count as one,
    and an item with a null id still matches but is not listed. Document ids pass through unchanged,
    including nulls and duplicates. An empty benchmark matches nothing, and empty input returns no rows.
    """
    scanned = _scan_documents(
        documents.select("doc_id", "text"), benchmark, window, broadcast_text_bytes
    )
    return scanned.select(
        "row.doc_id",
        "n_words",
        expr("aggregate(spans, 0L, (total, span) -> total + span.n_words)").alias(
            "n_hit"
        ),
        "spans",
        sort_array("item_ids").alias("item_ids"),
        coalesce(col("cleaned").cast("string"), "row.text").alias("text"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_text_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds no match, keeping all columns."""
    return (
        _scan_documents(documents, benchmark, window, broadcast_text_bytes)
        .filter(size("spans") == 0)
        .select("row.*")
    )


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    total_size = (
        items.agg(F.sum(length("text") + coalesce(length("item_id"), lit(0)))).first()[
            0
        ]
        or 0
    )
    num_parts = max(ceil(total_size / part_bytes), 1)
    scanned = documents.select(
        struct("*").alias("row"),
        array().cast(_SPANS_TYPE).alias("spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    for part in range(num_parts):
        part_items = (
            items.filter(pmod(xxhash64("item_id", "text"), lit(num_parts)) == part)
            .distinct()
            .toArrow()
        )
        index = documents.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(part_items, window)
        )
        with_matches = evaluate_once(scanned, found=_build_matches_column(index))
        merged_item_ids = array_union("item_ids", "found.item_ids").alias("item_ids")
        scanned = with_matches.select(
            "row", "found.n_words", "found.spans", "found.cleaned", merged_item_ids
        )
        if part + 1 < num_parts:
            scanned = stage(scanned.select("row", "spans", "item_ids"))
            index.destroy()
    return scanned


def _build_benchmark_index(
    items: pa.Table, window: int
) -> tuple[pa.Array, pa.Array, list[tuple]]:
    """Return item ids, item words and a ``_WindowIndex`` per width, as plain tuples that any worker can unpickle."""
    words = TokenizedTexts(items["text"].to_pylist(), _WORD_TRANSLATION_TABLE)
    word_hashes = words.hashes()
    item_words = words.spellings(np.arange(len(words.starts)))
    widths = np.minimum(words.counts, window)
    window_indexes = []
    for width in np.unique(widths[widths > 0]).tolist():
        item_idx, starts = expand_ranges(
            words.firsts[:-1], np.where(widths == width, words.counts - width + 1, 0)
        )
        hashes = window_hashes(word_hashes, width)[starts]
        order = np.argsort(hashes, kind="stable")
        item_idx = item_idx[order]
        starts = starts[order]
        hashes = hashes[order]
        duplicates = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        for offset in range(width):
            current = item_words.take(starts[duplicates] + offset)
            previous = item_words.take(starts[duplicates - 1] + offset)
            duplicates = duplicates[_elementwise_equal(current, previous)]
        is_new_window = np.ones(len(hashes), bool)
        is_new_window[duplicates] = False
        is_new_entry = is_new_window | (item_idx != np.roll(item_idx, 1))
        prefilter = np.zeros(1 << (_PREFILTER_RATIO * len(hashes)).bit_length(), bool)
        prefilter[_prefilter_slots(hashes, prefilter)] = True
        bounds = np.flatnonzero(np.append(is_new_window[is_new_entry], True))
        window_indexes.append(
            tuple(
                _WindowIndex(
                    width,
                    prefilter,
                    hashes[is_new_window],
                    starts[is_new_window],
                    bounds,
                    item_idx[is_new_entry],
                )
            )
        )
    return (
        items["item_id"].combine_chunks().cast(pa.string()),
        item_words,
        window_indexes,
    )


def _build_matches_column(index: Broadcast) -> Column:
    @arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array, previous_spans: pa.Array) -> pa.Array:
        results, offset = [], 0
        for chunk in iter_chunks(texts):
            results.append(
                _scan_chunk(
                    chunk, previous_spans.slice(offset, len(chunk)), *index.value
                )
            )
            offset += len(chunk)
        return pa.concat_arrays(results)

    return scan(col("row.text").cast("binary"), "spans")


def _scan_chunk(
    texts: list[bytes],
    previous_spans: pa.ListArray,
    item_ids: pa.Array,
    item_words: pa.Array,
    window_indexes: list[tuple],
) -> pa.StructArray:
    words = TokenizedTexts(texts, _WORD_TRANSLATION_TABLE)
    word_hashes = words.hashes()
    flat_spans = previous_spans.flatten()
    starts = [
        np.repeat(words.firsts[:-1], previous_spans.value_lengths())
        + flat_spans.field("first_word").to_numpy()
    ]
    ends = [starts[0] + flat_spans.field("n_words").to_numpy()]
    text_item_keys = [np.zeros(0, np.int64)]
    for index in map(_WindowIndex._make, window_indexes):
        first_words, window_ids = _find_window_matches(
            words, word_hashes, index, item_words
        )
        starts.append(first_words)
        ends.append(first_words + index.width)
        text_idx, window_ids = np.divmod(
            np.unique(words.owners(first_words) * len(index.hashes) + window_ids),
            len(index.hashes),
        )
        match_idx, entry_idx = expand_ranges(
            index.item_bounds[window_ids],
            index.item_bounds[window_ids + 1] - index.item_bounds[window_ids],
        )
        text_item_keys.append(
            text_idx[match_idx] * len(item_ids) + index.items[entry_idx]
        )
    text_idx, item_idx = np.divmod(
        np.unique(np.concatenate(text_item_keys)), max(len(item_ids), 1)
    )
    matched_ids = item_ids.take(item_idx)
    id_counts = np.bincount(
        text_idx[matched_ids.is_valid().to_numpy(zero_copy_only=False)],
        minlength=len(texts),
    )
    span_text_idx, first_words, last_words = _merge_spans(
        words, np.concatenate(starts), np.concatenate(ends)
    )
    spans = pa.StructArray.from_arrays(
        [first_words - words.firsts[span_text_idx], last_words - first_words + 1],
        ["first_word", "n_words"],
    )
    columns = {
        "n_words": pa.array(words.counts),
        "spans": to_list_array(np.bincount(span_text_idx, minlength=len(texts)), spans),
        "item_ids": to_list_array(id_counts, matched_ids.drop_null()),
        "cleaned": pa.array(
            _remove_spans(texts, words, span_text_idx, first_words, last_words),
            pa.binary(),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _find_window_matches(
    words: TokenizedTexts,
    word_hashes: np.ndarray,
    index: _WindowIndex,
    item_words: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word position and the benchmark window id of each match."""
    hashes = window_hashes(word_hashes, index.width)
    starts = np.flatnonzero(index.sieve[_prefilter_slots(hashes, index.sieve)])
    starts = starts[starts + index.width <= words.firsts[words.owners(starts) + 1]]
    lo = np.searchsorted(index.hashes, hashes[starts])
    candidate_idx, window_ids = expand_ranges(
        lo, np.searchsorted(index.hashes, hashes[starts], "right") - lo
    )
    starts = starts[candidate_idx]
    for offset in range(index.width):
        is_match = _elementwise_equal(
            words.spellings(starts + offset),
            item_words.take(index.first_words[window_ids] + offset),
        )
        starts = starts[is_match]
        window_ids = window_ids[is_match]
    return starts, window_ids


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within a text, returning the text index, first word and last word of each."""
    matched_words = np.flatnonzero(span_mask(len(words.starts), starts, ends))
    text_idx = words.owners(matched_words)
    is_span_start = np.diff(matched_words + text_idx, prepend=-2) > 1
    return (
        text_idx[is_span_start],
        matched_words[is_span_start],
        matched_words[np.roll(is_span_start, -1)],
    )


def _remove_spans(
    texts: list[bytes],
    words: TokenizedTexts,
    text_idx: np.ndarray,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> Iterator[bytes | None]:
    """Yield each text with its spans removed, or ``None`` if it has no spans."""
    starts, ends = (
        (offsets - words.text_starts[text_idx]).tolist()
        for offsets in (words.starts[first_words], words.ends[last_words])
    )
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    for text, lo, hi in zip(texts, bounds, bounds[1:]):
        gaps = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)])
        yield b"".join(text[start:end] for start, end in gaps) if hi > lo else None


def _prefilter_slots(hashes: np.ndarray, prefilter: np.ndarray) -> np.ndarray:
    return (hashes >> 65 - len(prefilter).bit_length()).view(np.int64)


def _elementwise_equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    return pc.equal(left, right).to_numpy(zero_copy_only=False)
