"""Shared executor-side helpers for size-bounded chunking, tokenization and 64-bit n-gram hashing."""

from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

SPACE = ord(" ")

# Chunks are sized so their arrays fit in the CPU cache. Per-row overhead makes empty texts count too.
_CHUNK_BYTES, _ROW_BYTES = 1 << 18, 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants (Steele, Lea and Flood, 2014).
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps ``separators`` to spaces."""
    return bytes.maketrans(
        ascii_uppercase.encode() + separators,
        ascii_lowercase.encode() + b" " * len(separators),
    )


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the binary texts in order, in chunks of a few hundred kilobytes.

    A text is never split across chunks, and nulls are treated as empty.
    """
    chunk, chunk_bytes = [], 0
    for text in texts:
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1]) + _ROW_BYTES
        if chunk_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def map_chunks(
    text: Column | str, function: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``function`` to chunks of UTF-8 texts in an Arrow UDF. It must return one value per text."""

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in iter_chunks(texts)])

    return process_batch((col(text) if isinstance(text, str) else text).cast("binary"))


class TokenizedTexts:
    """Space-delimited tokens from a batch of texts, indexed consecutively across the batch.

    Text ``t`` contains tokens ``firsts[t]`` to ``firsts[t + 1]`` (exclusive). ``starts``, ``ends`` and
    ``text_starts`` are byte offsets into a single buffer that holds all the texts.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes | None = None):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        token_mask = np.frombuffer(self._data, np.uint8) != SPACE
        self._edges = np.flatnonzero(token_mask[1:] != token_mask[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        self.firsts = np.searchsorted(self._edges, self.text_starts) // 2
        self.counts = np.diff(self.firsts)

    def owners(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given token."""
        return np.searchsorted(self.firsts, token_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Hash each token by summing its 8-byte blocks, each mixed with the remaining token length."""
        lengths = self.ends - self.starts
        hashes = self._cell_hashes(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > 8)
        range_idx, block_idx = expand_ranges(
            np.ones_like(long_tokens), (lengths[long_tokens] - 1) // 8
        )
        token_idx = long_tokens[range_idx]
        np.add.at(
            hashes,
            token_idx,
            self._cell_hashes(
                self.starts[token_idx] + 8 * block_idx,
                lengths[token_idx] - 8 * block_idx,
            ),
        )
        return hashes

    def spellings(self, token_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given tokens."""
        offsets = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        tokens_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return tokens_and_separators.take(2 * token_indices)

    def _cell_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            pack_uint64(self._data, starts, lengths) + lengths.view(np.uint64) * _GOLDEN
        )


def pack_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack up to 8 bytes at each start offset into a uint64. ``data`` must have 8 bytes available at every offset."""
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    result = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        result *= _GOLDEN
        result += hashes[offset : offset + num_windows]
    return result


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (starts - counts_to_offsets(counts)[:-1])[range_idx],
    )


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )


def to_list_array(
    counts: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
