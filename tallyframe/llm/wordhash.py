"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  The functions take Arrow columns and work on
their UTF-8 bytes without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 21

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same in every process."""
    return mix((np.arange(n, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 1)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_KEYS = keys(64 * 256, 7)  # one value per position in the word (modulo 64) and byte


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and the offset of each text in them (one more than there are texts).

    NULL texts are empty.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and byte length of every word, and the offset of each text's first word.

    ``blank`` tells for each of the 256 bytes whether it stands between words.
    """
    solid = ~blank[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    cuts = offsets[1:][offsets[1:] > 0] - 1
    ends[cuts] = solid[cuts]
    return starts, np.flatnonzero(ends) + 1 - starts, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, blank: np.ndarray = _BLANK,
               spans: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offset of each text's first word.

    With ``lower``, A-Z count as a-z.  ``spans`` are the result of ``word_spans``, if it is at hand.
    """
    starts, lengths, texts = spans or word_spans(data, offsets, blank)
    if not len(starts):
        return np.zeros(0, np.uint64), texts
    letters = data[~blank[data]]
    if lower:
        letters = _LOWER[letters]
    heads = np.zeros(len(starts), np.int64)
    np.cumsum(lengths[:-1], out=heads[1:])
    place = np.arange(len(letters), dtype=np.int32) - np.repeat(heads.astype(np.int32), lengths)
    values = _BYTE_KEYS[(place & 63) * 256 + letters]
    if lengths.max() > 64:
        values *= (2 * (place >> 6) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, heads) + lengths.astype(np.uint64)), texts


def blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of texts: first row, end row, their bytes and offsets."""
    data, offsets = utf8(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def join_hashes(*columns: np.ndarray) -> np.ndarray:
    """One hash for each tuple of hashes; the order of the columns counts."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total
