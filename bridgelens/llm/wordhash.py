"""Hashes of words and word shingles, computed on whole Arrow columns.

A column of texts is one run of UTF-8 bytes.  Every word's hash is a sum over
its bytes, so numpy finds all words of a slice and their hashes in a few passes
without making a Python string for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; the working arrays take about 30 times as much.
SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(20240131)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


# First and last characters of scripts written without spaces between words: Thai to
# Myanmar, Khmer, and Chinese and Japanese.
_UNSPACED = np.array([(0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3040, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(letters_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: its value in a word's sum, and whether it separates words."""
    value, split = _BYTE.copy(), SPACE.copy()
    value[65:91] = value[97:123]
    if letters_only:
        other = np.ones(128, bool)
        other[48:58] = other[65:91] = other[97:123] = False
        split[:128] |= other
    value[split] = 0
    return value, split


_TABLES = {kind: _byte_values(kind) for kind in (False, True)}


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of about SLICE_BYTES.

    Yields the first row, the bytes, and the offsets of the rows in them (one
    more than rows).  NULL reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _unspaced(data: np.ndarray) -> np.ndarray:
    """First bytes of the characters of unspaced scripts, and the bytes after them."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return at
    tail = [data[np.minimum(at + i, len(data) - 1)].astype(np.int64) & 0x3F for i in (1, 2, 3)]
    lead, long = data[at].astype(np.int64), data[at] >= 0xF0
    code = np.where(long, (lead & 7) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2], (lead & 15) << 12 | tail[0] << 6 | tail[1])
    block = np.searchsorted(_UNSPACED[:, 0], code, "right") - 1
    own = (block >= 0) & (code <= _UNSPACED[block, 1])
    ends = at[own] + 3 + long[own]
    return np.concatenate([at[own], ends[ends < len(data)]])


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, its first byte, and the word offsets of the rows.

    Words are runs between white space (0x20, 0x09-0x0D) with A-Z read as a-z;
    with ``letters_only`` any ASCII byte but letters and digits separates them,
    and each character of a script without spaces is a word.
    """
    value, split = _TABLES[letters_only]
    gap = split[data]
    before = np.empty(len(data), bool)
    before[1:] = gap[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    if letters_only:
        before[_unspaced(data)] = True
    starts = np.flatnonzero(before & ~gap)
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, rows
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    powers = np.full(int(length.max()), _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    terms = value[data[starts[0] :]]
    terms *= powers[place]
    return mix(np.add.reduceat(terms, starts - starts[0])), starts, rows


def shingle_sets(column: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of the k-word shingles of each row.

    A text of fewer than k words is one shingle; one without words has none.
    """
    for _, data, offsets in text_slices(column):
        words, _, rows = word_hashes(data, offsets)
        n = max(0, len(words) - k + 1)
        shingles = np.full(n, np.uint64(k))
        for i in range(k):
            shingles += words[i : i + n] * _WORD[i]
        shingles = mix(shingles)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= k:
                own = np.sort(shingles[a : b - k + 1])
                keep = np.empty(len(own), bool)
                keep[0] = True
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                yield mix((words[a:b] * _WORD[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
