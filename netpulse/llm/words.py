"""Words, word hashes and shingles of whole Arrow text columns, computed with array operations.

A word is a run of bytes without break bytes, which are ASCII. UTF-8 never uses ASCII bytes
inside a longer character, so splitting the bytes splits the text. Texts are handled in runs
of bounded size, whatever the number of rows in an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def _break_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


WHITE_SPACE = _break_table(b"\t\n\v\f\r ")
LINE_ENDS = _break_table(b"\n")
NOT_ALPHANUMERIC = _break_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _place_codes(first: int, end: int) -> np.ndarray:
    """Odd multipliers of the places ``first`` to ``end`` in a word."""
    return mix(np.arange(first + 1, end + 1, dtype=np.uint64) * _BASE) | np.uint64(1)


_FIRST_PLACES = _place_codes(0, 4_096)


def text_runs(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, UTF-8 bytes, row offsets into them) for runs of whole texts.

    A run holds about ``RUN_BYTES``; a longer text makes a run of its own. Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of every word, and each text's offsets into them."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges + 1]
    last[edges - 1] = inside[edges]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of the bytes of each span; with ``lower``, A-Z count as a-z.

    Every place in a span has a multiplier of its own, so no pattern of bytes makes spans collide, as
    it can where the multipliers are the powers of one number. Spans must not be empty.
    """
    table = _LOWER_CODES if lower else _BYTE_CODES
    out = np.empty(len(starts), dtype=np.uint64)
    sizes = ends - starts
    before = np.concatenate([[0], np.cumsum(sizes)])
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(before, before[i] + RUN_BYTES, side="right")) - 1)
        if sizes[i] > RUN_BYTES:
            total = np.uint64(0)
            for at in range(0, int(sizes[i]), RUN_BYTES):
                piece = data[starts[i] + at : min(starts[i] + at + RUN_BYTES, ends[i])]
                total = np.add(total, (table[piece] * _place_codes(at, at + len(piece))).sum(dtype=np.uint64))
            out[i] = total
        else:
            own = before[i:j] - before[i]
            place = np.arange(before[j] - before[i]) - np.repeat(own, sizes[i:j])
            values = table[data[place + np.repeat(starts[i:j], sizes[i:j])]]
            longest = int(sizes[i:j].max())
            values *= (_FIRST_PLACES if longest <= len(_FIRST_PLACES) else _place_codes(0, longest))[place]
            out[i:j] = np.add.reduceat(values, own)
        i = j
    return mix(out)


def equal_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each span has the same bytes as the span ``others`` gives for it by number."""
    same = ends - starts == ends[others] - starts[others]
    check = np.flatnonzero(same & (others != np.arange(len(starts))))
    before = np.cumsum(ends[check] - starts[check])
    i = 0
    while i < len(check):
        done = before[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(before, done + RUN_BYTES, side="right")))
        part = check[i:j]
        sizes = ends[part] - starts[part]
        own = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(own, sizes)
        differ = data[place + np.repeat(starts[part], sizes)] != data[place + np.repeat(starts[others[part]], sizes)]
        same[part] = ~np.logical_or.reduceat(differ, own)
        i = j
    return same


def first_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first span of every distinct word, and for each span the number of its word among them.

    Hashes find equal words, and their bytes decide.
    """
    _, at, number = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    apart: dict[bytes, int] = {}
    firsts = list(at)
    for i in np.flatnonzero(~equal_spans(data, starts, ends, at[number])).tolist():
        word = data[starts[i] : ends[i]].tobytes()
        if word not in apart:
            apart[word] = len(firsts)
            firsts.append(i)
        number[i] = apart[word]
    return np.array(firsts, dtype=np.int64), number


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as an array of texts."""
    sizes = ends - starts
    to = np.concatenate([[0], np.cumsum(sizes)])
    copied = data[np.arange(to[-1]) + np.repeat(starts - to[:-1], sizes)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(to), pa.py_buffer(copied)).cast(pa.string())


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, by the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k : k + n]
    return mix(out)


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word hashes in each run ``starts`` to ``ends``, wherever it stands."""
    n = len(words) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(words * _powers(_BASE, n)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The distinct word shingles of each text, hashed and sorted; A-Z count as a-z.

    A text with fewer words than ``size`` has its whole word sequence as one shingle; a text
    without words has none.
    """
    for _, _, data, offsets in text_runs(texts):
        starts, ends, bounds = word_spans(data, offsets)
        words = hash_spans(data, starts, ends, lower=True)
        windows = window_hashes(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                yield distinct(windows[a : b - size + 1])
            elif b > a:
                yield window_hashes(words[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)
