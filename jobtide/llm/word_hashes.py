"""Hashes of the words of many texts at once, computed on their bytes with numpy.

A word is a run of characters other than ASCII white space, or of other bytes if a
table of them is given, with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_RANDOM = np.random.default_rng(20_011)
BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(int(STEP), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base modulo 2**64, from one array per base that grows when needed."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(1 << int(n).bit_length(), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row and the place where each text begins, with the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with a bounded number of bytes in all, or one longer text."""
    size = np.cumsum(np.asarray(pc.binary_length(texts)), dtype=np.int64)
    at = 0
    while at < len(texts):
        end = max(int(np.searchsorted(size, (size[at - 1] if at else 0) + SLICE_BYTES, "right")), at + 1)
        yield at, end
        at = end


WORD_BYTES = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def hash_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, the number of words of each text, and each word's first and last byte (exclusive) in its text.

    ``word_bytes`` tells for each byte value whether words are made of it.
    """
    raw, bounds = text_buffer(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    inside = word_bytes[raw]
    start, stop = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    stop[:-1] &= ~inside[1:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(raw))]
    start[edge] |= inside[edge]
    stop[edge - 1] |= inside[edge - 1]
    start, stop = np.flatnonzero(start), np.flatnonzero(stop) + 1
    lowered = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_CODES[lowered] * powers(int(STEP), len(raw)), dtype=np.uint64, out=sums[1:])
    hashes = mix((sums[stop] - sums[start]) * powers(int(STEP_BACK), len(raw))[start] + (stop - start).astype(np.uint64))
    first = np.searchsorted(start, bounds)
    counts = np.diff(first)
    base = np.repeat(bounds[:-1], counts)
    return hashes, counts, start - base, stop - base


def run_hashes(words: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``n`` words from ``first`` on; equal words in a row give equal hashes wherever they stand."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(int(STEP), len(words)), dtype=np.uint64, out=sums[1:])
    return mix((sums[first + n] - sums[first]) * powers(int(STEP_BACK), len(words) + 1)[first] + n.astype(np.uint64))


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and their number per text.

    A text with fewer words has its whole sequence as its one shingle, a text without words none.
    """
    ends = np.cumsum(counts)
    starts = ends - counts
    n = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    text = np.repeat(np.arange(len(counts)), n)
    first = starts[text] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        inside = at < ends[text]
        step = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(k + 1)) if len(words) else out
        out = out * STEP + step
    return mix(out), n
