"""Words of many texts at once, as numpy arrays over an Arrow column.

Separators are always ASCII bytes, so words can be found in the UTF-8 bytes
without decoding.  Every word gets a 64-bit hash; a run of n words gets one
too (``rolling``), so that equal runs can be found by comparing numbers.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Most text bytes that are worked on at a time; a longer text is worked on alone.
SLICE_BYTES = 2 << 20
#: Words longer than this are hashed one by one.
_LONG = 64

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_MULT = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x2545F4914F6CDD1D)


def _byte_table(kept) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[b for b in range(256) if kept(b)]] = True
    return table


#: Bytes that belong to words when only ASCII white space separates them.
SPACED = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Bytes that belong to words made of digits, a-z and everything beyond ASCII.
ALPHANUMERIC = _byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
#: Every byte but a line feed: "words" are then the lines that are not empty.
LINES = _byte_table(lambda b: b != 0x0A)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def free_memory() -> None:
    """Give memory that is no longer used back to the system: a worker process outlives its tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MULT
    x ^= x >> np.uint64(32)
    x *= _MULT
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data`` and hashes.

    Text i has the words ``first[i]`` to ``first[i + 1]`` (exclusive) and
    the bytes ``at[i]`` to ``at[i + 1]``.
    """

    data: np.ndarray
    at: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the position of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``most`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins (and the end); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, kept: np.ndarray, lower: bool = False) -> Words:
    """All words of all texts.  ``kept`` says which bytes (after lowering A-Z, if asked) are in words."""
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = kept[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = at[(at > 0) & (at < len(data))]
    begins[cut] |= inside[cut]
    ends[cut - 1] |= inside[cut - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, at, np.searchsorted(start, at), start, end, hash_ranges(data, start, end))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; it depends on nothing but the bytes."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    out = mix(size.astype(np.uint64) * _GOLD)
    left = np.flatnonzero(size <= _LONG)
    offset = 0
    while len(left):
        rest = size[left] - offset
        chunk = eights[start[left] + offset]
        short = np.minimum(rest, 8).astype(np.uint64)
        chunk &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - short) * np.uint64(8))
        out[left] = mix((out[left] ^ chunk) * _STEP + _GOLD)
        offset += 8
        left = left[rest > 8]
    for i in np.flatnonzero(size > _LONG):
        out[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]].data)
    return out


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` consecutive words; item i covers words i to i + n - 1.

    Runs that begin in one text and end in the next are included; drop
    them with ``whole_runs``.
    """
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _STEP + hashes[k:k + count]
    return mix(out)


def whole_runs(words: Words, n: int) -> np.ndarray:
    """Starts of the runs of ``n`` words that lie within one text."""
    if len(words.hashes) < n:
        return np.zeros(0, np.int64)
    last = np.repeat(words.first[1:], words.counts)[:len(words.hashes) - n + 1]
    return np.flatnonzero(np.arange(len(last)) + n <= last)


def text_windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of texts and hashes of their runs of ``n`` words; a shorter text is one run of all it has."""
    runs = whole_runs(words, n)
    owner, hashes = words.text_of[runs], rolling(words.hashes, n)[runs]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(n):
            has = words.counts[short] > k
            whole[has] = whole[has] * _STEP + words.hashes[words.first[short[has]] + k]
        whole = mix(whole ^ mix(words.counts[short].astype(np.uint64)))
        owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], hashes[order]
    return owner, hashes
