"""Benchmark passages in training text: a set join that compares few pairs.

A benchmark item stands for its windows of ten consecutive words.  A document
is hit where such a window occurs in it.  Each window is looked up by its
necessary prefix alone: full containment needs every shingle of the window, so
one is enough, and the rarest in the corpus gives the fewest candidates.  The
shingle's place in the window fixes where the window must begin in the
document; windows that would not fit there are dropped, and the rest are
compared word by word.

The benchmark is worked through in blocks of bounded size, each against all
documents, so neither the driver nor a task holds more than one block.

A null or empty text has no words and is never hit; a null or empty item has
no windows.  An item with fewer than ten words is one window.  Repeated items
count once by id; an item without an id marks words but is not listed.  Input
columns named like a result column are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import add_columns, keep, pack_row, unpack_row
from reelbook.llm.words import ALPHANUMERIC, Words, find_words, free_memory, rolling, slices, whole_runs

WINDOW = 10
SHINGLE = 3
#: Most bytes of benchmark text that are searched for in one pass over the documents.  The index takes about six times as much.
BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Distinct windows of one length, as places in the items' word hashes, which lie end to end.

    Window w begins at ``begin[w]`` and is in the items ``item[first[w]:first[w + 1]]``.
    """

    length: int
    begin: np.ndarray
    first: np.ndarray
    item: np.ndarray

    @property
    def shingle(self) -> int:
        return min(SHINGLE, self.length)


def _starts(first: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours begins, and the end."""
    return np.append(np.flatnonzero(np.append(True, first[1:] != first[:-1])), len(first)) if len(first) else np.zeros(1, np.int64)


def item_windows(words: Words, names: np.ndarray, size: int = WINDOW) -> list[Windows]:
    """The distinct windows of all items, by length.  ``names`` has each item's number, or -1 without an id."""
    owner, out = words.text_of, []
    short = [n for n in np.unique(words.counts).tolist() if 0 < n < size]
    for length in [*short, size]:
        begin = whole_runs(words, size) if length == size else words.first[:-1][words.counts == length]
        if not len(begin):
            continue
        begin = begin[np.argsort(rolling(words.hashes, length)[begin], kind="stable")]
        new = np.zeros(len(begin), bool)
        new[0] = True
        for k in range(length):
            new[1:] |= words.hashes[begin[1:] + k] != words.hashes[begin[:-1] + k]
        pairs = np.unique(np.stack([np.cumsum(new) - 1, names[owner[begin]]], 1), axis=0)
        pairs = pairs[pairs[:, 1] >= 0]
        out.append(Windows(length, begin[new].astype(np.int32), np.searchsorted(pairs[:, 0], np.arange(new.sum() + 1)).astype(np.int32),
                           pairs[:, 1].astype(np.int32)))
    return out


def _known(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``hashes`` of values that are in the sorted array ``known``, and their places there."""
    seen = np.zeros(1 << 20, bool)
    seen[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(seen[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    hit = known[place] == hashes[at]
    return at[hit], place[hit]


def count_shingles(docs: DataFrame, hashes: np.ndarray, groups: list[Windows]) -> dict[int, np.ndarray]:
    """How often the shingle at each place of the items occurs in the documents, by shingle size.

    Counts are summed per task first; only shingles of the block come back.
    """
    places, wanted = {}, {}
    for size in {g.shingle for g in groups}:
        used = np.zeros(len(hashes), bool)
        for g in groups:
            for p in range(g.length - size + 1 if g.shingle == size else 0):
                used[g.begin + p] = True
        places[size] = np.flatnonzero(used)
        wanted[size] = np.unique(rolling(hashes, size)[places[size]])
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros(len(known), np.int64) for size, known in shared.value.items()}
        for batch in batches:
            for part in slices(batch):
                words = find_words(part["text"], ALPHANUMERIC, lower=True)
                for size, known in shared.value.items():
                    _, place = _known(rolling(words.hashes, size)[whole_runs(words, size)], known)
                    totals[size] += np.bincount(place, minlength=len(known))
        for size, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "size": np.full(len(some), size, np.int32), "place": some, "times": total[some]})
        free_memory()

    rows = docs.select("text").mapInArrow(run, "size int, place long, times long")
    found = rows.groupBy("size", "place").agg(F.sum("times").alias("times")).toPandas()
    counts = {}
    for size, known in wanted.items():
        own = found[found["size"] == size]
        times = np.zeros(len(known), np.int64)
        times[own["place"].to_numpy()] = own["times"].to_numpy()
        counts[size] = np.zeros(len(hashes), np.int64)
        counts[size][places[size]] = times[np.searchsorted(known, rolling(hashes, size)[places[size]])]
    return counts


@dataclass
class Lookup:
    """Windows of one length by their rarest shingle: those of ``prefix[i]`` are ``order[first[i]:first[i + 1]]``."""

    windows: Windows
    prefix: np.ndarray
    first: np.ndarray
    order: np.ndarray
    offset: np.ndarray


def build_lookups(hashes: np.ndarray, groups: list[Windows], counts: dict[int, np.ndarray]) -> list[Lookup]:
    out = []
    for g in groups:
        times, offset = counts[g.shingle][g.begin], np.zeros(len(g.begin), np.int32)
        for p in range(1, g.length - g.shingle + 1):
            here = counts[g.shingle][g.begin + p]
            offset[here < times] = p
            times = np.minimum(times, here)
        rarest = rolling(hashes, g.shingle)[g.begin + offset]
        order = np.argsort(rarest, kind="stable").astype(np.int32)
        first = _starts(rarest[order])
        out.append(Lookup(g, rarest[order[first[:-1]]], first.astype(np.int32), order, offset))
    return out


def find_hits(words: Words, hashes: np.ndarray, lookups: list[Lookup]) -> tuple[np.ndarray, dict[int, set]]:
    """Which words lie in an occurrence of a window, and the numbers of the items found, by text."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    items: dict[int, set] = {}
    owner = words.text_of
    for look in lookups:
        length = look.windows.length
        runs = whole_runs(words, look.windows.shingle)
        at, place = _known(rolling(words.hashes, look.windows.shingle)[runs], look.prefix)
        at = runs[at]
        nth = look.first[place]
        last = look.first[place + 1]
        while len(at):
            window = look.order[nth]
            begin = at - look.offset[window]
            text = owner[at]
            fits = (begin >= words.first[text]) & (begin + length <= words.first[text + 1])
            begin, text, same = begin[fits], text[fits], window[fits]
            for k in range(length):
                equal = words.hashes[begin + k] == hashes[look.windows.begin[same] + k]
                begin, text, same = begin[equal], text[equal], same[equal]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + length, -1)
            for t, w in set(zip(text.tolist(), same.tolist())):
                items.setdefault(t, set()).update(look.windows.item[look.windows.first[w]:look.windows.first[w + 1]].tolist())
            more = nth + 1 < last
            at, nth, last = at[more], nth[more] + 1, last[more]
    return np.cumsum(change[:-1]) > 0, items


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], np.ndarray, Words]]:
    """The benchmark in blocks: the different ids in order, the number of each item's id (or -1), and the items' words."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    for k in range(count):
        block = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).toArrow().combine_chunks()
        ids = block["item_id"].to_pylist()
        names = sorted({x for x in ids if x is not None})
        number = {x: i for i, x in enumerate(names)}
        texts = pa.concat_arrays(block["text"].chunks) if block.num_rows else pa.array([], pa.string())
        yield names, np.array([number.get(x, -1) for x in ids], np.int64), find_words(texts, ALPHANUMERIC, lower=True)


def mark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, drop: tuple[str, ...] = (),
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions, from 0) and ``found_items`` (ids as text, sorted)."""
    out = docs.drop("n_words", "hit_words", "found_items").withColumns(
        {"_words": F.array().cast("array<long>"), "_items": F.array().cast("array<string>")})
    for number, (names, numbers, own) in enumerate(_blocks(benchmark, block_bytes)):
        groups = item_windows(own, numbers, size)
        lookups = build_lookups(own.hashes, groups, count_shingles(docs, own.hashes, groups)) if groups else []
        shared = docs.sparkSession.sparkContext.broadcast((names, own.hashes, lookups))

        def search(batch: pa.RecordBatch, shared=shared) -> dict:
            words = find_words(batch["text"], ALPHANUMERIC, lower=True)
            names, hashes, lookups = shared.value
            hit, items = find_hits(words, hashes, lookups)
            position = np.flatnonzero(hit)
            ends = np.searchsorted(position, words.first).astype(np.int32)
            own = position - words.first[words.text_of[position]]
            return {"n_words": words.counts,
                    "_new_words": pa.ListArray.from_arrays(ends, pa.array(own, pa.int64())),
                    "_new_items": [[names[k] for k in sorted(items.get(i, ()))] for i in range(batch.num_rows)]}

        if number:
            out = keep(out, "benchmark-hits")
        out = add_columns(out, "n_words long, _new_words array<long>, _new_items array<string>", search)
        out = out.withColumns({"_words": F.array_union("_words", "_new_words"),
                               "_items": F.array_union("_items", "_new_items")}).drop("_new_words", "_new_items")
    return (out.withColumn("hit_words", F.array_sort("_words")).withColumn("found_items", F.array_sort("_items"))
            .drop("_words", "_items", *drop))


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage occurs, with all their columns unchanged."""
    return unpack_row(mark_passages(pack_row(docs, "text"), benchmark).where(F.size("hit_words") == 0), docs, "text")
