"""Removal of passages that already occur earlier in the corpus.

Every run of ``WINDOW`` words that stands word for word at an earlier place (in a
document with a smaller id, or earlier in the same one) is removed; the first
copy stays.

Each document is an index of non-overlapping blocks of half a window.  All rolling
runs of that length are probed against it: a repeated window always holds a whole
block of the other copy, so none is missed, and the index is a tenth of the text.
Hits are then extended word by word: windows around a hit are kept while their whole
word sequence occurs elsewhere, and overlapping ones join to the longest exact
repeat.

Null and empty texts have no words.  Rows without an id come before all others.
Of rows with equal ids and the same passage, one keeps it.  Long runs of the same
word are windows like any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import keep
from reelbook.llm.repeats import deal_out, groups, held_keys, is_in, repeated_runs, run_keys
from reelbook.llm.words import SPACED, Words, find_words, free_memory, rolling, whole_runs

WINDOW = 20


def _blocks_and_probes(size: int):
    """Every rolling run of half a window; those that begin at a multiple of it are index blocks."""

    def find(texts: pa.Array):
        words = find_words(texts, SPACED)
        runs = whole_runs(words, size)
        owner = words.text_of[runs]
        return owner, rolling(words.hashes, size)[runs], (runs - words.first[owner]) % size == 0

    return find


def _windows(table: pa.Table, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a part's documents in order of id, and begin and hash of all their windows."""
    table = table.combine_chunks()
    ids = table["doc_id"].combine_chunks()
    order = np.argsort(ids.fill_null(np.iinfo(np.int64).min).to_numpy(), kind="stable")
    words = find_words(table["text"].combine_chunks().take(pa.array(order)), SPACED)
    runs = whole_runs(words, size)
    return words, order, runs, rolling(words.hashes, size)[runs]


def _firsts(hashes: np.ndarray) -> np.ndarray:
    """Which windows are the first with their words; windows are in order."""
    _, index = np.unique(hashes, return_index=True)
    first = np.zeros(len(hashes), bool)
    first[index] = True
    return first


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: the text without repeated windows, words joined by one space."""
    dealt, parts = deal_out(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    half = size // 2
    anchors = repeated_runs(dealt, parts, _blocks_and_probes(half), across=False).where("part >= 0")

    def extend(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The first of each window around a hit, sent to the part that compares the windows of all parts."""
        columns: dict[str, list] = {"to": [], "part": [], "hashes": [], "ids": [], "begins": []}
        if texts.num_rows and answers.num_rows:
            home = texts["_part"][0].as_py()
            words, order, runs, hashes = _windows(texts, size)
            hit = np.zeros(len(words.hashes) + 1, np.int64)
            keys = run_keys(rolling(words.hashes, half), parts)
            hit[1:len(keys) + 1] = is_in(keys, held_keys(answers))
            seen = np.cumsum(hit)
            near = seen[runs + size - half + 1] > seen[runs]
            near &= _firsts(hashes)
            runs, hashes = runs[near], hashes[near]
            owner = words.text_of[runs]
            ids = texts["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).min).to_numpy()[order][owner]
            begins = runs - words.first[owner]
            to = (hashes >> np.uint64(40)) % np.uint64(parts)
            by = np.argsort(to, kind="stable")
            who, at = groups(to[by])
            for receiver, a, b in zip(who.tolist(), at[:-1], at[1:]):
                columns["to"].append(receiver)
                columns["part"].append(home)
                columns["hashes"].append(hashes[by[a:b]].tobytes())
                columns["ids"].append(ids[by[a:b]].tobytes())
                columns["begins"].append(begins[by[a:b]].astype("<i4").tobytes())
        return pa.table({k: pa.array(v, pa.int32() if k in ("to", "part") else pa.binary())
                         for k, v in columns.items()})

    def compare(table: pa.Table) -> pa.Table:
        """Windows that another part has at an earlier place, by the part that sent them."""
        part = table["part"].to_numpy()
        held = [np.frombuffer(h, "<u8") for h in table["hashes"].to_pylist()]
        home = np.repeat(part, [len(h) for h in held])
        hashes = np.concatenate(held)
        ids = np.concatenate([np.frombuffer(i, "<i8") for i in table["ids"].to_pylist()])
        begins = np.concatenate([np.frombuffer(b, "<i4") for b in table["begins"].to_pylist()])
        order = np.lexsort((home, begins, ids, hashes))
        later = np.zeros(len(order), bool)
        later[1:] = hashes[order][1:] == hashes[order][:-1]
        late = order[later]
        late = late[np.argsort(home[late], kind="stable")]
        who, at = groups(home[late])
        return pa.table({"part": pa.array(who, pa.int32()),
                         "hashes": pa.array([hashes[late[a:b]].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})

    windows = dealt.groupBy("_part").cogroup(anchors.groupBy("part")).applyInArrow(
        extend, "to int, part int, hashes binary, ids binary, begins binary")
    earlier = keep(windows.groupBy("to").applyInArrow(compare, "part int, hashes binary"), "earlier-windows")

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The texts without the windows that occur earlier, in this part or another."""
        if not texts.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
        words, order, runs, hashes = _windows(texts, size)
        elsewhere = np.unique(np.concatenate([np.frombuffer(h, "<u8") for h in answers["hashes"].to_pylist()])) \
            if answers.num_rows else np.zeros(0, np.uint64)
        drop = runs[~_firsts(hashes) | is_in(hashes, elsewhere)]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, drop, 1)
        np.add.at(change, drop + size, -1)
        stays = np.cumsum(change[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(stays)])
        kept = kept[words.first[1:]] - kept[words.first[:-1]]
        data = words.data.tobytes()
        start, end = words.start[stays].tolist(), words.end[stays].tolist()
        at, out = 0, []
        for count in kept.tolist():
            out.append(b" ".join([data[a:b] for a, b in zip(start[at:at + count], end[at:at + count])]))
            at += count
        free_memory()
        return pa.table({"doc_id": texts["doc_id"].combine_chunks().take(pa.array(order)), "n_words": words.counts,
                         "n_removed": words.counts - kept, "kept_text": pa.array(out, pa.binary()).cast(pa.string())})

    return dealt.groupBy("_part").cogroup(earlier.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")

