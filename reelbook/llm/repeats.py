"""Which runs of words occur more than once in a corpus, told to the documents that hold them.

Documents are dealt over parts of a bounded size, and so are the runs' hashes.
Each task first settles what repeats among its own texts, and then asks once for
every other distinct run.  A run that half the corpus shares therefore costs one
question per task, not one per document, and no task ever holds all its places.

An answer is a superset: it holds every repeated run of the part's documents and,
very rarely, one that only looks repeated.  Callers verify what they find.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import keep
from reelbook.llm.words import free_memory, slices

#: Text bytes of the documents in one part.
PART_BYTES = 8 << 20
#: Runs seen so often are reported as frequent.
FREQUENT = 8

_LOW = np.uint64((1 << 40) - 1)
_SHIFT = np.uint64(40)


def deal_out(docs: DataFrame, part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """``docs`` with ``_part``, and the number of parts, which grows with the text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(max(8, math.ceil(total / part_bytes)), 1 << 23)
    return docs.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")), parts


def run_keys(hashes: np.ndarray, parts: int) -> np.ndarray:
    """64-bit keys of hashes: the part that keeps count of the run, then 40 bits of its hash."""
    return ((hashes >> _SHIFT) % np.uint64(parts)) << _SHIFT | (hashes & _LOW)


def pack(keys: np.ndarray) -> bytes:
    """The low 40 bits of each key."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.reshape(-1).view("<u8")


def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and where each begins (and the end)."""
    begins = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    return values[begins], np.append(begins, len(values))


def _rows(kind: int, to: np.ndarray, part: np.ndarray, keys: np.ndarray, times: np.ndarray) -> Iterator[tuple]:
    """One row for each receiver, with its keys, the parts they come from and how often they were seen."""
    order = np.lexsort((part, to))
    to, part, keys, times = to[order], part[order], keys[order], times[order]
    who, at = groups(to)
    for receiver, a, b in zip(who.tolist(), at[:-1], at[1:]):
        yield (kind, receiver, part[a:b].astype("<i4").tobytes(), pack(keys[a:b]),
               np.minimum(times[a:b], 255).astype(np.uint8).tobytes())


def repeated_runs(docs: DataFrame, parts: int, find: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
                  across: bool) -> DataFrame:
    """``part, keys, times``: packed keys of the runs in that part's documents that occur more than once.

    ``docs`` comes from ``deal_out``.  ``find`` gives, for an array of texts,
    the position of the text, the hash and a flag for each run.  A run is
    reported if it occurs twice and somewhere with its flag set; with
    ``across``, only if it occurs in two texts.  Rows with part -1 hold the
    keys seen ``FREQUENT`` times or more, each once, with the count in
    ``times``.
    """
    wire = pa.schema([("kind", pa.int32()), ("to", pa.int32()), ("part", pa.binary()), ("keys", pa.binary()),
                      ("times", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch):
                owner, hashes, flags = find(texts["text"])
                home = texts["_part"].to_numpy()[owner]
                keys = run_keys(hashes, parts)
                order = np.argsort(keys, kind="stable")
                keys, owner, home, flags = keys[order], owner[order], home[order], flags[order]
                distinct, at = groups(keys)
                if not len(distinct):
                    continue
                times = np.diff(at)
                twice = owner[at[1:] - 1] != owner[at[:-1]] if across else times > 1
                flagged = np.logical_or.reduceat(flags, at[:-1])
                counter = (distinct >> _SHIFT).astype(np.int32)
                # The count goes to the run's own part, with the flag in the lowest bit.
                seen = np.minimum(times, 127) * 2 + flagged
                rows = list(_rows(0, counter, home[at[:-1]], distinct, seen))
                # Runs repeated here are known to be repeated for every part that holds them.
                own = np.flatnonzero(np.repeat(twice, times))
                own = own[np.argsort(home[own], kind="stable")]
                holders, ends = groups(home[own])
                for part, a, b in zip(holders.tolist(), ends[:-1], ends[1:]):
                    rows.append((1, part, b"", groups(keys[own[a:b]])[0].tobytes(), b""))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), wire)], schema=wire)
        free_memory()

    def answer(table: pa.Table) -> pa.Table:
        kind, to = table["kind"][0].as_py(), table["to"][0].as_py()
        if kind == 1:
            keys = np.unique(np.concatenate([np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]))
            return pa.table({"part": pa.array([to], pa.int32()), "keys": pa.array([keys.tobytes()]),
                             "times": pa.array([b""])})
        keys = np.concatenate([unpack(k) for k in table["keys"].to_pylist()])
        home = np.concatenate([np.frombuffer(p, "<i4") for p in table["part"].to_pylist()])
        seen = np.concatenate([np.frombuffer(t, np.uint8) for t in table["times"].to_pylist()])
        order = np.argsort(keys, kind="stable")
        keys, home, seen = keys[order] | np.uint64(to) << _SHIFT, home[order], seen[order]
        distinct, at = groups(keys)
        flagged = np.bitwise_or.reduceat(seen & 1, at[:-1]) > 0
        hit = np.repeat((np.diff(at) > 1) & flagged, np.diff(at))
        total = np.add.reduceat(seen >> 1, at[:-1], dtype=np.int64)
        often = total >= FREQUENT
        out = [(-1, distinct[often].tobytes(), total[often].astype("<i8").tobytes())] if often.any() else []
        order = np.argsort(home[hit], kind="stable")
        who, at = groups(home[hit][order])
        out += [(int(p), keys[hit][order[a:b]].tobytes(), b"") for p, a, b in zip(who, at[:-1], at[1:])]
        del keys, home, seen, order, hit
        free_memory()
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"part": pa.array(columns[0], pa.int32()), "keys": pa.array(columns[1], pa.binary()),
                         "times": pa.array(columns[2], pa.binary())})

    asked = docs.select("_part", "text").mapInArrow(ask, "kind int, to int, part binary, keys binary, times binary")
    answers = asked.groupBy("kind", "to").applyInArrow(answer, "part int, keys binary, times binary")
    return keep(answers, "repeated-runs")


def held_keys(answers: pa.Table) -> np.ndarray:
    """All keys of a part's answers, sorted."""
    if not answers.num_rows:
        return np.zeros(0, np.uint64)
    return np.unique(np.concatenate([np.frombuffer(k, "<u8") for k in answers["keys"].to_pylist()]))


def is_in(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
