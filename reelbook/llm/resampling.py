"""Importance resampling: draws documents that look like a target text collection.

Runs of one and two words are hashed to a fixed number of buckets.  A bucket's gain
says how much more of the target's runs than of the corpus' runs fall into it.  A
document's weight is the mean gain of its runs, and documents are drawn without
replacement by adding Gumbel noise to the weights and taking the highest scores.

Within a batch, equal runs are found with an open-addressed table over xxhash64 keys;
an entry counts as equal only if its bytes are.  So each different run is looked at once,
and all its places take their gain from its slot.

Null and empty texts have no runs and weight 0.  Texts with fewer than ``MIN_WORDS`` words
are weighted but never drawn, and neither are rows without an id.  Equal scores go to the
smaller id.  Repeated rows are drawn independently of their number.  An empty target
or corpus counts as one that has no runs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelbook.llm.frames import add_columns, keep
from reelbook.llm.words import ALPHANUMERIC, Words, find_words, free_memory, slices

#: Most words in a run, and buckets that runs are hashed to.
LONGEST = 2
BUCKETS = 10_000
#: Fewest words of a document that can be drawn.
MIN_WORDS = 20
#: Documents drawn, in hundredths.
PERCENT = 25
SEED = 7
#: Bytes of text that one table serves; small tables stay in the processor's cache.
TABLE_BYTES = 256 << 10

# The multipliers of xxhash64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxhash64(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """xxhash64 of many byte ranges; those of 32 bytes and more are hashed one by one."""
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    fours = np.ndarray((len(data) + 1,), "<u4", padded, strides=(1,))
    out = _P5 + size.astype(np.uint64)
    at = start.copy()
    left = np.flatnonzero((size >= 8) & (size < 32))
    while len(left):
        lane = _turn(eights[at[left]] * _P2, 31) * _P1
        out[left] = _turn(out[left] ^ lane, 27) * _P1 + _P4
        at[left] += 8
        left = left[end[left] - at[left] >= 8]
    left = np.flatnonzero((end - at >= 4) & (size < 32))
    out[left] = _turn(out[left] ^ (fours[at[left]].astype(np.uint64) * _P1), 23) * _P2 + _P3
    at[left] += 4
    left = np.flatnonzero((end > at) & (size < 32))
    while len(left):
        out[left] = _turn(out[left] ^ (padded[at[left]].astype(np.uint64) * _P5), 11) * _P1
        at[left] += 1
        left = left[end[left] > at[left]]
    out ^= out >> np.uint64(33)
    out *= _P2
    out ^= out >> np.uint64(29)
    out *= _P3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(size >= 32):
        out[i] = xxhash.xxh64_intdigest(data[start[i]:end[i]].data)
    return out


#: What each value of a byte adds to a CRC-32.
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = (_CRC >> np.uint32(1)) ^ (_CRC & np.uint32(1)) * np.uint32(0xEDB88320)


def crc32(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of many byte ranges; those of 64 bytes and more are taken one by one."""
    out = np.full(len(start), 0xFFFFFFFF, np.uint32)
    short = np.flatnonzero(end - start < 64)
    # The longest first, so that those with a byte left are always at the front.
    short = short[np.argsort((64 - end[short] + start[short]).astype(np.uint8), kind="stable")]
    at, size, sums = start[short], (end - start)[short], out[short]
    for k in range(int(size[0]) if len(size) else 0):
        n = np.searchsorted(-size, -k)
        sums[:n] = _CRC[(sums[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (sums[:n] >> np.uint32(8))
    out[short] = ~sums
    for i in np.flatnonzero(end - start >= 64):
        out[i] = zlib.crc32(data[start[i]:end[i]].data)
    return out


def _equal_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the ranges of ``size`` bytes at ``a`` and at ``b`` are equal."""
    eights = np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    equal = np.ones(len(a), bool)
    left, offset = np.flatnonzero(a != b), 0
    while len(left):
        rest = np.minimum(size[left] - offset, 8).astype(np.uint64)
        kept = np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - rest) * np.uint64(8))
        equal[left] = ((eights[a[left] + offset] ^ eights[b[left] + offset]) & kept) == 0
        offset += 8
        left = left[equal[left] & (size[left] > offset)]
    return equal


def intern_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each byte range in an open-addressed table, and for each slot the first range there (or -1)."""
    keys, size = xxhash64(data, start, end), end - start
    room = 1 << (2 * len(keys) + 1).bit_length()
    table = np.full(room, -1, np.int64)
    slots = (keys & np.uint64(room - 1)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        at = slots[left]
        free = table[at] < 0
        table[at[free]] = left[free]
        owner = table[at]
        same = (keys[owner] == keys[left]) & (size[owner] == size[left])
        same[same] = _equal_bytes(data, start[owner[same]], start[left[same]], size[left[same]])
        left = left[~same]
        slots[left] = (slots[left] + 1) & (room - 1)
    return slots, table


def word_runs(words: Words, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of up to ``longest`` words: their bytes with one space between words, start, end and text."""
    data, kept, owner = words.data.copy(), ALPHANUMERIC[words.data], words.text_of
    # The first byte after a word becomes the space, unless the text ends there.
    spaces = words.end[words.end < words.at[1:][owner]]
    data[spaces], kept[spaces] = 0x20, True
    place = np.cumsum(kept)
    begin, stop = place[words.start] - 1, place[words.end - 1]
    starts, ends, owners = [begin], [stop], [owner]
    for n in range(2, longest + 1):
        first = np.flatnonzero(owner[n - 1:] == owner[:1 - n])
        starts.append(begin[first])
        ends.append(stop[first + n - 1])
        owners.append(owner[first])
    return data[kept], np.concatenate(starts), np.concatenate(ends), np.concatenate(owners)


def _run_buckets(words: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run its slot and text, and for each slot its bucket."""
    data, start, end, owner = word_runs(words, longest)
    slots, table = intern_runs(data, start, end)
    used = np.flatnonzero(table >= 0)
    bucket = np.zeros(len(table), np.int64)
    bucket[used] = crc32(data, start[table[used]], end[table[used]]) % buckets
    return slots, owner, bucket


def bucket_counts(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket.  Only these sums leave the tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, most=TABLE_BYTES):
                slots, _, bucket = _run_buckets(find_words(part["text"], ALPHANUMERIC, lower=True), longest, buckets)
                total += np.bincount(bucket, np.bincount(slots, minlength=len(bucket)), buckets).astype(np.int64)
        free_memory()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    partial = keep(docs.select("text").mapInArrow(count, "bucket long, n long"), "bucket-counts")
    found = partial.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more likely each bucket is in the target, rounded down."""
    size = len(corpus)
    whole_corpus, whole_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log(float((t + 1) * whole_corpus) / float((s + 1) * whole_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``docs`` without ``text``, with ``n_words``, ``n_features`` and ``weight``."""
    def compute(part: pa.RecordBatch) -> dict:
        words = find_words(part["text"], ALPHANUMERIC, lower=True)
        slots, owner, bucket = _run_buckets(words, longest, len(gains))
        features = np.bincount(owner, minlength=part.num_rows)
        # Sums of whole numbers below 2^53 are exact.
        total = np.bincount(owner, gains[bucket[slots]], part.num_rows).astype(np.int64)
        return {"n_words": words.counts, "n_features": features, "weight": total // np.maximum(features, 1)}

    return add_columns(docs, "n_words long, n_features long, weight long", compute, drop=("text",), most=TABLE_BYTES)


def draw(weighted: DataFrame, percent: int = PERCENT, seed: int = SEED, least: int = MIN_WORDS) -> DataFrame:
    """Add ``score`` and ``rank``; the rank counts drawn documents from the highest score down and is null for others.

    Ranks come from the number of documents per score, of which there are few, so that
    no task has to sort all documents.
    """
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
              .cast("double") + 0.5) / 4294967296.0
    scored = keep(weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).withColumn(
        "_able", (F.col("n_words") >= least) & F.col("doc_id").isNotNull()), "resampling-scores")
    levels = scored.where("_able").groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = levels.select("score", F.lit(True).alias("_able"), F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_higher"),
                           F.floor(percent * F.sum("_n").over(everything) / 100).alias("_drawn")).where("_higher < _drawn")
    place = F.col("_higher") + F.row_number().over(Window.partitionBy("score", "_able").orderBy("doc_id"))
    return scored.join(levels, ["score", "_able"], "left").select(
        *weighted.columns, "score", F.when(place <= F.col("_drawn"), place).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` (``doc_id, text``) when drawing for the texts of ``target``."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    return draw(weigh(docs.select("doc_id", "text"), gains), percent, seed)
