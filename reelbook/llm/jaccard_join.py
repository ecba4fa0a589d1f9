"""Exact n-gram Jaccard join, reported as groups of linked documents.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Candidates come from prefix filtering: under any
fixed order of all shingles, two such sets share a shingle among the first few of
each.  Several orders are used:

* every order puts shingles that only one document has first, then the others, then
  the most frequent ones.  Unshared shingles can match nothing, so most documents
  drop out at once;
* the first order proposes candidates, and a candidate pair is compared in full only
  if it also shares a prefix shingle under each of the other orders.

Equal sets are one node from the start.  A shingle whose prefix bucket is large is
not expanded into pairs: a few members are compared with all others, which joins most
of a group of copies.  Members that are still apart are then compared block by block,
so no link between two groups is missed and no list of pairs is ever made.

Null and empty texts have no shingles and link with nothing.  A text with fewer
than five words is one shingle.  Rows without an id link with nothing.  Rows with
equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import keep
from reelbook.llm.repeats import deal_out, held_keys, is_in, repeated_runs, run_keys
from reelbook.llm.words import SPACED, find_words, free_memory, mix, slices, text_windows
from reelbook.operators.components import connected_components

SHINGLE = 5
#: Similarity in hundredths: 100 * shared >= PERCENT * all.
PERCENT = 75
#: Frequent shingles that every task knows, so that they come last in every order.
KNOWN_FREQUENT = 1_000_000
#: Orders under which a pair must share a prefix shingle.
ORDERS = 3
#: Buckets up to this size are compared pair by pair at once; larger ones by pivots first.
SMALL_BUCKET = 12
PIVOTS = 4
#: Nodes in a block when what is left of large buckets is compared.
BLOCK = 256


def _shingles(size: int):
    def find(texts: pa.Array):
        owner, hashes = text_windows(find_words(texts, SPACED, lower=True), size)
        return owner, hashes, np.ones(len(hashes), bool)

    return find


def prefix_length(count, percent: int = PERCENT):
    """How many of the first shingles of a set of ``count`` must hold one of any similar set."""
    return count - (count * percent + 99) // 100 + 1


def shingle_sets(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, digest, shared, late`` per row of ``docs``.

    ``shared`` holds the shingles that other documents have too, in rising
    order, and ``late`` says which are frequent.  Both are null if the set
    has too few shared shingles to be similar to any other.
    """
    dealt, parts = deal_out(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    answers = repeated_runs(dealt, parts, _shingles(size), across=True)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for keys, times in zip(b["keys"].to_pylist(), b["times"].to_pylist()):
                yield pa.RecordBatch.from_pydict({"key": np.frombuffer(keys, "<i8"), "times": np.frombuffer(times, "<i8")})

    top = answers.where("part < 0").mapInArrow(counted, "key long, times long").orderBy(
        F.desc("times"), "key").limit(KNOWN_FREQUENT).toArrow()
    frequent = docs.sparkSession.sparkContext.broadcast(np.sort(top["key"].to_numpy().astype(np.uint64)))

    kept = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                      ("shared", pa.binary()), ("late", pa.binary())])

    def build(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = held_keys(found)
        out = pa.Table.from_batches([describe(b, known) for b in slices(texts)], kept)
        free_memory()
        return out

    def describe(texts: pa.Table, known: np.ndarray) -> pa.RecordBatch:
        owner, hashes = text_windows(find_words(texts["text"].combine_chunks(), SPACED, lower=True), size)
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        owner, hashes = owner[new], hashes[new]
        keys = run_keys(hashes, parts)
        twice, last = is_in(keys, known), is_in(keys, frequent.value)
        at = np.searchsorted(owner, np.arange(texts.num_rows + 1))
        digests, shared, late = [], [], []
        for a, b in zip(at[:-1], at[1:]):
            own = twice[a:b]
            if a == b or own.sum() <= b - a - prefix_length(b - a, percent):
                digests.append(None), shared.append(None), late.append(None)
            else:
                digests.append(xxhash.xxh3_128_digest(hashes[a:b].tobytes()))
                shared.append(hashes[a:b][own].tobytes())
                late.append(last[a:b][own].tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip((texts["doc_id"].combine_chunks(), np.diff(at), digests, shared, late), kept)],
            schema=kept)

    return dealt.groupBy("_part").cogroup(answers.where("part >= 0").groupBy("part")).applyInArrow(
        build, "doc_id long, n_shingles long, digest binary, shared binary, late binary")


def _prefix(count: int, shared: np.ndarray, late: np.ndarray, order: int, percent: int) -> np.ndarray:
    """Shared shingles among the first of a set under one of the orders."""
    room = prefix_length(count, percent) - (count - len(shared))
    if room >= len(shared):
        return shared
    ranks = mix(shared + np.uint64(order)) >> np.uint64(1) | late.astype(np.uint64) << np.uint64(63)
    return shared[np.argpartition(ranks, room - 1)[:room]]


def prefix_rows(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``shingle, node, size``: the prefix of each set under the first order."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for node, count, shared, late in zip(*(b[c].to_pylist() for c in ("node", "n_shingles", "shared", "late"))):
                first = _prefix(count, np.frombuffer(shared, "<u8"), np.frombuffer(late, bool), 0, percent)
                yield pa.RecordBatch.from_pydict({
                    "shingle": first.view("<i8"), "node": np.full(len(first), node), "size": np.full(len(first), count)})

    return sets.select("node", "n_shingles", "shared", "late").mapInArrow(emit, "shingle long, node long, size long")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs ``src, dst`` whose sets are similar enough."""
    columns = ("n_shingles", "shared", "late")
    for side in ("src", "dst"):
        own = sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])
        pairs = pairs.join(own, side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            linked = []
            for n, x, xl, m, y, yl in zip(*(b[f"{s}_{c}"].to_pylist() for s in ("src", "dst") for c in columns)):
                x, y = np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")
                xl, yl = np.frombuffer(xl, bool), np.frombuffer(yl, bool)
                near = all(np.isin(_prefix(n, x, xl, k, percent), _prefix(m, y, yl, k, percent)).any()
                           for k in range(1, ORDERS))
                both = len(np.intersect1d(x, y, assume_unique=True)) if near else 0
                linked.append(100 * both >= percent * (n + m - both))
            yield b.select(["src", "dst"]).filter(pa.array(linked, pa.bool_()))
        free_memory()

    return pairs.mapInArrow(compare, "src long, dst long")


def _candidates(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs to compare first: all of small buckets, and a few pivots with all members of large ones.

    ``rows`` has ``shingle, node, size, members``.  Sets of too different
    sizes cannot be similar.
    """
    small, large = (rows.where(F.col("members") <= SMALL_BUCKET), rows.where(F.col("members") > SMALL_BUCKET))
    pivots = large.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min_by(F.struct("node", "size"), F.xxhash64("node", F.lit(k))) for k in range(PIVOTS)])).alias("pivots"))
    pivots = pivots.select("shingle", F.explode("pivots").alias("p")).select("shingle", "p.node", "p.size")

    def others(df: DataFrame) -> DataFrame:
        return df.select("shingle", F.col("node").alias("other"), F.col("size").alias("other_size"))

    pairs = (small.join(others(small), "shingle").where(F.col("node") < F.col("other"))
             .unionByName(large.join(others(pivots), "shingle").where(F.col("node") != F.col("other"))))
    near = 100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size")
    return pairs.where(near).select(
        F.least("node", "other").alias("src"), F.greatest("node", "other").alias("dst")).distinct()


def _link_blocks(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``src, dst`` between different labels in large buckets, none missed.

    ``rows`` has ``shingle, node, label``.  Nodes that share such buckets form
    a cluster, which is cut into blocks of ``BLOCK`` nodes; a task compares
    two blocks at a time.  Blocks of one and the same label are not compared.
    """
    hubs = rows.groupBy("shingle").agg(F.min("node").alias("dst"))
    shared = rows.join(hubs, "shingle").select(F.col("node").alias("src"), "dst").distinct()
    clusters = connected_components(rows.select("node").distinct(), shared)
    nodes = rows.select("node", "label").distinct().join(clusters.withColumnRenamed("component", "cluster"), "node")
    sizes = nodes.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    # Small labels of a cluster are pooled.
    sizes = sizes.withColumn("own", F.when(F.col("n") >= BLOCK, F.col("label")))
    pools = sizes.groupBy("cluster", "own").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    sided = nodes.join(sizes.select("cluster", "label", "own"), ["cluster", "label"])
    counted = pools.select(F.col("cluster").alias("_c"), F.col("own").alias("_o"), "blocks")
    placed = keep(sided.join(counted, (F.col("cluster") == F.col("_c")) & F.col("own").eqNullSafe(F.col("_o")))
                  .withColumn("block", F.xxhash64("own", F.pmod(F.xxhash64("node"), F.col("blocks"))))
                  .select("cluster", "own", "block", "node", "label"), "cluster-blocks")
    blocks = placed.select("cluster", "own", "block").distinct()
    second = blocks.select("cluster", F.col("own").alias("own2"), F.col("block").alias("block2"))
    tasks = blocks.join(second, "cluster").where(
        (F.col("block") <= F.col("block2")) & ~F.coalesce(F.col("own") == F.col("own2"), F.lit(False)))
    tasks = tasks.select("cluster", F.struct("cluster", "block", "block2").alias("task"),
                         F.explode(F.array_distinct(F.array("block", "block2"))).alias("block"))
    held = (placed.select("cluster", "block", "node", "label").join(sets.select("node", "n_shingles", "shared"), "node")
            .join(tasks, ["cluster", "block"]).select(F.xxhash64("task").alias("task"), "node", "label", "n_shingles", "shared"))

    def compare(table: pa.Table) -> pa.Table:
        node, label, count = (table[c].to_numpy() for c in ("node", "label", "n_shingles"))
        held = [np.frombuffer(x, "<u8") for x in table["shared"].to_pylist()]
        row = np.repeat(np.arange(len(held)), [len(x) for x in held])
        shingles, column, times = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
        both = np.zeros((len(held), len(held)), np.float32)
        for begin in range(0, int((times > 1).sum()), 4096):
            now = (column >= begin) & (column < begin + 4096)
            grid = np.zeros((len(held), 4096), np.float32)
            grid[row[now], column[now] - begin] = 1
            both += grid @ grid.T
        # Counts are exact in 32 bits, a hundred times as much may not be.
        both = both.astype(np.float64)
        linked = (100 * both >= percent * (count[:, None] + count[None, :] - both)) & (label[:, None] < label[None, :])
        found, group = [], dict(zip(label.tolist(), label.tolist()))

        def top(x: int) -> int:
            while group[x] != x:
                x = group[x]
            return x

        for i, k in np.argwhere(linked).tolist():
            a, b = top(int(label[i])), top(int(label[k]))
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((int(node[i]), int(node[k])))
        return pa.table({"src": pa.array([x for x, _ in found], pa.int64()), "dst": pa.array([x for _, x in found], pa.int64())})

    return held.groupBy("task").applyInArrow(compare, "src long, dst long")


def link_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node, component`` of every node that links with another.  ``sets`` has one row per distinct set."""
    rows = keep(prefix_rows(sets, percent), "prefix-shingles")
    buckets = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = keep(rows.join(buckets, "shingle"), "prefix-buckets")
    links = keep(similar_pairs(keep(_candidates(rows, percent), "candidate-pairs"), sets, percent), "similar-pairs")
    labels = connected_components(links.select(F.col("src").alias("node")), links)

    labelled = rows.where(F.col("members") > SMALL_BUCKET).join(labels, "node", "left").select(
        "shingle", "node", F.coalesce("component", "node").alias("label"))
    mixed = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    opened = keep(labelled.join(mixed.select("shingle"), "shingle"), "open-buckets")
    if opened.isEmpty():
        return labels
    links = links.unionByName(keep(_link_blocks(opened, sets, percent), "similar-blocks"))
    return connected_components(links.select(F.col("src").alias("node")), links)


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row; the component is the smallest id reachable by links."""
    sets = keep(shingle_sets(docs, size, percent), "shingle-sets")
    able = sets.where(F.col("shared").isNotNull() & F.col("doc_id").isNotNull())
    classes = keep(able.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = keep(able.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"])
                 .select(F.col("doc_id").alias("node"), "n_shingles", "shared", "late").dropDuplicates(["node"]), "set-nodes")
    components = keep(classes.join(link_sets(nodes, percent), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id")), "set-components")
    return sets.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest")).join(
        components, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id stays."""
    grouped = near_duplicate_groups(docs)
    gone = keep(grouped.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct(), "near-duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
