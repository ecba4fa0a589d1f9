"""Toxicity of texts, judged by their nearest labelled examples.

Texts are vectors of TF-IDF weights and near when their cosine is high.  The terms are
words and beginnings of words that stand in toxic examples more often than chance can
explain, so that ordinary vocabulary does not decide what is near.  A text's nearest
examples vote with weights that fall with distance, and the share of votes is calibrated
on the examples themselves, each judged by the others.

The nearest examples are exact.  They are found in an inverted index whose examples are
dealt into blocks.  For each term and block the index knows the largest weight, so the best
possible cosine of a block is known before it is opened, and a block is only opened if
that could change the result.

A null or empty text, and any text without known terms, gets the share of toxic examples
among those without terms.  Without any example every score is 0.  Examples without a text
or label are left out.  Equally near examples are taken in the order of their ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import add_columns, keep
from reelbook.llm.words import ALPHANUMERIC, find_words, free_memory, hash_ranges, mix, slices

#: Most labelled examples to learn from, chosen by a hash of their ids.
MAX_EXAMPLES = 20_000
#: Most terms, those that chance explains least.
MAX_TERMS = 5_000
#: Bytes of a word's beginning that is a term of its own.
BEGINNING = 5
#: Examples that vote, and examples in a block of the index.
VOTERS, BLOCK = 15, 64
#: Cosines are compared in steps of this size, so that rounding errors don't order equal ones.
STEP = 1e-6
#: Different vectors whose result a task remembers.
REMEMBERED = 50_000


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of each term, repeats included."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    longer = np.flatnonzero(words.end - words.start > BEGINNING)
    begins = mix(~hash_ranges(words.data, words.start[longer], words.start[longer] + BEGINNING))
    owner = words.text_of
    return np.concatenate([owner, owner[longer]]), np.concatenate([words.hashes, begins])


def _places(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each ``low`` up to its ``high``, one range after the other."""
    size = high - low
    return np.arange(int(size.sum())) + np.repeat(low - np.cumsum(size) + size, size)


@dataclass
class Examples:
    """The terms in rising order with their weights, and the block index over the examples' vectors."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: Entries of the vectors, ordered by block and term, and where each block's term begins.
    example: np.ndarray
    weight: np.ndarray
    begin: np.ndarray
    #: Largest weight by term and block.
    largest: np.ndarray
    without_terms: float
    votes: np.ndarray
    shares: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text's known terms: the text, the term's number and the weight; the vectors have length 1."""
        owner, term = text_terms(texts)
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        number = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[number] == term
        both, times = np.unique(owner[known] * len(self.terms) + number[known], return_counts=True)
        owner, number = both // len(self.terms), both % len(self.terms)
        weight = (1 + np.log(times)) * self.idf[number]
        return owner, number, weight / np.sqrt(np.bincount(owner, weight ** 2, len(texts)))[owner]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, without number ``but``, and their cosines."""
        bounds = weights @ self.largest[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        found, cosines, opened, many = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while opened < len(order) and (len(found) < VOTERS or bounds[order[opened]] >= cosines[-1] - STEP):
            at = order[opened:opened + many, None] * len(self.terms) + terms
            low, high = self.begin[at].ravel(), self.begin[at + 1].ravel()
            entries = _places(low, high)
            held, which = np.unique(self.example[entries], return_inverse=True)
            sums = np.bincount(which, self.weight[entries] * np.repeat(np.tile(weights, len(at)), high - low))
            held, sums = held[held != but], sums[held != but]
            found, cosines = np.concatenate([found, held]), np.concatenate([cosines, np.round(sums / STEP) * STEP])
            best = np.lexsort((self.ids[found], -cosines))[:VOTERS]
            found, cosines = found[best], cosines[best]
            opened, many = opened + many, many * 2
        return found, cosines

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the nearest examples' votes."""
        if not len(found):
            return self.without_terms
        votes = 1 / (1.05 - cosines)
        return float((votes * self.toxic[found]).sum() / votes.sum())

    def calibrated(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.shares)) if len(self.votes) else vote


def _rising(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the labels by value: neighbouring groups are merged while they fall."""
    groups = []
    for value in np.unique(values):
        own = labels[values == value]
        groups.append([value, value, float(own.sum()), len(own)])
        while len(groups) > 1 and groups[-2][2] * groups[-1][3] >= groups[-1][2] * groups[-2][3]:
            _, high, total, count = groups.pop()
            groups[-1][1:] = [high, groups[-1][2] + total, groups[-1][3] + count]
    ends = [(x, total / count) for low, high, total, count in groups for x in sorted({low, high})]
    return np.array([x for x, _ in ends]), np.array([y for _, y in ends])


def _pick_terms(examples: DataFrame, count: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Terms that toxic examples have more often than chance explains, in rising order, and how many examples have each."""

    def count_terms(batches):
        for batch in batches:
            for part in slices(batch):
                owner, term = text_terms(part["text"])
                order = np.lexsort((owner, term))
                owner, term = owner[order], term[order]
                new = np.ones(len(term), bool)
                new[1:] = (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])
                owner, term = owner[new], term[new]
                label = part["toxic"].to_numpy(zero_copy_only=False)[owner]
                first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_pydict({
                    "term": term[first].view("<i8"), "n": np.diff(np.append(first, len(term))),
                    "n_toxic": np.add.reduceat(label, first) if len(first) else first})
        free_memory()

    counts = keep(examples.mapInArrow(count_terms, "term long, n long, n_toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")), "term-counts")
    usual = F.col("n") * (toxic / count)
    # Minus the log of a bound on the chance of so many toxic ones or more (Chernoff).
    surprise = F.col("n_toxic") * F.log(F.col("n_toxic") / usual) - F.col("n_toxic") + usual
    picked = (counts.where((F.col("n_toxic") > usual) & (surprise > math.log(max(counts.count(), 1))))
              .orderBy(surprise.desc(), "term").limit(MAX_TERMS).toArrow())
    terms, n = picked["term"].to_numpy().astype(np.int64).view(np.uint64), picked["n"].to_numpy()
    order = np.argsort(terms)
    return terms[order], n[order]


def learn_examples(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> Examples:
    """Index at most ``most`` labelled rows: ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``."""
    chosen = labels.where("doc_id is not null and toxic is not null").select(
        "doc_id", F.col("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    examples = keep(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    count, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms, held = _pick_terms(examples, count, toxic) if toxic else (np.zeros(0, np.uint64), np.zeros(0))
    idf = np.log((count + 1) / (held + 1)) + 1
    none = np.zeros(0)
    model = Examples(terms, idf, none, none, none, none, none, none, 0.0, none, none)

    def describe(part: pa.RecordBatch) -> dict:
        owner, number, weight = model.vectors(part["text"])
        cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
        return {"numbers": [number[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                "weights": [weight[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]}

    # At most MAX_EXAMPLES rows, each with some of the few terms.
    rows = add_columns(examples, "numbers binary, weights binary", describe, drop=("text",)).toArrow().sort_by("doc_id")
    ids, toxic = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy()
    numbers = [np.frombuffer(x, np.int64) for x in rows["numbers"].to_pylist()]
    weights = [np.frombuffer(x, np.float64) for x in rows["weights"].to_pylist()]
    empty = np.array([not len(x) for x in numbers], bool)
    model.without_terms = float(toxic[empty].mean()) if empty.any() else 0.0
    # Examples with the same heaviest term share blocks, so that a block's largest weights say much about it.
    filled = sorted(np.flatnonzero(~empty).tolist(), key=lambda i: (int(numbers[i][np.argmax(weights[i])]), i))
    model.ids, model.toxic = ids[filled], toxic[filled]
    _index(model, [numbers[i] for i in filled], [weights[i] for i in filled])
    votes = np.array([model.vote(*model.nearest(numbers[i], weights[i], but=k)) for k, i in enumerate(filled)])
    model.votes, model.shares = _rising(np.round(votes, 3), model.toxic)
    return model


def _index(model: Examples, numbers: list[np.ndarray], weights: list[np.ndarray]) -> None:
    terms, blocks = len(model.terms), -(-len(numbers) // BLOCK)
    example = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers])
    number, weight = (np.concatenate([np.zeros(0, kind), *x]) for kind, x in ((np.int64, numbers), (np.float64, weights)))
    place = example // BLOCK * terms + number
    order = np.argsort(place, kind="stable")
    model.example, model.weight = example[order], weight[order]
    model.begin = np.searchsorted(place[order], np.arange(blocks * terms + 1))
    model.largest = np.zeros((terms, blocks))
    np.maximum.at(model.largest, (number, example // BLOCK), weight)


def score_texts(docs: DataFrame, model: Examples) -> DataFrame:
    """``docs`` without ``text``, with ``score`` (0 to 1) and ``evidence``, the ids of the three nearest examples."""
    remembered: dict[bytes, tuple[float, list[int]]] = {}

    def judge(terms: np.ndarray, weights: np.ndarray) -> tuple[float, list[int]]:
        found, cosines = model.nearest(terms, weights)
        return model.calibrated(model.vote(found, cosines)), model.ids[found[:3]].tolist()

    def compute(part: pa.RecordBatch) -> dict:
        owner, number, weight = model.vectors(part["text"])
        cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
        scores, evidence = [], []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if a == b:
                result = model.without_terms, []
            else:
                key = number[a:b].tobytes() + weight[a:b].tobytes()
                if key not in remembered:
                    if len(remembered) >= REMEMBERED:
                        remembered.clear()
                    remembered[key] = judge(number[a:b], weight[a:b])
                result = remembered[key]
            scores.append(result[0]), evidence.append(result[1])
        return {"score": scores, "evidence": evidence}

    return add_columns(docs, "score double, evidence array<long>", compute, drop=("text",))
