"""Tokens per section or field of a document, with the document encoded once as a whole.

Encoding sections one by one gives other tokens than training sees, because a
token can reach over a boundary.  Here the whole document is encoded, the byte
range of every token follows from the token's length, and ranges are joined to
the sections that they overlap.  A token that crosses a boundary is given out by
a rule:

* ``first``: to the section that holds its first byte;
* ``most``: to the section that holds most of its bytes, the earlier one if equal;
* ``split``: to each section in proportion to the bytes there.

Null and empty texts have one empty section.  Special tokens in a text are
ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelbook.llm.words import slices

RULES = ("first", "most", "split")
#: How the byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern looks back from the end of white space, which fails on very long runs; those are split off before.
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG = 50_000
_LONG_WHITE = re.compile(f"[{_WHITE}]{{{_LONG},}}")
#: Characters given to the encoder at a time; longer texts are cut before a space that follows a letter.
_PIECE = 200_000


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file of byte-level BPE ranks; by default the one in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Byte lengths of the tokens of a text."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.white = tiktoken.Encoding("white", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})
        self.length = np.zeros(max(merges.values()) + 1, np.int64)
        self.length[list(merges.values())] = [len(token) for token in merges]

    def sizes(self, text: str) -> np.ndarray:
        if len(text) < _LONG or len(text) <= _PIECE and not _LONG_WHITE.search(text):
            return self.length[self.encoding.encode_to_numpy(text)]
        begin, found = 0, []
        for run in _LONG_WHITE.finditer(text):
            # The last character of white space belongs to what follows.
            end = run.end() - (run.end() < len(text))
            found += [self.encoding.encode_to_numpy(p) for p in _pieces(text[begin:run.start()])]
            found.append(self.white.encode_to_numpy(text[run.start():end]))
            begin = end
        found += [self.encoding.encode_to_numpy(p) for p in _pieces(text[begin:])]
        return self.length[np.concatenate(found)]


def _pieces(text: str) -> Iterator[str]:
    """Cuts at places where the encoder begins a new piece anyway: a space between two letters."""
    begin = 0
    while len(text) - begin > _PIECE:
        cut = begin + _PIECE
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalpha() and text[cut + 1:cut + 2].isalpha()):
            cut += 1
        yield text[begin:cut]
        begin = cut
    if begin < len(text):
        yield text[begin:]


def allocate(sizes: np.ndarray, ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many tokens reach from the section into the next.

    ``sizes`` are the tokens' byte lengths in order; ``ends`` are the
    sections' ends in bytes, rising, the last one the end of the text.
    """
    stop = np.cumsum(sizes)
    start = stop - sizes
    first = np.searchsorted(ends, start, "right")
    last = np.searchsorted(ends, stop - 1, "right")
    crossing = np.flatnonzero(last > first)
    reach = np.bincount(first[crossing], minlength=len(ends))
    if rule == "first" or not len(crossing):
        return np.bincount(first, minlength=len(ends)).astype(float), reach
    inside = np.ones(len(sizes), bool)
    inside[crossing] = False
    out = np.bincount(first[inside], minlength=len(ends)).astype(float)
    for t in crossing:
        cuts = np.concatenate([[start[t]], ends[first[t]:last[t]], [stop[t]]])
        shares = np.diff(cuts) / sizes[t]
        if rule == "split":
            out[first[t]:last[t] + 1] += shares
        else:
            out[first[t] + shares.argmax()] += 1
    return out, reach


def count_tokens(docs: DataFrame, ranks: bytes, rule: str = "first", fields: Sequence[str] = ()) -> DataFrame:
    """One row per section: ``doc_id, section, n_bytes, n_tokens, n_crossing``.

    Sections are the lines of ``text``, each with its line feed.  With
    ``fields``, they are those columns instead, put together with a line feed
    between them and encoded as one text.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; one of {', '.join(RULES)}")
    if fields:
        texts = [F.concat(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit("\n" if c != fields[-1] else ""))
                 for c in fields]
        given = docs.select("doc_id", F.concat(*texts).alias("text"),
                            F.array(*[F.octet_length(t).cast("long") for t in texts]).alias("sizes"))
    else:
        given = docs.select("doc_id", "text", F.lit(None).cast("array<long>").alias("sizes"))
    key = given.schema["doc_id"]
    schema = StructType([key, *StructType.fromDDL(
        "section long, n_bytes long, n_tokens double, n_crossing long")])
    arrow = to_arrow_schema(schema)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                rows, sections, spans, tokens, crossing = [], [], [], [], []
                for i, (text, sizes) in enumerate(zip(part["text"].to_pylist(), part["sizes"].to_pylist())):
                    text = text or ""
                    if sizes is None:
                        line_feeds = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 10) + 1
                        ends = np.unique(np.append(line_feeds, len(text.encode())))
                    else:
                        ends = np.cumsum(sizes)
                    counts, reach = allocate(encoder.sizes(text), ends, rule)
                    rows.append(np.full(len(ends), i))
                    sections.append(np.arange(len(ends)))
                    spans.append(np.diff(ends, prepend=0))
                    tokens.append(counts)
                    crossing.append(reach)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(np.concatenate(rows))),
                    *[pa.array(np.concatenate(x)).cast(f.type) for x, f in zip(
                        (sections, spans, tokens, crossing), list(arrow)[1:])]], schema=arrow)

    return given.mapInArrow(run, schema)
