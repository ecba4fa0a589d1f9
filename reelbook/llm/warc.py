"""Web archives with a compression dictionary: one ``.warc.zst`` file per task, written and read in streams.

Each file begins with a skippable frame that holds a Zstandard dictionary, built
from the file's own first records.  Every record is a frame of its own, so one
record can be read without the rest, and the dictionary makes up for what small
frames lose.

Pages with equal payloads of at least ``REVISIT_BYTES`` are stored once, at the
page with the largest id; the others are revisit records that refer to it.

Tasks write under names of their own and report them; only files that a finished
task reported are in the manifest, so a task that ran twice leaves nothing behind in
the result.

A null page is an empty payload.  A null id sorts before all others.  Of rows with
the same id and payload one holds the payload.  Line breaks in a url are
percent-encoded.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import math
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.llm.frames import keep

REVISIT_BYTES = 1000
#: Payload bytes per archive file.
ARCHIVE_BYTES = 32 << 20
#: Bytes of the first records of a file that its dictionary is built from, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
#: Longer records give several samples of this size.
SAMPLE_PIECE = 16 << 10
LEVEL = 3

#: Magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMES = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
_BREAKS = re.compile(r"[\x00-\x20\x7F]")


def _record_id(page_id, digest: str, copy: int = 0) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMES, f'{page_id}/{digest}/{copy}')}>"


def build_record(page_id, url: str | None, payload: bytes, digest: str, date: str, refers_to=None,
                 revisit: bool = False, copy: int = 0) -> bytes:
    """One WARC record.  ``digest`` is the payload's SHA-1 in hex."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_record_id(page_id, digest, copy)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append("WARC-Target-URI: " + _BREAKS.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if revisit:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, digest)}"]
        if refers_to is not None:
            head.append(f"Refers-To-Page-ID: {refers_to}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records; none if they hold too little to learn from."""
    samples = [r[i:i + SAMPLE_PIECE] for r in records for i in range(0, len(r), SAMPLE_PIECE)]
    if len(samples) < 8 or sum(map(len, samples)) < 8 * 1024:
        return None
    try:
        return zstandard.train_dictionary(
            min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples, k=256, d=8, level=LEVEL)
    except zstandard.ZstdError:
        return None


def write_archive(records: Iterator[bytes], out) -> None:
    """Write records to a binary stream as a dictionary frame and one frame per record."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(first)
    if dictionary is not None:
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
    for record in first:
        out.write(pack.compress(record))
    for record in records:
        out.write(pack.compress(record))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in a binary stream."""
    start = source.read(8)
    dictionary = None
    if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", start[4:])[0]))
        start = b""
    unpack = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(unpack.stream_reader(_Joined(start, source), read_across_frames=True), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record should begin here, not {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a record ends too early")
        yield headers, block


class _Joined(io.RawIOBase):
    """Bytes already read, then the rest of a stream."""

    def __init__(self, head: bytes, rest):
        self.head, self.rest = head, rest

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        data = self.head[:len(target)] or self.rest.read(len(target))
        self.head = self.head[len(data):] if self.head else b""
        target[:len(data)] = data
        return len(data)


def write_pages(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive ``page_id, url, html`` in ``folder``, which all executors can reach; returns the manifest ``path, records``."""
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    sizes = given.select("page_id", "digest", F.octet_length("html").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    repeated = keep(sizes.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("_n")).where("_n > 1").select("digest", "holder"), "repeated-pages")
    files = max(1, math.ceil(total / archive_bytes))
    rows = (given.join(repeated.withColumn("shared", F.lit(True)), "digest", "left")
            .repartition(files, "page_id", "digest").sortWithinPartitions("page_id", "digest"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        count, before, copy = 0, None, 0

        def records() -> Iterator[bytes]:
            nonlocal count, before, copy
            for batch in batches:
                for page_id, url, html, digest, holder, shared in zip(
                        *(batch[c] for c in ("page_id", "url", "html", "digest", "holder", "shared"))):
                    page_id, digest, holder = page_id.as_py(), digest.as_py(), holder.as_py()
                    copy = copy + 1 if before == (page_id, digest) else 0
                    before = (page_id, digest)
                    count += 1
                    revisit = bool(shared.as_py()) and (page_id != holder or copy > 0)
                    yield build_record(page_id, url.as_py(), html.as_py().encode(), digest, date, holder, revisit, copy)

        stream = records()
        first = next(stream, None)
        if first is None:
            return
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{root}/{name}") as out:
            write_archive(_chain(first, stream), out)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return keep(rows.mapInArrow(write, "path string, records long"), "archive-manifest")


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_pages(manifest: DataFrame) -> DataFrame:
    """Records of archived pages: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.

    Size and digest are those of the full payload; for a response the digest is
    computed again and must match.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: None if text is None else int(text)
        for path in (p for b in batches for p in b["path"].to_pylist()):
            store, name = pafs.FileSystem.from_uri(path)
            rows = []
            with store.open_input_stream(name) as source:
                for headers, block in read_archive(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    if headers["warc-type"] == "response" and (
                            len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"damaged record {headers['warc-record-id']} in {path}")
                    rows.append((number(headers.get("page-id")), size, digest, headers["warc-type"],
                                 number(headers.get("refers-to-page-id")), headers.get("warc-target-uri")))
                    if len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    spread = manifest.repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                                   "refers_to long, url string")
