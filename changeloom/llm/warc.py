"""Web archives in WARC format, compressed record by record with a shared dictionary.

Each archive file starts with a skippable Zstandard frame that holds a dictionary
built from archived pages; every record after it is a frame of its own, so any
record can be read alone and short records still compress well.

Files are written by Spark's text writer and thus by its commit protocol, to any
file system that Spark can write: each frame is one value, and the "line
separator" after it is an empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.sources.sinks import materialize

DICTIONARY_MAGIC = 0x184D2A5D
#: An empty skippable frame; all its bytes are ASCII, as a separator must be.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
#: Pages sampled for the dictionary, bytes taken of each, and the dictionary's size.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 500, 8192, 65536
LEVEL = 3
DATE = "2024-01-01T00:00:00Z"

_ID_SPACE = 0x6368_616E_6765_8C6F << 64  # upper half of the record ids, a version 8 UUID
_NEGATIVE = 1 << 64  # this bit of them is cleared for ids below zero
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def record_id(page_id: int | None) -> str:
    """A record's id, from which :func:`page_of` gets the page's id back."""
    if page_id is None:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, 'no page id').urn}>"
    space = _ID_SPACE ^ _NEGATIVE if page_id < 0 else _ID_SPACE
    return f"<{uuid.UUID(int=space | 1 << 63 | (page_id & (1 << 63) - 1)).urn}>"


def page_of(record: str | None) -> int | None:
    """The page id in a record id."""
    value = uuid.UUID(record[1:-1]).int if record else 0
    if (value | _NEGATIVE) >> 64 != _ID_SPACE >> 64:
        return None
    return (value & (1 << 63) - 1) - (0 if value & _NEGATIVE else 1 << 63)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, revisit: bool) -> bytes:
    """One record: the page as an HTTP response, or only its headers if another
    record holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(first_id)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def build_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary from a sample of pages spread over the whole table;
    empty if there is too little text to train on. The sample's size is fixed."""
    n = pages.count()
    place = F.pmod(F.xxhash64("url", "page_id"), F.lit(1_000_000))
    rows = (pages.filter(place < F.lit(SAMPLE_PAGES * 1e6 / max(n, 1)))
            .select(F.substring(F.col("html").cast("binary"), 1, SAMPLE_BYTES)).collect())
    samples = [warc_record(0, None, bytes(r[0] or b""), None, False) for r in rows]
    if sum(map(len, samples)) < 10 * 1024:
        return b""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # samples too much alike or too few to train on
        return b""


def _frames(dictionary: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for r in batch.select(["page_id", "url", "html", "first_id", "revisit"]).to_pylist():
                frames.append(compressor.compress(
                    warc_record(r["page_id"], r["url"], r["html"] or b"", r["first_id"], r["revisit"])))
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})
            frames = []
    return run


def write_archives(pages: DataFrame, path: str, min_payload: int = 0) -> None:
    """Write one record per row of ``pages`` to archive files under ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Null html is an empty payload. Of pages with equal payloads of at least
    ``min_payload`` bytes the one with the lowest id is written in full, and the
    others as revisits of it. Rows that repeat that id are all written in full.

    The first page of every payload is written as a table before the full rows meet it, so
    Spark can split the rows of a payload that very many pages share.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    keyed = rows.withColumn("digest", F.sha1("html"))
    first = materialize(pages.sparkSession, keyed.groupBy("digest").agg(F.min("page_id").alias("first_id")), "first-pages")
    large = F.octet_length("html") >= min_payload
    frames = (keyed.join(first.hint("shuffle_hash"), "digest")
              .withColumn("revisit", F.coalesce(large & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False)))
              .mapInArrow(_frames(build_dictionary(pages)), "frame binary"))
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode())
     .option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def archive_records(content: bytes) -> Iterator[bytes]:
    """The records of an archive file's content, in order."""
    dictionary, at = None, 0
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC and size:
                dictionary = zstandard.ZstdCompressionDict(content[at + 8:at + 8 + size])
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        # A frame's length is known once it is decoded; feed it in growing steps.
        out, step = [], 1 << 14
        while not reader.eof:
            if at >= len(content):
                raise ValueError("the archive ends within a record")
            out.append(reader.decompress(content[at:at + step]))
            at += step
            step *= 2
        at = min(at, len(content)) - len(reader.unused_data)
        yield b"".join(out)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for record in archive_records(content.as_py()):
                warc, http, payload = parse_record(record)
                revisit = warc["WARC-Type"] == "revisit"
                rows.append({"page_id": page_of(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
                             "payload_bytes": int(http["Content-Length"]),
                             "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                             "record_type": warc["WARC-Type"], "refers_to": page_of(warc.get("WARC-Refers-To")),
                             "payload": None if revisit else payload})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                ("payload", pa.binary())]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and, for responses, the
    ``payload``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
            .mapInArrow(_parsed, "page_id long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long, payload binary"))
