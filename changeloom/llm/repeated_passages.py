"""Repeated passages: content-defined chunks, deduplicated by digest.

A gear hash rolls over the text's bytes, and a chunk ends wherever the hash is
the largest within :data:`REACH` bytes on both sides. Cuts depend only on nearby
bytes, so text inserted earlier does not move them, and the same passage is cut
alike in every document. Chunks average about 50 bytes.

What is compared are the shortest runs of adjacent chunks with at least
:data:`MIN_BYTES` bytes. A run is a repeat if a document with a lower id holds the
same run, or the same document holds it earlier. Common phrases thus stay, also
several in a row, unless one document held them in that order before. Any passage
of about 250 bytes or more shared by two documents contains such a run; up to some
60 bytes at either end of the passage, where cuts still depend on what surrounds
it, are left in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.texts import byte_texts

REACH = 24
MIN_BYTES = 100

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def _highest(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, the largest of the ``width`` values that end there."""
    span, top = 1, values.copy()
    while span * 2 <= width:
        top[span:] = np.maximum(top[span:], top[:-span])
        span *= 2
    if width > span:
        top[width - span:] = np.maximum(top[width - span:], top[:span - width])
    return top


def chunk_ends(text: bytes) -> list[int]:
    """End offsets of the text's chunks; the last is the text's length."""
    rolled = _GEAR[np.frombuffer(text, dtype=np.uint8)]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    if len(rolled) <= 2 * REACH:
        return [len(text)] if text else []
    top = _highest(rolled, REACH)
    inner = rolled[REACH:-REACH]
    cuts = np.flatnonzero((inner > top[REACH - 1:-REACH - 1]) & (inner >= top[2 * REACH:])) + REACH + 1
    return [*cuts.tolist(), len(text)]


def chunk_runs(text: bytes, min_bytes: int = MIN_BYTES) -> list[tuple[int, int, int]]:
    """Start, end and 64-bit digest of the shortest runs of chunks with at least
    ``min_bytes`` bytes that start or end at each cut, in order. Neighbours that are
    each long enough alone are a run as well, so the runs of a longer passage overlap."""
    bounds = np.array([0, *chunk_ends(text)])
    ends = np.searchsorted(bounds, bounds + min_bytes)
    starts = np.searchsorted(bounds, bounds - min_bytes, side="right") - 1
    long = np.diff(bounds) >= min_bytes
    runs = {(i, e) for i, e in enumerate(ends.tolist()) if e < len(bounds)}
    runs.update((s, i) for i, s in enumerate(starts.tolist()) if s >= 0)
    runs.update((i, i + 2) for i in np.flatnonzero(long[:-1] & long[1:]).tolist())
    at, view = bounds.tolist(), memoryview(text)
    return [(at[s], at[e], xxhash.xxh3_64_intdigest(view[at[s]:at[e]]) - (1 << 63)) for s, e in sorted(runs)]


def _digests(min_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({d for _, _, d in chunk_runs(t, min_bytes)}) for t in byte_texts(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "digests": pa.array(found, pa.list_(pa.int64()))})
    return run


def repeated_spans(text: bytes, first_ids: dict[int, int], doc_id: int,
                   min_bytes: int = MIN_BYTES) -> list[tuple[int, int, list[int]]]:
    """Byte spans of ``text`` that repeat earlier text, each with the ids of the
    documents that hold it first. ``first_ids`` maps digests of runs to those ids."""
    seen: set[int] = set()
    joined: list[tuple[int, int, set[int]]] = []
    for start, end, digest in chunk_runs(text, min_bytes):
        source = first_ids.get(digest, doc_id if digest in seen else None)
        seen.add(digest)
        if source is None:
            continue
        if joined and start < joined[-1][1]:
            first, last, sources = joined.pop()
            joined.append((first, max(last, end), sources | {source}))
        else:
            joined.append((start, end, {source}))
    spans = []
    for start, end, sources in joined:
        while start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while end < len(text) and start < end and text[end] & 0xC0 == 0x80:
            end -= 1
        if end - start >= min_bytes:
            spans.append((start, end, sorted(sources)))
    return spans


def _with_repeats(documents: DataFrame, min_bytes: int) -> DataFrame:
    """``documents`` plus ``_repeats``: digests of their runs of chunks that a
    document with a lower id also holds, and the lowest such id."""
    held = (documents.filter("doc_id is not null").select("doc_id", "text")
            .mapInArrow(_digests(min_bytes), "doc_id long, digests array<long>")
            .select("doc_id", F.explode("digests").alias("digest")))
    first = (held.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
             .filter("first_id < last_id").drop("last_id"))
    repeats = (held.join(first, "digest").filter("first_id < doc_id")
               .groupBy("doc_id").agg(F.collect_set(F.struct("digest", "first_id")).alias("_repeats")))
    return documents.join(repeats, "doc_id", "left").select(*documents.columns, "_repeats")


def _spans_of(batch: pa.RecordBatch, min_bytes: int) -> Iterator[tuple[bytes, list]]:
    for text, doc_id, found in zip(byte_texts(batch["text"]), batch["doc_id"].to_pylist(),
                                   batch["_repeats"].to_pylist()):
        first_ids = {r["digest"]: r["first_id"] for r in found or ()}
        yield text, repeated_spans(text, first_ids, doc_id, min_bytes) if doc_id is not None else []


def _listed(min_bytes: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, len(t[:a].decode()), t[a:b].decode(), s)
                    for d, (t, spans) in zip(batch["doc_id"].to_pylist(), _spans_of(batch, min_bytes))
                    for a, b, s in spans]
            ids, starts, passages, sources = zip(*rows) if rows else ((), (), (), ())
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                "passage": pa.array(passages, pa.string()), "first_ids": pa.array(sources, pa.list_(pa.int64()))})
    return run


def _removed(min_bytes: int, columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for old, (text, spans) in zip(batch["text"], _spans_of(batch, min_bytes)):
                keep, at = [], 0
                for a, b, _ in spans:
                    keep.append(text[at:a])
                    at = b
                texts.append(b"".join([*keep, text[at:]]).decode() if old.is_valid else None)
            field = batch.schema.field("text").type
            yield pa.record_batch([pa.array(texts, field) if c == "text" else batch[c] for c in columns], names=columns)
    return run


def repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Every repeated passage: ``doc_id``, ``start`` (in characters), ``passage``
    and ``first_ids``, the documents that hold its runs of chunks first (the
    document itself for a repeat within it).

    ``documents`` needs ``doc_id`` and ``text``. Null and empty texts and rows
    without an id have no passages. Rows that repeat an id are one document.
    """
    rows = _with_repeats(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_bytes)
    return rows.mapInArrow(_listed(min_bytes), "doc_id long, start long, passage string, first_ids array<long>")


def drop_repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``. All rows and
    columns stay; a text that is one long repeat becomes empty, null stays null."""
    return _with_repeats(documents, min_bytes).mapInArrow(
        _removed(min_bytes, documents.columns), documents.schema)
