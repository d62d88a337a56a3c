"""Benchmark passages in documents: Wu-Manber multi-pattern search.

Texts and benchmark items are reduced to lower-case words joined by single
spaces, so a window of an item's words occurs in a document exactly where the
window's bytes do. For patterns of at least ``m`` bytes, a shift table says for
each block of bytes how far the search may jump when that block ends the current
stretch of ``m`` bytes. Where it may not jump, patterns whose stretch ends in
that block, grouped by their first bytes, are compared directly.

Many stretches of a batch are searched side by side with numpy; each moves by its
own shifts. Items are searched in blocks of bounded size. Each pass over the documents
writes its hits before the next block is read, so a benchmark of any size fits in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.texts import byte_texts
from changeloom.session import new_work_dir
from changeloom.sources.sinks import write_version

WINDOW = 10
#: Bytes of item text searched in one pass.
BLOCK_BYTES = 1 << 20
#: Patterns are searched in groups by length: stretches and blocks in bytes.
GROUPS = ((32, 8), (12, 4), (3, 2))
#: Bytes of text that one cursor searches.
CURSOR_BYTES = 512
TABLE_BITS = 20

_ROW = ["_id_hash", "_text_hash"]
_HITS = "_id_hash long, _text_hash long, _hits array<int>, _items array<string>"
_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: A-Z become lower case; ASCII that is neither letter nor digit becomes a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split()


def item_windows(items: list[tuple[str, bytes]], window: int = WINDOW) -> dict[bytes, set[str]]:
    """Each distinct window, as bytes between spaces, with the ids of its items.
    An item with fewer words than a window is one window; one without words none."""
    found: dict[bytes, set[str]] = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[b" " + b" ".join(words[i:i + window]) + b" "].add(item_id)
    return found


class PatternGroup:
    """Shift and prefix tables for patterns of at least ``stretch`` bytes."""

    def __init__(self, patterns: list[bytes], stretch: int, block: int):
        self.stretch, self.block = stretch, block
        self.mask = np.uint64((1 << 8 * block) - 1)
        heads = np.unique(np.array([np.frombuffer(p[:stretch], np.uint8) for p in patterns]), axis=0)
        self.shift = np.full(1 << TABLE_BITS, stretch - block + 1, dtype=np.int64)
        for end in range(block, stretch + 1):
            value = np.zeros(len(heads), dtype=np.uint64)
            for k in range(block):
                value |= heads[:, end - block + k].astype(np.uint64) << np.uint64(8 * k)
            np.minimum.at(self.shift, self.slot(value), stretch - end)
        self.by_head: dict[int, list[bytes]] = defaultdict(list)
        for p in patterns:
            self.by_head[int.from_bytes(p[:block], "little")].append(p)
        self.head_values = np.array(sorted(self.by_head), dtype=np.uint64)

    @staticmethod
    def slot(value: np.ndarray) -> np.ndarray:
        return (value * _PRIME) >> np.uint64(64 - TABLE_BITS)

    def search(self, buffer: bytes, words: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence. ``words`` holds the eight bytes
        from each position of ``buffer`` on as a number."""
        at = np.arange(self.stretch - 1, len(buffer), CURSOR_BYTES)
        stop = np.minimum(at + CURSOR_BYTES, len(buffer))
        while len(at):
            shift = self.shift[self.slot(words[at - self.block + 1] & self.mask)]
            starts = at[shift == 0] - self.stretch + 1
            head = words[starts] & self.mask
            near = np.minimum(np.searchsorted(self.head_values, head), len(self.head_values) - 1)
            same = self.head_values[near] == head
            for start, value in zip(starts[same].tolist(), head[same].tolist()):
                for p in self.by_head[value]:
                    if buffer.startswith(p, start):
                        yield start, p
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop = at[live], stop[live]


class WindowSearch:
    """All windows of a block of items, ready to be found in documents."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items = item_windows(items, window)
        left = list(self.items)
        self.groups = []
        for stretch, block in GROUPS:
            patterns = [p for p in left if len(p) >= stretch]
            left = [p for p in left if len(p) < stretch]
            if patterns:
                self.groups.append(PatternGroup(patterns, stretch, block))

    def find(self, texts: list[bytes]) -> list[tuple[int, np.ndarray | None, set[str]]]:
        """For each text: its word count, which words are hit (None: none), and
        the ids of the items with an occurring window."""
        split = [plain_words(t) for t in texts]
        parts = [b" " + b" ".join(w) + b" \n" for w in split]
        starts = np.cumsum([0, *map(len, parts)])
        buffer = b"".join(parts)
        words = np.ndarray(len(buffer), dtype="<u8", buffer=buffer + bytes(8), strides=(1,))
        out = [[len(w), None, set()] for w in split]
        spaces: dict[int, np.ndarray] = {}
        for group in self.groups:
            for start, pattern in group.search(buffer, words):
                i = int(np.searchsorted(starts, start, side="right")) - 1
                if i not in spaces:
                    spaces[i] = np.flatnonzero(np.frombuffer(parts[i], np.uint8) == 32)
                    out[i][1] = np.zeros(len(split[i]), dtype=bool)
                first = int(np.searchsorted(spaces[i], start - starts[i]))
                out[i][1][first:first + pattern.count(b" ") - 1] = True
                out[i][2] |= self.items[pattern]
        return [tuple(x) for x in out]


def _runs(hit: np.ndarray) -> list[int]:
    """Starts and ends, in turn, of the runs of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def _scan(items: list[tuple[str, bytes]], window: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = WindowSearch(items, window)
        for batch in batches:
            found = [(i, _runs(hit), sorted(ids))
                     for i, (_, hit, ids) in enumerate(search.find(byte_texts(batch["text"]))) if hit is not None]
            at, hits, names = zip(*found) if found else ((), (), ())
            at = pa.array(at, pa.int64())
            yield pa.record_batch({**{c: batch[c].take(at) for c in _ROW},
                                   "_hits": pa.array(hits, pa.list_(pa.int32())),
                                   "_items": pa.array(names, pa.list_(pa.string()))})
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hits = []
        for runs in batch["_hits"].to_pylist():
            hit = np.zeros(max(runs), dtype=bool)
            for a, b in zip(runs[::2], runs[1::2]):
                hit[a:b] = True
            hits.append(_runs(hit))
        yield pa.record_batch({**{c: batch[c] for c in _ROW}, "_hits": pa.array(hits, pa.list_(pa.int32())),
                               "_items": batch["_items"]})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len(plain_words(t)) for t in byte_texts(batch["text"])]
        yield pa.record_batch({"doc_id": batch["doc_id"], **{c: batch[c] for c in _ROW},
                               "n_words": pa.array(counts, pa.int64())})


def _with_row(documents: DataFrame) -> DataFrame:
    """``documents`` plus hashes of id and text. Rows equal in both have equal hits."""
    return documents.select("*", F.xxhash64("doc_id").alias("_id_hash"), F.xxhash64("text").alias("_text_hash"))


def _found(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``_hits`` (word positions where runs of hit words start and end) and ``_items``
    of the documents with hits, after one pass per block of items."""
    items = benchmark.filter("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    texts = documents.select(*_ROW, "text")
    tables = []
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        hits = texts.mapInArrow(_scan([(i, bytes(t)) for i, t in rows], window), _HITS)
        path = new_work_dir(documents.sparkSession, "benchmark-hits")
        write_version(hits, path)
        tables.append(path)
    return (documents.sparkSession.read.parquet(*tables).groupBy(*_ROW)
            .agg(F.flatten(F.collect_set("_hits")).alias("_hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("_items"))
            .mapInArrow(_merged, _HITS))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a benchmark window, and whose.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted as strings) and
    ``hit_runs`` (first word and end of each run of hit words, in turn). Null and
    empty texts have no words. Items that repeat an id count once; an item
    without an id is named by an empty string.
    """
    rows = _with_row(documents.select("doc_id", "text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(_counted, f"doc_id {id_type}, _id_hash long, _text_hash long, n_words long")
    found = counted.join(_found(rows, benchmark, window), _ROW, "left").select(
        "doc_id", "n_words", F.coalesce("_hits", F.array().cast("array<int>")).alias("_hits"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("_items"))
    n_hit = F.aggregate(F.transform("_hits", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                        F.lit(0), lambda total, x: total + x)
    return found.select("doc_id", "n_words", n_hit.cast("long").alias("n_hit"),
                        F.col("_items").alias("item_ids"), F.col("_hits").alias("hit_runs"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without those that hold any benchmark window; all columns
    stay, and so do documents without text."""
    rows = _with_row(documents)
    return rows.join(_found(rows, benchmark, window), _ROW, "left_anti").select(*documents.columns)
