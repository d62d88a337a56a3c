"""Cost-balanced packing of tokenised documents into fixed-length sequences.

A training step waits for its slowest sequence, and a sequence costs time in
proportion to its tokens plus, for attention within each document, the square of
each piece's length. Documents go, longest first, to the sequence with the lowest
cost so far that still has room. What fits nowhere whole is cut to fill the gaps,
so every sequence but the last of a task is full.

Packing happens where the rows are: each task packs its own documents in bounded
groups and hands what is left over to its next group. Nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.texts import byte_texts

LENGTH = 2048
#: Tokens packed together.
GROUP_TOKENS = 1 << 20
#: Attention costs as much as the linear layers at this many tokens.
EVEN_COST_AT = 4096

#: How a byte-level BPE splits text before merging: contractions, words, numbers,
#: signs and white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The vocabulary's added token: its name in a text is this one id.
ADDED_TOKENS = {"<|endoftext|>": 50256}
#: Unicode white space. The split pattern fails on runs of about a million.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file (base 64 token and rank per line), loaded
    once per worker, with its added tokens."""
    if path not in _ENCODINGS:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODINGS[path] = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
                                             special_tokens=ADDED_TOKENS)
    return _ENCODINGS[path]


def token_ids(known: tiktoken.Encoding, text: str) -> np.ndarray:
    """The text's ids. A long run of white space is one piece for the vocabulary, but for
    its last sign if a word follows; such runs are encoded without the split pattern."""
    parts, done = [], 0
    for run in _LONG_SPACE.finditer(text):
        last = run.end() == len(text) or text.startswith(tuple(ADDED_TOKENS), run.end())
        end = run.end() if last else run.end() - 1
        parts += [known.encode_to_numpy(text[done:run.start()], allowed_special="all"),
                  np.array(known._encode_single_piece(text[run.start():end]), dtype=np.uint32)]
        done = end
    parts.append(known.encode_to_numpy(text[done:], allowed_special="all"))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def pack(lengths: list[int], size: int = LENGTH, last: bool = True) -> tuple[list[tuple[int, int, int, int]], int]:
    """Place pieces of the given lengths into sequences of ``size`` tokens.

    Returns ``(piece, start within the piece, length, sequence)`` in placing
    order, and the number of sequences. All sequences are full, except the last
    one if ``last``; otherwise tokens beyond the full sequences are left out.
    """
    total = sum(lengths)
    n = -(-total // size) if last else total // size
    placed: list[tuple[int, int, int, int]] = []
    if not n:
        return placed, 0
    room = np.full(n, size)
    if last:
        room[-1] = total - (n - 1) * size
    cost = np.zeros(n)
    rest = []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[piece]
        while left:
            part = min(left, size)
            at = int(np.argmin(np.where(room >= part, cost, np.inf)))
            if room[at] < part:
                rest.append((piece, start, left))
                break
            placed.append((piece, start, part, at))
            room[at] -= part
            cost[at] += part + part * part / EVEN_COST_AT
            start, left = start + part, left - part
    gaps = iter(np.flatnonzero(room).tolist())
    at = next(gaps, None)
    for piece, start, left in rest:
        while left and at is not None:
            part = min(left, int(room[at]))
            placed.append((piece, start, part, at))
            room[at] -= part
            start, left = start + part, left - part
            if not room[at]:
                at = next(gaps, None)
    return placed, n


def _packed(path: str, end_id: int, size: int) -> Callable:
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoding(path)
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int, int, bytes, int]] = []  # document, start, ids, the document's tokens
        tokens = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, tokens
            placed, n = pack([len(w[2]) // 4 for w in waiting], size, last)
            filled, done, rows = [0] * n, [0] * len(waiting), []
            for piece, start, length, at in placed:
                doc_id, first, ids, whole = waiting[piece]
                rows.append((doc_id, first + start, length, ids[4 * start:4 * (start + length)], whole,
                             sequence + at, filled[at]))
                filled[at] += length
                done[piece] = max(done[piece], start + length)
            waiting = [(d, first + k, ids[4 * k:], whole) for (d, first, ids, whole), k in zip(waiting, done)
                       if 4 * k < len(ids)]
            tokens = sum(len(w[2]) // 4 for w in waiting)
            sequence += n
            columns = list(zip(*rows)) or [()] * 7
            return pa.record_batch({
                "doc_id": pa.array(columns[0], pa.int64()), "start": pa.array(columns[1], pa.int64()),
                "length": pa.array(columns[2], pa.int64()), "ids": pa.array(columns[3], pa.binary()),
                "doc_tokens": pa.array(columns[4], pa.int64()), "sequence_id": pa.array(columns[5], pa.int64()),
                "offset": pa.array(columns[6], pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), byte_texts(batch["text"])):
                ids = token_ids(known, text.decode()).astype("<u4").tobytes() + end
                waiting.append((doc_id, 0, ids, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= GROUP_TOKENS:
                    yield flush(False)
        yield flush(True)
    return run


def pack_documents(documents: DataFrame, ranks_file: str, end_id: int = 1, size: int = LENGTH) -> DataFrame:
    """Pack all documents; one row per placed piece.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. The
    rank file must be readable under the same path by every task. A document is its
    text's ids and ``end_id``; null counts as an empty text.
    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence. Repeated rows are packed each for itself.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _packed(ranks_file, end_id, size),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
