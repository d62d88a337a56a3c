"""Phrases whose words occur together more often than their parts suggest.

Phrase counts come from a tree of all word suffixes, each cut off after the longest
phrase. The tree is never held whole: its branches, each named by a word prefix, are
put in groups that fit in a task's memory, and every group is built by itself. The
prefix of a branch is one word, or goes on as long as each of its words is too frequent
for one group. A phrase's count is the total of the leaves below its node.

Tasks count the suffixes of a stretch of texts before they send them, as rows of word
numbers with a word list, so a suffix takes a few bytes on the way to its group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.texts import ASCII_LOWER, byte_texts
from changeloom.sources.sinks import materialize

#: Words in a group of branches, about. The limit rises once more words than this
#: times ``MAX_SPLIT`` exist, so the list of words to split stays below ``MAX_SPLIT``.
GROUP_WORDS = 2_000_000
MAX_SPLIT = 1 << 18
LEAST_GROUPS = 16
#: Bytes of text that a task counts at a time.
STRETCH = 8 << 20

#: Stands for the end of a piece. UTF-8 text never holds this byte.
BREAK = b"\xff"
_MARKED = ASCII_LOWER.translate(bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" "))


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """The texts' words in order as numbers into a word list. Number 0 is a break
    between pieces; there is one before and after every text."""
    joined = BREAK + BREAK.join(t.translate(_MARKED) for t in texts) + BREAK
    letters = np.frombuffer(joined.replace(BREAK, b" " + BREAK + b" "), dtype=np.uint8)
    space = letters == ord(" ")  # first and last
    gaps = np.flatnonzero(space)
    sizes = np.diff(gaps) - 1
    ends = np.append(0, np.cumsum(sizes[sizes > 0])).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters[~space])])
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def suffixes(ids: np.ndarray, depth: int) -> np.ndarray:
    """A row of up to ``depth`` words from every word on, 0 beyond its piece's end."""
    at = np.flatnonzero(ids)
    padded = np.append(ids, np.zeros(depth, dtype=ids.dtype))
    columns = [ids[at]]
    for k in range(1, depth):
        columns.append(np.where(columns[-1] == 0, 0, padded[at + k]))
    return np.stack(columns, axis=1)


def branch_totals(rows: np.ndarray, counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes at ``depth`` of sorted rows, and the total of their leaves."""
    if not len(rows):
        return rows[:, :depth], counts
    changed = (rows[1:, :depth] != rows[:-1, :depth]).any(axis=1)
    first = np.flatnonzero(np.append(True, changed))
    return rows[first, :depth], np.add.reduceat(counts, first)


def leaves(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, sorted, with their counts added up."""
    base = int(rows.max(initial=0)) + 1
    if base ** rows.shape[1] < 1 << 63:  # a row fits in one number, which sorts faster
        order = np.argsort(rows @ np.array([base ** k for k in range(rows.shape[1])][::-1]))
    else:
        order = np.lexsort(rows.T[::-1])
    return branch_totals(rows[order], counts[order], rows.shape[1])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Stretches of one language's texts as numbered words."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), byte_texts(batch["text"])):
            waiting[lang].append(text)
            size += len(text)
            if size >= STRETCH:
                yield from ((k, *numbered_words(v)) for k, v in waiting.items())
                waiting, size = defaultdict(list), 0
    yield from ((k, *numbered_words(v)) for k, v in waiting.items())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, ids, words in _stretches(batches):
        yield pa.record_batch({
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(words) - 1), "phrase": words[1:],
            "n": pa.array(np.bincount(ids, minlength=len(words))[1:], pa.int64())})


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def _lists(arrays: list[pa.Array]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(arrays))


def _dealt(groups: int, split: np.ndarray, depth: int) -> Callable:
    """Deals suffixes to groups by their first word, and by each further one as long as
    the hashes of all before it are in ``split``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _stretches(batches):
            rows = suffixes(ids, depth)
            rows, counts = leaves(rows, np.ones(len(rows), dtype=np.int64))
            if not len(rows):
                continue
            hashes = _hashes(lang, words)
            frequent = np.isin(hashes, split)
            place, wide = hashes[rows[:, 0]], frequent[rows[:, 0]]
            for k in range(1, depth):
                mixed = (place ^ hashes[rows[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
                place = np.where(wide, mixed ^ (mixed >> np.uint64(32)), place)
                wide = wide & frequent[rows[:, k]]
            place = (place % np.uint64(groups)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            names, starts = np.unique(place[order], return_index=True)
            out = defaultdict(list)
            for part in np.split(order, starts[1:]):
                used = np.zeros(len(words), dtype=bool)
                used[0] = used[rows[part]] = True
                out["words"].append(words.filter(pa.array(used)))
                out["rows"].append(pa.array((np.cumsum(used) - 1)[rows[part].T].ravel(), pa.int32()))
                out["counts"].append(pa.array(counts[part], pa.int32()))
            yield pa.record_batch({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(names)),
                                   "part": pa.array(names, pa.int64()), **{k: _lists(v) for k, v in out.items()}})
    return run


def _phrases(split: np.ndarray, depth: int, least: int) -> Callable:
    """Builds one group's branches and reads its phrases of two words and more. Counts
    below ``least`` are left out unless other groups may add to them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["words"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        number, first = coded.indices.to_numpy(), 0
        rows, lang = [], table["lang"][0].as_py()
        for held, size in zip(table["rows"], lists.value_lengths().to_pylist()):
            rows.append(number[first:first + size][held.values.to_numpy()].reshape(depth, -1).T)
            first += size
        rows, counts = leaves(np.concatenate(rows), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64))
        frequent = np.isin(_hashes(lang, coded.dictionary), split)
        found = []
        for size in range(2, depth + 1):
            nodes, n = branch_totals(rows, counts, size)
            keep = (nodes[:, -1] != 0) & ((n >= least) | frequent[nodes].all(axis=1))
            words = [coded.dictionary.take(pa.array(c)) for c in nodes[keep].T]
            found.append(pa.table({"phrase": pc.binary_join_element_wise(*words, b" "), "n": n[keep]}))
        found = pa.concat_tables(found)
        return found.add_column(0, "lang", pa.repeat(pa.scalar(lang, pa.string()), len(found)))
    return run


def phrase_counts(documents: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Count all phrases of up to ``longest`` words that occur ``least`` times.

    Returns two tables: ``lang, phrase, n`` of the phrases, and ``lang, total`` with
    all words of each language.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = materialize(spark, texts.mapInArrow(_word_counts, "lang string, phrase binary, n long")
                        .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    totals = materialize(spark, words.groupBy("lang").agg(F.sum("n").alias("total")), "language-totals")
    total = totals.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    budget = max(GROUP_WORDS, total // MAX_SPLIT)
    frequent = words.filter(F.col("n") > budget).select("lang", "phrase").collect()  # fewer than MAX_SPLIT
    split = np.array([_hashes(r.lang, pa.array([bytes(r.phrase)]))[0] for r in frequent], dtype=np.uint64)
    groups = max(LEAST_GROUPS, total // budget + 1)
    longer = (texts.mapInArrow(_dealt(groups, split, longest),
                               "lang string, part long, words array<binary>, rows array<int>, counts array<int>")
              .groupBy("lang", "part").applyInArrow(_phrases(split, longest, least), "lang string, phrase binary, n long")
              .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    found = words.union(longer).filter(F.col("n") >= least)
    return materialize(spark, found.withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts"), totals


def scored_phrases(counts: DataFrame, longest: int = 3) -> DataFrame:
    """Score every phrase of two words and more by its weakest cut.

    ``counts`` has ``lang, phrase, n`` with all parts of each phrase. Cutting a phrase
    of count ``a`` in two parts of counts ``l`` and ``r`` scores a million times
    ``a * a / (l * r)``, rounded down; the lowest-scoring cut counts, of equal ones the
    first. Returns ``lang, phrase, a, l, r, score``.
    """
    words, k = F.split("phrase", " "), F.col("k")
    cuts = (counts.withColumn("words", words).filter(F.size("words") > 1)
            .select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
                    F.array_join(F.slice("words", k + 1, F.lit(longest)), " ").alias("right")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("1000000 * cast(a as decimal(19, 0)) * a div (cast(l as decimal(19, 0)) * r)")
    return (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def covered_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of phrases that lie in a longer one with at least ``percent`` %
    of their own count."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " "))))
    longer = (counts.withColumn("words", words).filter(F.size("words") > 2)
              .select("lang", F.col("n").alias("longer"), F.explode(F.array_distinct(inner)).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return counts.join(longer, ["lang", "phrase"]).filter(F.col("longer") * 100 >= F.col("n") * percent).select("lang", "phrase")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored. A-Z are
    lowered; phrases never cross punctuation or line ends. Phrases of up to ``longest``
    words that occur ``least`` times take part, without those that mostly (``covered``
    %) occur inside a longer one. Null texts hold no words; a null language is ``und``;
    repeated rows count each time. Returns ``lang, rank, phrase, a, l, r, n, score``:
    the phrase's count, the counts of the two parts at its weakest cut, and all words
    of the language. Equal scores go by count, then phrase.
    """
    counts, totals = phrase_counts(documents, longest, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored_phrases(counts, longest).join(covered_phrases(counts, covered), ["lang", "phrase"], "left_anti")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))
