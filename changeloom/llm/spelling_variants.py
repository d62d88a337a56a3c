"""Spelling variants: words one edit apart, found among sorted permuterm rotations.

Each word gets an end mark and is rotated to start at every place in turn, so that an
edit at any place comes last. Words that differ in one letter then share all of a
rotation but its last letter, and a word that lacks the letter is that shared part
itself. Sorting the rotations by their shared part brings all these words together;
one scan of each run gives every word its neighbours' number and the most frequent of
them. A run has at most one word per letter, so none grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeloom.llm.texts import ASCII_LOWER, byte_texts
from changeloom.sources.sinks import materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it sends them.
HELD_WORDS = 500_000


def _counted(shortest: int):
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

        held: Counter[str] = Counter()
        for batch in batches:
            for text in byte_texts(batch["text"]):
                held.update(runs.findall(text.translate(ASCII_LOWER).decode(errors="replace")))
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held = Counter()
        yield rows()
    return run


def word_counts(documents: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` of all runs of ``shortest`` letters or more that occur ``least`` times."""
    return (documents.select("text").mapInArrow(_counted(shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least))


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of all words: ``word, n, shared, whole, first``.

    A rotation counts twice: ``whole``, since another word may have a letter more after
    it, and without its last letter, which another word may lack or replace. Lacking
    any of several equal letters in a row gives the same word, so only the ``first``
    of them counts as lacking.
    """
    rotated = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    at = F.col("at")
    rest = F.concat(F.substring("word", at + 1, F.length("word")), F.lit("$"))
    letter, previous = F.substring("word", at, F.lit(1)), F.substring("word", at - 1, F.lit(1))
    whole = rotated.select("word", "n", F.concat(rest, F.substring("word", F.lit(1), at)).alias("shared"),
                           F.lit(True).alias("whole"), F.lit(False).alias("first"))
    shortened = rotated.filter("at > 0").select(
        "word", "n", F.concat(rest, F.substring("word", F.lit(1), at - 1)).alias("shared"),
        F.lit(False).alias("whole"), ((at == 1) | (letter != previous)).alias("first"))
    return whole.union(shortened)


def near_words(words: DataFrame) -> DataFrame:
    """For words one edit away from others: ``word, n_near`` and ``near``, the most
    frequent of the others (``less``, its count below zero, and ``word``)."""
    run = F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "whole", "first")).over(Window.partitionBy("shared"))

    def is_near(other):
        return (F.when(F.col("whole"), other["first"]).when(other["whole"], F.col("first"))
                .otherwise(other["word"] != F.col("word")))

    others = F.transform(F.filter("run", is_near), lambda o: F.struct(o["less"].alias("less"), o["word"].alias("word")))
    return (rotations(words).withColumn("run", run).filter(F.size("run") > 1)
            .select("word", others.alias("others")).filter(F.size("others") > 0)
            .groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), F.min(F.array_min("others")).alias("near")))


def spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Group the words of all texts by spelling.

    ``documents`` needs ``text``; other columns are ignored. A word is a run of
    ``shortest`` letters (Latin, accents included) or more that occurs ``least`` times,
    with A-Z lowered. Its form is the most frequent word one letter away, by insertion,
    removal or replacement, if that is ``times`` (two at least) as frequent; its root is
    where the chain of forms ends. Null texts hold no words; repeated rows count each
    time. Returns ``word, form, root, n, n_near, form_n``; words without a form have
    null and are their own root.
    """
    spark = documents.sparkSession
    words = materialize(spark, word_counts(documents, shortest, least), "spelled-words")
    form = F.when(-F.col("near.less") >= F.col("n") * times, F.col("near"))
    found = materialize(spark, words.join(near_words(words), "word", "left").select(
        "word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        (-form["less"]).alias("form_n")), "spelling-forms")
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps that a word has taken towards its root
        roots = materialize(spark, roots, "spelling-roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = roots.join(further, "root")
        if ahead.isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
