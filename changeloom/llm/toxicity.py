"""Toxicity by compression distance between two Zstandard dictionaries.

One dictionary is built from ordinary text; the other also holds strings that
recur in toxic text and hardly ever in ordinary text. Each window of a document,
a word between white space, is compressed with both. A window that the toxic
dictionary shortens resembles toxic text, whatever its language or ending.

A trained (cover) dictionary pair separates texts poorly, because toxic documents
consist mostly of ordinary words. The contents are therefore chosen by how many
different contexts a word has in toxic and in ordinary documents: copies of a
document repeat its words in one context only, and so carry no weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeloom.llm.texts import byte_texts, lowered_words

#: Labelled documents of each class that the classifier is fitted on, about.
SAMPLE = 3000
#: A word must have this many contexts in toxic text, and this many times its
#: share of contexts in ordinary text.
MIN_CONTEXTS, MIN_RATIO = 8, 30
#: Words of ordinary and of toxic text in the dictionaries; calibration chooses.
ORDINARY_SIZES, TOXIC_SIZES = (32, 128, 512), (64, 512)
#: Added to a window's length, so that a very short one needs more than a chance match.
MARGIN = 3
LEVEL = 6
KNOWN_WINDOWS = 500_000

#: Known to both dictionaries and put around each window. Zstandard finds no match
#: in a block's last bytes and charges a fixed price for a block's first match;
#: with a known frame, neither hides what a short window has in common.
_FRAME = bytes(range(1, 17))


class WindowDistance(dict):
    """For a window, the share of its bytes that the toxic dictionary saves more
    than the ordinary one. Remembers windows."""

    def __init__(self, ordinary: list[bytes], toxic: list[bytes]):
        super().__init__()
        common = b" " + b" ".join(ordinary) + b" "
        self.compressors = [self._compressor(common + _FRAME),
                            self._compressor(common + b" ".join(toxic) + b" " + _FRAME)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False, write_dict_id=False)

    def __missing__(self, window: bytes) -> float:
        if len(self) > KNOWN_WINDOWS:
            self.clear()
        framed = _FRAME + b" " + window + b" " + _FRAME
        plain, toxic = (len(c.compress(framed)) for c in self.compressors)
        share = (plain - toxic) / (len(window) + MARGIN)
        if len(window) < 64:
            self[window] = share
        return share

    def of(self, text: bytes) -> float:
        """The largest share over all windows of a text; 0 without words."""
        return max(map(self.__getitem__, set(lowered_words(text))), default=0.0)


@dataclass
class ToxicityModel:
    """Dictionary contents and the calibrated threshold."""

    ordinary: list[bytes]
    toxic: list[bytes]
    threshold: float

    def score(self, share: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 or more where the share reaches the threshold."""
        return 1 / (1 + np.exp(-20.0 * (share - self.threshold)))


def _contexts(texts: DataFrame) -> DataFrame:
    """Distinct neighbourhoods of each word in toxic and in ordinary texts."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select("toxic", F.concat(F.array(F.lit("")), F.split(lowered, "[ \t-\r]+"), F.array(F.lit("")))
                         .alias("w"))
    n = F.size("w") - 2
    rows = words.select("toxic", F.inline(F.arrays_zip(
        F.slice("w", F.lit(1), n).alias("before"), F.slice("w", F.lit(2), n).alias("word"),
        F.slice("w", F.lit(3), n).alias("after"))))
    around = F.xxhash64("before", "after")
    return rows.filter("word <> '' and length(word) < 64").groupBy("word").agg(
        F.approx_count_distinct(F.when(F.col("toxic") == 1, around)).alias("toxic"),
        F.approx_count_distinct(F.when(F.col("toxic") == 0, around)).alias("ordinary"))


def _shares(options: list[WindowDistance]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"toxic": batch["toxic"].cast(pa.int32()), "shares": pa.array(
                [[round(o.of(t), 2) for o in options] for t in byte_texts(batch["text"])], pa.list_(pa.float64()))})
    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` labelled documents of each class.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).
    Three quarters of the sample fill the dictionaries. The rest decides how many
    words each holds and the threshold, by the most correct answers. Without
    any recurring toxic word, no text reaches the threshold.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = dict(known.groupBy("toxic").count().collect())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    rate: Column = F.when(F.col("toxic") == 1, F.lit(sample * 1e6 / max(counts.get(1, 0), 1)))
    chosen = known.filter(place < rate.otherwise(sample * 1e6 / max(counts.get(0, 0), 1)))
    # The sample's size is bounded above, whatever the size of the tables.
    texts = (documents.select("doc_id", "text").filter("text is not null")
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    contexts = _contexts(texts.filter(part > 0)).persist()
    n_toxic, n_ordinary = contexts.agg(F.sum("toxic"), F.sum("ordinary")).first()
    ratio = F.col("toxic") * float(n_ordinary or 1) / ((F.col("ordinary") + 0.5) * float(n_toxic or 1))
    toxic = [r[0].encode() for r in contexts.filter((F.col("toxic") >= MIN_CONTEXTS) & (ratio > MIN_RATIO))
             .orderBy((F.col("toxic") * F.log(ratio)).desc(), "word").select("word").limit(TOXIC_SIZES[-1]).collect()]
    ordinary = [r[0].encode() for r in contexts.filter(ratio < 2)
                .orderBy(F.desc("ordinary"), "word").select("word").limit(ORDINARY_SIZES[-1]).collect()]
    contexts.unpersist()
    sizes = [n for n in TOXIC_SIZES if n < len(toxic)] + [len(toxic)]
    options = [(ordinary[:n], toxic[:m]) for n in ORDINARY_SIZES for m in sizes]
    tested = (texts.filter(part == 0).mapInArrow(
        lambda batches: _shares([WindowDistance(*o) for o in options])(batches),
        "toxic int, shares array<double>").select("toxic", F.posexplode("shares").alias("option", "share"))
        .groupBy("option", "share").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect())
    best = (-1, 0, 1.0)
    for i in range(len(options)):
        right = sum(r["n"] - r["toxic"] for r in tested if r["option"] == i)
        above = 1.0
        for r in sorted((r for r in tested if r["option"] == i and r["share"] > 0), key=lambda r: -r["share"]):
            best = max(best, (right, -i, (above + r["share"]) / 2))
            right += 2 * r["toxic"] - r["n"]
            above = r["share"]
        best = max(best, (right, -i, above / 2))
    return ToxicityModel(*options[-best[1]], best[2])


def _scored(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = WindowDistance(model.ordinary, model.toxic)
        for batch in batches:
            shares = np.array([distance.of(t) for t in byte_texts(batch["text"])], dtype=np.float64)
            yield pa.record_batch([*batch.columns[:-1], pa.array(model.score(shares))], names=batch.schema.names)
    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` plus ``toxicity``, 0 to 1 over the whole text. Null and empty
    texts have no window and get the lowest score. A column of that name is replaced."""
    rows = documents.drop("toxicity").withColumn("toxicity", F.lit(0.0))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    return rows.mapInArrow(_scored(model), schema)


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` that score below 0.5, with their own columns."""
    added = "toxicity" not in documents.columns
    rows = documents if added else documents.withColumnRenamed("toxicity", "_toxicity")
    kept = score_toxicity(rows, model).filter("toxicity < 0.5").drop("toxicity")
    return kept if added else kept.withColumnRenamed("_toxicity", "toxicity").select(*documents.columns)
