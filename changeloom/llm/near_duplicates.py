"""Near-duplicate documents: one-permutation MinHash, banded buckets, star edges.

A document's set holds the hashes of its distinct word shingles. The sorted set
itself is the one-permutation sketch: the hash range is cut into equal bins, and
a bin's minimum is its first hash. Empty bins borrow from a bin found by a fixed
random probe order (optimal densification), so equal sets have equal sketches
and similar sets agree in a share of bins near their similarity.

Bins are grouped into bands. Documents that agree in a band share a bucket, and
every member of a bucket is compared with two centres only, never with all
others: the member that meets the most documents over all its buckets, which is
the original in a family of edited copies, and one drawn at random per bucket.
Candidate pairs thus grow with the number of bucket members, not its square.
Each candidate pair is confirmed on the full sets.

Where documents share a bucket but stay apart, as in a family on one template whose
members are just below the threshold to each other, a link may join two of them that are
no centres. The members of such buckets are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeloom.llm.components import connected_components
from changeloom.llm.texts import byte_texts, lowered_words
from changeloom.sources.sinks import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 28, 5
BINS = BANDS * ROWS
#: Members in a block of a bucket, about, and shingles that are compared at a time.
BLOCK_ROWS, COLUMNS = 500, 4096

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_EDGES = np.array([(b << 64) // BINS for b in range(BINS)], dtype=np.uint64)
_PROBES = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _fold(columns: list[np.ndarray]) -> np.ndarray:
    """One well-mixed 64-bit hash of several, in order."""
    out = np.full(len(columns[0]), len(columns), dtype=np.uint64)
    for c in columns:
        out = (out ^ c) * _PRIME
        out ^= out >> np.uint64(29)
    return out * _PRIME


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles of the lower-cased
    text; of the whole word sequence if it is shorter; empty without words."""
    words = lowered_words(text)
    if not words:
        return np.empty(0, dtype=np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    return np.unique(_fold([h[k:len(h) - size + 1 + k] for k in range(size)]))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band, from the densified one-permutation sketch."""
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(np.append(first, len(shingles))) > 0
    donor = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        probes = _PROBES[empty]
        donor[empty] = probes[np.arange(len(empty)), filled[probes].argmax(axis=1)]
    sketch = shingles[first[donor]].reshape(BANDS, ROWS)
    return _fold([np.arange(BANDS, dtype=np.uint64), *sketch.T])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in byte_texts(batch["text"])]
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            "bands": pa.array([band_keys(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
        })


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({
            "doc_id": batch["doc_id"],
            "shingles": pa.array([shingle_set(t).view(np.int64) for t in byte_texts(batch["text"])],
                                 pa.list_(pa.int64())),
        })


def starred_members(sketches: DataFrame) -> DataFrame:
    """``doc_id, bucket, n, drawn, hub`` of all members of buckets with two or more: the
    bucket's size and its two centres."""
    rows = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (rows.groupBy("bucket")
              .agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", "bucket")).alias("drawn"))
              .filter("n > 1"))
    members = materialize(rows.sparkSession, rows.join(shared, "bucket"), "bucket-members")
    met = members.groupBy("doc_id").agg(
        (F.sum("n") * 1048576 + F.pmod(F.xxhash64("doc_id"), F.lit(1048576))).alias("met"))
    centres = members.join(met, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", "met").alias("hub"))
    return members.join(centres, "bucket")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of bucket members and their buckets' centres."""
    return (members.select("doc_id", F.explode(F.array("drawn", "hub")).alias("centre"))
            .filter("doc_id <> centre")
            .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
            .distinct())


def paired_documents(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are in any of the ``pairs``. Their ids grow with the
    corpus, so they are never sent to all tasks, and the texts need no sorting."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return documents.join(ids.hint("shuffle_hash"), "doc_id", "left_semi")


def confirmed_links(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` % of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).cast("long").alias("shared"),
        (F.size("of_a") + F.size("of_b")).cast("long").alias("sizes"))
    return both.filter(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b")


def _links_between(percent: int):
    """Links between the groups of up to two blocks of a bucket's members, one for each
    pair of groups."""
    def run(table: pa.Table) -> pa.Table:
        group, lists = table["group"].to_numpy(), table["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        names, column, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sizes)), sizes)
        common = np.cumsum(held > 1) - 1  # shingles of one document only are in no intersection
        keep = held[column] > 1
        row, column = row[keep], common[column[keep]]
        shared = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
        for first in range(0, int(common[-1]) + 1, COLUMNS):
            here = (column >= first) & (column < first + COLUMNS)
            block = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
            block[row[here], column[here] - first] = 1
            shared += block @ block.T
        union = sizes[:, None] + sizes[None, :] - shared
        a, b = np.nonzero((shared * 100 >= union * percent) & (group[:, None] < group[None, :]))
        found = np.unique(np.stack([group[a], group[b]]), axis=1)
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})
    return run


def links_between_groups(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that the stars missed: pairs of groups, one of whose members share a bucket
    and ``percent`` % of their union, though neither is a centre there.

    Only buckets whose members are still in several groups take part. Their members are
    dealt to blocks, and every two blocks are compared on full sets in one task, so no
    pair is lost, none is written out, and no task grows with a bucket."""
    spark = members.sparkSession
    rest = (members.filter("n > 3 and doc_id <> drawn and doc_id <> hub")
            .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    rest = materialize(spark, rest, "uncompared-members")
    several = (rest.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
               .filter("low < high").select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    dealt = (rest.join(materialize(spark, several, "open-buckets"), "bucket")
             .select("bucket", "doc_id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("bucket", "doc_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    return (dealt.join(sets, "doc_id").select("bucket", "low", "high", "group", "shingles")
            .groupBy("bucket", "low", "high").applyInArrow(_links_between(percent), "a long, b long").distinct())


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are linked, directly or by others.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked if their sets share at least ``percent`` % of their
    union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the lowest id in the group) and ``kept`` (whether that is
    its own id). Documents without words, null texts included, are linked with
    nothing. Equal sets meet in one representative first, so any number of exact
    copies costs one comparison. Rows that repeat an id and text get equal
    results; rows without an id keep a null component and are kept.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(spark, documents.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest binary, bands array<long>"), "document-sketches")
    groups = (sketches.filter("n_shingles > 0 and doc_id is not null")
              .groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    distinct = sketches.join(groups, (sketches["doc_id"] == groups["first_id"])
                             & (sketches["digest"] == groups["digest"]), "left_semi").dropDuplicates(["doc_id"])
    members = materialize(spark, starred_members(distinct), "starred-members")
    pairs = materialize(spark, candidate_pairs(members), "candidate-pairs")
    sets = materialize(spark, paired_documents(documents, pairs).select("doc_id", "text")
                       .mapInArrow(_sets, "doc_id long, shingles array<long>"), "shingle-sets")
    found = connected_components(confirmed_links(sets, pairs, percent))
    missed = materialize(spark, links_between_groups(members, found, sets, percent), "missed-links")
    if not missed.isEmpty():
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(missed))
    named = (groups.join(found, groups["first_id"] == found["node"], "left")
             .select("digest", F.coalesce("component", "first_id").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.drop("bands").join(named, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, all columns kept.

    The row with the group's lowest ``doc_id`` stays; of rows that repeat that id,
    one. Rows without an id all stay.
    """
    gone = near_duplicates(documents, percent).filter("not kept").select("doc_id").distinct()
    rest = documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
    return rest.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(
        documents.filter("doc_id is null"))
