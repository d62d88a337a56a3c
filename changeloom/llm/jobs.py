"""The training-data operators applied to whole tables.

Each job takes ``(spark, data_dir)``, reads Parquet tables from ``data_dir`` and
returns one row per document, page, piece or match, with digests in place of long
texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm import (
    benchmark_overlap,
    collocations,
    near_duplicates,
    packing,
    page_text,
    repeated_passages,
    shards,
    token_counts,
    toxicity,
    vector_duplicates,
    vector_search,
    warc,
)
from changeloom.session import new_work_dir
from changeloom.sources.tables import read_table


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read the archives back."""
    path = new_work_dir(spark, "web-archives") + "/files"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List long passages that a document repeats from another one or from itself."""
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal documents into eight shards of equal row counts, clustered by language,
    source and length."""
    body = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    slim = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"))
    placed = shards.equal_shards(slim, ["lang", "source", "size"], 8, ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count each document's tokens under a unigram reading of a public vocabulary."""
    vocabulary = token_counts.UnigramVocabulary.from_file(_tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in five, by a checksum of its id, is never trained on."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in documents and count the words they cover."""
    found = benchmark_overlap.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens with balanced cost."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"),
                                    _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's 2,000 strongest phrases of two and three words."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label that are near-duplicates of each other."""
    return vector_duplicates.linked_vectors(read_table(spark, data_dir, "embeddings"))
