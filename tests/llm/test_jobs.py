"""The jobs over whole tables: the values that they derive, and tables without rows."""

import hashlib
import inspect
import zlib

import pytest

import corpus_pipeline
from changeloom.llm import jobs
from tests.conftest import data_dir

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
JOBS = sorted(name for name, job in inspect.getmembers(jobs, inspect.isfunction)
              if job.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no-rows"))
    for table in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, no_rows, name):
    assert getattr(jobs, name)(spark, no_rows).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_pipeline_stage_on_empty_tables(spark, no_rows, name, stage):
    docs = spark.read.parquet(f"{no_rows}/documents.parquet")
    result = stage(spark, docs, no_rows)
    assert result.count() == 0
    assert name == corpus_pipeline.STAGES[-1][0] or result.columns == docs.columns


def test_shards_are_even_and_describe_their_rows(spark):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()}
    rows = jobs.shard_documents(spark, data_dir("odd")).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all((r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "rows") for r in rows)
    slots = [sorted(r.slot for r in rows if r.shard == shard) for shard in range(8)]
    assert all(held == list(range(len(held))) for held in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_contamination_names_its_items(spark, tmp_path):
    """Made-up passages: item 10 sorts before item 9, since ids are compared as text."""
    passages = {i: " ".join(f"w{i}x{k}" for k in range(12)) for i in (9, 10)}
    spark.createDataFrame([(1, f"So {passages[9].upper()}. And {passages[10]}!"), (2, "clean"), (3, None)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(passages.items()), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in jobs.benchmark_contamination(spark, str(tmp_path)).collect()}
    first, nothing = rows[1], hashlib.sha256(b"").hexdigest()
    assert (first.n_words, first.n_hit, first.n_items, first.contaminated) == (26, 24, 2, True)
    assert first.items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert [(rows[i].n_words, rows[i].n_hit, rows[i].items_sha256, rows[i].contaminated) for i in (2, 3)] == [
        (1, 0, nothing, False), (0, 0, nothing, False)]
