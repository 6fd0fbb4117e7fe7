"""Test that Python workers receive small Arrow batches and release freed memory to the OS."""

import os
import sys
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from hitwatch.llm.texts import apply_chunked_udf
from tests.llm import corpus

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_worker_releases_freed_memory_after_task(spark):
    def get_rss_bytes(pid: int) -> int:
        pages = int(Path(f"/proc/{pid}/statm").read_text().split()[1])
        return pages * os.sysconf("SC_PAGESIZE")

    def allocate_memory(ids: pa.Array) -> pa.Array:
        blocks = [b"x" * 50_000 for _ in range(4000 * len(ids))]
        # Retain scattered blocks to fragment the heap so the allocator cannot trim it on its own.
        sys.kept_blocks = blocks[99::100]
        return pa.array([[os.getpid(), get_rss_bytes(os.getpid())]])

    (row,) = (
        spark.range(0, 1, 1, 1)
        .select(apply_chunked_udf(allocate_memory, "array<long>", "id"))
        .collect()
    )
    worker_pid, rss_during_task = row[0]
    assert rss_during_task - get_rss_bytes(worker_pid) > 100 * 2**20


def test_building_pipeline_stage_limits_arrow_batch_size(spark, settings, sample_dir):
    settings({MAX_BATCH_BYTES_KEY: 1})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    corpus_pipeline.tokenize(
        spark, corpus.make_documents(spark, ["a text"]), sample_dir
    )
    long_texts = spark.range(0, 4000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS text")

    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    batch_sizes = long_texts.select(
        apply_chunked_udf(get_batch_bytes, "long", "text").alias("bytes")
    )
    assert batch_sizes.agg(F.max("bytes")).first()[0] < 10**7


def test_pipeline_stage_preserves_configured_batch_size(spark, settings, sample_dir):
    settings({MAX_BATCH_BYTES_KEY: "12345b"})
    corpus_pipeline.tokenize(
        spark, corpus.make_documents(spark, ["a text"]), sample_dir
    )
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "12345b"
