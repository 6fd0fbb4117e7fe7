"""Test that shards cover metadata ranges, stay balanced under skew and hold each row once."""

import datetime
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from hitwatch.llm.sharding import assign_shards, write_shards
from tests.llm import corpus


def validate_and_count_shard_bytes(rows: list) -> Counter:
    """Assert that each shard's slots are contiguous and return the byte count per shard."""
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 16
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_grid_is_split_recursively_on_widest_dimension(spark, tmp_path):
    docs = corpus.make_documents(spark, [f"{i:04}" for i in range(256)])
    day = date_add(lit(datetime.date(2024, 1, 1)), expr("int(doc_id DIV 16)"))
    docs = docs.withColumns({"x": col("doc_id") % 16, "day": day})
    sharded = assign_shards(docs, ["x", "day"], target_bytes=64 * 20)
    rows = corpus.collect_sorted_by_id(sharded)
    assert [row.shard for row in rows] == [
        2 * (n % 16 >= 8) + (n >= 128) for n in range(256)
    ]
    write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(4):
        (file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        assert pq.read_table(file)["slot"].to_pylist() == list(range(64))


def test_median_is_weighted_by_bytes(spark):
    docs = corpus.make_documents(spark, ["é" * 42, "a" * 9, "b" * 9, "c" * 9, "d" * 9])
    rows = corpus.collect_sorted_by_id(assign_shards(docs, ["doc_id"], shards=2))
    assert [row.shard for row in rows] == [0, 1, 1, 1, 1]


def test_splits_hot_keys_and_colocates_small_groups_regardless_of_partitioning(
    spark, request
):
    rng = random.Random(1)
    hot_text = corpus.generate_text(rng, 30)
    paired_texts = [corpus.generate_text(rng, 8) for _ in range(80)]
    texts = [hot_text] * 400 + paired_texts * 2 + corpus.EDGE_CASE_TEXTS
    texts += [corpus.generate_text(rng, rng.randint(1, 60)) for _ in range(600)]
    edge_case_size = expr(
        "array(double('nan'), double('inf'), NULL, doc_id, -1e308)[doc_id % 5]"
    )
    source = expr("if(doc_id % 3 > 0, 'hot', if(doc_id % 2 = 0, string(doc_id), NULL))")
    docs = corpus.make_documents(spark, texts).withColumns(
        {"source": source, "size": edge_case_size}
    )
    rows = corpus.collect_sorted_by_id(
        assign_shards(docs, ["source", "size"], shards=7)
    )
    sizes = validate_and_count_shard_bytes(rows)
    max_doc_size = max(len(text or "") for text in texts) + 16
    mean_shard_size = sizes.total() / 7
    assert sorted(sizes) == list(range(7))
    assert all(abs(size - mean_shard_size) <= max_doc_size for size in sizes.values())
    assert len(
        {(row.text, row.shard) for row in rows if row.text in paired_texts}
    ) == len(paired_texts)

    request.getfixturevalue("as_if_huge")
    request.getfixturevalue("settings")({"spark.sql.shuffle.partitions": 3})
    rerun_rows = corpus.collect_sorted_by_id(
        assign_shards(docs.repartition(5), ["source", "size"], shards=7)
    )
    assert [(row.shard, row.slot) for row in rerun_rows] == [
        (row.shard, row.slot) for row in rows
    ]


def test_handles_duplicate_rows_null_ids_and_oversized_document(spark):
    rows = [(1, "same")] * 3 + [(None, None)] * 2 + [(2, "x" * 1_000_000), (3, "other")]
    sharded_rows = assign_shards(
        corpus.table(spark, rows), ["doc_id"], shards=2
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert sorted(validate_and_count_shard_bytes(sharded_rows)) == [0, 1]
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 4


def test_requires_at_least_one_dimension(spark):
    with pytest.raises(ValueError, match="dimension"):
        assign_shards(corpus.make_documents(spark, ["a"]), [])
