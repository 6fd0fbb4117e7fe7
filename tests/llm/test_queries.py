"""Tests for the built-in corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hitwatch.llm import bpe, queries, queries_sql
from tests.llm import corpus

SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_LEADING_COLUMNS = {
    "license_scan": "doc_id bigint, licenses array<string>, restricted boolean",
    "language_id": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "line_dedup": "doc_id bigint, text string, n_lines int, n_removed int",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "toxicity_scores": SCORES_SCHEMA,
    "near_dedup": "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    "benchmark_contamination": "doc_id bigint, contaminated boolean, n_leaks int",
    "quality_rules": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "kd_tree_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    "quality_scores": SCORES_SCHEMA,
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    row key node size words lines removed score kept ids decoded matches shard slot label draw
    held_out statistics n_words leaks digest group values fold _salt
""".split()


def write_corpus_tables(
    data_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    """Write the corpus tables as Parquet, with null metadata for every third document."""
    documents = [
        (
            *row,
            *((None,) * 3 if n % 3 == 2 else ("xx", "src", len(row[1] or ""))),
            *CONFLICTING_COLUMNS,
        )
        for n, row in enumerate(rows)
    ]
    int64, string = pa.int64(), pa.string()
    columns = {
        "doc_id": int64,
        "text": string,
        "lang": string,
        "source": string,
        "n_chars": int64,
    }
    tables = {
        "documents": (columns | dict.fromkeys(CONFLICTING_COLUMNS, string), documents),
        "labels": (
            {"doc_id": int64, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": ({"item_id": int64, "text": string}, items),
    }
    for name, (types, records) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in records], pa.schema(types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    return [
        *enumerate(corpus.EDGE_CASE_TEXTS, -3),
        (None, "no id at all"),
        (None, None),
        (5, "twin"),
    ] * 2


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory, odd_rows) -> str:
    labels = [
        (1, 1, 0),
        (1, 0, 1),
        (2, None, None),
        (None, 1, 1),
        (-3, 0, 0),
        (99, 1, 1),
    ]
    items = [(None, None), (1, ""), (2, "no id at all"), (2, "no id at all")]
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd-corpus"), odd_rows, labels, items
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus_tables(tmp_path_factory.mktemp("empty-corpus"), [], [], [])


@pytest.mark.parametrize("name", EXPECTED_LEADING_COLUMNS)
def test_query_returns_one_result_per_edge_case_row(spark, odd_corpus, odd_rows, name):
    result = getattr(queries, name)(spark, odd_corpus)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(
        EXPECTED_LEADING_COLUMNS[name]
    )
    rows = result.toArrow()
    assert sorted(rows["doc_id"].to_pylist(), key=str) == sorted(
        (r[0] for r in odd_rows), key=str
    )
    columns_with_nulls = {
        column for column in rows.column_names if rows[column].null_count
    }
    assert columns_with_nulls <= {"doc_id", "text", "component_id", "grown_shard"}


@pytest.mark.parametrize("name", EXPECTED_LEADING_COLUMNS)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "name", ["near_dedup", "benchmark_contamination", "quality_rules"]
)
def test_query_matches_reference_sql_on_sample(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        cursor = conn.execute(getattr(queries_sql, f"{name.upper()}_SQL"))
        column_names = [column[0] for column in cursor.description]
        expected = [dict(zip(column_names, row)) for row in sorted(cursor.fetchall())]
    actual = corpus.collect_sorted_by_id(getattr(queries, name)(spark, sample_dir))
    assert [row.asDict(recursive=True) for row in actual] == expected


@pytest.mark.parametrize(
    "name, folds, fold, guess, table, truth, accuracy",
    [
        ("language_id", 4, 2, "lang_pred", "documents", "lang", 0.99),
        ("toxicity_scores", 5, 0, "predicted", "labels", "toxic", 0.95),
        ("quality_scores", 3, 1, "predicted", "labels", "quality", 0.97),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, name, folds, fold, guess, table, truth, accuracy
):
    labels = pq.read_table(
        f"{sample_dir}/{table}.parquet", columns=["doc_id", truth]
    ).to_pydict()
    labels = dict(zip(*labels.values()))
    rows = getattr(queries, name)(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row[guess] == labels[row.doc_id] for row in eval_rows) >= accuracy * len(
        eval_rows
    )


def test_bpe_round_trip_digests_match_known_encoding(spark, tmp_path):
    data_dir = write_corpus_tables(tmp_path, [(1, "Hello world"), (2, None)], [], [])
    contents = b"15496 995", b"Hello world", b""
    ids_hash, text_hash, empty_hash = (
        hashlib.sha256(content).hexdigest() for content in contents
    )
    rows = corpus.collect_sorted_by_id(queries.bpe_round_trip(spark, data_dir))
    assert list(map(tuple, rows)) == [
        (1, 2, ids_hash, text_hash),
        (2, 0, empty_hash, empty_hash),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean = [corpus.generate_text(rng, 100) for _ in range(60)]
    item = corpus.generate_text(rng, 30)
    # The insults are synthetic test data.
    toxic = [
        f"zorgnik {corpus.generate_text(rng, 100)} zorgnik idiot" for _ in range(30)
    ]
    words = clean[2].split()
    injected_texts = [
        f"{clean[0].upper()}\nA line of its own",
        clean[1],
        " ".join(words[50:] + words[:50]),
        f"{corpus.generate_text(rng, 80)} {item}",
        None,
    ]
    labels = [(n, 1, int(n >= 60)) for n in range(85)]
    data_dir = write_corpus_tables(
        tmp_path, list(enumerate(clean + toxic + injected_texts)), labels, [(0, item)]
    )
    encoded = corpus_pipeline.run(spark, data_dir)
    result = corpus.collect_sorted_by_id(
        bpe.decode(encoded, bpe.load_vocabulary(spark))
    )
    expected = [*enumerate(clean), (90, "A line of its own"), (94, "")]
    assert [(row.doc_id, row.decoded.decode()) for row in result] == expected
    assert all(
        row.lossless and row.n_tokens == len(row.ids) and row.key == "key"
        for row in result
    )


def test_pipeline_deduplicates_documents_with_edited_paragraphs(spark, tmp_path):
    rng = random.Random(2)

    def corrupt_line(line: str) -> str:
        # Synthetic corruption: overwrite a contiguous 5% to 10% of the characters.
        count = rng.randint(len(line) // 20 + 1, len(line) // 10)
        start = rng.randrange(len(line) - count)
        return (
            line[:start]
            + "".join(rng.choices("cghjvwxyz", k=count))
            + line[start + count :]
        )

    groups = [
        [corpus.generate_text(rng, n_words) for n_words in (15, 30, 60, 90, 120)]
        for _ in range(20)
    ]
    texts = ["\n".join(lines) for lines in groups]
    for lines in groups * 2:
        lines_to_edit = rng.sample(lines, 2)
        texts.append(
            "\n".join(
                corrupt_line(line) if line in lines_to_edit else line for line in lines
            )
        )
    data_dir = write_corpus_tables(tmp_path, list(enumerate(texts)), [(1, None, 0)], [])
    assert [
        row.doc_id
        for row in corpus.collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    ] == [*range(20)]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_pipeline_deduplicates_edge_case_rows(spark, odd_rows, tmp_path):
    data_dir = write_corpus_tables(
        tmp_path, odd_rows, [(1, None, 0)], [(None, "no id at all"), (1, None)]
    )
    encoded = corpus_pipeline.run(spark, data_dir).collect()
    expected = [doc_id for doc_id, text in set(odd_rows) if text != "no id at all"]
    assert sorted((row.doc_id for row in encoded), key=str) == sorted(expected, key=str)
    assert all(row.lossless for row in encoded)


def test_pipeline_drops_contaminated_documents_despite_line_dedup(spark, tmp_path):
    rng = random.Random(3)
    intro, question, *choices = (
        corpus.generate_text(rng, n_words) for n_words in (30, 13, 5, 5, 5)
    )
    items = [f"{intro}\n{question}", "\n\n".join([intro, *choices])]
    suffixes = [intro, *items, choices[0], ""]
    texts = [f"{corpus.generate_text(rng, 80)}\n{suffix}" for suffix in suffixes]
    texts.append(f"{corpus.generate_text(rng, 80)} {choices[1]} {choices[2]}")
    data_dir = write_corpus_tables(
        tmp_path, list(enumerate(texts)), [(1, None, 0)], list(enumerate(items))
    )
    assert [
        row.doc_id
        for row in corpus.collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    ] == [3, 4, 5]
