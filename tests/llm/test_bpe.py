"""Test that prefix-table BPE encoding matches tiktoken, including after appends and edits."""

import base64
import random
import sys
from types import SimpleNamespace

import pytest
import tiktoken
from pyspark.sql.functions import col

from hitwatch.llm import bpe
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *"ab 'lsrve\n\t1.é日😀 ",
    "  ",
    "the",
    "ing",
    "'ll",
    "aaaa",
    "====",
    "0000",
]


def generate_random_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.load_vocabulary(spark)


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(1)
    reference_encode = make_tiktoken_encoder(vocabulary.ranks.value)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 40) for _ in range(2000)),
    ]
    texts += [
        "a" * 5001,
        "=" * 777,
        " " * 300 + "x",
        corpus.generate_text(rng, 150_000),
    ]
    texts.append(corpus.generate_text(rng, 3000).replace(" ", ""))
    encoded = bpe.encode(corpus.make_documents(spark, texts), vocabulary)
    for text, row in zip(
        texts, corpus.collect_sorted_by_id(bpe.decode(encoded, vocabulary)), strict=True
    ):
        assert (
            row.ids == reference_encode(text or "")
            and row.decoded == (text or "").encode()
        )


def test_pretokenization_matches_tiktoken_across_unicode(spark, vocabulary):
    """A symbol before ``'s`` consumes the apostrophe; whitespace merges with preceding spaces."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0x40000, sys.maxunicode + 1, 257),
    ]
    probes = [f"{chr(code_point)}'s  {chr(code_point)}1 " for code_point in code_points]
    texts = [
        "".join(probes[start : start + 512]) for start in range(0, len(probes), 512)
    ]
    reference_encode = make_tiktoken_encoder(vocabulary.ranks.value)
    encoded = corpus.collect_sorted_by_id(
        bpe.encode(corpus.make_documents(spark, texts), vocabulary)
    )
    pairs = zip(texts, encoded, strict=True)
    assert [
        hex(ord(text[0])) for text, row in pairs if row.ids != reference_encode(text)
    ] == []


def test_vocabulary_allows_arbitrary_rank_order_but_requires_all_bytes(spark, tmp_path):
    rng = random.Random(2)
    multibyte_tokens = {
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(80)
    }
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(multibyte_tokens), len(multibyte_tokens)
    )
    path = tmp_path / "ranks.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    vocabulary = bpe.load_vocabulary(spark, str(path))
    texts = [
        "".join(rng.choices("abc", k=n))
        for n in (2, 3, 4, 5, 9, 200)
        for _ in range(200)
    ]
    encoded = corpus.collect_sorted_by_id(
        bpe.encode(corpus.make_documents(spark, texts), vocabulary)
    )
    assert [row.ids for row in encoded] == list(
        map(make_tiktoken_encoder(vocabulary.ranks.value), texts)
    )
    path.write_bytes(b"YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.load_vocabulary(spark, str(path))


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    id_arrays = "array(64, 65), array(), NULL, array(64, NULL), array(-1), array(50256)"
    decoded = bpe.decode(
        spark.sql(f"SELECT explode(array({id_arrays})) AS ids"), vocabulary
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_edits_and_appends_match_full_reencoding(spark, vocabulary):
    rng = random.Random(3)
    rows = [(-1, None, None, None, None, None)]
    expected_texts = [""]
    for doc_id in range(3000):
        text = generate_random_text(rng, 14)
        replacement = generate_random_text(rng, 2)
        suffix = generate_random_text(rng, 2)
        start = rng.randint(0, len(text) + 1)
        end = start + rng.choice([0, 0, 1, 2, 7])
        rows.append((doc_id, text, start, end, replacement, suffix))
        expected_texts.append(text[:start] + replacement + text[end:] + suffix)
    schema = "doc_id long, text string, start int, end int, new string, suffix string"
    editable_df = bpe.encode_editable(
        spark.createDataFrame(rows, schema).coalesce(1), vocabulary
    )
    edited_df = bpe.replace_span(
        editable_df, vocabulary, col("start"), col("end"), col("new")
    )
    edited_df = bpe.append(edited_df, vocabulary, col("suffix")).drop(
        "start", "end", "new", "suffix"
    )
    expected_docs = corpus.table(spark, enumerate(expected_texts, -1))
    reencoded = corpus.collect_sorted_by_id(
        bpe.encode_editable(expected_docs, vocabulary)
    )
    assert corpus.collect_sorted_by_id(edited_df) == reencoded
    assert [row.ids for row in reencoded] == [
        *map(make_tiktoken_encoder(vocabulary.ranks.value), expected_texts)
    ]


def test_edit_recomputes_only_nearby_prefixes(vocabulary, monkeypatch):
    coder = bpe._Coder(SimpleNamespace(value=vocabulary.ranks.value))
    coder.prepare()
    text = corpus.generate_text(random.Random(4), 2000) + " " + "long" * 500
    state = coder.edit("", [0], [0], [], 0, 0, text)[:4]
    prefix_counts = []
    original_extend = coder.extend

    def spy_extend(content: bytes, table: list[int]) -> list[int]:
        prefix_counts.append(len(content) - len(table))
        return original_extend(content, table)

    monkeypatch.setattr(coder, "extend", spy_extend)
    coder.edit(*state, len(text), len(text), "er")
    assert sum(prefix_counts) == 2
    coder.edit(*state, 5000, 5001, "x")
    assert sum(prefix_counts) < 25
