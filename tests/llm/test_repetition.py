"""Test the repetition metrics against brute-force word n-gram counts in plain Python."""

import random
from collections import Counter

import pytest

from hitwatch.llm.repetition import DUPLICATE_NGRAM_THRESHOLDS, apply_quality_rules
from tests.llm import corpus


def brute_force_repetition_metrics(text: str) -> dict:
    words = corpus.split_words(text)
    line_counts = Counter(line for line in text.split("\n") if corpus.split_words(line))
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_share": sum(len(line) * (n - 1) for line, n in line_counts.items())
        / (len(text) or 1),
    }
    for ngram_size in DUPLICATE_NGRAM_THRESHOLDS:
        ngrams = corpus.runs(words, ngram_size)
        ngram_counts = Counter(ngrams)
        starts = (
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        )
        duplicate_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        duplicate_chars = sum(len(words[pos]) for pos in duplicate_positions)
        metrics[f"dup_{ngram_size}gram_share"] = duplicate_chars / (
            metrics["word_chars"] or 1
        )
        if ngram_size == 8:
            metrics["n_repeat_words"] = len(duplicate_positions)
    return metrics


def test_metrics_match_brute_force(spark):
    rng, words = random.Random(1), ["a", "A", "bé", "#$", "a\n", "\n"]
    texts = [
        " ".join(rng.choices(words[: 2 + n % 5], k=n % 90)) for n in range(600)
    ] * 2
    long_text = corpus.generate_text(rng, 110_000)
    texts += [*corpus.EDGE_CASE_TEXTS, f"{long_text} {long_text[:500]}"]
    for row in apply_quality_rules(corpus.make_documents(spark, texts)).collect():
        expected = brute_force_repetition_metrics(row.text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_failed_rules_are_reported_by_name(spark):
    words = [f"w{i:03}" for i in range(100)]
    texts = [
        " ".join(words[:20]),
        " ".join(words[:19]),
        " ".join(words[:40] + words[:5]),
        " ".join(words[:30]) + "\nx\n" + "y" * 200 + "\nz\n" + "y" * 200,
        None,
    ]
    rows = corpus.collect_sorted_by_id(
        apply_quality_rules(corpus.make_documents(spark, texts))
    )
    assert [(row.base_failed, row.kept, row.failed_rules) for row in rows] == [
        (False, True, []),
        (True, False, ["n_words"]),
        (False, False, ["dup_5gram_share"]),
        (False, False, ["dup_line_share"]),
        (True, False, ["n_words"]),
    ]


def test_overwrites_conflicting_columns_and_preserves_others(spark):
    docs = spark.sql(
        "SELECT 'a b' AS text, 'own' AS N_WORDS, 'own' AS kept, 'own' AS `x.y`"
    )
    (row,) = apply_quality_rules(docs).collect()
    assert (row.n_words, row.kept, row["x.y"]) == (
        2,
        False,
        "own",
    ) and "N_WORDS" not in row
