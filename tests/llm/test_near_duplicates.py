"""Test near-duplicate groups against brute force, and the accuracy of HyperMinHash estimates."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hitwatch.llm import hyperminhash, linking
from hitwatch.llm.near_duplicates import (
    MISS_PROBABILITY,
    compute_lsh_params,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from hitwatch.llm.texts import mix64
from tests.llm import corpus

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts: list[str | None], width: int) -> list[tuple]:
    tokenized_texts = [
        corpus.split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        for text in texts
    ]
    shingle_sets = [
        set(corpus.runs(terms, min(width, len(terms)))) if terms else set()
        for terms in tokenized_texts
    ]
    edges = (
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    )
    component_ids = corpus.brute_force_components(range(len(texts)), edges)
    return [
        (doc_id, len(terms), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, terms in enumerate(shingle_sets)
    ]


def build_edge_case_corpus() -> list[str | None]:
    """Build a shuffled corpus of near-duplicate edge cases.

    Includes a large cluster without its source text, a chain of overlapping texts, pairs
    around the similarity threshold, short texts and unusual inputs.
    """
    rng = random.Random(1)
    base_text = corpus.generate_text(rng, 120)
    chain_words = corpus.generate_text(rng, 200).split()
    texts = [
        corpus.replace_random_words(rng, base_text, rng.randint(1, 7))
        for _ in range(260)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 6)]
    for num_shared in (79, 80, 81):
        words = corpus.generate_text(rng, 103).split()
        texts += [" ".join(words), " ".join(words[: num_shared + 3])]
    for length in range(1, 14):
        text = corpus.generate_text(rng, length)
        texts += [text, text.upper(), f"{text} extra", f" {text}\n".replace(" ", "\t ")]
    long_text = corpus.generate_text(rng, 120_000)
    texts += [
        long_text,
        corpus.replace_random_words(rng, long_text, 1000),
        "École",
        "école",
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("is_huge, width", [(False, 4), (True, 5)])
def test_groups_match_brute_force(spark, request, is_huge, width):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    texts = build_edge_case_corpus()
    groups = find_near_duplicate_groups(
        corpus.make_documents(spark, texts), shingle_words=width
    )
    assert list(
        map(tuple, corpus.collect_sorted_by_id(groups))
    ) == brute_force_near_duplicates(texts, width)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    rng, pair_batches = random.Random(2), []
    base_text = corpus.generate_text(rng, 150)
    texts = [
        corpus.replace_random_words(rng, base_text, rng.randint(0, 9))
        for _ in range(1200)
    ]
    original_link_groups = linking.link_groups

    def spy_link_groups(candidates, verify_pairs, **kwargs):
        return original_link_groups(
            candidates,
            lambda batch: pair_batches.append(batch) or verify_pairs(batch),
            **kwargs,
        )

    monkeypatch.setattr(linking, "link_groups", spy_link_groups)
    groups = find_near_duplicate_groups(
        corpus.make_documents(spark, texts), shingle_words=4
    )
    assert list(
        map(tuple, corpus.collect_sorted_by_id(groups))
    ) == brute_force_near_duplicates(texts, 4)
    assert sum(pairs.count() for pairs in pair_batches) < 20 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rng = random.Random(3)
    a, b, c = (corpus.generate_text(rng, 40) for _ in range(3))
    rows = [
        (None, a),
        (7, a),
        (7, a),
        (7, b),
        (9, b),
        (None, c),
        (None, c),
        (4, None),
        (4, None),
    ]
    docs = corpus.table(spark, rows).withColumns({"key": lit(1), "kept": lit("own")})
    groups = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id", "kept")
        .collect()
    )
    expected_groups = [(None, 7, False), (9, 7, False), *[(7, 7, True)] * 3]
    expected_groups += [(None, None, True), (4, 4, True)] * 2
    assert Counter(map(tuple, groups)) == Counter(expected_groups)
    expected_rows = [(*row, 1, "own") for row in [(7, a), (7, b), (None, c), (4, None)]]
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        expected_rows
    )


def sketch_pairs(
    num_shared: int, num_exclusive: int, num_pairs: int
) -> list[np.ndarray]:
    hashes = mix64(np.arange(num_pairs * (num_shared + 2 * num_exclusive))).reshape(
        num_pairs, -1
    )
    row_indices = np.repeat(np.arange(num_pairs), num_shared + num_exclusive)
    sides = hashes[:, : num_shared + num_exclusive], hashes[:, num_exclusive:]
    return [hyperminhash.sketch(side.ravel(), row_indices, num_pairs) for side in sides]


@pytest.mark.parametrize("shared, own", [(8, 1), (80, 10), (4000, 500)])
def test_pairs_at_threshold_share_bands_and_have_unbiased_estimates(shared, own):
    left, right = sketch_pairs(shared, own, 500)
    sizes, (num_bands, rows_per_band) = np.full(500, shared + own), compute_lsh_params(
        0.8
    )
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    band_matches = hyperminhash.band_keys(
        left, num_bands, rows_per_band
    ) == hyperminhash.band_keys(right, num_bands, rows_per_band)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.min() > 0.65
    assert (
        band_matches.mean() == pytest.approx(0.8**rows_per_band, abs=0.02)
        and band_matches.any(axis=1).all()
    )
    assert (1 - 0.8**rows_per_band) ** num_bands <= MISS_PROBABILITY


def test_jaccard_estimate_corrects_for_random_collisions(monkeypatch):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 1)
    (left, right), sizes = sketch_pairs(1000, 2000, 200), np.full(200, 3000)
    assert (left == right).mean() > 0.25
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.2, abs=0.02)
