"""Test the containment search against a brute-force comparison of all items and documents."""

import random

import pytest
from pyspark.sql.functions import lit

from hitwatch.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contamination,
    signature_length,
)
from tests.llm import corpus


def brute_force_matches(texts: list[str | None], items: list[str | None]) -> set[tuple]:
    matches = set()
    for doc_id, text in enumerate(texts):
        words = corpus.plain_words(text)
        doc_shingles = {width: set(corpus.runs(words, width)) for width in (3, 4, 5)}
        for item_id, item_words in enumerate(map(corpus.plain_words, items)):
            if (width := min(len(item_words), 5)) >= 3:
                item_shingles = set(corpus.runs(item_words, width))
                if 100 * len(item_shingles & doc_shingles[width]) >= 80 * len(
                    item_shingles
                ):
                    matches.add(
                        (
                            doc_id,
                            item_id,
                            len(item_shingles & doc_shingles[width])
                            / len(item_shingles),
                        )
                    )
    return matches


@pytest.mark.parametrize("is_huge", [False, True])
def test_find_leaks_matches_brute_force(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    prompt = "Answer the following question about the text:"
    items = [
        corpus.generate_text(rng, length)
        for length in (1, 2, 3, 4, 5, 6, 9, 14, 37, 70, 600)
    ]
    items += [f"{prompt} {corpus.generate_text(rng, 20)}" for _ in range(5)] + [
        items[8],
        None,
        "",
        "?",
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        f"{corpus.generate_text(rng, 100_000)} {items[7]}",
        *items,
    ]
    for item in items[:17] * 8:
        words = item.split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.1))])
        excerpt = (
            corpus.replace_random_words(rng, excerpt, rng.randint(0, 1))
            .upper()
            .replace(" ", ",\n", 2)
        )
        texts.append(
            f"{prompt} {corpus.generate_text(rng, rng.randint(0, 300))} ({excerpt}) the end"
        )
    benchmark = corpus.table(spark, enumerate(items), "item_id")
    leaks = find_leaks(corpus.make_documents(spark, texts), benchmark)
    actual = [(row.doc_id, row.item_id, row.containment) for row in leaks.collect()]
    assert sorted(actual) == sorted(brute_force_matches(texts, items))
    assert any(containment < 0.9 for _, _, containment in actual)


def test_handles_duplicate_rows_and_null_ids(spark):
    item = "one two three four five six"
    contaminated_text = f"Zero; {item}; seven"
    rows = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, "clean"),
        (None, contaminated_text),
        (None, "clean"),
        (2, None),
    ]
    docs = corpus.table(spark, rows).withColumns({"key": lit(5), "leaks": lit("own")})
    benchmark = corpus.table(spark, [(3, item), (3, item), (None, item)], "item_id")
    marked_rows = mark_contamination(docs, benchmark).collect()
    assert len(marked_rows) == len(rows) and all(row.key == 5 for row in marked_rows)
    for row in marked_rows:
        expected = (
            [(None, 1.0, 1, 7), (3, 1.0, 1, 7)] if row.text == contaminated_text else []
        )
        assert (list(map(tuple, row.leaks)), row.contaminated) == (
            expected,
            bool(expected),
        )
    clean_rows = set(map(tuple, drop_contaminated(docs, benchmark).collect()))
    assert clean_rows == {
        (*row, 5, "own") for row in rows if row[1] != contaminated_text
    }
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_signature_length_exceeds_allowed_missing_shingles_up_to_probabilistic_cap():
    assert [signature_length(size, 80) for size in (1, 16, 64, 128, 2**20)] == [
        2,
        5,
        14,
        16,
        16,
    ]
    assert signature_length(1000, 100) == 2
