"""Test line deduplication against a brute-force comparison and hand-computed cases."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from hitwatch.llm import linking
from hitwatch.llm.edit_distance import within_edits
from hitwatch.llm.lines import (
    BLOCK_PAIRS,
    deduplicate_lines,
    drop_duplicate_lines,
    simhash,
)
from hitwatch.llm.texts import Characters, split_normalised_lines
from tests.llm import corpus


def characters(texts: list[str]) -> Characters:
    return Characters.of(pa.array(texts, pa.string()))


def add_typos(rng: random.Random, line: str, num_typos: int) -> str:
    for _ in range(num_typos):
        position = rng.randrange(len(line))
        line = line[:position] + rng.choice(["", "x", "yz"]) + line[position + 1 :]
    return line


def apply_evenly_spaced_edits(
    rng: random.Random, line: str, num_edits: int, edit_templates: list[str]
) -> str:
    """Apply evenly spaced synthetic edits; ``{}`` in a template keeps the original character."""
    chars = list(line)
    for edit_index in range(num_edits):
        position = edit_index * len(line) // num_edits
        chars[position] = rng.choice(edit_templates).format(line[position])
    return "".join(chars)


def test_within_edits_matches_reference_levenshtein():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab日", k=rng.randint(0, 14))) for _ in range(3000)]
    left, right = texts[::2], texts[1::2]
    distances = np.array(list(map(corpus.levenshtein, left, right)))
    for limits in (
        distances,
        distances + 2,
        np.maximum(distances - 1, 0),
        distances // 2,
    ):
        actual = within_edits(characters(left), characters(right), limits)
        assert (actual == (distances <= limits)).all()


def test_byte_normalisation_matches_character_normalisation():
    rng = random.Random(8)
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    # Build synthetic strings that include letters whose UTF-8 length changes when lowercased.
    alphabet = "aZ9 .\n\r\0ÄİȺẞ\u212a—\u0301日😀𐐀"
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(2000)
    ]
    for text in [all_chars, *random_texts]:
        expected = characters(text.split("\n")).folded().texts()
        assert [
            line.decode() for line in split_normalised_lines(text.encode())
        ] == expected


def test_simhash_is_independent_of_other_lines_in_batch():
    rng = random.Random(9)
    lines = [
        corpus.generate_text(rng, 900)[: rng.choice([0, 1, 3, 80, 3000])]
        for _ in range(100)
    ]
    unbatched_hashes = np.concatenate([simhash(characters([line])) for line in lines])
    assert (simhash(characters(lines)) == unbatched_hashes).all()


def test_simhash_blocks_match_for_most_typos_but_not_unrelated_lines():
    rng = random.Random(2)
    lines = [corpus.generate_text(rng, 40) for _ in range(500)]
    blocks = simhash(characters(lines)).view(np.uint32)
    typo_blocks = simhash(characters([add_typos(rng, line, 1) for line in lines])).view(
        np.uint32
    )
    assert (blocks == typo_blocks).any(axis=1).mean() > 0.95
    assert not (blocks[1:] == blocks[:-1]).any()


@pytest.mark.parametrize(("pairs", "certain_below"), [(8, 8), (24, 12), (120, 15)])
def test_small_hamming_distance_guarantees_matching_block_pair(pairs, certain_below):
    for changed_blocks in map(set, combinations(range(16), certain_below - 1)):
        assert any(map(changed_blocks.isdisjoint, BLOCK_PAIRS[:pairs]))


def test_removes_most_short_near_duplicates_and_keeps_originals(spark):
    rng = random.Random(5)
    lines = [corpus.generate_text(rng, 20)[: rng.randint(35, 60)] for _ in range(500)]
    texts = ["\n".join(lines), "\n".join(add_typos(rng, line, 1) for line in lines)]
    original_doc, typo_doc = corpus.collect_sorted_by_id(
        deduplicate_lines(corpus.make_documents(spark, texts))
    )
    assert original_doc.removed_lines == [] and len(
        typo_doc.removed_lines
    ) > 0.85 * len(lines)


@pytest.mark.parametrize("is_huge", [False, True])
def test_deduplicate_lines_matches_brute_force(spark, request, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(3)
    frequent_line, *other_lines = (corpus.generate_text(rng, 14) for _ in range(40))
    line_pool = [
        add_typos(rng, frequent_line + " la" * rng.randint(0, 12), 1)
        for _ in range(250)
    ]
    line_pool += [
        add_typos(rng, line, rng.randint(0, 3)) for line in other_lines * 4
    ] + ["", "--"] * 9
    texts = ["\n".join(rng.choices(line_pool, k=5)) for _ in range(150)]

    first_occurrence = {}
    for doc_id, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            first_occurrence.setdefault(
                " ".join(corpus.plain_words(line)), (doc_id, line_number)
            )
    del first_occurrence[""]
    pairs = list(combinations(first_occurrence, 2))
    limits = np.array([max(len(a), len(b)) // 10 for a, b in pairs])
    is_match = within_edits(*map(characters, map(list, zip(*pairs))), limits)
    edges = [
        (first_occurrence[a], first_occurrence[b])
        for (a, b), matched in zip(pairs, is_match)
        if matched
    ]
    representatives = set(
        corpus.brute_force_components(first_occurrence.values(), edges).values()
    )
    expected = [
        "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if (doc_id, line_number) in representatives or not corpus.plain_words(line)
        )
        for doc_id, text in enumerate(texts)
    ]
    assert edges and not is_match.all()
    result = corpus.collect_sorted_by_id(
        deduplicate_lines(corpus.make_documents(spark, texts))
    )
    assert [row.text for row in result] == expected


@pytest.mark.parametrize("percent", [90, 70])
def test_finds_duplicates_at_similarity_threshold_across_line_lengths(spark, percent):
    rng, lines = random.Random(6), []
    for length in (9, 10, 19, 20, 45, 63, 64, 100, 127, 128, 300, 700):
        for edit_templates in (["x"], [""], ["x{}"], ["x", "", "{}日"]):
            for extra_edits in (0, 1):
                line = corpus.generate_text(rng, length).replace(" ", "")[:length]
                num_edits = length * (100 - percent) // 100 + extra_edits
                lines += [
                    line,
                    apply_evenly_spaced_edits(rng, line, num_edits, edit_templates),
                ]
    pairs = list(combinations(range(len(lines)), 2))
    left, right = ([lines[index] for index in indices] for indices in zip(*pairs))
    limits = np.array(
        [max(len(a), len(b)) * (100 - percent) // 100 for a, b in zip(left, right)]
    )
    edges = np.array(pairs)[within_edits(characters(left), characters(right), limits)]
    representatives = set(
        corpus.brute_force_components(range(len(lines)), edges.tolist()).values()
    )
    deduped_df = drop_duplicate_lines(
        corpus.make_documents(spark, lines), min_percent=percent
    )
    assert len(lines) / 2 < len(representatives) <= len(lines) * 3 / 4
    assert {row.doc_id for row in deduped_df.collect()} == representatives


def test_deduplication_matches_hand_computed_cases(spark):
    rng = random.Random(4)
    long_line = corpus.generate_text(rng, 150_000)
    rows = [
        (1, "Share this page!\n\nFirst story\n---\nfirst  STORY."),
        (2, "Second story\r\nSHARE this page\r\n---"),
        (2, "Second story\r\nSHARE this page\r\n---"),
        (3, "share this page\n"),
        (4, None),
        (5, ""),
        (6, long_line),
        (7, f"{add_typos(rng, long_line, 3)}\nThe end"),
        (8, "again\n" * 100_000),
        (None, "Second story\nOwn words"),
    ]
    docs = corpus.table(spark, rows).withColumns(
        {"n_chars": lit(-1), "removed": lit("own")}
    )
    result = deduplicate_lines(docs).orderBy(asc_nulls_last("doc_id")).collect()
    assert [(row.text, row.n_lines, row.removed_lines) for row in result] == [
        ("Share this page!\n\nFirst story\n---", 5, [4]),
        *[("Second story\r\n---", 3, [1])] * 2,
        ("", 2, [0]),
        (None, 0, []),
        ("", 1, []),
        (long_line, 1, []),
        ("The end", 2, [0]),
        ("again\n", 100_001, list(range(1, 100_000))),
        ("Own words", 2, [0]),
    ]
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    expected_lengths = {1: 33, 2: 17, 4: -1, 5: -1, 6: -1, 7: 7, 8: 6, None: 9}
    assert {row.doc_id: row.n_chars for row in deduped_df.collect()} == expected_lengths


def test_only_removal_list_remains_on_disk(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_intermediate_files() -> set[Path]:
        shuffle_files = (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        )
        return {*checkpoint_dir.rglob("_SUCCESS"), *shuffle_files}

    files_before = list_intermediate_files()
    deduped_df = drop_duplicate_lines(
        corpus.make_documents(spark, ["a line of text", "a line of test\nmore"])
    )
    assert [file.name for file in list_intermediate_files() - files_before] == [
        "_SUCCESS"
    ]
    assert [row.text for row in corpus.collect_sorted_by_id(deduped_df)] == [
        "a line of text",
        "more",
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_only_large_buckets_need_extra_passes_after_hub_comparison(
    spark, monkeypatch, is_large
):
    rng, passes = random.Random(7), []
    edit_chain = [corpus.generate_text(rng, 12)]
    for _ in range(80):
        edit_chain.append(add_typos(rng, edit_chain[-1], 1))

    def spy_unsettled(entries, original=linking._unsettled):
        passes.append(entries)
        return original(entries)

    monkeypatch.setattr(linking, "_unsettled", spy_unsettled)
    if is_large:
        monkeypatch.setattr("hitwatch.llm.lines._SMALL_BUCKET", 2)
    deduped_df = drop_duplicate_lines(corpus.make_documents(spark, edit_chain))
    assert [row.text for row in deduped_df.collect()] == edit_chain[:1]
    assert bool(passes) == is_large
