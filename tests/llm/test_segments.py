"""Test that the segment join yields the same connected components as all-pairs edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hitwatch.llm import edit_distance, segments
from hitwatch.llm.texts import Characters
from tests.costs import measured
from tests.llm import corpus


@pytest.mark.parametrize("percent", [100, 90, 75, 30])
def test_components_match_brute_force_across_many_tasks(spark, monkeypatch, percent):
    monkeypatch.setattr(segments, "CHARACTERS_PER_TASK", 150)
    rng, unique_lines = random.Random(1), set()
    for _ in range(25):
        line = "".join(rng.choices("abc日", k=rng.randint(1, 45)))
        for _ in range(6):
            unique_lines.add(line)
            for _ in range(rng.randint(1, 4)):
                pos = rng.randint(0, len(line))
                line = line[:pos] + rng.choice(["", "a", "bc"]) + line[pos + 1 :]
    lines = sorted(unique_lines - {""})
    components = [n if n % 20 else 0 for n in range(len(lines))]
    expected_edges = [
        (a, b)
        for (a, left), (b, right) in combinations(zip(components, lines), 2)
        if 100 * corpus.levenshtein(left, right)
        <= (100 - percent) * max(len(left), len(right))
    ]
    rows = list(zip(components, map(len, lines), lines))
    df = spark.createDataFrame(rows, "component long, size int, line string")
    edges = segments.find_component_edges(
        df, Counter(map(len, lines)), percent
    ).rows.collect()
    assert corpus.brute_force_components(
        components, edges
    ) == corpus.brute_force_components(components, expected_edges)


def test_each_line_is_shuffled_once_regardless_of_task_count(spark, monkeypatch):
    monkeypatch.setattr(segments, "CHARACTERS_PER_TASK", 2000)
    rng = random.Random(2)
    originals = ["".join(rng.choices("abcdefgh", k=size)) for size in [10, *[40] * 200]]
    lines = [text for line in originals for text in (line, line[:5] + line[6:])]
    rows = [(i, len(line), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "component long, size int, line string")
    partition_counts = []

    def search_spy(task_rows, percent, original=segments._searched):
        partition_counts.append(task_rows.rdd.getNumPartitions())
        return original(task_rows, percent)

    monkeypatch.setattr(segments, "_searched", search_spy)
    with measured(spark) as metrics:
        edges = segments.find_component_edges(df, Counter(map(len, lines)), 90).rows
    assert sorted(edges.collect()) == [(n + 1, n) for n in range(0, len(lines), 2)]
    assert metrics["shuffled_rows"] == len(lines)
    assert sum(partition_counts) == 9


def test_search_raises_when_index_row_follows_probe_row():
    batches = (pa.record_batch({"is_host": [is_host]}) for is_host in (False, True))
    with pytest.raises(RuntimeError, match="before its visitors"):
        list(segments._find_task_edges(batches, 90))


def test_substrings_of_unrelated_lines_rarely_hit_index_keys():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(700)]
    index_batch = pa.record_batch(
        {"component": range(350), "size": [400] * 350, "line": texts[:350]}
    )
    probes = Characters.of(pa.array(texts[350:]))
    *_, keys = segments._SegmentIndex([index_batch], 90)._lookups(
        probes, np.arange(350, 700)
    )
    assert keys.sum() < 0.1 * len(probes.codes)


def test_missing_ngram_filter_has_no_false_negatives():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc日", k=rng.randint(1, 30))) for _ in range(2000)]
    left = [text[: rng.randint(1, 30)] + rng.choice(["", "a"]) for text in texts]
    for subset in (slice(None), *(slice(i, i + 1) for i in range(100))):
        n_missing = segments._count_missing_ngrams(
            *(Characters.of(pa.array(side[subset])) for side in (left, texts))
        )
        assert (
            n_missing
            <= 4 * np.array(list(map(corpus.levenshtein, left[subset], texts[subset])))
        ).all()


def compute_component_groups(lines: list[str], components: list[int]) -> dict[int, int]:
    """Index all lines in a single task and map each component to its merged group."""
    columns = {"component": components, "size": list(map(len, lines)), "line": lines}
    batch = pa.record_batch({"is_host": [True] * len(lines), **columns})
    edges = [
        row
        for edge_batch in segments._find_task_edges(iter([batch]), 90)
        for row in edge_batch.to_pylist()
    ]
    return corpus.brute_force_components(
        components, [(row["a"], row["b"]) for row in edges]
    )


def overwritten(rng: random.Random, line: str, count: int) -> str:
    """Simulate corruption by replacing ``count`` consecutive characters with random digits."""
    start = rng.randint(0, len(line) - count)
    return (
        line[:start]
        + "".join(rng.choices("0123456789", k=count))
        + line[start + count :]
    )


def test_cluster_near_misses_skip_expensive_edit_distance_check(monkeypatch):
    rng, check_results = random.Random(5), []
    line = "".join(rng.choices("abcdefghijklmnop", k=300))
    cluster = sorted({overwritten(rng, line, 2) for _ in range(300)})
    outliers = [overwritten(rng, line, 60) for _ in range(20)]

    def within_edits_spy(left, right, limits, original=segments.within_edits):
        check_results.append(original(left, right, limits))
        return check_results[-1]

    monkeypatch.setattr(segments, "within_edits", within_edits_spy)
    lines = [*cluster, overwritten(rng, line, 28), *outliers]
    groups = compute_component_groups(lines, [0] * len(cluster) + [*range(1, 22)])
    assert groups == {0: 0, 1: 0, **{n: n for n in range(2, 22)}}
    assert np.concatenate(check_results).all()


def test_long_lines_sharing_only_one_passage_are_not_candidates():
    rng = random.Random(8)
    passage, *suffixes = (
        "".join(rng.choices("abcdefghijklmnop", k=3750)) for _ in range(3)
    )
    # Each suffix is a repeating pattern, so the shared passage has the rarest segments.
    lines = [passage[:250] + (suffix[:90] * 42)[:3750] for suffix in suffixes]
    batch = pa.record_batch({"component": [0, 1], "size": [4000] * 2, "line": lines})
    candidates = segments._SegmentIndex([batch], 90).candidates(
        Characters.of(batch["line"]), np.arange(2)
    )
    assert sum(len(probe_rows) for probe_rows, _ in candidates) == 0


@pytest.mark.parametrize("at_once", [1, 50, 2**20])
def test_components_are_independent_of_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(segments, "_MATCHES", at_once)
    monkeypatch.setattr(segments, "_STEP", 97 * at_once)
    monkeypatch.setattr(segments, "_VISITOR_CHARACTERS", 500 * at_once)
    rng, unique_lines = random.Random(9), set()
    for _ in range(40):
        line = "".join(rng.choices("abcd日", k=rng.randint(80, 100)))
        for _ in range(6):
            unique_lines.add(line)
            for _ in range(rng.randint(4, 11)):
                pos = rng.randint(0, len(line))
                line = line[:pos] + rng.choice(["", "a", "bc"]) + line[pos + 1 :]
    lines = sorted(unique_lines)
    line_ids = [*range(len(unique_lines))]
    pairs = np.array(list(combinations(line_ids, 2)))
    sides = [Characters.of(pa.array(lines).take(indices)) for indices in pairs.T]
    limits = np.array(list(map(len, lines)))[pairs].max(axis=1) // 10
    edges = pairs[edit_distance.within_edits(*sides, limits)].tolist()
    assert len(edges) > 40
    assert compute_component_groups(lines, line_ids) == corpus.brute_force_components(
        line_ids, edges
    )


def test_cluster_stops_generating_candidate_pairs_once_connected(monkeypatch):
    rng, pair_counts = random.Random(6), []
    line = "".join(rng.choices("abcdefghijklmnop", k=300))
    cluster = sorted({overwritten(rng, line, 5) for _ in range(1000)})
    unrelated_line = "".join(rng.choices("abcdefghijklmnop", k=300))

    def candidates_spy(*args, original=segments._SegmentIndex.candidates):
        for probe_rows, index_rows in original(*args):
            pair_counts.append(len(index_rows))
            yield probe_rows, index_rows

    monkeypatch.setattr(segments._SegmentIndex, "candidates", candidates_spy)
    lines = [*cluster, unrelated_line, overwritten(rng, unrelated_line, 30)]
    groups = compute_component_groups(lines, [*range(len(lines))])
    assert Counter(groups.values()) == {0: len(cluster), len(cluster): 2}
    assert sum(pair_counts) < 100 * len(cluster)


@pytest.mark.parametrize("size", [10, 29, 95, 400, 1300])
def test_segments_match_when_shifted_by_edits(size):
    """Pair each line with a synthetic copy that has the maximum edits allowed for a match."""
    rng = random.Random(size)
    lines = []
    max_edits = size // 10
    for _ in range(150):
        chars = rng.choices("abcdefghijklmnopqrstuvwxyzäöж日", k=size)
        lines.append("".join(chars))
        insertions = rng.randint(0, max_edits // 2)
        deletions = rng.randint(insertions, max_edits - insertions)
        edit_templates = (
            ["0{}"] * insertions
            + ["1"] * (max_edits - insertions - deletions)
            + [""] * deletions
        )
        stride = rng.choice([1, 5, 9, 10])
        start = rng.randrange(size - stride * (max_edits - 1))
        for pos, template in zip(
            range(start, size, stride), edit_templates[:: rng.choice([1, -1])]
        ):
            chars[pos] = template.format(chars[pos])
        lines.append("".join(chars))
    line_ids = [*range(len(lines))]
    assert compute_component_groups(lines, line_ids) == {n: n - n % 2 for n in line_ids}


@pytest.mark.parametrize("longest", [12, 170])
def test_banded_bit_parallel_filter_rejects_exactly_the_pairs_over_limit(
    monkeypatch, longest
):
    monkeypatch.setattr(edit_distance, "_FEW_PAIRS", 1)
    rng = random.Random(7)
    alphabets = rng.choices(["ab", "aaaab", "acd日"], k=200)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, longest)))
        for alphabet in alphabets
    ]
    shorter, longer = zip(
        *(sorted(pair, key=len) for pair in zip(texts[::2], texts[1::2]))
    )
    distances = np.array(list(map(corpus.levenshtein, longer, shorter)))
    length_diffs = [len(a) - len(b) for a, b in zip(longer, shorter)]
    rows = np.arange(len(longer))
    sides = [Characters.of(pa.array(side)) for side in (longer, shorter)]
    for limits in np.maximum([distances, distances - 1, distances // 2], length_diffs):
        actual = edit_distance.exceeds_edit_limit(*sides, rows, rows, limits)
        assert (actual == (distances > limits)).all()


@pytest.mark.parametrize("words", [1, 2, 3, 6, 17])
def test_multiword_addition_propagates_carries(words):
    rng = random.Random(words)
    values = [0, 1, 2**64 - 1]
    operands = [
        rng.choices(values, weights, k=500 * words)
        for weights in ([1, 1, 9], [9, 1, 1])
    ]
    left, right = np.array(operands, "<u8").reshape(2, words, 500)
    for columns in zip(left.T, right.T, edit_distance._add_multiword(left, right).T):
        a, b, total = (int.from_bytes(column.tobytes(), "little") for column in columns)
        assert total == (a + b) % 2 ** (64 * words)
