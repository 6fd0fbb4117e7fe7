"""Test that the license scan finds inserted notices and matches a brute-force window search."""

import random

import pytest

from hitwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from hitwatch.llm.licenses import (
    ROWS_PER_BAND,
    compute_band_count,
    scan_licenses,
    compute_window_params,
)
from tests.llm import corpus


def test_finds_each_template_at_its_offset_without_matching_similar_licenses(spark):
    rng, texts, expected = random.Random(1), [], []
    for template in TEMPLATES * 3:
        offset = rng.randint(0, 200)
        length = len(corpus.plain_words(template.text))
        notice = template.text.upper().replace(" ", "\n * ", 2)
        texts.append(
            f"{corpus.generate_text(rng, offset)} {notice} {corpus.generate_text(rng, offset % 7)}"
        )
        expected.append(
            [(template.license, template.terms, offset, offset + length, 1.0)]
        )
    actual = corpus.collect_sorted_by_id(
        scan_licenses(corpus.make_documents(spark, texts))
    )
    assert [list(map(tuple, row.matches)) for row in actual] == expected


def test_edited_notices_match_iff_a_window_meets_containment_threshold(spark):
    rng, texts = random.Random(2), []
    templates = [
        LicenseTemplate(str(n), "any", corpus.generate_text(rng, n))
        for n in (3, 7, 20, 45, 150)
    ]
    for template in templates * 150:
        num_edits = rng.randint(0, len(template.text.split()) // 9)
        edited_notice = corpus.replace_random_words(rng, template.text, num_edits)
        texts.append(
            f"{corpus.generate_text(rng, rng.randint(0, 150))} {edited_notice} the end"
        )

    def contains_template(text: str, template: LicenseTemplate) -> bool:
        template_shingles = corpus.runs(template.text.split(), 3)
        shingles, (stride, strides_per_window) = corpus.runs(
            text.split(), 3
        ), compute_window_params(len(template_shingles))
        windows = (
            shingles[start : start + stride * strides_per_window]
            for start in range(0, len(shingles), stride)
        )
        return any(
            len(set(template_shingles) & set(window)) / len(set(template_shingles))
            >= 0.8
            for window in windows
        )

    expected = [
        [
            candidate.license
            for candidate in templates
            if contains_template(text, candidate)
        ]
        for text in texts
    ]
    actual = corpus.collect_sorted_by_id(
        scan_licenses(corpus.make_documents(spark, texts), templates)
    )
    assert [row.licenses for row in actual] == expected and [] in expected


def test_edge_case_texts_have_no_license_and_long_text_is_fully_scanned(spark):
    long_text = f"All rights reserved. {corpus.generate_text(random.Random(3), 200_000)} CC BY-SA 4.0"
    texts = [*corpus.EDGE_CASE_TEXTS, "all rights", "reserved", long_text]
    *edge_case_rows, long_text_row = corpus.collect_sorted_by_id(
        scan_licenses(corpus.make_documents(spark, texts))
    )
    assert all(row.licenses == row.matches == [] for row in edge_case_rows)
    assert long_text_row.licenses == ["All-Rights-Reserved", "CC-BY-SA-4.0"]


@pytest.mark.parametrize("length", [1, 2, 5, 16, 17, 100, 1000])
def test_band_count_meets_false_negative_bound(length):
    stride, strides_per_window = compute_window_params(length)
    min_overlap = -(-4 * length // 5)
    similarity = min_overlap / (stride * strides_per_window + length - min_overlap)
    assert stride * (strides_per_window - 1) + 1 >= length
    assert (1 - similarity**ROWS_PER_BAND) ** compute_band_count(
        length, stride * strides_per_window, 0.8, 1e-4
    ) <= 1e-4


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            corpus.make_documents(spark, []),
            [LicenseTemplate("MIT", "permissive", "MIT")],
        )
