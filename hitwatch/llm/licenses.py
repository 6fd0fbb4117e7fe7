"""Detect license notices using MinHash LSH over sliding windows, then exact shingle containment.

Templates are grouped by length, and each group has its own window size, so a notice always covers
a substantial fraction of some window. This gives a lower bound on the Jaccard similarity between a
template and a window containing it, which determines the number of bands needed to stay below the
target false negative probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from hitwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from hitwatch.llm.texts import (
    Characters,
    Shingles,
    Words,
    apply_chunked_udf,
    mix64,
    counts_to_offsets,
    sanitize_text,
)

ROWS_PER_BAND = 2

# Cap the total template length because the templates are broadcast.
MAX_TEMPLATE_CHARACTERS = 2**23

_SIEVE_BITS = 16
_MATCH_SCHEMA = pa.struct(
    {
        "license": pa.string(),
        "terms": pa.string(),
        "start_word": pa.int32(),
        "end_word": pa.int32(),
        "containment": pa.float64(),
    }
)


@dataclass(frozen=True)
class _TemplateIndex:
    """Templates sharing window parameters, with their LSH keys indexed by (band, template)."""

    stride: int
    run: int
    templates: list[int]
    keys: np.ndarray


def compute_band_count(
    n_shingles: int, window_size: int, min_containment: float, miss_probability: float
) -> int:
    """Return the number of LSH bands needed to detect a window that meets ``min_containment``."""
    min_shared = math.ceil(min_containment * n_shingles - 1e-9)
    collision_prob = (
        min_shared / (window_size + n_shingles - min_shared)
    ) ** ROWS_PER_BAND
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


def compute_window_params(length: int) -> tuple[int, int]:
    """Return (stride, strides per window) so any span of ``length`` shingles fits in one window."""
    stride = 1 << (max(length // 2, 1) - 1).bit_length()
    return stride, math.ceil((length - 1) / stride) + 1


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    shingle_words: int = 3,
    min_containment: float = 0.8,
    miss_chance: float = 1e-4,
) -> DataFrame:
    """Add the license ``matches`` in each full text and their sorted, distinct ``licenses``.

    Words are case-insensitive runs of letters and digits. A template matches when a window contains
    at least ``min_containment`` of its distinct shingles; the false negative probability is at most
    ``miss_chance``. Overlapping matches are resolved by most shared shingles, then highest
    containment, then template order. Each match has ``license``, ``terms``, ``containment`` and the
    word positions ``start_word`` (zero-based) and ``end_word`` (exclusive).

    Rows are scanned independently. A null or empty text has no matches.
    """
    if not (0 < min_containment <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_containment and miss_chance must lie between 0 and 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    words = _tokenize_words(
        pa.array([template.text for template in templates], pa.string())
    )
    if (words.counts() < shingle_words).any():
        raise ValueError(f"every template needs at least {shingle_words} words")
    shingles = words.shingles(shingle_words)
    spans = list(zip(shingles.offsets[:-1].tolist(), shingles.offsets[1:].tolist()))
    shingle_sets = [frozenset(_decode_shingles(shingles, *span)) for span in spans]

    templates_by_window = defaultdict(list)
    for template_id, (start, end) in enumerate(spans):
        templates_by_window[compute_window_params(end - start)].append(template_id)
    hashes = shingles.hashes().astype(np.uint32)
    groups = []
    for (stride, blocks_per_window), template_ids in templates_by_window.items():
        window_size, sizes = stride * blocks_per_window, {
            len(shingle_sets[i]) for i in template_ids
        }
        n_bands = max(
            compute_band_count(size, window_size, min_containment, miss_chance)
            for size in sizes
        )
        padded_hashes = np.stack(
            [np.resize(hashes[slice(*spans[i])], window_size) for i in template_ids],
            axis=1,
        )
        groups.append(
            (
                stride,
                blocks_per_window,
                template_ids,
                np.stack(list(_band_keys(padded_hashes, n_bands, 1))),
            )
        )

    template_info = [
        (template.license, template.terms, shingle_set)
        for template, shingle_set in zip(templates, shingle_sets)
    ]
    index = docs.sparkSession.sparkContext.broadcast((groups, template_info))
    scan = partial(
        _match_templates,
        index=index,
        width=shingle_words,
        min_containment=min_containment,
    )
    fields = (
        "license string, terms string, start_word int, end_word int, containment double"
    )
    scanned_docs = docs.withColumn(
        "matches", apply_chunked_udf(scan, f"array<struct<{fields}>>", sanitize_text())
    )
    return scanned_docs.withColumn(
        "licenses", sort_array(array_distinct(col("matches")["license"]))
    )


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(pa.array(Characters.of(texts).folded().texts(), pa.string()))


def _decode_shingles(shingles: Shingles, start: int, end: int) -> list[tuple[str, ...]]:
    """Decode a span of shingles into word tuples. Texts shorter than one shingle produce none."""
    word_ids = shingles.words[start:end].ravel()
    words = shingles.vocabulary.take(word_ids[word_ids >= 0]).to_pylist()
    return list(zip(*[iter(words)] * shingles.words.shape[1]))


def _band_keys(
    blocks: np.ndarray, n_bands: int, blocks_per_window: int
) -> Iterator[np.ndarray]:
    """Yield each band's LSH keys for all windows of adjacent blocks (columns of shingle hashes)."""
    factors = mix64(np.arange(n_bands * ROWS_PER_BAND)).astype(np.uint32) | np.uint32(1)
    n_windows = blocks.shape[1] - blocks_per_window + 1
    permuted = np.empty_like(blocks)
    for band in factors.reshape(n_bands, ROWS_PER_BAND):
        keys = np.zeros(n_windows, np.uint32)
        for factor in band:
            block_mins = np.multiply(blocks, factor, out=permuted).min(axis=0)
            window_mins = block_mins[:n_windows]
            for shift in range(1, blocks_per_window):
                window_mins = np.minimum(
                    window_mins, block_mins[shift : shift + n_windows]
                )
            keys = (keys + window_mins) * factor
        yield keys


def _find_candidate_windows(
    group: _TemplateIndex, hashes: np.ndarray, offsets: np.ndarray
) -> set[tuple[int, int, int]]:
    """Return (text, first shingle, template) indices for each window-template band key match."""
    lengths = np.diff(offsets)
    block_counts = np.where(
        lengths > 0, np.maximum(-(-lengths // group.stride), group.run), 0
    )
    rows = np.repeat(np.arange(len(lengths)), block_counts)
    starts = (
        offsets[rows]
        + (np.arange(len(rows)) - counts_to_offsets(block_counts)[rows]) * group.stride
    )
    # Pad trailing blocks with the text's last shingle, which leaves the MinHash values unchanged.
    blocks = hashes[
        np.minimum(starts + np.arange(group.stride)[:, None], offsets[rows + 1] - 1)
    ]
    candidates = set()
    shift = np.uint32(32 - _SIEVE_BITS)
    for template_keys, window_keys in zip(
        group.keys, _band_keys(blocks, len(group.keys), group.run)
    ):
        prefix_filter = np.zeros(2**_SIEVE_BITS, bool)
        prefix_filter[template_keys >> shift] = True
        prefix_hits = np.flatnonzero(prefix_filter.take(window_keys >> shift))
        for hit_idx, column in zip(
            *np.nonzero(window_keys[prefix_hits, None] == template_keys)
        ):
            window = prefix_hits[hit_idx]
            if rows[window] == rows[window + group.run - 1]:
                candidates.add((rows[window], starts[window], group.templates[column]))
    return candidates


def _match_templates(
    texts: pa.Array, index: Broadcast, width: int, min_containment: float
) -> pa.Array:
    groups, templates = index.value
    shingles = _tokenize_words(texts).shingles(width)
    hashes = shingles.hashes().astype(np.uint32)
    offsets = shingles.offsets
    verified = []
    for group in (_TemplateIndex(*fields) for fields in groups if len(hashes)):
        for row, start, template_id in _find_candidate_windows(group, hashes, offsets):
            end = min(start + group.run * group.stride, offsets[row + 1])
            template_shingles = templates[template_id][2]
            window_shingles = enumerate(
                _decode_shingles(shingles, start, end), start - offsets[row]
            )
            hits = {
                pos: shingle
                for pos, shingle in window_shingles
                if shingle in template_shingles
            }
            n_shared = len(set(hits.values()))
            if n_shared / len(template_shingles) >= min_containment:
                verified.append(
                    (
                        -n_shared,
                        len(template_shingles),
                        template_id,
                        row,
                        min(hits),
                        max(hits) + width,
                    )
                )

    matches = [[] for _ in range(len(texts))]
    covered_positions = defaultdict(set)
    for neg_shared, size, template_id, row, start_word, end in sorted(verified):
        if covered_positions[row].isdisjoint(range(start_word, end)):
            covered_positions[row].update(range(start_word, end))
            matches[row].append(
                (*templates[template_id][:2], start_word, end, -neg_shared / size)
            )
    return pa.array(
        [sorted(row_matches, key=lambda match: match[2]) for row_matches in matches],
        pa.list_(_MATCH_SCHEMA),
    )
