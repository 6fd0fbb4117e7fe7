"""Quality rules based on repetition within a document."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from hitwatch.llm.documents import with_struct_fields
from hitwatch.llm.texts import (
    GOLDEN_GAMMA,
    Characters,
    Words,
    count_pairs,
    apply_chunked_udf,
    mix64,
    sanitize_text,
    segment_sums,
    share,
    make_struct_array,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Maximum fraction of a text's characters allowed in duplicate word n-grams (keyed by n) and in
# duplicate lines. Values are from Rae et al., "Scaling Language Models" (2021), table A1.
DUPLICATE_NGRAM_THRESHOLDS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
DUPLICATE_LINE_THRESHOLD = 0.20


def apply_quality_rules(
    docs: DataFrame,
    *,
    ngram_thresholds: Mapping[int, float] = DUPLICATE_NGRAM_THRESHOLDS,
    line_threshold: float = DUPLICATE_LINE_THRESHOLD,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add repetition metrics and quality rule results to each document.

    Words are split on ASCII whitespace and compared without normalization. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (see ``SYMBOLS``);
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line, and
      ``dup_line_share``, the fraction of the text's characters in those lines;
    - ``n_repeat_words``, the number of words in 8-word windows that occur at least twice;
    - ``dup_<n>gram_share`` for each n in ``ngram_thresholds``: the fraction of ``word_chars`` in
      repeated n-grams, including the first occurrence and counting each word at most once;
    - ``base_failed`` (too few words or too many repeated words), ``failed_rules`` and ``kept``.

    Each row is evaluated independently on its full text. Null or empty text gets 0 for every
    metric and fails.
    """
    thresholds = {
        f"dup_{width}gram_share": threshold
        for width, threshold in ngram_thresholds.items()
    }
    thresholds["dup_line_share"] = line_threshold
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = ", ".join(
        [*(f"{name} long" for name in count_cols), *(f"{n} double" for n in thresholds)]
    )
    metrics = apply_chunked_udf(
        partial(_compute_repetition_metrics, widths=list(ngram_thresholds)),
        schema,
        sanitize_text(),
    )

    too_short = col("n_words") < min_words
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    rules = {"n_words": too_short, "n_repeat_words": too_repetitive}
    rules |= {name: col(name) > threshold for name, threshold in thresholds.items()}
    failed_rules = array_compact(
        array(*(when(fails, name) for name, fails in rules.items()))
    )
    return (
        with_struct_fields(docs, metrics)
        .withColumns(
            {"base_failed": too_short | too_repetitive, "failed_rules": failed_rules}
        )
        .withColumn("kept", size("failed_rules") == 0)
    )


def find_repeated_ngram_words(
    words: Words, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with a mask of the words in n-grams that repeat within the same text.

    Each n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can only repeat
    if its prefix does, so each iteration sorts only the candidates left by the previous one.
    Words are hashed by vocabulary id, so their spelling cannot cause a collision.
    """
    word_hashes = mix64(words.rows << 32 | words.ids)
    text_ends = words.offsets[1:][words.rows]
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for width in range(1, max(widths) + 1):
        in_bounds = starts + width <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + width - 1]
        if width < min(widths):
            continue
        sorted_hashes = np.sort(hashes)
        duplicate_hashes = pa.array(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
        is_repeated = pc.is_in(pa.array(hashes), duplicate_hashes).to_numpy(
            zero_copy_only=False
        )
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if width in widths:
            repeat_mask = np.zeros(len(word_hashes), bool)
            for offset in range(width):
                repeat_mask[starts + offset] = True
            yield width, repeat_mask


def measure_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and character fraction of duplicate non-blank lines in each text.

    The first occurrence of a line is not counted.
    """
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten().dictionary_encode()
    parent_indices = pc.list_parent_indices(split_texts).to_numpy()
    rows, ids, counts = count_pairs(parent_indices, lines.indices.to_numpy())
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )
    dup_counts = (counts - 1) * has_word[ids]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    dup_chars = segment_sums(
        dup_counts * pc.utf8_length(lines.dictionary).to_numpy()[ids], offsets
    )
    return segment_sums(dup_counts, offsets), share(
        dup_chars, pc.utf8_length(texts).to_numpy()
    )


def _compute_repetition_metrics(texts: pa.Array, widths: list[int]) -> pa.Array:
    words = Words.of(texts)
    vocab_chars = Characters.of(words.vocabulary)
    lengths = np.diff(vocab_chars.offsets)[words.ids]
    word_chars = segment_sums(lengths, words.offsets)
    repeat_masks = dict(find_repeated_ngram_words(words, [*widths, REPEAT_WINDOW]))
    n_dup_lines, dup_line_share = measure_duplicate_lines(texts)
    ngram_shares = {
        f"dup_{n}gram_share": share(
            segment_sums(lengths * repeat_masks[n], words.offsets), word_chars
        )
        for n in widths
    }
    return make_struct_array(
        n_words=words.counts(),
        word_chars=word_chars,
        n_symbols=words.total(vocab_chars.count(SYMBOLS.__contains__)),
        n_dup_lines=n_dup_lines,
        n_repeat_words=segment_sums(repeat_masks[REPEAT_WINDOW], words.offsets),
        **ngram_shares,
        dup_line_share=dup_line_share,
    )
