"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    try_divide,
    when,
)

from hitwatch.llm import boosting
from hitwatch.llm.documents import sample_labelled_documents
from hitwatch.llm.texts import (
    SPACE,
    Characters,
    Words,
    chunks,
    count_pairs,
    fold_to_word,
    apply_chunked_udf,
    counts_to_offsets,
    sanitize_text,
    segment_sums,
    share,
)

# Common insults and profanity in English, German, French and Spanish.
ABUSIVE_WORDS = """
    asshole bastard bitch dumb fuck fucking idiot idiots imbecile jerk moron morons shit stupid
    arschloch depp dummkopf scheiße trottel vollidiot
    abruti connard connasse crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your youre yours yourself yourselves
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()

# Character substitutions used to obfuscate words.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Thresholds per learned lexicon, highest confidence first: the minimum toxic rate among texts
# containing a term, and the minimum log-likelihood ratio of that rate against the base rate.
LEXICON_TIERS = ((0.9, 10.0), (0.6, 8.0), (0.35, 5.0))

FOLDS = 5
STEM_LENGTH = 5
PROXIMITY_WINDOW_WORDS = 5
PASSAGE_WORDS = 50

# Weight of the uncalibrated probability, which preserves ranking where the isotonic curve is flat.
_TIE_BREAK = 0.001

FEATURES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in (
            "listed",
            *(f"tier{tier}" for tier in range(len(LEXICON_TIERS))),
        )
        for metric in ("density", "hits")
    ),
    "densest_passage",
    "second_person_density",
    "hits_near_second_person",
    "capital_share",
    "exclamations_per_word",
    "punctuation_per_word",
    "obfuscated_density",
    "obfuscated_hit_density",
    "words",
)


@dataclass(frozen=True)
class ToxicityModel:
    """Predefined and learned lexicons, boosted trees and a margin-to-probability calibration curve."""

    lexicons: list[list[str]]
    trees: list[boosting.Tree]
    margins: np.ndarray
    chances: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    abusive_words: Sequence[str] = tuple(ABUSIVE_WORDS),
    max_training_rows: int = 30_000,
    max_terms: int = 1_000,
    trees: int = 50,
    depth: int = 3,
) -> ToxicityModel:
    """Train on ``labels.toxic`` using a sample of at most ``max_training_rows`` distinct texts.

    In addition to ``abusive_words``, the model learns up to ``max_terms`` words and stems per tier.
    To avoid target leakage, training features use out-of-fold lexicons and calibration uses
    out-of-fold predictions. If there are no toxic examples, all scores are close to 0.
    """
    sample_df = sample_labelled_documents(docs, labels, "toxic", max_training_rows)
    sample_df = sample_df.withColumn("fold", pmod("draw", lit(FOLDS)).cast("int"))
    base_lexicon = _normalise_words(pa.array(abusive_words, pa.string()))[0].to_pylist()
    *fold_lexicons, lexicons = (
        [base_lexicon, *tiers] for tiers in _learn_lexicons(sample_df, max_terms)
    )
    fold_dfs = (
        sample_df.where(col("fold") == fold).withColumn(
            "features",
            apply_chunked_udf(
                partial(_extract_feature_lists, lexicons=oof_lexicons),
                "array<double>",
                "text",
            ),
        )
        for fold, oof_lexicons in enumerate(fold_lexicons)
    )
    training_df = reduce(DataFrame.union, fold_dfs)
    features, targets, draws = boosting.collect_examples(training_df, len(FEATURES))

    fit = partial(boosting.fit_trees, trees=trees, depth=depth)
    oof_margins = np.zeros(len(targets))
    for fold in range(FOLDS):
        is_held_out = draws % FOLDS == fold
        oof_margins[is_held_out] = boosting.predict_margins(
            fit(features[~is_held_out], targets[~is_held_out]), features[is_held_out]
        )
    return ToxicityModel(
        lexicons, fit(features, targets), *fit_isotonic(oof_margins, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the calibrated probability that each text is toxic.

    Each row is scored independently, using only its full text. Null or wordless texts score 0.
    """
    return docs.withColumn(
        "score",
        apply_chunked_udf(
            partial(_score_texts, model=model), "double", sanitize_text()
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose :func:`score_toxicity` score is below ``threshold``."""
    return docs.where(
        apply_chunked_udf(partial(_score_texts, model=model), "double", sanitize_text())
        < threshold
    )


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators. Return knots and fitted values."""
    if not len(labels):
        return np.zeros(1), np.zeros(1)
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, positives, count in zip(
        unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((low, high, positives, count))
    pools = np.array(pools)
    knots, first_indices = np.unique(pools[:, :2], return_index=True)
    return knots, (pools[:, 2] / pools[:, 3])[first_indices // 2]


def extract_features(texts: pa.Array, lexicons: list[list[str]]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Each lexicon's hits include all earlier lexicons."""
    words = Words.of(texts)
    vocab_chars = Characters.of(words.vocabulary)
    word_counts = words.counts()
    normalised, is_obfuscated = _normalise_words(words.vocabulary)
    stems = _stem_words(normalised)
    lexicon_masks = np.logical_or.accumulate(
        [
            _is_in_lexicon(normalised, lexicon) | _is_in_lexicon(stems, lexicon)
            for lexicon in lexicons
        ]
    )
    columns = []
    for hits in map(words.total, lexicon_masks):
        columns += [share(hits, word_counts), hits]

    is_abusive = lexicon_masks[-2]
    is_second_person = _is_in_lexicon(normalised, SECOND_PERSON_PRONOUNS)
    hit_indices = np.flatnonzero(is_abusive[words.ids])
    hit_rows = words.rows[hit_indices]

    def count_near_hits(vocab_mask: np.ndarray, radius: int) -> np.ndarray:
        prefix_sums = counts_to_offsets(vocab_mask[words.ids])
        starts = np.maximum(hit_indices - radius, words.offsets[hit_rows])
        return (
            prefix_sums[
                np.minimum(hit_indices + radius + 1, words.offsets[hit_rows + 1])
            ]
            - prefix_sums[starts]
        )

    max_passage_hits = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_passage_hits, hit_rows, count_near_hits(is_abusive, PASSAGE_WORDS // 2)
    )
    hits_near_second_person = np.bincount(
        hit_rows[count_near_hits(is_second_person, PROXIMITY_WINDOW_WORDS) > 0],
        minlength=len(texts),
    )
    columns += [
        max_passage_hits,
        share(words.total(is_second_person), word_counts),
        share(hits_near_second_person, words.total(is_abusive)),
        share(
            words.total(vocab_chars.count(str.isupper)),
            words.total(vocab_chars.count(str.isalpha)),
        ),
        share(words.total(vocab_chars.count("!".__eq__)), word_counts),
        share(
            words.total(vocab_chars.count(string.punctuation.__contains__)), word_counts
        ),
        share(words.total(is_obfuscated), word_counts),
        share(words.total(is_obfuscated & is_abusive), word_counts),
        word_counts,
    ]
    return np.column_stack(columns)


def _learn_lexicons(sample_df: DataFrame, max_terms: int) -> list[list[list[str]]]:
    """Return tiered lexicons learned with each fold held out, then those from the full sample."""
    fold_counts = np.zeros((FOLDS + 1, 2))
    for fold, label, texts in sample_df.groupBy("fold", "label").count().collect():
        fold_counts[fold, label] = texts
    train_counts = fold_counts.sum(axis=0) - fold_counts + 0.5
    base_rate = lit((train_counts[:, 1] / train_counts.sum(axis=1)).tolist())[
        col("left_out")
    ]
    count_exprs = (
        struct(
            lit(fold).alias("left_out"),
            F.sum(when(col("fold") != fold, col("texts"))).alias("texts"),
            F.sum(when(col("fold") != fold, col("texts") * col("label"))).alias(
                "toxic"
            ),
        )
        for fold in range(FOLDS + 1)
    )
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    toxic_rate = try_divide("toxic", "texts")
    llr = toxic_count * log(toxic_rate / base_rate)
    llr += coalesce(clean_count * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0))
    tier_exprs = (
        when((toxic_rate >= min_rate) & (llr >= min_llr), tier)
        for tier, (min_rate, min_llr) in enumerate(LEXICON_TIERS)
    )
    rank_window = Window.partitionBy("left_out", "tier").orderBy(
        desc("evidence"), "term"
    )
    top_terms_df = (
        sample_df.select("text", "fold", "label")
        .mapInArrow(_count_terms, "term string, fold long, label long, texts long")
        .groupBy("term")
        .agg(array(*count_exprs).alias("tallies"))
        .select("term", inline("tallies"))
        .withColumns({"evidence": llr, "tier": coalesce(*tier_exprs)})
        .where((toxic_rate > base_rate) & col("tier").isNotNull())
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= max_terms)
        .select("left_out", "tier", "rank", "term")
    )
    lexicons = [[[] for _ in LEXICON_TIERS] for _ in range(FOLDS + 1)]
    for held_out, tier, _, term in sorted(top_terms_df.collect()):
        lexicons[held_out][tier].append(term)
    return lexicons


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies of words and stems, grouped by fold and label."""
    for batch in batches:
        for texts, folds, labels in chunks(batch.columns):
            words = Words.of(texts)
            fold_label_keys = 2 * folds.to_numpy() + labels.to_numpy()
            normalised, _ = _normalise_words(words.vocabulary)
            for encoded in (
                normalised.dictionary_encode(),
                _stem_words(normalised).dictionary_encode(),
            ):
                rows, term_ids, _ = count_pairs(
                    words.rows, encoded.indices.to_numpy()[words.ids]
                )
                keys, term_ids, counts = count_pairs(fold_label_keys[rows], term_ids)
                terms = encoded.dictionary.take(term_ids)
                columns = {
                    "term": terms,
                    "fold": keys // 2,
                    "label": keys % 2,
                    "texts": counts,
                }
                yield pa.record_batch(columns).filter(pc.not_equal(terms, ""))


def _normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, decode leetspeak, strip punctuation and collapse elongated letters.

    Return the normalised words and a mask of those that were obfuscated.
    """
    trimmed = pc.utf8_ltrim(pc.utf8_rtrim(words, string.punctuation), "\"'([<*_-")
    chars = Characters.of(trimmed)
    codes = chars.each(
        lambda char: fold_to_word(LEETSPEAK_MAP.get(char, char)), np.uint32
    )
    is_repeat = np.concatenate([[False], codes[1:] == codes[:-1], [False]])
    is_repeat[chars.offsets] = False
    is_elongated = (is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[
        : len(codes)
    ]
    has_letter = chars.count(str.isalpha) > 0
    is_special = chars.each(lambda char: not (char.isalpha() or char in "'’-"))
    drop_mask = (codes == SPACE) | is_elongated | ~has_letter[chars.rows()]
    normalised = Characters(codes, chars.offsets).without(drop_mask)
    is_obfuscated = has_letter & (
        segment_sums(is_special | is_elongated, chars.offsets) > 0
    )
    return pa.array(normalised.texts(), pa.string()), is_obfuscated


def _stem_words(words: pa.Array) -> pa.Array:
    """Truncate words to ``STEM_LENGTH`` and append ``*``. Shorter words become empty strings."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, STEM_LENGTH), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), STEM_LENGTH), stems, "")


def _is_in_lexicon(terms: pa.Array, lexicon: list[str]) -> np.ndarray:
    return pc.is_in(terms, pa.array(lexicon, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _extract_feature_lists(texts: pa.Array, lexicons: list[list[str]]) -> pa.Array:
    return pa.array(list(extract_features(texts, lexicons)), pa.list_(pa.float64()))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    features = extract_features(texts, model.lexicons)
    margins = boosting.predict_margins(model.trees, features)
    probabilities = np.interp(margins, model.margins, model.chances)
    probabilities += _TIE_BREAK * (boosting.sigmoid(margins) - probabilities)
    return pa.array(
        np.where(features[:, FEATURES.index("words")] > 0, probabilities, 0.0)
    )
