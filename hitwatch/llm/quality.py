"""An interpretable, rule-based quality classifier over text statistics.

Implements RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008):
every path in a boosted tree ensemble is a candidate rule, and a lasso selects a sparse subset.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from hitwatch.llm import boosting
from hitwatch.llm.documents import sample_labelled_documents
from hitwatch.llm.repetition import measure_duplicate_lines, find_repeated_ngram_words
from hitwatch.llm.texts import (
    Characters,
    Words,
    count_pairs,
    apply_chunked_udf,
    sanitize_text,
    segment_sums,
    share,
    make_struct_array,
)

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

# Sentence-ending punctuation, and the other punctuation expected in ordinary prose.
_SENTENCE_TERMINATORS = ".!?。"
_PUNCTUATION = _SENTENCE_TERMINATORS + ",;:'\"()-–—’“”«»¿¡"


class Condition(NamedTuple):
    """A threshold test on one statistic: ``> cut`` if ``is_above``, otherwise ``<= cut``."""

    statistic: str
    is_above: bool
    cut: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.cut if self.is_above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the predicted probability as a Spark expression over a ``STATISTICS`` struct."""
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(when(_evaluate_rule(rule, statistics), weight).otherwise(0.0))
        return 1 / (1 + exp(-reduce(operator.add, terms)))

    def describe(self) -> list[str]:
        """Format the rules as text, in descending order of absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the full text; all are 0 for null or empty text."""
    return apply_chunked_udf(
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        sanitize_text(),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 30_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-3,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels.quality`` on a sample of at most ``max_training_rows`` texts.

    ``penalty`` is the L1 regularisation strength relative to the mean loss; higher values select
    fewer rules. A single class yields no rules, and with no labels every score is 0.5.
    """
    examples = (
        sample_labelled_documents(docs, labels, "quality", max_training_rows)
        .withColumn("statistics", text_statistics())
        .withColumn("features", array("statistics.*"))
    )
    features, targets, _ = boosting.collect_examples(examples, len(STATISTICS))
    statistics = dict(zip(STATISTICS, features.T))
    fitted_trees = boosting.fit_trees(features, targets, trees=trees, depth=depth)
    rules_by_mask = {}
    for rule in sorted(
        (rule for tree in fitted_trees for rule in _extract_rules(tree)), key=len
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(boosting.prior_margin(targets), {})
    rule_matrix = np.stack([_evaluate_rule(rule, statistics) for rule in rules], axis=1)
    intercept, *weights = fit_lasso(rule_matrix, targets, penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``statistics`` struct and ``score``, the predicted probability of good quality.

    Each row is scored independently, from its full text only. Null text is scored as empty text.
    """
    with_statistics = docs.withColumn("statistics", text_statistics())
    return with_statistics.withColumn("score", model.score(col("statistics")))


def fit_lasso(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L1-penalised logistic regression on boolean features; return the intercept and weights.

    Identical feature rows are aggregated. Each Newton step is solved by coordinate descent, which
    leaves unneeded weights at exactly zero, and is halved until it lowers the loss.
    """
    keys = np.array([row.tobytes() for row in np.packbits(features, axis=1)], object)
    _, unique_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    design = np.column_stack([np.ones(len(unique_indices)), features[unique_indices]])
    row_weights = np.bincount(inverse) / len(labels)
    positive_weights = np.bincount(inverse, labels) / len(labels)
    penalties = np.concatenate([[0], np.full(features.shape[1], penalty)])

    def compute_loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            row_weights @ np.logaddexp(0, margins)
            - positive_weights @ margins
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(len(penalties))
    for _ in range(60):
        probs = boosting.sigmoid(design @ weights)
        neg_gradient = design.T @ (positive_weights - row_weights * probs)
        hessian = (
            design.T * (row_weights * np.maximum(probs * (1 - probs), 1e-5))
        ) @ design
        new_weights = weights.copy()
        for column in list(range(len(weights))) * 20:
            diagonal = hessian[column, column]
            rho = neg_gradient[column] + diagonal * new_weights[column]
            soft_thresholded = (
                math.copysign(max(abs(rho) - penalties[column], 0), rho) / diagonal
            )
            if soft_thresholded != new_weights[column]:
                neg_gradient -= hessian[column] * (
                    soft_thresholded - new_weights[column]
                )
                new_weights[column] = soft_thresholded
        previous_loss = compute_loss(weights)
        while compute_loss(new_weights) > previous_loss + 1e-12:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if previous_loss - compute_loss(weights) < 1e-8:
            break
    return weights


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _extract_rules(tree: boosting.Tree, parent_rule: Rule = ()) -> Iterator[Rule]:
    """Yield the path to each non-root node, omitting conditions made redundant by a later split."""
    if isinstance(tree, boosting.Split):
        for is_above, child in ((False, tree.low), (True, tree.high)):
            split = Condition(STATISTICS[tree.feature], is_above, tree.cut)
            rule = (
                *(condition for condition in parent_rule if condition[:2] != split[:2]),
                split,
            )
            yield rule
            yield from _extract_rules(child, rule)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    vocab_chars = Characters.of(words.vocabulary)
    lengths = np.diff(vocab_chars.offsets)
    letters = vocab_chars.count(str.isalpha)
    symbols = vocab_chars.count(
        lambda char: not (char.isalnum() or char in _PUNCTUATION)
    )
    n_words = words.counts()
    n_chars = words.total(lengths)
    rows, _, term_counts = count_pairs(words.rows, words.ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, rows, term_counts)
    is_doubled = np.diff(words.rows << 32 | words.ids, prepend=-1) == 0
    _, is_repeated = next(find_repeated_ngram_words(words, [3]))
    return make_struct_array(
        words=n_words.astype(float),
        word_length=share(n_chars, n_words),
        words_per_line=n_words / (pc.count_substring(texts, "\n").to_numpy() + 1),
        letter_share=share(words.total(letters), n_chars),
        capital_share=share(
            words.total(vocab_chars.count(str.isupper)), words.total(letters)
        ),
        digit_share=share(words.total(vocab_chars.count(str.isdigit)), n_chars),
        symbol_share=share(words.total(symbols), n_chars),
        stops_per_word=share(
            words.total(vocab_chars.count(_SENTENCE_TERMINATORS.__contains__)), n_words
        ),
        short_word_share=share(words.total((letters > 0) & (letters <= 3)), n_words),
        letterless_word_share=share(words.total(letters == 0), n_words),
        distinct_word_share=share(np.bincount(rows, minlength=len(texts)), n_words),
        top_word_share=share(top_word_counts, n_words),
        doubled_word_share=share(segment_sums(is_doubled, words.offsets), n_words),
        repeated_trigram_share=share(segment_sums(is_repeated, words.offsets), n_words),
        repeated_line_share=measure_duplicate_lines(texts)[1],
    )
