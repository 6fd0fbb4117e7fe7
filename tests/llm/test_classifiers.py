"""Test that the trained classifiers generalize to held-out texts.

All texts here, including the insults, are synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hitwatch.llm import boosting, language, quality, toxicity
from hitwatch.llm.documents import sample_labelled_documents
from tests.llm import corpus

LANGUAGES = {
    "aa": corpus.SYLLABLES[:18],
    "bb": corpus.SYLLABLES[10:],
    "cc": "ла но ре ми жу ка".split(),
    "dd": list("日本語文字山川"),
}


def make_labels(docs, label_col: str, divisor: int):
    """Label documents 1 if their ID is a multiple of ``divisor``, and 0 otherwise."""
    return docs.select(
        "doc_id", (col("doc_id") % divisor == 0).cast("int").alias(label_col)
    )


def test_identifies_language_from_full_text(spark):
    rng = random.Random(1)
    rows = [
        (corpus.generate_text(rng, 25, syllables), lang)
        for lang, syllables in [*LANGUAGES.items()] * 60
    ]
    edge_cases = [(None, "aa"), ("ba ba", None), ("123", "digits")]
    train_df = spark.createDataFrame(
        rows[:120] + edge_cases, "text string, lang string"
    )
    model = language.train_language_model(train_df)
    assert model.languages == list(LANGUAGES)
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1, abs=1e-3)

    mixed_text = f"{corpus.generate_text(rng, 5000)} {corpus.generate_text(rng, 90_000, LANGUAGES['cc'])}"
    cases = [*rows[120:], (mixed_text.upper(), "cc")]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3", "😀", "́")]
    predictions = corpus.collect_sorted_by_id(
        language.identify_language(corpus.make_documents(spark, dict(cases)), model)
    )
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in predictions
    )


def test_tied_languages_split_posterior_and_resolve_alphabetically(spark):
    docs = spark.createDataFrame(
        [("same", "y"), ("same", "x")], "text string, lang string"
    )
    predictions = language.identify_language(docs, language.train_language_model(docs))
    assert {(row.lang_pred, row.score) for row in predictions.collect()} == {("x", 0.5)}


def test_toxicity_model_detects_obfuscated_insults(spark):
    rng = random.Random(2)

    def make_text(*insults: str) -> str:
        words = corpus.generate_text(rng, rng.randint(30, 120)).split() + list(insults)
        return " ".join(rng.sample(words, len(words)))

    insults = ["zorgnik", "vexwort", "you idiot"]
    train_texts = [
        make_text(*rng.choices(insults, k=3 * (n % 5 == 0))) for n in range(500)
    ]
    docs = corpus.make_documents(spark, train_texts)
    model = toxicity.train_toxicity_model(docs, make_labels(docs, "toxic", 5))
    assert {"zorgnik", "vexwo*"} <= set(model.lexicons[1])

    insult_variants = "zorgnik", "Z0RGN1K!", "vexworts", "i.d.i.o.t", "idiiiot"
    toxic = [make_text(*[word] * 3) for word in insult_variants]
    clean = [
        *(make_text() for _ in range(50)),
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(rng, 120_000),
    ]
    holdout_df = corpus.make_documents(spark, toxic + clean)
    scores = [
        row.score
        for row in corpus.collect_sorted_by_id(
            toxicity.score_toxicity(holdout_df, model)
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert [
        row.text
        for row in corpus.collect_sorted_by_id(toxicity.drop_toxic(holdout_df, model))
    ] == clean


def test_toxicity_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU are an 1d10t!! one two three four idiot, too", "you", "idiot", ""]
    )
    sentence_row, _, insult_only_row, empty_row = toxicity.extract_features(
        texts, [["idiot"], [], [], []]
    )
    expected = {
        "listed_density": 0.2,
        "densest_passage": 2,
        "second_person_density": 0.1,
        "hits_near_second_person": 0.5,
        "capital_share": 3 / 33,
        "exclamations_per_word": 0.2,
        "punctuation_per_word": 0.3,
        "obfuscated_hit_density": 0.1,
    }
    features = dict(zip(toxicity.FEATURES, sentence_row, strict=True))
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert (
        insult_only_row[toxicity.FEATURES.index("hits_near_second_person")] == 0
        and not empty_row.any()
    )


def test_isotonic_calibration_pools_adjacent_violators():
    margins = np.array([1.0, 2, 3, 3, 4, 5])
    labels = np.array([0.0, 1, 0, 1, 0, 1])
    probabilities = np.interp(
        [0, 1, 1.5, 2, 3, 4, 5, 9], *toxicity.fit_isotonic(margins, labels)
    )
    assert probabilities == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.5, 1, 1])


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 5))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    trees = boosting.fit_trees(features[:3000], labels[:3000], trees=40, depth=3)
    assert (
        (boosting.predict_margins(trees, features[3000:]) > 0) == labels[3000:]
    ).mean() > 0.98


def test_lasso_is_optimal_and_drops_irrelevant_features():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 12)) < 0.4
    labels = (
        rng.random(3000) < boosting.sigmoid(3.0 * features[:, 0] - 2 * features[:, 1])
    ) * 1.0
    intercept, *weights = quality.fit_lasso(features, labels, penalty=0.02)
    gradient = (
        features.T
        @ (labels - boosting.sigmoid(intercept + features @ weights))
        / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
        and abs(gradient[2:]).max() <= 0.02
    )


def test_quality_rules_are_sparse_accurate_and_compiled_correctly(spark):
    rng = random.Random(3)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text[:9]} " * 40,
    ]
    texts = [corpus.generate_text(rng, rng.randint(20, 90)) + "." for _ in range(900)]
    texts = [
        rng.choice(corruptions)(text) if n % 2 else text for n, text in enumerate(texts)
    ]
    docs = corpus.make_documents(
        spark, [*texts, *corpus.EDGE_CASE_TEXTS, corpus.generate_text(rng, 120_000)]
    )
    model = quality.train_quality_model(
        docs, make_labels(docs.where("doc_id < 600"), "quality", 2)
    )
    rows = corpus.collect_sorted_by_id(quality.score_quality(docs, model))
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in rows[600:900]])
        > 0.98
    )
    assert 0 < len(model.describe()) < 15
    for row in rows:
        matched_rules = (
            rule
            for rule in model.weights
            if all(condition.holds(row.statistics) for condition in rule)
        )
        matched_weights = map(model.weights.get, matched_rules)
        assert row.score == pytest.approx(
            boosting.sigmoid(model.intercept + sum(matched_weights))
        )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n % 50, f"text {n}") for n in range(100)] * 2 + [(None, "no id")]
    docs = corpus.table(spark, rows)
    labels = spark.range(500).selectExpr("id AS doc_id", "nullif(id % 3, 2) AS toxic")
    sample, repartitioned_sample = (
        sorted(sample_labelled_documents(df, labels, "toxic", 20).collect())
        for df in (docs, docs.repartition(3))
    )
    assert sample == repartitioned_sample and len(sample) == 20
    assert all(row.label == int(row.text.split()[1]) % 50 % 3 for row in sample)
