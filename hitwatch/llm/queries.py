"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents``, ``labels`` and ``benchmark``, each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
)

from hitwatch.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    lines,
    near_duplicates,
    quality,
    repetition,
    sharding,
    toxicity,
)
from hitwatch.sources.catalog import table_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out(5, 0))
    return toxicity.train_toxicity_model(read_table(spark, data_dir), train_labels)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's license notices and flag whether any of them restricts its use."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir))
    is_restricted = array_contains(col("matches")["terms"], "restricted")
    return scanned.select(
        "doc_id", "licenses", is_restricted.alias("restricted"), "matches"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir).withColumn("held_out", _is_held_out(4, 2))
    model = language.train_language_model(docs.where(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduplicated = lines.deduplicate_lines(read_table(spark, data_dir))
    n_removed = size("removed_lines").alias("n_removed")
    return deduplicated.select("doc_id", "text", "n_lines", n_removed, "removed_lines")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir), bpe.load_vocabulary(spark), round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _is_held_out(5, 0))


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir), shingle_words=4
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark test items and list the matching items."""
    flagged = decontamination.mark_contamination(
        read_table(spark, data_dir).select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repetition metrics and quality rule results for each document."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    results = repetition.apply_quality_rules(docs).drop("text")
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    first_cols += ["base_failed", "kept"]
    return results.select(
        *first_cols, *(name for name in results.columns if name not in first_cols)
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards, balanced by byte size and clustered by metadata."""
    docs = read_table(spark, data_dir).withColumns(
        {
            "size": sharding.estimate_document_bytes(),
            "text_crc32": crc32(coalesce("text", lit(""))),
        }
    )
    return sharding.assign_shards(
        docs, ["lang", "source", "n_chars"], shards=40
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(3, 1)
    train_labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = quality.train_quality_model(docs, train_labels)
    return _select_predictions(quality.score_quality(docs, model), held_out)


def _is_held_out(folds: int, fold: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` as a string maps to ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
