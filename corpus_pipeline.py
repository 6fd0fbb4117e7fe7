"""Pipeline from raw documents to token ids. Each of the five stages is materialized as Parquet.

Stages that send text to Python workers cap the Arrow batch size unless the session already sets it.
Because evaluation is lazy, a stage that is called on its own leaves that setting in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from hitwatch.llm import bpe, decontamination, lines, near_duplicates, toxicity
from hitwatch.llm.queries import read_table, build_toxicity_model
from hitwatch.llm.texts import SMALL_ARROW_BATCH_CONF
from hitwatch.session import apply_defaults, default_settings
from hitwatch.sources.workspace import build_and_stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return toxicity.drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one line from each group of similar lines and drop documents that become empty."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return lines.drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.8."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, or a passage of one.

    Passages are matched too because line deduplication may have removed part of a quoted item.
    """
    benchmark_items = decontamination.with_passages(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, a token count and a lossless round-trip flag."""
    apply_defaults(spark, SMALL_ARROW_BATCH_CONF)
    encoded = bpe.encode(docs, bpe.load_vocabulary(spark), round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit("")).cast("binary")
    result = encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "lossless": is_lossless}
    )
    return result.drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, dropping temporary tables after each stage."""
    docs = read_table(spark, sf_dir)
    with default_settings(spark, SMALL_ARROW_BATCH_CONF):
        for _, transform in STAGES:
            docs = build_and_stage(spark, transform, spark, docs, sf_dir).rows
    return docs
