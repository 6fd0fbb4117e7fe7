"""Shared helpers for document DataFrames: keys, struct columns and labelled samples."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from hitwatch.llm.texts import sanitize_text
from hitwatch.sources.workspace import stage


def document_key() -> Column:
    """Return a composite document key that sorts by ``doc_id``, nulls last.

    A text hash disambiguates null or duplicate ids. Rows with the same id and text share a key.
    """
    return struct(
        col("doc_id").isNull().alias("nameless"),
        col("doc_id"),
        xxhash64("text").alias("version"),
    )


def text_digest() -> Column:
    """Return a 128-bit SHA-256 prefix for grouping identical texts. Null is treated as empty."""
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, 16)


def pack_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each document in a ``row`` struct to avoid name collisions with added ``columns``."""
    return docs.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_documents(packed_docs: DataFrame, row: Column) -> DataFrame:
    """Expand ``row``, a possibly modified struct from :func:`pack_documents`, into columns."""
    return packed_docs.select(row.alias("row")).select("row.*")


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = docs.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts with a 0/1 ``label`` and a pseudorandom ``draw``.

    The sample depends only on ids and texts, not on storage layout. Null labels and labels with no
    matching document are dropped. Conflicting labels are resolved by majority vote; ties go to 1.
    """
    sampled_labels = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg((col(label_col).cast("double") > 0).cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = stage(
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(stage(sampled_labels).rows), "doc_id")
        .groupBy("text")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
        .withColumn("draw", xxhash64("text")),
        texts=count("*"),
    )
    if sample.metrics["texts"] > max_rows:  # Some ids map to multiple texts.
        top_draws = sample.rows.select("draw").orderBy("draw").limit(max_rows)
        return sample.rows.join(broadcast(top_draws), "draw", "left_semi")
    return sample.rows
