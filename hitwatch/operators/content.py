"""Detect and repair content rows with a missing ``node_id``.

Only the content columns present in the input schema are checked. NaN counts as missing in
floating-point columns. Empty strings, false and empty arrays count as populated.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnan,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from hitwatch.operators.ranking import top
from hitwatch.operators.skew import lookup_join
from hitwatch.sources.workspace import Staged

# A row is a content row if any of these columns is populated.
CONTENT_COLUMNS = (
    "url",
    "title",
    "main_rubric_id",
    "content_is_longread",
    "content_editor_id",
    "content_author_ids",
)


def get_content_columns(df: DataFrame) -> list[str]:
    """Return the content columns present in ``df``."""
    return [name for name in CONTENT_COLUMNS if name in df.columns]


def is_populated(df: DataFrame, name: str) -> Column:
    """Check whether the column is neither null nor NaN."""
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return col(name).isNotNull() & ~isnan(name)
    return col(name).isNotNull()


def lacks_node_id(df: DataFrame) -> Column:
    """Check whether a row has a populated content column but no ``node_id``."""
    populated_checks = (is_populated(df, name) for name in get_content_columns(df))
    return ~is_populated(df, "node_id") & reduce(
        operator.or_, populated_checks, lit(False)
    )


def filled_columns(df: DataFrame) -> Column:
    """Return the names of each row's populated content columns as an array."""
    names = (when(is_populated(df, name), name) for name in get_content_columns(df))
    return array_compact(array(*names))


def problem_rows(df: DataFrame) -> DataFrame:
    """Return content rows with a missing ``node_id``."""
    return df.where(lacks_node_id(df))


def count_populated_by_column(
    problem_df: DataFrame, columns: Sequence[str] = CONTENT_COLUMNS
) -> DataFrame:
    """Count the problem rows in which each of ``columns`` is populated."""
    counts = problem_df.agg(
        count("*").alias("problem_rows"),
        *(count_if(is_populated(problem_df, name)).alias(name) for name in columns),
    )
    column_counts = counts.unpivot(
        "problem_rows", list(columns), "column_name", "filled"
    )
    return column_counts.select("column_name", "filled", "problem_rows")


def top_urls(problem_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` URLs with the most problem rows."""
    with_url = problem_df.where(col("url").isNotNull())
    counts = with_url.groupBy("url").agg(count("*").alias("problem_rows"))
    return top(counts, n, by="problem_rows", ties="url")


def count_problems_by_file(df: DataFrame) -> DataFrame:
    """Count rows, missing ids and problem rows (total and ``with_<column>``) per file."""
    is_problem = lacks_node_id(df)
    return df.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(~is_populated(df, "node_id")).alias("missing_ids"),
        count_if(is_problem).alias("problem_rows"),
        *(
            count_if(is_problem & is_populated(df, name)).alias(f"with_{name}")
            for name in get_content_columns(df)
        ),
    )


def build_recovery_plan(events: DataFrame) -> DataFrame:
    """Determine whether each URL's missing ids can be inferred from its other rows.

    ``status`` is ``recovered`` if there is exactly one candidate, which becomes the ``node_id``,
    ``ambiguous`` if there are several and ``unknown`` if there are none.
    """
    candidate_count = count("node_id")
    status = when(candidate_count == 0, "unknown").when(
        candidate_count == 1, "recovered"
    )
    return (
        events.where(col("url").isNotNull())
        .groupBy("url", "node_id")
        .count()
        .groupBy("url")
        .agg(
            F.sum(when(col("node_id").isNull(), col("count"))).alias("problem_rows"),
            candidate_count.alias("candidates"),
            status.otherwise("ambiguous").alias("status"),
            when(candidate_count == 1, F.max("node_id")).alias("node_id"),
        )
        .where(col("problem_rows") > 0)
    )


def repair_node_ids(events: DataFrame, plan: Staged) -> DataFrame:
    """Return all events, with recovered ids backfilled and flagged by ``node_id_repaired``.

    Only the few repairable rows are joined, so the rest are never shuffled.
    """
    recovered = plan.where(col("status") == "recovered").select(
        "url", col("node_id").alias("recovered_id"), "problem_rows"
    )
    is_repairable = col("node_id").isNull() & col("url").isNotNull()
    repaired = lookup_join(
        events.where(is_repairable), recovered, "url", weight="problem_rows", how="left"
    ).withColumns(
        {
            "node_id": col("recovered_id"),
            "node_id_repaired": col("recovered_id").isNotNull(),
        }
    )
    unchanged = events.where(~is_repairable).withColumn("node_id_repaired", lit(False))
    return unchanged.unionByName(repaired.drop("recovered_id", "problem_rows"))
