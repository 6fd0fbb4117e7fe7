"""Top-N reports. Each task keeps only its local top rows, which avoids a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top(
    df: DataFrame, n: int, *, by: str, ties: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by the numeric column ``by``, overall or ``per`` group.

    Adds the 1-based rank as ``place``. Ties are broken by the ``ties`` column, ascending.
    """
    if n < 1:
        raise ValueError(f"a ranking needs at least one place, not {n}")
    order = desc(by), asc(ties)
    if per:
        rank = row_number().over(Window.partitionBy(*per).orderBy(*order))
        return df.withColumn("place", rank).where(col("place") <= n)
    entry = struct(-col(by), ties, struct(*df.columns).alias("row"))
    top_n = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_n.select(posexplode("entries.row")).selectExpr(
        "col.*", "pos + 1 AS place"
    )
