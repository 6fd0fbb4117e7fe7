"""Data quality checks for tracker and collector faults that can look like anomalous traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    median,
    struct,
    to_date,
)

from hitwatch.functions.clock import SECOND, to_micros
from hitwatch.sources.schemas import EVENT

MAX_DRIFT = 0.05
TOLERANCES_SECONDS = (10, 60, 600, 3_600, 21_600, 86_400)


def fill_rate_drift(
    events: DataFrame,
    columns: Sequence[str] = tuple(EVENT.names),
    max_drift: float = MAX_DRIFT,
) -> DataFrame:
    """Compare each column's non-null rate per file with its median across all files.

    ``has_drifted`` marks differences greater than ``max_drift``. A tracker release that drops a
    field shows up as drift in that column from a given file onward.
    """
    fill_rates = (count(name) / count("*") for name in columns)
    fill_rate_map = map_from_arrays(lit(list(columns)), array(*fill_rates))
    return (
        events.groupBy("file_name")
        .agg(count("*").alias("records"), fill_rate_map.alias("shares"))
        .select(
            "file_name",
            "records",
            explode("shares").alias("column_name", "filled_share"),
        )
        .withColumn(
            "usual_share",
            median("filled_share").over(Window.partitionBy("column_name")),
        )
        .withColumn(
            "has_drifted", F.abs(col("filled_share") - col("usual_share")) > max_drift
        )
    )


def tolerance_sweep(
    deliveries: DataFrame, tolerances_seconds: Sequence[int] = TOLERANCES_SECONDS
) -> DataFrame:
    """Count the deliveries each tolerance would reject as late or early, per arrival date.

    A streaming job waits twice its tolerance before closing a window, so this shows the trade-off
    between alert latency and completeness. ``kept_share`` also excludes rows with no timestamp.
    """
    delay = col("delay")

    def build_metrics(seconds: int) -> Column:
        late = count_if(delay > seconds * SECOND)
        early = count_if(delay < -seconds * SECOND)
        return struct(
            lit(seconds).alias("tolerance_seconds"),
            count("*").alias("deliveries"),
            late.alias("late"),
            early.alias("early"),
            ((count(delay) - late - early) / count("*")).alias("kept_share"),
        )

    return (
        deliveries.withColumn("delay", to_micros("received_ts") - to_micros("ts"))
        .groupBy(to_date("received_ts").alias("date"))
        .agg(array(*map(build_metrics, tolerances_seconds)).alias("outcomes"))
        .select("date", inline("outcomes"))
    )
