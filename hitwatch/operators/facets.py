"""Generic anomaly detection over arbitrary event columns.

Any incident on a site (a scraper, a broken tracker release, a viral page, an outage) changes either
some column value's share of a time window or the window's total volume. The detector therefore
needs no column-specific rules:

1. Count rows per window for every *facet*, a (column, value) pair. Null is treated as a value.
   Empty windows are zero-filled, as are missing values that appear in most windows.
2. Compute each count's deviation from its expected count (``surprise``) using Poisson deviance. The
   expected count is based on the facet's share of the other windows, on the column's typical
   rare-value count for rare facets, and on the median for that hour of day for volume.
3. Standardize the deviation into a ``score``: the number of robust standard deviations above the
   column's typical per-window maximum. Traffic is bursty, so some address deviates in every window;
   this step calibrates for that noise per column and direction.

Every value is scored, and those above the minimum score are reported as findings. The same
:class:`Baseline` scores both the historical data it was fitted on and live streaming windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    hour,
    lag,
    least,
    lit,
    log,
    log2,
    percentile,
    posexplode,
    row_number,
    sequence,
    signum,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)
from pyspark.sql.types import AtomicType, FractionalType, StructField

from hitwatch.functions.clock import HOUR, MINUTE, bin_start, from_micros, to_micros
from hitwatch.operators.intervals import interval_width
from hitwatch.operators.skew import broadcast_if_small
from hitwatch.sources.schemas import ARRIVAL_COLUMNS
from hitwatch.sources.tables import AppendTable
from hitwatch.sources.workspace import Staged, stage

# Wildcard facet that matches every row; its count is the window's volume.
VOLUME_FACET = "*"

WINDOW_MINUTES = 15
MIN_SCORE = 5.0

# Longer gaps are not treated as outages: they either separate two periods of data or precede a row
# from a client with severe clock skew.
MAX_OUTAGE_DURATION = 7 * 24 * HOUR

FINDING_SCHEMA = (
    "window_start timestamp_ntz, column_name string, value string, direction string, "
    "observed bigint, expected double, score double, is_lead boolean"
)

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class Baseline:
    """Baseline statistics for a set of columns.

    ``shares`` holds the values that average at least one row per window. ``levels`` holds the
    typical volume per hour of day and the typical rare-value count per column. ``scales`` holds two
    rows per column. The last two stay small regardless of traffic.
    """

    columns: list[str]
    minutes: int
    shares: Staged
    levels: DataFrame
    scales: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Baseline":
        """Load the latest baseline that :func:`search_history` saved to ``folder``."""
        shares, levels, scales = _get_baseline_tables(spark, folder)
        tables = {
            "shares": stage(shares.read()),
            "levels": levels.read(),
            "scales": scales.read(),
        }
        return cls(**tables, **scales.progress)

    def findings(
        self, counts: DataFrame, min_score: float = MIN_SCORE, after: int | None = None
    ) -> DataFrame:
        """Return the anomalies in the :func:`count_facets` output for complete windows.

        ``after`` is the start of the last previously scored window, in microseconds.
        """
        volumes = stage(_compute_window_volumes(counts, self.minutes, after))
        deviations = _deviation_scores(
            counts, volumes, self.shares, self.levels, self.columns, False
        )
        return _select_anomalies(deviations, self.scales, min_score)


def search_history(
    events: DataFrame,
    baseline_folder: str,
    columns: Sequence[str] | None = None,
    minutes: int = WINDOW_MINUTES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Fit a baseline on ``events``, save it and return the anomalies in those same events.

    Each finding has a window, column and value, with ``observed`` and ``expected`` row counts. One
    incident affects many columns, so ``is_lead`` marks the finding that best explains its window.
    """
    columns = list(columns or get_searchable_columns(events))
    if missing_columns := [name for name in columns if name not in events.columns]:
        raise ValueError(f"the events have no column {', '.join(missing_columns)}")
    counts = stage(count_facets(events, columns, minutes)).rows
    volumes = stage(
        _compute_window_volumes(counts, minutes),
        rows=F.sum("volume"),
        windows=count_if(col("volume") > 0),
    )
    shares = stage(
        _baseline_value_counts(
            counts, volumes.metrics["rows"] or 0, volumes.metrics["windows"]
        )
    )
    shares_table, levels_table, scales_table = _get_baseline_tables(
        events.sparkSession, baseline_folder
    )
    shares_table.replace(shares.rows)
    levels_table.replace(_baseline_volumes(counts, volumes.rows, shares))
    deviations = _deviation_scores(
        counts, volumes, shares, levels_table.read(), columns, True
    )
    scales_table.replace(
        _score_scaling_stats(deviations), columns=columns, minutes=minutes
    )
    return stage(_select_anomalies(deviations, scales_table.read(), min_score)).rows


def get_searchable_columns(events: DataFrame) -> list[str]:
    """Return all column names except the event time and ingestion metadata."""
    return [name for name in events.columns if name not in ("ts", *ARRIVAL_COLUMNS)]


def count_facets(
    events: DataFrame, columns: Sequence[str], minutes: int, *extra_keys: str
) -> DataFrame:
    """Count rows as ``observed`` per ``window_start``, ``column_name`` and ``value``.

    Streaming queries also group by a watermarked column that is constant within each window.
    """
    values = [lit(None), *(_facet_value(events.schema[name]) for name in columns)]
    return (
        events.withColumn("window_start", bin_start("ts", interval_width(minutes)))
        .select(
            "window_start",
            *extra_keys,
            posexplode(array(*values)).alias("column", "value"),
        )
        .groupBy("window_start", *extra_keys, "column", "value")
        .agg(count("*").alias("observed"))
        .withColumn("column_name", get(lit([VOLUME_FACET, *columns]), "column"))
        .select("window_start", "column_name", "value", "observed")
    )


def _facet_value(field: StructField) -> Column:
    """Convert a column to string. Fractional values rarely repeat, so bucket them by magnitude."""
    value = col(field.name)
    if isinstance(field.dataType, FractionalType):
        magnitude = signum(value) * F.pow(2, floor(log2(F.abs(value))))
        return coalesce(magnitude, value).cast("string")
    return (
        value.cast("string")
        if isinstance(field.dataType, AtomicType)
        else to_json(value)
    )


def _is_volume() -> Column:
    return col("column_name") == VOLUME_FACET


def _get_baseline_tables(spark: SparkSession, folder: str) -> list[AppendTable]:
    return [
        AppendTable(spark, f"{folder}/{name}")
        for name in ("shares", "levels", "scales")
    ]


def _with_facet_key(counts: DataFrame) -> DataFrame:
    """Drop volume rows and wrap ``value`` in a ``facet`` struct to get a null-safe join key."""
    keyed_counts = counts.where(~_is_volume()).withColumn("facet", struct("value"))
    return keyed_counts.drop("value")


def _compute_window_volumes(
    counts: DataFrame, minutes: int, after: int | None = None
) -> DataFrame:
    """Return each window's ``volume``, zero-filling gaps up to the last non-empty window.

    The number of windows is bounded by the time range rather than by traffic.
    """
    start = to_micros("window_start")
    step = lit(minutes * MINUTE).cast("long")
    prev_start = coalesce(lag(start).over(Window.orderBy("window_start")), lit(after))
    fill_start = when(
        (start - prev_start).between(step, MAX_OUTAGE_DURATION), prev_start + step
    )
    return (
        counts.where(_is_volume())
        .withColumn("first", coalesce(fill_start, start))
        .withColumn("at", explode(sequence("first", start, step)))
        .select(
            from_micros(col("at")).alias("window_start"),
            when(col("at") == start, col("observed")).otherwise(0).alias("volume"),
        )
    )


def _baseline_value_counts(
    counts: DataFrame, num_rows: int, num_windows: int
) -> DataFrame:
    """Return the ``total`` for each frequent value; ``is_steady`` marks those in most windows."""
    return (
        _with_facet_key(counts)
        .groupBy("column_name", "facet")
        .agg(
            F.sum("observed").alias("total"),
            (2 * count("*") > num_windows).alias("is_steady"),
        )
        .where(col("total") >= num_windows)
        .withColumn("all_rows", lit(num_rows).cast("long"))
    )


def _baseline_volumes(
    counts: DataFrame, volumes: DataFrame, shares: Staged
) -> DataFrame:
    """Return the median volume per ``hour`` and median rare-value count per column as ``usual``."""
    avg_rare_count = avg(when(col("total").isNull(), col("observed")))
    rare_value_medians = (
        _with_facet_key(counts)
        .join(broadcast_if_small(shares), ["column_name", "facet"], "left")
        .groupBy("window_start", "column_name")
        .agg(coalesce(avg_rare_count, lit(1)).alias("rows"))
        .groupBy("column_name")
        .agg(F.median("rows").alias("usual"))
    )
    by_hour = volumes.where("volume > 0").groupBy(hour("window_start").alias("hour"))
    volume_medians = by_hour.agg(F.median("volume").alias("usual"))
    return rare_value_medians.unionByName(volume_medians, allowMissingColumns=True)


def _deviation_scores(
    counts: DataFrame,
    volumes: Staged,
    shares: Staged,
    levels: DataFrame,
    columns: Sequence[str],
    leave_one_out: bool,
) -> DataFrame:
    """Compute each count's deviation (``surprise``) for each ``test``: volume, surge or drop.

    For historical data, ``leave_one_out`` excludes each window from the shares it is scored
    against. A drop also requires a lower count than in a typical window, so that a surge in other
    values does not trigger one.
    """
    hourly_volumes = broadcast(
        levels.select("hour", col("usual").alias("usual_volume"))
    )

    def with_baseline_volume(df: DataFrame) -> DataFrame:
        with_hour = df.withColumn("hour", hour("window_start"))
        return with_hour.join(hourly_volumes, "hour", "left").fillna(1, "usual_volume")

    exclude_self = int(leave_one_out)
    share = try_divide(
        expr(f"total - {exclude_self} * observed"),
        expr(f"all_rows - {exclude_self} * volume"),
    )
    value_counts = _with_facet_key(counts).join(
        broadcast_if_small(shares), ["column_name", "facet"], "left"
    )
    surges = (
        value_counts.join(broadcast_if_small(volumes), "window_start")
        .join(broadcast(levels.select("column_name", "usual")), "column_name", "left")
        .withColumn("expected", greatest(share * col("volume"), "usual", lit(1)))
    )
    # Steady values appear in most windows, so zero-filling the rest at most doubles their rows.
    column_name = explode(lit(list(columns))).alias("column_name")
    windows = broadcast_if_small(volumes.where("volume > 0").select("*", column_name))
    steady_counts = value_counts.where("is_steady").select(
        "window_start", "column_name", "facet", "observed"
    )
    drops = (
        with_baseline_volume(
            shares.rows.where("is_steady").join(windows, "column_name")
        )
        .join(steady_counts, ["window_start", "column_name", "facet"], "left")
        .fillna(0, "observed")
        .withColumn("expected", share * least("volume", "usual_volume"))
    )
    window_totals = with_baseline_volume(volumes.rows).selectExpr(
        "*",
        f"'{VOLUME_FACET}' AS column_name",
        "volume AS observed",
        "usual_volume AS expected",
    )

    observed = col("observed")
    expected = col("expected")
    deviation = _poisson_deviance_residual(observed, expected)
    # Traffic varies multiplicatively, so score a drop in volume the same as the inverse increase.
    smaller_count = greatest(least(observed, expected), lit(1))
    volume_deviation = _poisson_deviance_residual(
        greatest(observed, expected), smaller_count
    )

    def build_results(
        df: DataFrame, test_name: str, value: Column, deviation: Column
    ) -> DataFrame:
        result_columns = {
            "value": value,
            "test": lit(test_name),
            "surprise": coalesce(deviation, lit(0.0)),
        }
        base_columns = "window_start", "column_name", "observed", "expected"
        return df.withColumns(result_columns).select(*base_columns, *result_columns)

    return (
        build_results(
            surges, "surge", col("facet.value"), when(observed > expected, deviation)
        )
        .union(
            build_results(
                drops, "drop", col("facet.value"), when(observed < expected, deviation)
            )
        )
        .union(build_results(window_totals, "volume", lit(None), volume_deviation))
    )


def _poisson_deviance_residual(observed: Column, expected: Column) -> Column:
    """Approximate a Poisson count's absolute distance from its mean, in standard deviations."""
    log_term = coalesce(observed * log(try_divide(observed, expected)), lit(0.0))
    return sqrt(F.abs(2 * (log_term - (observed - expected))))


def _score_scaling_stats(deviations: DataFrame) -> DataFrame:
    """Return the median and spread of the per-window maximum deviation, by column and test.

    The spread has a floor of 1, the variation expected from random noise alone.
    """
    q1, median, q3 = (percentile("top", [0.25, 0.5, 0.75])[i] for i in range(3))
    spread = greatest((q3 - q1) / _NORMAL_IQR, lit(1.0))
    return (
        deviations.groupBy("window_start", "column_name", "test")
        .agg(F.max("surprise").alias("top"))
        .groupBy("column_name", "test")
        .agg(median.alias("typical"), spread.alias("spread"))
    )


def _select_anomalies(
    deviations: DataFrame, scales: DataFrame, min_score: float
) -> DataFrame:
    """Return the findings that score above ``min_score`` and mark each window's lead finding.

    Volume does not identify a cause, so it is the lead only when no value is anomalous.
    """
    direction = when(col("observed") > col("expected"), "surge").otherwise("drop")
    sort_keys = _is_volume(), desc("surprise"), "column_name", "value"
    is_lead = (
        row_number().over(Window.partitionBy("window_start").orderBy(*sort_keys)) == 1
    )
    return (
        deviations.join(broadcast(scales), ["column_name", "test"])
        .withColumn("score", (col("surprise") - col("typical")) / col("spread"))
        .where(col("score") > min_score)
        .select(
            "window_start",
            "column_name",
            "value",
            direction.alias("direction"),
            "observed",
            "expected",
            "score",
            is_lead.alias("is_lead"),
        )
    )
