"""Find strict local maxima and minima in time series with ``ts`` and ``requests`` columns.

A point's neighbours are the ``order`` rows on each side, regardless of time gaps, or fewer near the
ends. Series endpoints and points that tie with a neighbour are never extrema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, to_date, try_divide, when

NEIGHBOURS = 10


def with_neighbour_stats(
    series: DataFrame, *, keys: Sequence[str] = (), order: int = NEIGHBOURS
) -> DataFrame:
    """Add ``neighbour_max``, ``neighbour_min`` and ``neighbour_mean``, null at series endpoints.

    A window partitioned by series and day handles points with ``order`` same-day neighbours on both
    sides. A second window handles the rest using only the rows near day boundaries, at most
    ``4 * order`` per day, so no single task has to hold all of a long series.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    day_window = Window.partitionBy(*keys, "_day").orderBy("ts")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(day_window)
    boundary_distance = least(
        row_number - 1, F.count("requests").over(full_day_window) - row_number
    )
    points = series.withColumn("_day", to_date("ts")).withColumn(
        "_depth", boundary_distance
    )

    interior_points = points.withColumns(_neighbour_stats(day_window, order)).where(
        col("_depth") >= order
    )
    boundary_points = (
        points.where(col("_depth") < 2 * order)
        .withColumns(_neighbour_stats(Window.partitionBy(*keys).orderBy("ts"), order))
        .where(col("_depth") < order)
    )
    return interior_points.unionByName(boundary_points).drop("_day", "_depth")


def _neighbour_stats(window: WindowSpec, order: int) -> dict[str, Column]:
    frames = window.rowsBetween(-order, -1), window.rowsBetween(1, order)

    def apply_to_frames(aggregate: Column) -> list[Column]:
        return [aggregate.over(frame) for frame in frames]

    maxima = apply_to_frames(F.max("requests"))
    minima = apply_to_frames(F.min("requests"))
    total = sum(apply_to_frames(F.sum("requests")))
    count = sum(apply_to_frames(F.count("*")))
    return {
        "neighbour_max": when(
            maxima[0].isNotNull() & maxima[1].isNotNull(), greatest(*maxima)
        ),
        "neighbour_min": when(
            minima[0].isNotNull() & minima[1].isNotNull(), least(*minima)
        ),
        "neighbour_mean": try_divide(total, count),
    }


def mark_local_maxima(
    series: DataFrame, *, keys: Sequence[str] = (), order: int = NEIGHBOURS
) -> DataFrame:
    """Add ``local_max``, which equals ``requests`` at a local maximum and is null elsewhere."""
    local_max = when(col("requests") > col("neighbour_max"), col("requests"))
    with_stats = with_neighbour_stats(series, keys=keys, order=order)
    return with_stats.select(*series.columns, local_max.alias("local_max"))


def local_maxima(
    series: DataFrame, *, keys: Sequence[str] = (), order: int = NEIGHBOURS
) -> DataFrame:
    """Return the local maxima, each with its highest neighbouring value as ``runner_up``."""
    return (
        with_neighbour_stats(series, keys=keys, order=order)
        .where(col("requests") > col("neighbour_max"))
        .select(*series.columns, col("neighbour_max").alias("runner_up"))
    )


def local_minima(
    series: DataFrame, *, keys: Sequence[str] = (), order: int = NEIGHBOURS
) -> DataFrame:
    """Return the local minima, each with its ``neighbour_mean``."""
    return (
        with_neighbour_stats(series, keys=keys, order=order)
        .where(col("requests") < col("neighbour_min"))
        .select(*series.columns, "neighbour_mean")
    )
