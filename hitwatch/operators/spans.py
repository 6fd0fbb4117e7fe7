"""Range join of timestamps to the spans that contain them, as an equi-join on time bins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from hitwatch.functions.clock import HOUR, floor_to, to_micros

# Each span uses the smallest bin width at which it is at most this many bins long. An outlier
# lasting years thus costs no more rows than a span of days, and a point probes one bin per width.
BINS_PER_SPAN = 512
BIN_WIDTHS = [HOUR * BINS_PER_SPAN**level for level in range(3)]
MAX_SPAN_MICROS = BIN_WIDTHS[-1] * BINS_PER_SPAN


def range_join(
    points: DataFrame, spans: DataFrame, *, keep_unmatched: bool = False
) -> DataFrame:
    """Return one row per point and span where ``span_start <= ts <= span_end``.

    Span bounds are in microseconds, as returned by ``to_micros``; a null bound matches nothing.
    With ``keep_unmatched``, each unmatched point yields one row with null span columns.
    """
    duration = col("span_end") - col("span_start")
    bin_width = coalesce(
        *(when(duration <= width * BINS_PER_SPAN, width) for width in BIN_WIDTHS[:-1]),
        lit(BIN_WIDTHS[-1]),
    )
    first_bin = floor_to(col("span_start"), col("_span_grid"))
    binned_spans = (
        spans.where(duration >= 0)
        .withColumn("_span_grid", bin_width)
        .withColumn(
            "_span_cell", explode(sequence(first_bin, "span_end", "_span_grid"))
        )
    )
    probes = points.withColumn("_at", to_micros("ts")).withColumn(
        "_grid", explode(lit(BIN_WIDTHS))
    )
    join_condition = [
        col("_grid") == col("_span_grid"),
        floor_to(col("_at"), col("_grid")) == col("_span_cell"),
        col("_at").between(col("span_start"), col("span_end")),
    ]
    joined = probes.join(
        binned_spans, join_condition, "left" if keep_unmatched else "inner"
    )
    if keep_unmatched:
        is_unmatched = count("_span_cell").over(Window.partitionBy("ts")) == 0
        joined = joined.withColumn(
            "_stand_in", is_unmatched & (col("_grid") == BIN_WIDTHS[0])
        )
        joined = joined.where(col("_span_cell").isNotNull() | col("_stand_in"))
    return joined.select(*points.columns, *spans.columns)
