"""Streaming source for the directory where the collector writes Parquet delivery files in order."""

import io
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from hitwatch.functions.clock import SECOND, from_micros, to_micros
from hitwatch.sources import filesystem
from hitwatch.sources.schemas import HIT_FEED

# Watermarks require a timezone-aware timestamp. This column holds wall-clock time treated as UTC.
EVENT_TIME = "event_time"

_END_MARKER = "end_of_feed"
_END_MARKER_FILE = "end-of-feed.parquet"
_MAX_EVENT_TIME_MICROS = 10**18


def to_wall_clock(column: str) -> Column:
    """Convert an ``event_time`` or event-time window boundary back to wall-clock time."""
    return from_micros(unix_micros(column))


def _arrival_delay_micros() -> Column:
    return to_micros("received_ts") - to_micros("ts")


@dataclass(frozen=True)
class Feed:
    """Location and read options of a live feed.

    ``files_per_batch`` limits the micro-batch size. With a ``poll_interval`` (such as
    ``"30 seconds"``), a job runs until the feed is closed; otherwise it stops after processing the
    available data. A row is *timely* if its ``ts`` is within ``tolerance_seconds`` of its
    ``received_ts``, in either direction.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None
    tolerance_seconds: int = 3600

    def is_timely(self) -> Column:
        """Check whether ``ts`` is non-null and within the tolerance of ``received_ts``."""
        return coalesce(
            F.abs(_arrival_delay_micros()) <= self.tolerance_seconds * SECOND,
            lit(False),
        )

    def is_late(self) -> Column:
        """Check whether the arrival delay exceeds the tolerance."""
        return _arrival_delay_micros() > self.tolerance_seconds * SECOND

    def deliveries(self) -> DataFrame:
        """Return a streaming DataFrame of all deliveries."""
        return self._read().where(col(_END_MARKER).isNull()).drop(_END_MARKER)

    def deliveries_with_file(self) -> DataFrame:
        """Stream all deliveries with their source ``file`` path, for :meth:`read_again`."""
        df = self._read().withColumn("file", col("_metadata.file_path"))
        return df.where(col(_END_MARKER).isNull()).drop(_END_MARKER)

    def read_again(self, files: Iterable[str]) -> DataFrame:
        """Re-read the given feed files as a batch DataFrame."""
        paths = (filesystem.literal(unquote(file)) for file in files)
        return self.spark.read.schema(HIT_FEED).parquet(*paths)

    def timely(self, predicate: Column | None = None) -> DataFrame:
        """Stream timely rows matching ``predicate``, with ``ts`` as a watermarked ``event_time``.

        A timely row can be early by the full tolerance and the next one late by as much. The
        watermark delay exceeds twice the tolerance, so Spark drops neither, regardless of
        micro-batch boundaries.
        """
        condition = (
            self.is_timely() if predicate is None else self.is_timely() & predicate
        )
        return self._watermarked("ts", condition, 2 * self.tolerance_seconds + 1)

    def untimely(self) -> DataFrame:
        """Stream the deliveries that are late, early or missing ``ts``, each with a ``reason``."""
        reason = (
            when(isnull("ts"), "no_ts").when(self.is_late(), "late").otherwise("early")
        )
        return self.deliveries().where(~self.is_timely()).withColumn("reason", reason)

    def arrivals(self) -> DataFrame:
        """Stream all deliveries, with ``received_ts`` as a watermarked ``event_time``.

        Rows arrive in ``received_ts`` order, so a window is finalized one minute after it ends.
        """
        return self._watermarked("received_ts", lit(True), 60)

    def close(self) -> None:
        """Signal the end of the feed so that jobs flush their remaining state.

        Writes an end marker file, which advances every watermark past all event times.
        """
        buffer = io.BytesIO()
        pq.write_table(pa.table({_END_MARKER: [True]}), buffer)
        filesystem.publish_bytes(
            self.spark, f"{self.folder}/{_END_MARKER_FILE}", buffer.getvalue()
        )

    def is_closed(self) -> bool:
        """Return whether :meth:`close` has been called for this directory."""
        return filesystem.exists(self.spark, f"{self.folder}/{_END_MARKER_FILE}")

    def _read(self) -> DataFrame:
        schema = StructType([*HIT_FEED, StructField(_END_MARKER, BooleanType())])
        reader = self.spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def _watermarked(
        self, column: str, condition: Column, delay_seconds: int
    ) -> DataFrame:
        """Filter and watermark the stream, reporting its row count as the observed metric ``feed``.

        ``observe`` also blocks predicate pushdown below the watermark, where a downstream filter
        would drop the end marker.
        """
        is_end_marker = col(_END_MARKER).isNotNull()
        max_micros = lit(_MAX_EVENT_TIME_MICROS)
        micros = when(is_end_marker, max_micros).otherwise(to_micros(column))
        return (
            self._read()
            .where(is_end_marker | condition)
            .withColumn(EVENT_TIME, timestamp_micros(micros))
            .drop(_END_MARKER)
            .withWatermark(EVENT_TIME, f"{delay_seconds} seconds")
            .where(col(EVENT_TIME) < timestamp_micros(max_micros))
            .observe("feed", count("*").alias("rows"))
        )
