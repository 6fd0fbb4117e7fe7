"""Run a job's streaming queries together, each with its own checkpoint and exactly-once output."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hitwatch.jobs.run import JobRun, finish
from hitwatch.session import default_settings, is_local
from hitwatch.sources import filesystem
from hitwatch.sources.exports import read_parquet
from hitwatch.sources.tables import AppendTable, KeyedTable
from hitwatch.sources.workspace import short_lived_stages, stage
from hitwatch.streaming.feed import Feed

# Keep state off-heap, and merge session windows before the shuffle to handle high-volume visitors.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The local filesystem already has atomic renames and Hadoop checksums. Spark's default mechanisms
# for both spawn several processes per checkpoint file on local disk.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Spark retains progress for a query's last 100 micro-batches, which take longer than this interval.
_PROGRESS_CHECK_SECONDS = 10

# Called with a micro-batch DataFrame and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


def _stream_defaults(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Return the default Spark settings for streaming queries.

    Streaming cannot coalesce small shuffle partitions, so local mode uses one partition per core.
    """
    if not is_local(spark):
        return STREAM_DEFAULTS
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    checkpoint_conf = (
        LOCAL_DISK_DEFAULTS if filesystem.scheme(spark, output_dir) == "file" else {}
    )
    return STREAM_DEFAULTS | shuffle_conf | checkpoint_conf


def has_batch(table: AppendTable, batch_id: int) -> bool:
    """Return whether a micro-batch is already committed to ``table``, as can happen on a retry."""
    return table.progress.get("batch", -1) >= batch_id


class StreamJob:
    """A job's streaming queries over one feed, with tables and checkpoints in ``output_dir``."""

    def __init__(self, feed: Feed, output_dir: str):
        self.feed = feed
        self.output_dir = output_dir
        self._writers: dict[str, DataStreamWriter] = {}
        self._schemas: dict[str, StructType] = {}
        self._downstream: list[DataStreamWriter] = []

    def path(self, table: str) -> str:
        """Return the output path of ``table``."""
        return f"{self.output_dir}/{table}"

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append a stream to a Parquet table using Spark's built-in exactly-once file sink."""
        writer = df.writeStream.format("parquet").option("path", self.path(table))
        self._writers[table] = writer.partitionBy(*partition_by)
        self._schemas[table] = df.schema

    def set_aside_untimely(self) -> None:
        """Quarantine the rows excluded from event-time queries in the ``untimely`` table."""
        self.append("untimely", self.feed.untimely())

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> KeyedTable:
        """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""
        target = KeyedTable(self.feed.spark, self.path(table), keys, schema=df.schema)
        self.for_each_batch(
            target,
            df,
            lambda updates, batch_id: target.add(updates, batch=batch_id),
            "update",
        )
        return target

    def for_each_batch(
        self,
        table: AppendTable,
        df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        downstream: bool = False,
    ) -> None:
        """Call ``handler`` for each non-empty micro-batch not yet committed to ``table``.

        The handler must finish by committing to ``table`` with the batch ID as ``batch``. Each
        batch is staged first, so it can be read repeatedly without touching the state store. A
        ``downstream`` query reads the output of earlier queries, so it catches up after them.
        """
        spark = self.feed.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stages(spark):
                staged = stage(batch_df, rows=count("*"))
                if staged.metrics["rows"] and not has_batch(table, batch_id):
                    handler(read_parquet(spark, staged.path, batch_df.schema), batch_id)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        self._writers[filesystem.base_name(table.path)] = writer
        if downstream:
            self._downstream.append(writer)

    def run(self, on_tick: Callable[[], None] = lambda: None) -> bool:
        """Run all queries with the feed's trigger and return whether they reached the end marker.

        A long-running job calls ``on_tick`` every second while it waits. If out-of-order feed files
        cause a watermark to drop rows, this run and all later runs fail.
        """
        feed, queries = self.feed, []
        poll_interval = feed.poll_interval
        trigger = (
            {"processingTime": poll_interval}
            if poll_interval
            else {"availableNow": True}
        )
        reaches_end = bool(poll_interval) or feed.is_closed()
        self._require_all_rows(queries)
        try:
            for table, writer in self._writers.items():
                if writer in self._downstream and not poll_interval:
                    self._wait_for(queries)
                with default_settings(
                    feed.spark, _stream_defaults(feed.spark, self.output_dir)
                ):
                    checkpoint = self.path(f"checkpoints/{table}")
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            if poll_interval:
                self._follow_until_closed(queries, on_tick)
            else:
                self._wait_for(queries)
        finally:
            for query in queries:
                query.stop()
            self._require_all_rows(queries)
        return reaches_end

    def read(self, table: str) -> DataFrame:
        """Read the rows appended to ``table`` so far."""
        return read_parquet(self.feed.spark, self.path(table), self._schemas[table])

    def finish(self, result: DataFrame, *extra_tables: str) -> JobRun:
        """Return a ``JobRun`` that lists each query's output table and any ``extra_tables``."""
        output_paths = {
            table: self.path(table) for table in (*extra_tables, *self._writers)
        }
        return finish(result, written=output_paths)

    def _wait_for(self, queries: list[StreamingQuery]) -> None:
        for query in queries:
            while not query.awaitTermination(_PROGRESS_CHECK_SECONDS):
                self._require_all_rows(queries)

    def _follow_until_closed(
        self, queries: list[StreamingQuery], on_tick: Callable[[], None]
    ) -> None:
        for elapsed_seconds in itertools.count(1):
            if self.feed.is_closed():
                break
            if any(
                query.awaitTermination(timeout=1 / len(queries)) for query in queries
            ):
                raise RuntimeError("a stream was stopped before the feed was closed")
            if elapsed_seconds % _PROGRESS_CHECK_SECONDS == 0:
                self._require_all_rows(queries)
            on_tick()
        for query in queries:
            query.processAllAvailable()

    def _require_all_rows(self, queries: list[StreamingQuery]) -> None:
        """Raise if a watermark ever dropped rows. A marker file stops retries from masking this."""
        spark = self.feed.spark
        marker_path = self.path("_ROWS_LOST")
        if not filesystem.exists(spark, marker_path):
            progress_reports = (
                report for query in queries for report in query.recentProgress
            )
            state_operators = (
                op for report in progress_reports for op in report.stateOperators
            )
            if not any(op.numRowsDroppedByWatermark for op in state_operators):
                return
            filesystem.write_bytes(spark, marker_path, b"")
        raise ValueError(
            "rows were left out because feed files came out of arrival order; replay the feed "
            f"into a new output folder, or remove {marker_path} to go on without them"
        )
