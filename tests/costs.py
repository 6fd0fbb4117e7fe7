"""Collect Spark stage metrics to test performance properties that results do not reveal."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's shuffle, output, memory and result size metrics, populated on exit."""
    metrics = Counter()
    start_stage_id = _run_marker_stage(spark)
    yield metrics
    end_stage_id = _run_marker_stage(spark)
    status_store = spark._jsc.sc().statusStore()
    for stage_id in filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(start_stage_id + 1, end_stage_id),
    ):
        stage = status_store.lastStageAttempt(stage_id)
        metrics["shuffled"] += stage.shuffleWriteBytes()
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["written"] += stage.outputBytes()
        metrics["held_by_writers"] += (
            stage.peakExecutionMemory() if stage.outputBytes() else 0
        )
        metrics["returned"] += stage.resultSize()


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a trivial job and return its stage ID once all earlier stages are recorded."""
    context = spark._jsc.sc()
    context.range(0, 1, 1, 1).count()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().jobsList(None).head().stageIds().head()
