"""Read and write Parquet and CSV. CSV round-trips losslessly, with nested columns as JSON."""

import math
import secrets
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, from_json, spark_partition_id, to_json
from pyspark.sql.types import AtomicType, StringType, StructField, StructType

from hitwatch.session import default_settings
from hitwatch.sources import filesystem

# Standard CSV: doubled quotes, no trimming, null as an empty field and the empty string as "".
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Each open writer buffers a row group, so writer count and block size together bound task memory.
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_CONCURRENT_WRITER_DEFAULTS = {
    _MAX_WRITERS_SETTING: "16",
    "parquet.block.size": str(2**24),
}


def _nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if not isinstance(field.dataType, AtomicType)]


def write_parquet(rows: DataFrame, path: str) -> str:
    """Write ``rows`` to a new Parquet directory and return its path."""
    rows.write.parquet(path)
    return path


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so partitioned writes can skip the sort.

    The sort buffers and spills full uncompressed rows. A task that reaches the concurrent writer
    limit still falls back to sorting its remaining rows.
    """
    return default_settings(spark, _CONCURRENT_WRITER_DEFAULTS)


def write_numbered(rows: DataFrame, path: str, num_partitions: int) -> None:
    """Write ``rows`` partitioned by ``number`` (1 to ``num_partitions``) without sorting.

    If any task would reach the concurrent writer limit, repartition first so that each task
    handles a small range of numbers. Each range is still spread across several tasks.
    """
    spark = rows.sparkSession
    partition_id = spark_partition_id()
    with unsorted_writes(spark):
        # Stay one below the writer limit, since Spark falls back to sorting on reaching it.
        max_writers = max(int(spark.conf.get(_MAX_WRITERS_SETTING)) - 1, 1)
        writer_counts_df = (
            rows.select(partition_id.alias("task"), "number")
            .distinct()
            .groupBy("task")
            .count()
        )
        if (
            num_partitions > max_writers
            and not writer_counts_df.where(col("count") > max_writers).isEmpty()
        ):
            num_ranges = math.ceil(num_partitions / max_writers)
            tasks_per_range = max(
                int(spark.conf.get("spark.sql.shuffle.partitions")) // num_ranges, 2
            )
            task_id = (
                floor((col("number") - 1) / max_writers) * tasks_per_range
                + partition_id % tasks_per_range
            )
            rows = rows.withColumn("_task", task_id.cast("int"))
            rows = rows.repartitionById(num_ranges * tasks_per_range, "_task").drop(
                "_task"
            )
        rows.write.partitionBy("number").parquet(path)


def append_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append ``rows`` to a partitioned Parquet directory.

    Each write uses a random attempt ID because Hadoop commits all completed tasks under that ID,
    including any left behind by a killed run.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    with unsorted_writes(rows.sparkSession):
        rows.write.options(**attempt_options).partitionBy(*partition_by).parquet(
            path, mode="append"
        )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty Parquet directory with an explicit ``schema``."""
    return (
        spark.read.schema(schema)
        .parquet(filesystem.literal(path))
        .select(*schema.names)
    )


def write_csv(rows: DataFrame, path: str) -> str:
    """Write ``rows`` to a new directory of CSV part files with headers and return its path."""
    json_columns = {
        field.name: to_json(field.name, {"ignoreNullFields": "false"})
        for field in _nested_fields(rows.schema)
    }
    rows.withColumns(json_columns).write.options(**CSV_FORMAT).csv(path)
    return path


def write_csv_if_any(rows: DataFrame, path: str) -> str | None:
    """Like :func:`write_csv`, but skip the write and return ``None`` if ``rows`` is empty."""
    return None if rows.isEmpty() else write_csv(rows, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export and restore its original ``schema``."""
    nested_types = {field.name: field.dataType for field in _nested_fields(schema)}
    flat_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_types else f.dataType)
            for f in schema
        ]
    )
    # Spark reads a quoted "" as null by default; a custom nullValue preserves empty strings.
    reader = spark.read.schema(flat_schema).options(
        **CSV_FORMAT, multiLine=True, lineSep="\n", mode="FAILFAST", nullValue="\0"
    )
    return reader.csv(filesystem.literal(path)).withColumns(
        {name: from_json(name, data_type) for name, data_type in nested_types.items()}
    )
