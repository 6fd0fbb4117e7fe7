"""Read the broadcast schedule and parse schedule deliveries from raw CSV lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    to_date,
    when,
)

from hitwatch.functions import parsing
from hitwatch.operators.sequences import number_in_chunks
from hitwatch.sources import filesystem
from hitwatch.sources.schemas import BROADCAST, TV_SCHEDULE
from hitwatch.sources.tables import KeyedTable

HEADER = ",".join(BROADCAST.names)
SLOT_KEYS = ["channel_id", "start_ts"]

# A CSV field is either quoted, with inner quotes doubled, or contains no quotes or commas. Spark's
# CSV reader silently repairs truncated records and drops extra fields, so validate with a regex.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(BROADCAST)) + r"\z"

_PARSERS_BY_TYPE = {
    "timestamp_ntz": parsing.plain_timestamp,
    "bigint": parsing.short_integer,
    "string": lambda text: text,
}


def open_schedule_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the schedule store's table, keyed by ``SLOT_KEYS``."""
    return KeyedTable(spark, f"{store_dir}/slots", SLOT_KEYS)


def read_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Read the schedule from a store, a Parquet table or a CSV file with a header.

    For CSV, ``line_no`` is the record's position, counting the header as 1. Extra columns are
    ignored and unparseable values become null. For a store, the current slots are numbered by
    start time and channel. Any other table must already have a ``line_no`` column.
    """
    _require_schedule_exists(spark, path)
    if not path.lower().endswith(".csv"):
        return _read_table(spark, path).select(*TV_SCHEDULE.names)
    raw_df = spark.read.csv(
        filesystem.literal(path), header=True, multiLine=True, escape='"'
    )
    return _with_line_numbers(raw_df, first=2).select(
        "line_no",
        col("start_ts").try_cast("timestamp_ntz"),
        parsing.to_exact_bigint(parsing.parse_decimal(col("dur"))).alias("dur"),
        "title",
        "event_type",
        parsing.to_exact_bigint(parsing.parse_decimal(col("channel_id"))).alias(
            "channel_id"
        ),
    )


def read_schedule_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file into ``line_no`` (1-based) and ``raw_line`` columns."""
    _require_schedule_exists(spark, path)
    lines_df = spark.read.text(filesystem.literal(path))
    return _with_line_numbers(lines_df, first=1).select(
        "line_no", col("value").alias("raw_line")
    )


def parse_schedule_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed columns and add a validation ``status``.

    Empty lines and headers are dropped. The status is the first match among ``bad_shape``,
    ``bad_start``, ``bad_number`` and ``ok``. Parsed columns and ``end_ts`` are null unless the
    status is ``ok``.
    """
    line = col("raw_line")
    raw_fields_df = lines_df.where(~line.isin("", HEADER)).withColumns(
        {
            name: _extract_field(line, position)
            for position, name in enumerate(BROADCAST.names, 1)
        }
    )
    parsed = {
        f.name: _PARSERS_BY_TYPE[f.dataType.simpleString()](col(f.name))
        for f in BROADCAST
    }
    is_invalid = {
        name: col(name).isNotNull() & value.isNull() for name, value in parsed.items()
    }
    status = (
        when(~line.rlike(_RECORD_PATTERN), "bad_shape")
        .when(is_invalid["start_ts"], "bad_start")
        .when(is_invalid["dur"] | is_invalid["channel_id"], "bad_number")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    output_columns = "start_ts", "dur", "end_ts", "title", "event_type", "channel_id"
    return (
        raw_fields_df.withColumn("status", status)
        .withColumns({name: when(is_ok, value) for name, value in parsed.items()})
        .withColumn("end_ts", expr("start_ts + INTERVAL 1 SECOND * dur"))
        .select("line_no", "raw_line", "status", *output_columns)
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    table = open_schedule_table(spark, path.rstrip("/").removesuffix("/slots"))
    if table.commits:
        slots_df = number_in_chunks(
            table.read(), order=SLOT_KEYS[::-1], piece=to_date("start_ts")
        )
        return slots_df.withColumn("line_no", col("position") + 1)
    if "line_no" not in spark.read.parquet(filesystem.literal(path)).columns:
        raise ValueError(f"the schedule at {path} has no line_no column")
    return spark.read.schema(TV_SCHEDULE).parquet(filesystem.literal(path))


def _extract_field(line: Column, position: int) -> Column:
    field = regexp_extract(line, _RECORD_PATTERN, position)
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit(""))


def _require_schedule_exists(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no schedule found at {path}")


def _with_line_numbers(scan_df: DataFrame, first: int) -> DataFrame:
    """Add ``line_no`` in file order, starting at ``first``. The input must be a direct file scan."""
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    df = scan_df.select(
        "*", file_split.alias("_split"), monotonically_increasing_id().alias("_row")
    )
    numbered_df = number_in_chunks(df, order=["_row"], piece=col("_split"))
    return numbered_df.withColumn("line_no", col("position") + first)
