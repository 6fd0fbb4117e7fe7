"""Deduplicate events, count duplicates and audit the source files.

Events have no unique id. Two rows are duplicates if they match on every column except the ingestion
metadata. Comparisons are null-safe, and array order matters.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    pmod,
    shiftright,
    to_date,
    when,
    xxhash64,
)

from hitwatch.functions.bots import is_confirmed_bot
from hitwatch.functions.identity import FINGERPRINT, fingerprint
from hitwatch.functions.parsing import parse_file_date
from hitwatch.operators.series import is_page_view
from hitwatch.operators.skew import (
    is_broadcastable,
    deduplicate_hot_keys,
    repartition_by_date,
)
from hitwatch.sources.schemas import ARRIVAL_COLUMNS, EVENT, SESSION
from hitwatch.sources.workspace import stage

# Size of the duplicate-hash bitmap in 64-bit words. The fuller it is, the more rows are shuffled.
BITMAP_WORDS = 2**20


def event_fingerprint(rows: DataFrame) -> Column:
    """Build a deduplication key that two rows share if and only if they are duplicates."""
    return fingerprint(
        field for field in rows.schema if field.name not in ARRIVAL_COLUMNS
    )


def distinct_events(rows: DataFrame) -> DataFrame:
    """Deduplicate events and drop the ingestion metadata columns.

    The first pass shuffles only hashes and records the repeated ones in a fixed-size bitmap. Rows
    whose bit is unset are unique and skip the shuffle. The remaining candidates are compared by
    value, so hash or bitmap collisions never drop a distinct row.
    """
    events = rows.drop(*ARRIVAL_COLUMNS)
    hashed = events.withColumn("_hash", xxhash64("*"))
    word_index = pmod(shiftright("_hash", 6), lit(BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes = hashed.groupBy("_hash").count().where("count > 1")
    bitmap = stage(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    ).rows
    joined = hashed.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    unique_events, candidates = (
        joined.where(condition).drop("_hash", "_word", "_bits")
        for condition in (~is_candidate, is_candidate)
    )
    return unique_events.union(candidates.distinct())


def find_duplicate_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return stored events that match an incoming event on timestamp, IP and session.

    A broadcast semi join avoids shuffling the stored rows. If there are too many incoming keys to
    broadcast, match on timestamp alone; if there are still too many, return all stored rows.
    """
    for key_columns in (["ts", "ip", SESSION], ["ts"]):
        join_key = xxhash64(*key_columns)
        if is_broadcastable(
            incoming_keys := stage(incoming.select(join_key.alias("key")).distinct())
        ):
            return stored.join(
                broadcast(incoming_keys.rows), join_key == col("key"), "left_semi"
            )
    return stored


def deduplicate_new_events(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate incoming events and exclude those already stored.

    A single shuffle both co-locates duplicates and distributes rows for a date-partitioned write.
    """
    stored_events = stored.select(*EVENT.names, lit(True).alias("is_stored"))
    incoming_events = incoming.select(*EVENT.names, lit(False).alias("is_stored"))
    combined = (
        deduplicate_hot_keys(incoming_events, ["ts"])
        .drop("copies")
        .union(stored_events)
    )
    return (
        repartition_by_date(combined, EVENT.names)
        .groupBy("task", *EVENT.names)
        .agg(bool_or("is_stored").alias("is_stored"))
        .where(~col("is_stored"))
        .select(*EVENT.names)
    )


def without_bots(rows: DataFrame) -> DataFrame:
    """Filter out rows whose bot tag is exactly 1."""
    return rows.where(~is_confirmed_bot())


def build_file_inventory(rows: DataFrame) -> DataFrame:
    """Return the row count, page view count and time range of each daily file."""
    return rows.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(is_page_view()).alias("page_views"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def audit_files(rows: DataFrame) -> DataFrame:
    """Audit each daily file for duplicates, events seen in earlier files, late rows and null keys.

    A single shuffle groups each event's duplicates and orders them by file. It carries the
    fingerprint instead of the full event.
    """
    fingerprinted = rows.select(
        event_fingerprint(rows),
        "file_name",
        "ts",
        is_confirmed_bot().alias("is_bot"),
        col("ip").isNull().alias("no_ip"),
        col(SESSION).isNull().alias("no_session"),
    )
    previous_file = lag("file_name").over(
        Window.partitionBy(FINGERPRINT).orderBy("file_name")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        deduplicate_hot_keys(fingerprinted, ["ts"])
        .withColumn("file_before", previous_file)
        .groupBy(
            "file_name", to_date("ts").alias("date"), "is_bot", "no_ip", "no_session"
        )
        .agg(
            F.sum("copies").alias("records"),
            count_if(expr("file_before IS DISTINCT FROM file_name")).alias("events"),
            count_if(col("file_before") < col("file_name")).alias("seen_before"),
        )
        .groupBy("file_name")
        .agg(
            F.sum("records").alias("records"),
            F.sum("events").alias("distinct_events"),
            sum_if("events", ~col("is_bot")).alias("clean_events"),
            F.sum("seen_before").alias("seen_before"),
            sum_if("records", col("date") < parse_file_date(col("file_name"))).alias(
                "late_rows"
            ),
            sum_if("records", col("date").isNull()).alias("null_ts"),
            sum_if("records", col("no_ip")).alias("null_ip"),
            sum_if("records", col("no_session")).alias("null_session"),
        )
    )
