"""Ingestion jobs: validate legacy files, normalize schemas, deduplicate and merge the feed."""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, to_date, when

from hitwatch.concurrency import run_concurrently
from hitwatch.functions.bots import is_confirmed_bot
from hitwatch.jobs.run import JobRun, finish, make_run_timestamp
from hitwatch.operators import cleaning, intake
from hitwatch.operators.skew import lookup_join, repartition_by_date
from hitwatch.sources import filesystem
from hitwatch.sources.damage import is_damaged, skipping_damaged_files
from hitwatch.sources.events import ANY_NAME, DAILY_FILES, load_events
from hitwatch.sources.exports import append_parquet, read_parquet, write_parquet
from hitwatch.sources.layouts import describe_layout
from hitwatch.sources.schemas import EVENT
from hitwatch.sources.tables import AppendTable, small_table
from hitwatch.sources.workspace import stage


@skipping_damaged_files
def list_daily_files(
    spark: SparkSession, events_path: str, pattern: str = DAILY_FILES
) -> JobRun:
    """Load a folder of daily files and return a summary of each readable file."""
    files = load_events(spark, events_path, pattern)
    return finish(
        stage(cleaning.build_file_inventory(files.events)).rows, notes=files.warnings
    )


@skipping_damaged_files
def take_in_checked(spark: SparkSession, events_path: str, output_dir: str) -> JobRun:
    """Validate sources with any file name and load them into one table with typed timestamps.

    Each source is loaded in full or rejected. The result has its ``status`` (the first that applies
    of ``unreadable``, ``no_ts``, ``bad_ts`` and ``loaded``) and its written counts and time range.
    """
    files = load_events(spark, events_path, ANY_NAME, needs_times=True)
    path = f"{output_dir}/events_{make_run_timestamp()}"
    with filesystem.temporary_folder(spark, output_dir) as staging_dir:
        filesystem.publish(
            spark, write_parquet(files.events, f"{staging_dir}/events"), path
        )

    # Sources rejected for their timestamps have not been fully read, so they may also be corrupt.
    unchecked = (
        source
        for source, rejection in files.rejected.items()
        if rejection.status != "unreadable"
    )
    corrupt = run_concurrently(
        spark, {src: partial(is_damaged, spark, src) for src in unchecked}
    )
    statuses = [{"file_name": name, "status": "loaded"} for name in files.file_names]
    for name, (source, rejection) in zip(files.skipped, files.rejected.items()):
        status = "unreadable" if corrupt.get(source) else rejection.status
        statuses.append(
            {"file_name": name, "status": status, "bad_times": rejection.bad_times}
        )
    statuses = small_table(
        spark, statuses, "file_name string, status string, bad_times long"
    )
    file_stats = (
        read_parquet(spark, path, files.events.schema)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            F.count("ts").alias("timed_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return finish(
        statuses.drop("bad_times").join(file_stats, "file_name", "left").fillna(0),
        reports={"rejected": statuses.where("status != 'loaded'")},
        written={"events": path},
        notes=files.warnings,
    )


def accept_legacy_files(rows: DataFrame, output_dir: str) -> JobRun:
    """Validate files with a string ``ts`` column, rejecting any with an unparseable timestamp.

    Accepted files are written with a typed ``ts``. Rejected files are listed with each of their
    invalid values.
    """
    statuses = stage(intake.validate_file_timestamps(rows))
    valid_files = statuses.where("accepted").select(
        "file_name", col("records").alias("_records")
    )
    accepted = (
        lookup_join(rows, valid_files, "file_name", weight="_records")
        .select(*rows.columns)
        .withColumn("ts", intake.parse_event_time())
    )
    tables = {"accepted": accepted, "rejected": intake.bad_times(rows)}
    run_ts = make_run_timestamp()
    return finish(
        statuses.rows,
        reports={"rejected_files": statuses.rows.where("NOT accepted")},
        writes={
            name: partial(write_parquet, table, f"{output_dir}/{name}_{run_ts}")
            for name, table in tables.items()
        },
    )


def normalize_layouts(sources: Mapping[str, DataFrame], store_dir: str) -> JobRun:
    """Append event files with different schemas to one typed, date-partitioned table.

    ``sources`` holds one named DataFrame per schema. Rows without a valid timestamp go to a
    quarantine table. Both tables track the files they have loaded, so reruns are idempotent.
    """
    rows = reduce(DataFrame.unionByName, starmap(intake.normalized, sources.items()))
    spark = rows.sparkSession
    file_key = concat_ws("/", "source", "file_name")
    available_files = {row[0] for row in rows.select(file_key).distinct().collect()}

    def append_new_files(table: AppendTable, df: DataFrame) -> str:
        processed = table.progress.get("files", [])
        if pending := sorted(available_files.difference(processed)):
            df = df.where(file_key.isin(pending)) if processed else df
            if table.partition_by:
                df = repartition_by_date(df, df.columns).drop("task")
            table.add(df, files=processed + pending)
        return table.path

    events = AppendTable(spark, f"{store_dir}/events", partition_by=["date"])
    quarantine = AppendTable(spark, f"{store_dir}/quarantine")
    reason = when(col("raw_ts") != "", "bad_ts").otherwise("missing_ts")
    valid = rows.where(col("ts").isNotNull()).drop("raw_ts")
    invalid = rows.where(col("ts").isNull()).drop("ts", "date", "hour", "minute")
    written = run_concurrently(
        spark,
        {
            "events": partial(append_new_files, events, valid),
            "quarantine": partial(
                append_new_files, quarantine, invalid.withColumn("reason", reason)
            ),
        },
    )
    notes = [
        f"{name}: {difference}"
        for name, source in sources.items()
        for difference in describe_layout(source.schema).differences()
    ]
    return finish(
        events.read() if events.commits else valid, written=written, notes=notes
    )


@skipping_damaged_files
def clean_events(spark: SparkSession, events_path: str, output_dir: str) -> JobRun:
    """Write deduplicated events, excluding rows whose bot tag is 1."""
    files = load_events(spark, events_path)
    observation = Observation()
    deduped = cleaning.distinct_events(files.events).observe(
        observation,
        F.count("*").alias("without_copies"),
        count_if(~is_confirmed_bot()).alias("without_bots"),
    )
    path = write_parquet(
        cleaning.without_bots(deduped), f"{output_dir}/clean_{make_run_timestamp()}"
    )
    row_counts = files.events.agg(F.count("*").alias("rows_read")).withColumns(
        {name: lit(count) for name, count in observation.get.items()}
    )
    return finish(
        read_parquet(spark, path, deduped.schema),
        reports={"row_counts": row_counts},
        written={"events": path},
        notes=files.warnings,
    )


def merge_into_store(events: DataFrame, store_dir: str) -> JobRun:
    """Insert events missing from the date-partitioned store and return row counts per date.

    The merge reads only the partitions that ``events`` touch, shuffles only their duplicate
    candidates, and writes only to partitions with new events. Inserts depend solely on the store's
    contents, so an interrupted or repeated merge never creates duplicates.
    """
    spark = events.sparkSession
    incoming = events.select(*EVENT.names, to_date("ts").alias("date"))
    before = candidates = incoming.limit(0)
    if filesystem.exists(spark, store_dir):
        before = read_parquet(spark, store_dir, incoming.schema)
        dates = [row.date for row in incoming.select("date").distinct().collect()]
        candidates = before.where(col("date").isin(dates) | col("date").isNull())
        candidates = cleaning.find_duplicate_candidates(candidates, incoming)
    inserts = cleaning.deduplicate_new_events(incoming, candidates).withColumn(
        "date", to_date("ts")
    )
    append_parquet(inserts, store_dir, "date")

    # A DataFrame's file listing is fixed at creation, so `before` is still the pre-merge snapshot.
    after = read_parquet(spark, store_dir, incoming.schema)
    tables = {"stored_before": before, "delivered": incoming, "stored_after": after}
    counts_by_date = (
        intake.count_rows_by_table(tables, per=col("date"))
        .withColumn("inserted", col("stored_after") - col("stored_before"))
        .select("date", "stored_before", "delivered", "inserted", "stored_after")
    )
    return finish(counts_by_date, written={"store": store_dir})
