"""Clean the live feed and quarantine invalid rows."""

from pyspark.sql.functions import expr, to_date

from hitwatch.functions.bots import is_confirmed_bot
from hitwatch.functions.clock import bin_start
from hitwatch.jobs.run import JobRun
from hitwatch.operators import content
from hitwatch.operators.intake import count_rows_by_table
from hitwatch.sources.schemas import EVENT
from hitwatch.streaming.feed import EVENT_TIME, Feed
from hitwatch.streaming.runner import StreamJob


def clean_feed(feed: Feed, output_dir: str) -> JobRun:
    """Deduplicate timely events, drop those with bot tag 1, and append to a date-partitioned table.

    An event is written and evicted from state once the watermark rules out any timely duplicate.
    Duplicates are compared by value and partially aggregated before the shuffle to avoid skew.
    """
    events = feed.timely(~is_confirmed_bot()).groupBy(EVENT_TIME, *EVENT.names).count()
    job = StreamJob(feed, output_dir)
    job.append(
        "events", events.select(*EVENT.names, to_date("ts").alias("date")), ["date"]
    )
    job.set_aside_untimely()
    job.run()
    return job.finish(job.read("events").drop("date"))


def route_missing_nodes(feed: Feed, output_dir: str) -> JobRun:
    """Route deliveries to ``passed`` or ``quarantined`` based on the content ID check.

    The result contains the row counts of both tables per arrival hour.
    """
    deliveries = feed.deliveries()
    is_invalid = content.lacks_node_id(deliveries)
    tables = {
        "passed": deliveries.where(~is_invalid),
        "quarantined": deliveries.where(is_invalid).withColumn(
            "filled", content.filled_columns(deliveries)
        ),
    }
    job = StreamJob(feed, output_dir)
    for table, df in tables.items():
        job.append(table, df)
    job.run()
    hour = bin_start("received_ts", "1 hour").alias("hour_start")
    counts = count_rows_by_table({table: job.read(table) for table in tables}, per=hour)
    quarantine_rate = expr("quarantined / (passed + quarantined)")
    return job.finish(counts.withColumn("problem_share", quarantine_rate))
