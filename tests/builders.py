"""Build small test input tables from dictionaries. Omitted columns default to null."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hitwatch.sources import schemas
from hitwatch.sources.tables import small_table

START_TIME = datetime(2024, 10, 3)

LEGACY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["file_name", "ts", "event", "ip", "ua_is_bot"], pa.string()),
        **dict.fromkeys(["ua_is_pc", "ua_is_mobile"], pa.int32()),
        **dict.fromkeys(["randpass_session_id", "randpas_user_agent_id"], pa.string()),
        "page_view_order_number": pa.int64(),
        "node_id": pa.float64(),
        **dict.fromkeys(["url", "title"], pa.string()),
        "main_rubric_id": pa.float64(),
    }
)

SCHEMAS = {
    "site_hits": to_arrow_schema(schemas.SITE_HITS),
    "release_hits": to_arrow_schema(schemas.SITE_HITS),
    "hit_feed": to_arrow_schema(schemas.HIT_FEED),
    "legacy_hits": LEGACY_SCHEMA,
    "tv_schedule": to_arrow_schema(schemas.TV_SCHEDULE),
    "schedule_lines": to_arrow_schema(schemas.SCHEDULE_LINES),
}

_COLUMN_ALIASES = dict(
    session=schemas.SESSION, visitor=schemas.VISITOR, number=schemas.PAGE_NUMBER
)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from midnight of the first test day."""
    return START_TIME + timedelta(**offset)


def make_hit(**values) -> dict:
    """Build a page view row; ``session``, ``visitor`` and ``number`` are column name aliases."""
    defaults = {
        "file_name": "data_2024-10-03.parquet",
        "ts": START_TIME,
        "event": "page_view",
        "ip": "a",
    }
    return defaults | {
        _COLUMN_ALIASES.get(name, name): value for name, value in values.items()
    }


def hits(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of daily events from ``rows``, using the ``SITE_HITS`` schema."""
    return small_table(spark, rows, schemas.SITE_HITS)


def write_file(
    path: Path, table_name: str, rows: list[dict], without: tuple[str, ...] = ()
) -> str:
    """Write one Parquet file with the schema of ``table_name``, using small row groups."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, SCHEMAS[table_name]).drop_columns(
        list(without)
    )
    pq.write_table(arrow_table, path, row_group_size=400)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
