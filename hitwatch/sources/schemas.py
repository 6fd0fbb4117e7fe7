"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSION = "randpas_session_id"
VISITOR = "randpas_user_agent_id"
PAGE_NUMBER = "page_view_order_number"

# Legacy files misspell the session cookie column name.
MISSPELT_COLUMNS = {"randpass_session_id": SESSION}

# Ingestion metadata. These columns are not part of the event and may differ between duplicates.
ARRIVAL_COLUMNS = ("file_name", "delivery_id", "received_ts")


def _struct_fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


EVENT = StructType(
    _struct_fields(
        ts=TimestampNTZType(),
        event=StringType(),
        ip=StringType(),
        ua_is_bot=IntegerType(),
        ua_header=StringType(),
        ua_is_pc=BooleanType(),
        ua_is_mobile=BooleanType(),
        ua_is_tablet=BooleanType(),
        randpas_session_id=StringType(),
        randpas_user_agent_id=StringType(),
        page_view_order_number=LongType(),
        node_id=LongType(),
        url=StringType(),
        title=StringType(),
        main_rubric_id=LongType(),
        content_is_longread=BooleanType(),
        content_editor_id=LongType(),
        content_author_ids=ArrayType(LongType()),
    )
)

SITE_HITS = StructType(_struct_fields(file_name=StringType()) + EVENT.fields)

HIT_FEED = StructType(
    _struct_fields(delivery_id=LongType(), received_ts=TimestampNTZType())
    + EVENT.fields
)

BROADCAST = StructType(
    _struct_fields(
        start_ts=TimestampNTZType(),
        dur=LongType(),
        title=StringType(),
        event_type=StringType(),
        channel_id=LongType(),
    )
)

TV_SCHEDULE = StructType(_struct_fields(line_no=LongType()) + BROADCAST.fields)

SCHEDULE_LINES = StructType(_struct_fields(line_no=LongType(), raw_line=StringType()))
