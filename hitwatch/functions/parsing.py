"""Strict parsers for untyped values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

# Spark's casts also accept padding, partial dates, time zones, "NaN" and "1d", so strings are
# validated against these patterns before casting.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_PLAIN_TIMESTAMP = rf"{_DATE} {_TIME}"
_EVENT_TIMESTAMP = rf"{_DATE}[ T]{_TIME}(\.\d{{1,6}})?"
_ISO_TIMESTAMP = (
    rf"\A({_DATE}([ T]\d\d:\d\d(:\d\d(\.\d{{1,9}})?)?)?)(Z| ?[+-]\d\d(:?\d\d)?)?\z"
)
_DECIMAL = r" *[+-]?(\d+(\.\d*)?|\.\d+) *"
_SHORT_INTEGER = r"-?\d{1,9}"
_DAILY_FILE = rf"\Adata_({_DATE})\.parquet\z"


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def plain_timestamp(text: Column) -> Column:
    """Parse a timestamp in ``YYYY-MM-DD HH:MM:SS`` format."""
    return _cast_matching(text, _PLAIN_TIMESTAMP, "timestamp_ntz")


def parse_event_timestamp(text: Column) -> Column:
    """Parse like :func:`plain_timestamp`, allowing a ``T`` separator and fractional seconds."""
    return _cast_matching(text, _EVENT_TIMESTAMP, "timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp. A time zone offset is accepted but ignored."""
    return regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def parse_decimal(text: Column) -> Column:
    """Parse a number in plain decimal notation, ignoring leading and trailing spaces."""
    return _cast_matching(text, _DECIMAL, "double")


def short_integer(text: Column) -> Column:
    """Parse an integer of one to nine digits with an optional minus sign."""
    return _cast_matching(text, _SHORT_INTEGER, "bigint")


def to_exact_bigint(number: Column) -> Column:
    """Cast a floating-point id to ``bigint``; null if it is NaN, fractional or out of range."""
    in_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return when(in_range & (number % 1 == 0), number.try_cast("bigint"))


def parse_file_date(file_name: Column) -> Column:
    """Extract the date from a file name of the form ``data_YYYY-MM-DD.parquet``."""
    return regexp_extract(file_name, _DAILY_FILE, 1).try_cast("date")
