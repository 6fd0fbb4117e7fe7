"""Compact event fingerprints for steps that only need to detect duplicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, StructField, TimestampType

FINGERPRINT = "fingerprint"

_LOSSLESS_JSON_OPTIONS = (
    "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def fingerprint(fields: Iterable[StructField]) -> Column:
    """Return a SHA-256 row hash that matches exactly when ``fields`` are null-safe equal.

    Shuffling this 32-byte hash avoids shuffling URLs, titles and user agents. Those values are
    client-controlled, so the hash must be collision-resistant.
    """
    encoded_fields = ", ".join(map(_length_prefixed_sql, fields))
    return expr(f"unhex(sha2(concat({encoded_fields}), 256))").alias(FINGERPRINT)


def _length_prefixed_sql(field: StructField) -> str:
    """Build SQL that encodes a field unambiguously as ``length:value:-``, or ``-`` if null."""
    value = "`{}`".format(field.name.replace("`", "``"))
    if isinstance(field.dataType, TimestampType):
        value = f"unix_micros({value})"
    elif not isinstance(field.dataType, AtomicType):
        value = f"to_json({value}, {_LOSSLESS_JSON_OPTIONS})"
    return (
        f"concat_ws(':', string(octet_length(string({value}))), string({value}), '-')"
    )
