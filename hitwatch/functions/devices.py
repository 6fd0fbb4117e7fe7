"""Expressions over the three device flags of an event. Null flags are treated as false."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, col

DEVICE_FLAGS = {"pc": "ua_is_pc", "mobile": "ua_is_mobile", "tablet": "ua_is_tablet"}


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(condition.eqNullSafe(True).cast("int") for condition in conditions)


def count_device_flags() -> Column:
    """Count the device flags that are true on the row."""
    return _count_true(col(flag) for flag in DEVICE_FLAGS.values())


def is_device_unknown() -> Column:
    """Return whether all three device flags are null."""
    return coalesce(*DEVICE_FLAGS.values()).isNull()


def uses_device(device: str) -> Column:
    """Aggregate: return whether any row in the group has the flag for ``device`` set."""
    return bool_or(col(DEVICE_FLAGS[device]).eqNullSafe(True))


def count_distinct_devices() -> Column:
    """Aggregate: count the distinct device types in the group."""
    return _count_true(uses_device(device) for device in DEVICE_FLAGS)
