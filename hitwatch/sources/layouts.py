"""Conform event files of any known layout to the declared event schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, signum
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hitwatch.functions import parsing
from hitwatch.functions.clock import from_nanos
from hitwatch.sources.schemas import EVENT, MISSPELT_COLUMNS


@dataclass(frozen=True)
class Layout:
    """The differences between a file's schema and the declared event schema."""

    absent: list[str]
    renamed: dict[str, str]
    retyped: list[str]

    def differences(self) -> list[str]:
        """Return one message for each kind of schema difference found."""
        columns_by_kind = {
            "absent columns": self.absent,
            "renamed columns": [f"{old} -> {new}" for old, new in self.renamed.items()],
            "retyped columns": self.retyped,
        }
        return [
            f"{kind}: {', '.join(names)}"
            for kind, names in columns_by_kind.items()
            if names
        ]


def _event_fields(schema: StructType) -> dict[str, list[StructField]]:
    """Map each event column to its source fields, ignoring case, canonical spelling first."""
    fields_by_name = {field.name.lower(): [field] for field in schema}
    for misspelt, name in MISSPELT_COLUMNS.items():
        fields_by_name[name] = fields_by_name.get(name, []) + fields_by_name.get(
            misspelt, []
        )
    return {name: fields_by_name.get(name, []) for name in EVENT.names}


def describe_layout(schema: StructType) -> Layout:
    """Compare a file's ``schema`` with the declared event schema."""
    source_fields = _event_fields(schema)
    matches = [
        (name, field) for name, fields in source_fields.items() for field in fields
    ]
    return Layout(
        absent=[name for name, fields in source_fields.items() if not fields],
        renamed={field.name: name for name, field in matches if field.name != name},
        retyped=[
            name for name, field in matches if field.dataType != EVENT[name].dataType
        ],
    )


def has_string_timestamps(schema: StructType) -> bool:
    """Return whether ``schema`` stores event timestamps as strings."""
    return any(
        isinstance(field.dataType, StringType) for field in _event_fields(schema)["ts"]
    )


def _bot_tag_to_int(bot_tag: Column) -> Column:
    """Cast a numeric bot tag to an integer, mapping fractions to 2 or -2 (nonzero, but not 1)."""
    exact_int = parsing.to_exact_bigint(bot_tag).try_cast("int")
    return coalesce(exact_int, (signum(bot_tag) * 2).try_cast("int"))


def _cast_field(source: StructField, target: StructField) -> Column:
    value = col(source.name)
    source_type = source.dataType
    target_type = target.dataType
    if source_type == target_type:
        return value
    is_string = isinstance(source_type, StringType)
    is_float = isinstance(source_type, (FloatType, DoubleType))
    if target.name == "ua_is_bot" and (is_string or is_float):
        return _bot_tag_to_int(parsing.parse_decimal(value) if is_string else value)
    if isinstance(target_type, TimestampNTZType) and is_string:
        return parsing.parse_iso_timestamp(value)
    if isinstance(target_type, TimestampNTZType) and isinstance(
        source_type, NumericType
    ):
        return from_nanos(value.try_cast("bigint"))
    if isinstance(target_type, ArrayType) and not isinstance(source_type, ArrayType):
        return from_json(value.cast("string"), target_type)
    if isinstance(target_type, LongType) and is_float:
        return parsing.to_exact_bigint(value)
    return value.try_cast(target_type)


def conform(rows: DataFrame) -> DataFrame:
    """Rename, cast and add columns so that ``rows`` matches the declared event schema.

    Missing columns and failed casts become null. If both spellings of a column are present, they
    are coalesced, preferring the canonical one. Extra columns are preserved.
    """
    if not describe_layout(rows.schema).differences():
        return rows
    source_fields = _event_fields(rows.schema)
    matched_names = {
        field.name for fields in source_fields.values() for field in fields
    }
    extra_columns = [
        col(f"`{name}`") for name in rows.columns if name not in matched_names
    ]

    def conform_column(target: StructField) -> Column:
        values = (_cast_field(field, target) for field in source_fields[target.name])
        return coalesce(*values, lit(None).cast(target.dataType)).alias(target.name)

    return rows.select(*extra_columns, *map(conform_column, EVENT))
