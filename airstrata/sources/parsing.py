"""Sensor line parsing shared by batch loads, streams and the quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get_json_object,
    inline,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from airstrata.schemas import READING_SCHEMA, build_schema

CORRUPT_RECORD_COLUMN = "_rejected_text"

# A malformed field becomes null without affecting the others; timestamps without a zone are UTC.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "timeZone": "UTC",
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def has_text(column_name: str) -> Column:
    """Return whether a line contains non-whitespace characters and therefore produces a row."""
    return col(column_name).rlike(r"[^ \t\r\n]")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line``, adding the schema fields and a ``fault`` (null if valid).

    ``unparsable`` means the line is invalid JSON, and all its fields are null. ``bad_field`` means
    a schema field is present but cannot be parsed, and only that field is null.
    """
    # To parse the string "NaN", Spark must also accept an unquoted NaN, which is invalid JSON.
    has_unquoted_nan = col("line").contains("NaN") & try_parse_json("line").isNull()
    json_text = when(has_unquoted_nan, "not JSON").otherwise(col("line"))

    def parse_with_schema(schema: StructType) -> Column:
        return from_json(
            json_text,
            build_schema(schema, **{CORRUPT_RECORD_COLUMN: StringType()}),
            JSON_OPTIONS,
        )

    # Any JSON value can be read as a string, so this second parse fails only on syntax errors.
    is_invalid_json = parse_with_schema(build_schema(device=StringType()))[
        CORRUPT_RECORD_COLUMN
    ].isNotNull()
    is_corrupt_record = col(CORRUPT_RECORD_COLUMN).isNotNull()
    fault = when(is_corrupt_record & is_invalid_json, "unparsable").when(
        is_corrupt_record | _is_time_only(), "bad_field"
    )
    timestamp = when(_is_time_only(), None).otherwise(col("timestamp"))
    return (
        lines.where(has_text("line"))
        .select("*", inline(array(parse_with_schema(READING_SCHEMA))))
        .withColumns({"fault": fault, "timestamp": timestamp})
        .drop(CORRUPT_RECORD_COLUMN)
    )


def _is_time_only() -> Column:
    """Return whether the timestamp lacks a date, which Spark would default to the current date."""
    may_lack_date = col("line").rlike(r'"timestamp"\s*:\s*"(?!\d{4})')
    return may_lack_date & ~get_json_object("line", "$.timestamp").rlike(
        r"^\s*[+-]?\d{4}"
    )
