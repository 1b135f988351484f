"""String expressions for case conversion and output formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collate, concat, lit, replace

from tilltape.functions import as_column


def upper(text: Column | str) -> Column:
    """Uppercase text with full Unicode case mapping. Unlike ``F.upper``, this ignores the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY")


def lower(text: Column | str) -> Column:
    """Lowercase text with full Unicode case mapping, ignoring the JVM locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def equals_ignoring_case(text: Column | str, value: str) -> Column:
    """Check whether ``text`` equals ``value``, ignoring case and without trimming."""
    return lower(text) == value.lower()


def format_value(value: Column | str) -> Column:
    """Cast a value to a string, rendering nulls as ``null``."""
    return coalesce(as_column(value).cast("string"), lit("null"))


def format_labelled_line(label: str, key: Column | str, value: Column | str) -> Column:
    """Format a record as ``[label]: key, value``, escaping line breaks to keep it on one line."""
    line = concat(
        lit(f"[{label}]: "), format_value(key), lit(", "), format_value(value)
    )
    return replace(replace(line, lit("\n"), lit("\\n")), lit("\r"), lit("\\r"))
