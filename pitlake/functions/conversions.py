"""Conversions of source strings that return null on invalid input, regardless of session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's casts, which also accept control characters, signed years and years of up to seven digits.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DATE_PATTERN = r"(?s)\A\s*(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[T ].*)?)?)?\s*\z"
_LENGTH_PATTERN = r"\A(?:\d\d?\.\d{3} km|\d{1,5}m)\z"
_SECONDS_PER_DAY = 86_400


def text_to_int(text: Column) -> Column:
    """Parse an optionally signed integer, ignoring surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def text_to_date(text: Column) -> Column:
    """Parse a valid ``yyyy[-m[-d]]`` date, ignoring surrounding whitespace and any time after the day."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_length_metres(text: Column) -> Column:
    """Parse a circuit length formatted exactly like ``4.620 km`` or ``2835m`` into metres."""
    return F.when(
        text.rlike(_LENGTH_PATTERN), F.regexp_replace(text, r"\D", "").cast("int")
    )


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase text for comparison, returning null if the result is empty."""
    return F.lower(F.nullif(F.trim(text), F.lit("")))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column) -> Column:
    return F.year(utc_date(timestamp))
