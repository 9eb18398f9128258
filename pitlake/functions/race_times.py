"""Parse the lap, race and gap times that the results service provides as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAP_TIME_PATTERN = r"\A\d\d?:\d\d[.:]\d{3}\z"
_DURATION_PATTERN = r"(?:\d\d?:){0,2}\d\d?\.\d{3}"
_LAPS_BEHIND_PATTERN = r"\A\+(\d{1,3}) laps?\z"
# Milliseconds per duration component, from right to left: milliseconds, seconds, minutes, hours.
_MS_PER_UNIT = (1, 1_000, 60_000, 3_600_000)


def lap_ms(text: Column) -> Column:
    """Parse a ``m:ss.fff`` or ``m:ss:fff`` lap time to milliseconds; null for any other format."""
    minutes = F.substring_index(text, ":", 1).cast("bigint")
    seconds = F.substring(text, -6, 2).cast("bigint")
    millis = F.substring(text, -3, 3).cast("bigint")
    return F.when(
        text.rlike(_LAP_TIME_PATTERN), minutes * 60_000 + seconds * 1_000 + millis
    )


def classify_result_time(text: Column) -> Column:
    """Classify a result time as ``total`` (a race time), ``gap`` (``+4.920``), ``laps`` (``+2 laps``) or ``other``."""
    return (
        F.when(text.rlike(rf"\A\+{_DURATION_PATTERN}\z"), "gap")
        .when(text.rlike(rf"\A{_DURATION_PATTERN}\z"), "total")
        .when(text.rlike(_LAPS_BEHIND_PATTERN), "laps")
        .otherwise("other")
    )


def parse_duration_ms(text: Column) -> Column:
    """Parse a ``[+][[h:]m:]s.fff`` race time or gap to milliseconds; null for any other format."""
    parts = F.when(
        text.rlike(rf"\A\+?{_DURATION_PATTERN}\z"),
        F.split(text, "[:.]").cast("array<bigint>"),
    )
    millis, *larger_units_ms = [
        F.try_element_at(parts, F.lit(-n)) * ms for n, ms in enumerate(_MS_PER_UNIT, 1)
    ]
    return sum(map(F.zeroifnull, larger_units_ms), millis)


def parse_laps_behind(text: Column) -> Column:
    """Extract the lap count from ``+1 lap`` or ``+2 laps``; null for any other format."""
    return F.when(
        text.rlike(_LAPS_BEHIND_PATTERN),
        F.regexp_extract(text, _LAPS_BEHIND_PATTERN, 1).cast("int"),
    )
