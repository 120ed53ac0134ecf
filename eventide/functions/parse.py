"""Column expressions for splitting and strictly parsing text fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation and works the same on batch and streaming DataFrames. Parsers never raise:
a field that does not parse becomes null, and callers turn nulls into a ``valid`` flag.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the text times found in the topics.
MILLIS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
MILLIS_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
SECONDS_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
#: Largest count of milliseconds that a timestamp can hold as microseconds.
MAX_MILLIS = (2**63 - 1) // 1000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(c: Column | str, sep: str = ",") -> Column:
    """Split on a literal separator, keeping every field (trailing empty ones too)."""
    return F.split(_col(c), re.escape(sep), -1)


def fields_dropping_trailing(c: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator and drop trailing empty strings.

    Leading and inner empty strings stay, so ``" a  b  "`` gives ``["", "a", "", "b"]``,
    an empty text gives ``[""]`` and a text of separators only gives ``[]``.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{re.escape(sep)})+\\z", "")
    return (F.when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(sep), -1)))


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (zero-based) of a split, null when the line is shorter."""
    return F.get(arr, i)


def trimmed(arr: Column, i: int) -> Column:
    """Field ``i`` with surrounding spaces removed, null when missing."""
    return F.trim(F.get(arr, i))


def to_int(c: Column) -> Column:
    """Integer text to int, null when it is not an integer (``41.5``, ``err``, empty)."""
    return c.try_cast("int")


def to_long(c: Column) -> Column:
    return c.try_cast("bigint")


def to_double(c: Column) -> Column:
    """A plain decimal number, with or without exponent; null for anything else.

    A cast alone also reads words such as ``NaN`` and Java's type suffixes.
    """
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    return c.try_cast(f"decimal({precision},{scale})")


def strict_time(c: Column, fmt: str = MILLIS_TIME_FORMAT,
                pattern: str = MILLIS_TIME_PATTERN) -> Column:
    """Parse a time only when the text has exactly the given shape; null otherwise.

    The shape check matters: the pattern letters alone accept cut-off fractions.
    The text is read in the session time zone, which the jobs pin to UTC.
    """
    return F.when(c.rlike(pattern), F.try_to_timestamp(c, F.lit(fmt)))


def millis_to_time(c: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of the timestamp range."""
    return F.when(c.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(c))


def micros(c: Column | str) -> Column:
    """Timestamp as microseconds since the epoch (exact, unlike seconds as double)."""
    return F.unix_micros(_col(c))


def bucket_of(c: Column | str, seconds: float) -> Column:
    """Epoch-aligned bucket number of a timestamp for buckets of ``seconds``."""
    width = int(round(seconds * 1_000_000))
    m = micros(c)
    return ((m - F.pmod(m, F.lit(width))) / F.lit(width)).cast("bigint")


def utc_day(c: Column | str) -> Column:
    """UTC calendar day of a timestamp (the jobs pin the session zone to UTC)."""
    return F.to_date(_col(c))
