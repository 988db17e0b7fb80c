"""Parsing of the date and time text found in change messages.

Every parser returns a UTC ``timestamp`` cut (not rounded) to milliseconds,
or NULL when the text does not have an accepted shape. The session time zone
must be UTC (see :func:`changeflow.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of datetime text.
DASH_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
SLASH_DATETIME = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
SLASH_DATETIME_WHOLE = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"
COMPACT_DATETIME = r"^\d{17}$"
DIGITS = r"^\d+$"
DATE = r"^\d{4}-\d{2}-\d{2}$"


def to_millis(ts: Column) -> Column:
    """Cut a timestamp to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def parse_dash_datetime(text: Column, millis: bool = True) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six digits.

    The result is cut to milliseconds unless ``millis`` is false.
    """
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    return F.when(text.rlike(DASH_DATETIME), to_millis(parsed) if millis else parsed)


def parse_slash_datetime(text: Column, fraction: bool = True) -> Column:
    """``yyyy/MM/dd HH:mm:ss``, optionally with a fraction of up to six digits."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy/MM/dd HH:mm:ss[.SSSSSS]"))
    shape = SLASH_DATETIME if fraction else SLASH_DATETIME_WHOLE
    return F.when(text.rlike(shape), to_millis(parsed))


def parse_compact_datetime(text: Column) -> Column:
    """Seventeen digits ``yyyyMMddHHmmssSSS``."""
    dotted = F.concat(F.substring(text, 1, 14), F.lit("."), F.substring(text, 15, 3))
    parsed = F.try_to_timestamp(dotted, F.lit("yyyyMMddHHmmss.SSS"))
    return F.when(text.rlike(COMPACT_DATETIME), parsed)


def parse_epoch_digits(text: Column) -> Column:
    """All-digit epoch text of any unit, right-padded to at least 16 digits and read as microseconds."""
    padded = F.when(F.length(text) < 16, F.rpad(text, 16, "0")).otherwise(text).try_cast("bigint")
    return F.when(text.rlike(DIGITS), to_millis(F.timestamp_micros(padded)))


def parse_datetime_cell(text: Column) -> Column:
    """Datetime cells written in dash, slash or compact form."""
    return F.coalesce(
        parse_dash_datetime(text),
        parse_slash_datetime(text, fraction=True),
        parse_compact_datetime(text),
    )


def parse_event_time(text: Column) -> Column:
    """Mixed event-time text, deciding by shape.

    Seventeen digits are ``yyyyMMddHHmmssSSS``; any other all-digit text is an
    epoch in seconds, milliseconds or microseconds; otherwise dash text with an
    optional fraction or whole-second slash text.
    """
    return (
        F.when(text.rlike(COMPACT_DATETIME), parse_compact_datetime(text))
        .when(text.rlike(DIGITS), parse_epoch_digits(text))
        .otherwise(F.coalesce(parse_dash_datetime(text), parse_slash_datetime(text, fraction=False)))
    )


def parse_strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` only."""
    return F.when(text.rlike(DATE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))