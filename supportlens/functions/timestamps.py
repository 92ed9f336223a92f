"""Timestamp parsing and report-window bounds, as built-in Column expressions.

The export sends times as ISO-8601 text. Two readings are needed:

* ``wall_clock``: the digits as written, zone suffix ignored, as TIMESTAMP_NTZ.
  This is how report windows compare ``solved_at`` and how snapshots show times.
* ``utc_instant``: the instant the text denotes, as TIMESTAMP. A ``Z`` or
  ``+hh:mm`` suffix is honoured and text without a zone is read as UTC, so the
  result never depends on the session time zone. Versions are ordered by it.

Unparseable text gives NULL rather than failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that already names its zone: 'Z' or a numeric offset at the end.
_ZONE_SUFFIX = r":[0-9]{2}.*(z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: Column | str) -> Column:
    """The text's date and time digits as TIMESTAMP_NTZ, ignoring any zone suffix."""
    return _col(text).try_cast("timestamp_ntz")


def utc_instant(text: Column | str) -> Column:
    """The instant the text denotes, reading text without a zone as UTC."""
    t = _col(text)
    has_zone = t.endswith("Z") | t.rlike(_ZONE_SUFFIX)
    return F.when(has_zone, t).when(t.rlike(_DATE_ONLY), F.concat(t, F.lit("T00:00:00Z"))).otherwise(F.concat(t, F.lit("Z"))).try_cast("timestamp")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_time(text: Column | str) -> Column:
    """The instant the text denotes, as its UTC date and time (TIMESTAMP_NTZ).

    This is the reading used to order and filter versions: comparable with the
    zone-less report times (``as_of``) and independent of the session zone.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(utc_instant(text)), _epoch())


def epoch_utc_time(epoch_seconds: int) -> Column:
    """The UTC date and time of an epoch second, as a TIMESTAMP_NTZ literal."""
    return F.timestamp_add("SECOND", F.lit(epoch_seconds), _epoch())


def as_ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def trailing_week(as_of: Column) -> tuple[Column, Column]:
    """[as_of - 7 days, as_of]: the window the weekly report uses by default."""
    return as_of - F.expr("INTERVAL 7 DAYS"), as_of


def previous_calendar_week(as_of: Column) -> tuple[Column, Column]:
    """The calendar week before as_of's week, Monday to Sunday.

    Both bounds keep as_of's time of day, so with midnight as_of the window runs
    from Monday 00:00 to Sunday 00:00: six days, not seven. That is the rule the
    weekly report has always applied for this window kind.
    """
    days_back = F.weekday(as_of) + F.lit(7)
    start = as_of - F.make_dt_interval(days_back)
    return start, start + F.expr("INTERVAL 6 DAYS")


def week_start(ts: Column) -> Column:
    """Monday 00:00 on or before the TIMESTAMP_NTZ ``ts``."""
    day = F.to_date(ts)
    monday = F.date_sub(day, F.weekday(ts))
    return monday.cast("timestamp_ntz")


def date_label(ts: Column) -> Column:
    """A bound as yyyy-MM-dd."""
    return F.date_format(ts, "yyyy-MM-dd")


def period_title(start_label: Column, end_label: Column) -> Column:
    """The report's subject line for a period."""
    return F.format_string("Support Team Metrics (%s - %s)", start_label, end_label)
