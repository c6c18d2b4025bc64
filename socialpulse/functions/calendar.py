"""Calendar parts of timestamps without zone that hold UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "month")


def post_hour(ts: Column) -> Column:
    """Hour of the day, 0-23, as a bigint."""
    return F.hour(ts).cast("long")


def post_weekday(ts: Column) -> Column:
    """Day of the week, 1 = Sunday to 7 = Saturday, as a bigint."""
    return F.dayofweek(ts).cast("long")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Exact seconds from one zone-free time to another, whatever the session's zone."""
    return (later - earlier).cast("interval second").cast("decimal(18,6)")


def whole_second(ts: Column) -> Column:
    """A zone-free time without its fraction of a second."""
    return ts - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), ts) % 1)


def hour_start(ts: Column) -> Column:
    """The full hour at or before a zone-free time."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))
