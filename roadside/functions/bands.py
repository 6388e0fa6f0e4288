"""Derived labels: age bands, parts of the day and quarter-hour slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """Age band label. Bands are inclusive; anything else, NULL too, is '60+'."""
    a = _col(age)
    return (
        F.when(a < 18, "Under 18")
        .when(a.between(18, 25), "18-25")
        .when(a.between(26, 35), "26-35")
        .when(a.between(36, 45), "36-45")
        .when(a.between(46, 60), "46-60")
        .otherwise("60+")
    )


def known_age_group(age: Column | str) -> Column:
    """Age band label of a known age; NULL stays NULL."""
    return F.when(_col(age).isNotNull(), age_group(age))


def time_of_day(ts: Column | str) -> Column:
    """Part of the day from the hour; a NULL time falls to the afternoon label."""
    h = F.hour(_col(ts))
    return (
        F.when(h.between(18, 23), "Evening (6 PM - 11 PM)")
        .when(h.between(0, 5), "Night (12 AM - 5 AM)")
        .when(h.between(6, 11), "Morning (6 AM - 11 AM)")
        .otherwise("Afternoon (12 PM - 5 PM)")
    )


def quarter_hour(ts: Column | str) -> Column:
    """Minute slot label '00-14', '15-29', '30-44' or '45-59'; NULL stays NULL."""
    start = F.floor(F.minute(_col(ts)) / 15) * 15
    return F.concat(
        F.lpad(start.cast("string"), 2, "0"),
        F.lit("-"),
        F.lpad((start + 14).cast("string"), 2, "0"),
    )


def time_since_midnight(ts: Column | str) -> Column:
    """Time of day of a timestamp as a day-time interval (its date is ignored)."""
    t = _col(ts)
    return t - F.date_trunc("day", t)


def event_time(day: Column | str, ts: Column | str) -> Column:
    """A date combined with the time of day of a timestamp (timestamp_ntz).

    NULL when either part is NULL.
    """
    return F.to_timestamp_ntz(_col(day)) + time_since_midnight(ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, with no time-zone step."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        days * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )
