"""Calendar parts and outcome predicates of an event row.

All predicates are null-safe: a null result is neither granted nor denied, and
a null badge status counts as a bad badge, so a row always stays in the
denominator of a rate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS = "timestamp"

# Result and badge-status values of the canonical enums.
RESULTS = ["Granted", "Denied", "Timeout", "Error"]
BADGE_STATUSES = ["Valid", "Invalid", "Expired", "Suspended"]
# Security layers of doors, with the weight each carries in the layer score.
LAYER_WEIGHTS = [("Perimeter", 1), ("General Access", 2), ("Restricted", 3), ("Critical", 5), ("Core", 8)]
# English day names, Monday first (weekday 0).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def ts(col: str = TS) -> Column:
    return F.col(col)


def hour(col: str = TS) -> Column:
    return F.hour(F.col(col))


def weekday(col: str = TS) -> Column:
    """Monday is 0."""
    return F.weekday(F.col(col))


def day_name(col: str = TS) -> Column:
    return F.date_format(F.col(col), "EEEE")


def event_date(col: str = TS) -> Column:
    return F.to_date(F.col(col))


def is_weekend(col: str = TS) -> Column:
    return weekday(col) >= 5


def is_business(col: str = TS) -> Column:
    """Hour 8 to 18 inclusive."""
    return hour(col).between(8, 18)


def is_off_hours(col: str = TS) -> Column:
    return ~is_business(col)


def is_night(col: str = TS) -> Column:
    h = hour(col)
    return (h < 6) | (h > 22)


def hour_start(col: str = TS) -> Column:
    return F.date_trunc("hour", F.col(col))


def quarter_start(col: str = TS) -> Column:
    """Timestamp floored to 15 minutes."""
    c = F.col(col)
    return F.date_trunc("hour", c) + F.make_dt_interval(
        F.lit(0), F.lit(0), (F.floor(F.minute(c) / 15) * 15).cast("int"), F.lit(0))


def micros(col: str | Column) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp"))


def is_granted(col: str = "access_result") -> Column:
    return F.col(col).eqNullSafe("Granted")


def is_denied(col: str = "access_result") -> Column:
    return F.col(col).eqNullSafe("Denied")


def is_bad_badge(col: str = "badge_status") -> Column:
    return ~F.col(col).eqNullSafe("Valid")


def is_device_issue(col: str = "device_status") -> Column:
    return ~F.col(col).eqNullSafe("normal")


def is_unauthorized() -> Column:
    """Denied, or an Invalid badge, or an entry without a badge."""
    return is_denied() | F.col("badge_status").eqNullSafe("Invalid") | \
        F.col("entry_without_badge").eqNullSafe(True)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rate(cond: Column) -> Column:
    """Share of rows meeting `cond`; null on no rows."""
    return F.try_divide(count_where(cond), F.count(F.lit(1)))


def top_by_count(key: str, count: str) -> Column:
    """Aggregate giving the key with the largest count, ties to the smaller key."""
    return F.min_by(F.col(key), F.struct(-F.col(count), F.col(key)))
