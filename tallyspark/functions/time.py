"""Time expressions that do not depend on the session time zone.

All calendar logic is in UTC. Instead of ``to_date`` (which follows
``spark.sql.session.timeZone``) the UTC date is derived from the epoch
microseconds, so results are the same in any session.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (zone-independent, exact)."""
    micros = F.unix_micros(_as_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    # floor of a double quotient is exact here: micros < 2**53 for any date before 2255.
    return F.date_from_unix_date(days.cast("int"))


def timestamp_literal(value: datetime | str) -> Column:
    """A timestamp literal for an instant; naive datetimes and strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_datetime(value: datetime | str) -> datetime:
    """Normalise a parameter to an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    return F.trunc(_as_col(d), "week")


def month_start(d: Column | str) -> Column:
    """First day of a date's month."""
    return F.trunc(_as_col(d), "month")


def quarter_start(d: Column | str) -> Column:
    """First day of a date's quarter."""
    return F.trunc(_as_col(d), "quarter")


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from date ``start`` to date ``end`` as bigint."""
    return F.datediff(_as_col(end), _as_col(start)).cast("bigint")
