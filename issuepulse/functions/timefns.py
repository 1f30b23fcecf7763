"""Time rules: ten-minute slots, trailing windows and the local-time repair.

All instants are UTC ``TIMESTAMP`` values; the session time zone is UTC.
Window bounds are computed once on the driver as literals, so the comparisons
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# The reference instant of the default board: 2026-03-31 00:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, tzinfo=UTC)

DAY = dt.timedelta(hours=24)
RECENT = dt.timedelta(hours=3)
SLOT = dt.timedelta(minutes=10)


def to_instant(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or an ISO string.

    Naive values are taken as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(to_instant(value))


def slot_end(t: Column | str, minutes: int = 10) -> Column:
    """End of the slot holding ``t``: the smallest multiple of ``minutes`` since
    the epoch that is at or after ``t``. Slots are closed on the right.
    """
    t = F.col(t) if isinstance(t, str) else t
    step = minutes * 60 * 1_000_000
    micros = F.unix_micros(t)
    # ceil(micros / step) * step, in exact integer arithmetic.
    ends = (micros + F.lit(step - 1)) - F.pmod(micros + F.lit(step - 1), F.lit(step))
    return F.timestamp_micros(ends)


def floor_minutes_in_hour(t: Column | str, minutes: int = 10) -> Column:
    """Floor ``t`` to ``minutes`` within its hour (seconds and below dropped)."""
    t = F.col(t) if isinstance(t, str) else t
    floored = F.floor(F.minute(t) / minutes) * minutes
    return F.date_trunc("hour", t) + F.make_dt_interval(F.lit(0), F.lit(0), floored.cast("int"))


def run_slot(run_time: Column | str, minutes: int = 10) -> Column:
    """Slot a scheduled run fetches: the run time floored to ``minutes`` within
    the hour, minus one slot. A run at 14:53:20 fetches the slot ending 14:40.
    """
    return floor_minutes_in_hour(run_time, minutes) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(minutes))


def shift_to_utc(t: Column | str, hours: int = 9) -> Column:
    """Undo a local-time-as-UTC storage error: minus ``hours``, whole seconds."""
    t = F.col(t) if isinstance(t, str) else t
    return F.date_trunc("second", t - F.make_dt_interval(F.lit(0), F.lit(hours)))
