"""Run-time and calendar helpers.

The warehouse runs on Asia/Jakarta wall time: audit columns hold the run time
as local time without a zone, and a scheduled run extracts the local calendar
day before the one it runs on.  The run time is always an argument, never the
clock, so results can be reproduced.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

WAREHOUSE_TZ = "Asia/Jakarta"
# Run time used when a job is not given one: 2026-01-02 00:00 UTC.
DEFAULT_RUN_TS = dt.datetime(2026, 1, 2, 0, 0, 0)


def to_local(run_ts: dt.datetime, tz: str = WAREHOUSE_TZ) -> dt.datetime:
    """Wall time in `tz` of a UTC run time (naive datetimes are taken as UTC)."""
    aware = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
    return aware.astimezone(ZoneInfo(tz)).replace(tzinfo=None)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal, built from text so the session time zone plays no part."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def local_wall_time(run_ts: dt.datetime = DEFAULT_RUN_TS, tz: str = WAREHOUSE_TZ) -> Column:
    """The run time as a zone-less timestamp in the warehouse's wall time."""
    return ntz(to_local(run_ts, tz))


def data_date_for_run(run_ts: dt.datetime, tz: str = WAREHOUSE_TZ) -> dt.date:
    """The day a scheduled run extracts: the local calendar date of run_ts minus one day."""
    return to_local(run_ts, tz).date() - dt.timedelta(days=1)


def day_bounds(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [day 00:00, day+1 00:00) bounds, written so they push down to scans."""
    start = dt.datetime.combine(day, dt.time())
    return start, start + dt.timedelta(days=1)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_start(c: str | Column) -> Column:
    """Midnight of a zone-less timestamp's day, as a zone-less timestamp (session zone plays no part)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(c).cast("timestamp_ntz")


def hour_start(c: str | Column) -> Column:
    """A zone-less timestamp truncated to the hour, still zone-less."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
