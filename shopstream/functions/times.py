"""Event time and local calendar days from epoch milliseconds.

Local days are computed in an explicit zone and assume a UTC session clock,
which ``shopstream.session.use_job_settings`` sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose calendar defines a "day" for the shop.
SHOP_ZONE = "Asia/Shanghai"


# Largest distance from 1970 that timestamps and their local days can hold.
MAX_MILLIS = 9_200_000_000_000_000


def storable(ms: Column) -> Column:
    """The milliseconds, or null where no timestamp can hold the instant."""
    return F.when(ms.between(-MAX_MILLIS, MAX_MILLIS), ms)


def event_time(ms: Column) -> Column:
    """Event-time timestamp from epoch milliseconds; null beyond the range of timestamps."""
    return F.timestamp_millis(storable(ms))


def local_date(ms: Column, tz: str = SHOP_ZONE) -> Column:
    """Calendar date of an epoch-millisecond instant in zone ``tz``."""
    return F.to_date(F.from_utc_timestamp(event_time(ms), tz))


def day_key(ms: Column, tz: str = SHOP_ZONE) -> Column:
    """``yyyyMMdd`` text of the local date, as used for day partitions."""
    return F.date_format(local_date(ms, tz), "yyyyMMdd")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts.cast("timestamp"))
