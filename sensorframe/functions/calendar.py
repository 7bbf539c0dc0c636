"""Calendar attributes of naive timestamps.

All functions work on ``timestamp_ntz`` columns and avoid ``date_trunc`` and
``date_format``, which convert through the session time zone and move a naive
02:30 to 03:30 on a daylight-saving night.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(c: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def season(month: Column | str) -> Column:
    """Season label of a month: '1' Dec-Feb, '2' Mar-May, '3' Jun-Aug, '4' otherwise."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("1"))
        .when(m.isin(3, 4, 5), F.lit("2"))
        .when(m.isin(6, 7, 8), F.lit("3"))
        .otherwise(F.lit("4"))
    )


def calendar_day(c: Column | str) -> Column:
    """Calendar date of a naive timestamp."""
    return _col(c).cast("date")


def floor_hour(c: Column | str) -> Column:
    """Naive timestamp floored to the hour; an exact hour is unchanged."""
    t = _col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def ceil_hour(c: Column | str) -> Column:
    """Naive timestamp raised to the next whole hour; an exact hour is unchanged."""
    t = _col(c)
    f = floor_hour(t)
    return F.when(f == t, f).otherwise(f + F.expr("INTERVAL 1 HOUR"))


def format_timestamp(c: Column | str) -> Column:
    """Text ``YYYY-MM-DD HH:MM:SS`` of a naive timestamp, fractions dropped."""
    return F.substring(_col(c).cast("string"), 1, 19)


def add_calendar_features(df, ts: str = "ts"):
    """Add ``hour``, ``day_of_week`` (Monday 0) and ``month`` of ``ts``."""
    return df.withColumns(
        {
            "hour": F.hour(ts),
            "day_of_week": day_of_week(ts),
            "month": F.month(ts),
        }
    )
