"""Settlement days.

A settlement day d covers the half-open interval [d 00:00, d+1 00:00) of
stored local times. Filters compare the raw timestamp column with
``TIMESTAMP_NTZ`` literals so Catalyst can push them into the Parquet scan;
the day itself is ``to_date`` of the time, so a whole range settles in one
plan with the day as a grouping column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``date``, ``yyyy-MM-dd`` or ``yyyyMMdd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def ntz(moment: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (midnight for a plain date)."""
    if not isinstance(moment, dt.datetime):
        moment = dt.datetime.combine(moment, dt.time())
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(day: DateLike) -> Column:
    return F.lit(as_date(day).isoformat()).cast("date")


def check_range(first: DateLike, last: DateLike, include_next_midnight: bool = False) -> tuple[dt.date, dt.date]:
    first, last = as_date(first), as_date(last)
    if last < first:
        raise ValueError(f"last day {last} is before first day {first}")
    if include_next_midnight and first != last:
        raise ValueError("include_next_midnight applies to a single day only")
    return first, last


def in_days(ts: Column | str, first: DateLike, last: DateLike,
            include_next_midnight: bool = False) -> Column:
    """True when ``ts`` falls in a settlement day of [first, last].

    With ``include_next_midnight`` (single day only) a time of exactly
    d+1 00:00:00 also belongs to d, as the source system's closed upper
    bound does.
    """
    first, last = check_range(first, last, include_next_midnight)
    ts = F.col(ts) if isinstance(ts, str) else ts
    end = ntz(last + dt.timedelta(days=1))
    upper = ts <= end if include_next_midnight else ts < end
    return (ts >= ntz(first)) & upper


def settlement_day(ts: Column | str, first: DateLike, last: DateLike,
                   include_next_midnight: bool = False) -> Column:
    """The settlement day of ``ts`` for rows that pass :func:`in_days`."""
    first, last = check_range(first, last, include_next_midnight)
    ts = F.col(ts) if isinstance(ts, str) else ts
    if include_next_midnight:
        return date_lit(first)
    return F.to_date(ts)


def assign_days(df: DataFrame, ts: str, first: DateLike, last: DateLike,
                include_next_midnight: bool = False, out: str = "settlement_date") -> DataFrame:
    """Keep rows whose ``ts`` lies in the range and add their settlement day."""
    return (df.where(in_days(ts, first, last, include_next_midnight))
              .withColumn(out, settlement_day(ts, first, last, include_next_midnight)))


def end_of_day(day_col: Column) -> Column:
    """d 23:59:59 as ``timestamp_ntz``: the confirmation stamp of day d."""
    return (F.to_timestamp_ntz(F.date_format(day_col, "yyyy-MM-dd")) + F.expr("INTERVAL '23:59:59' HOUR TO SECOND"))


def span_of(*frames_and_columns: tuple[DataFrame, str]) -> tuple[dt.date, dt.date]:
    """The first and last day touched by the given time or date columns.

    Used to run a job over every day present in its tables. Each column is
    reduced to one (min, max) row by a partial aggregate, the rows are
    unioned and reduced again, all in one job; only two dates reach the
    driver.
    """
    parts = [frame.agg(F.min(F.to_date(F.col(column))).alias("lo"), F.max(F.to_date(F.col(column))).alias("hi"))
             for frame, column in frames_and_columns]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    row = union.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if row is None or row["lo"] is None:
        today = dt.date.today()
        return today, today
    return row["lo"], row["hi"]
