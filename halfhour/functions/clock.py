"""Clock arithmetic for half-hourly settlement periods.

Every instant inside the library is a ``TIMESTAMP_NTZ`` holding UTC wall-clock time. Expressions such as
``hour()`` or ``to_date()`` on such a column do not depend on the session time zone, so results are the same
whatever zone a job's session runs in. Instants that arrive as ``TIMESTAMP`` (from Parquet, say) are
converted once with :func:`utc_wall`.

Settlement periods are numbered on the UTC clock: period = 2 * hour + minute div 30 + 1, so every UTC date
has 48 of them. Publishers that number periods on the London clock (46, 48 or 50 a day) are converted with
:func:`local_period_start`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Publisher instants: ISO-8601 with an offset, seconds and fraction optional ("2025-07-01T00:30Z").
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"
LONDON = "Europe/London"
PERIOD_MINUTES = 30


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_wall(ts: Column) -> Column:
    """A ``TIMESTAMP`` instant as UTC wall-clock ``TIMESTAMP_NTZ``, exact and independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())


def as_utc_wall(df, name: str) -> Column:
    """Column ``name`` of ``df`` as UTC wall-clock time, converting only when it is a zoned ``TIMESTAMP``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return utc_wall(F.col(name))
    if isinstance(dtype, TimestampNTZType):
        return F.col(name)
    raise TypeError(f"column {name} is {dtype.simpleString()}, not a timestamp")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock ``TIMESTAMP_NTZ``.

    Built from the date and the time fields, which do not depend on the session zone. (``timestampdiff``
    on ``TIMESTAMP_NTZ`` goes through the session zone and is off by an hour across its clock changes.)
    """
    day = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    clock_time = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return day + clock_time + seconds


def minutes_between(earlier: Column, later: Column) -> Column:
    """Elapsed minutes (fractional) from ``earlier`` to ``later``, negative when ``later`` is earlier."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(60_000_000.0)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def parse_instant(text: Column) -> Column:
    """Publisher instant text to UTC wall-clock time; NULL when it does not parse.

    Accepts ``2025-07-01T00:30Z`` (no seconds) as well as seconds, fractions and any offset. The fast ISO cast
    handles the common forms once seconds are inserted where missing; only text it rejects goes through the
    pattern-based parser.
    """
    no_seconds = (F.length(text) == 17) & (F.substring(text, 17, 1) == F.lit("Z"))
    iso = F.when(no_seconds, F.concat(F.substring(text, 1, 16), F.lit(":00Z"))).otherwise(text)
    # Without an offset the cast would read the text in the session's zone.
    fast = F.when(iso.endswith("Z") | iso.rlike(r"T.*[+-]\d\d:?\d\d$"), iso.try_cast("timestamp"))
    return utc_wall(F.coalesce(fast, F.try_to_timestamp(text, F.lit(INSTANT_PATTERN))))


def interval_minutes(interval: Column) -> Column:
    """A day-time interval as (fractional) minutes."""
    return (
        F.extract(F.lit("DAY"), interval) * 1440
        + F.extract(F.lit("HOUR"), interval) * 60
        + F.extract(F.lit("MINUTE"), interval)
        + F.extract(F.lit("SECOND"), interval) / 60
    ).cast("double")


def plus_minutes(ts: Column, minutes) -> Column:
    if not isinstance(minutes, Column):
        minutes = F.lit(minutes)
    return F.timestamp_add("MINUTE", minutes, ts)


def period_end(start: Column) -> Column:
    return plus_minutes(start, PERIOD_MINUTES)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def utc_period(ts: Column) -> Column:
    """Settlement period 1-48 on the UTC clock. The instant is not rounded first."""
    return (F.hour(ts) * 2 + F.floor(F.minute(ts) / PERIOD_MINUTES) + 1).cast("int")


def settlement_columns(start: Column, end: Column | None = None) -> list[Column]:
    """``end_time, settlement_date, settlement_period`` for a period starting at ``start``."""
    return [
        (period_end(start) if end is None else end).alias("end_time"),
        utc_date(start).alias("settlement_date"),
        utc_period(start).alias("settlement_period"),
    ]


def local_midnight(day: Column, tz: str = LONDON) -> Column:
    """UTC wall-clock instant of the local midnight that opens ``day`` in ``tz``."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), day.cast("timestamp_ntz"))


def local_period_start(day: Column, period: Column, tz: str = LONDON) -> Column:
    """Start of local period ``period`` of local ``day``: local midnight in UTC plus (period-1)*30 elapsed minutes.

    Converting midnight first and then adding elapsed time is what makes 46- and 50-period days come out
    right. The period number is not range-checked.
    """
    return plus_minutes(local_midnight(day, tz), (period - 1) * PERIOD_MINUTES)


def forecast_lead(start: Column, published: Column) -> Column:
    """Signed day-time interval from publication to the period's start; negative when published late."""
    return start - published


def month_start(ts_or_date: Column) -> Column:
    return F.trunc(F.to_date(ts_or_date), "month")


def trunc_minute(ts: Column) -> Column:
    """``ts`` with seconds and fraction dropped, staying ``TIMESTAMP_NTZ`` (``date_trunc`` would return a zoned
    ``TIMESTAMP``)."""
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", -micros, ts)


def utc_literal(instant) -> Column:
    """A Python datetime as a UTC wall-clock ``TIMESTAMP_NTZ`` literal (aware values are converted to UTC).

    Built from text: a naive ``datetime`` literal would be interpreted in a time zone on its way in.
    """
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_bucket(ts: Column) -> Column:
    """Whole hours since the epoch: a fine, order-preserving bucket for sequences of landed responses."""
    return F.floor(epoch_micros(ts) / F.lit(3_600_000_000)).cast("long")
