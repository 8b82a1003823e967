"""Event-time parsing and IST presentation, independent of the session time zone.

Raw ``time`` values are ISO strings in UTC: ``yyyy-MM-ddTHH:mm:ss.SSSZ``, the
same without fraction or zone, or with a space separator.  Anything else, and
impossible dates such as ``0000-00-00T00:00:00Z``, parse to null.  Business
days are India Standard Time days (UTC+05:30, no daylight saving).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IST_OFFSET_MINUTES = 330
TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"


def _parts(time_col: Column):
    t = F.trim(time_col)

    def grp(i: int) -> Column:
        return F.regexp_extract(t, TIME_PATTERN, i)

    ok = t.rlike(TIME_PATTERN)
    year, month, day = grp(1).try_cast("int"), grp(2).try_cast("int"), grp(3).try_cast("int")
    hour, minute = grp(4).try_cast("int"), grp(5).try_cast("int")
    second = F.substring(grp(6), 1, 9).try_cast("decimal(16,6)")
    zone = grp(7)
    return ok, year, month, day, hour, minute, second, zone


def _valid_year(year: Column) -> Column:
    return (year >= F.lit(1)) & (year <= F.lit(9999))


def parse_utc(time_col: Column | str) -> Column:
    """TIMESTAMP (an instant) of an ISO UTC string, or null."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    ok, y, mo, d, h, mi, s, zone = _parts(c)
    tz = F.when((zone == F.lit("")) | (zone == F.lit("Z")), F.lit("UTC")).otherwise(zone)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s, tz)
    return F.when(ok & _valid_year(y), ts)


def parse_utc_ntz(time_col: Column | str) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of an ISO string, or null."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    ok, y, mo, d, h, mi, s, zone = _parts(c)
    local = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    sign = F.when(F.substring(zone, 1, 1) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_min = F.when(
        zone.rlike(r"^[+-]\d{2}:\d{2}$"),
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")),
    ).otherwise(F.lit(0))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min, F.lit(0))
    return F.when(ok & _valid_year(y), utc)


def ist_wallclock(utc_ntz: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ shifted to IST wall-clock time."""
    return utc_ntz + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(IST_OFFSET_MINUTES), F.lit(0))


def ist_text(time_col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in IST of an ISO UTC string, or null."""
    return F.date_format(ist_wallclock(parse_utc_ntz(time_col)), "yyyy-MM-dd HH:mm:ss")


def ist_day(time_col: Column | str) -> Column:
    """IST calendar day of an ISO UTC string, or null."""
    return F.to_date(ist_wallclock(parse_utc_ntz(time_col)))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of a TIMESTAMP, as DOUBLE (microsecond precision)."""
    return F.unix_micros(ts).cast("double") / F.lit(1_000_000.0)


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC of a TIMESTAMP, fractions cut, whatever the session's time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(c).cast("decimal(18,6)"))
    return F.date_format(F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch, "yyyy-MM-dd'T'HH:mm:ss'Z'")
