"""Event-time parsing and checks.

Order event times are ISO 8601 text. Text without a zone is read as UTC; a
``Z`` or ``±hh:mm`` suffix is converted to UTC. The result is a
``timestamp_ntz`` holding the UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import as_column

_DATE_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}{sep}([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ZONE = r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?"

# Accepted by the loads: 'T' or one space, up to 6 fraction digits, optional zone.
EVENT_TIME = "^" + _DATE_TIME.replace("{sep}", "[T ]") + r"(\.[0-9]{1,6})?" + _ZONE + r"\z"

# The documented ISO 8601 rule: 'T' only, 1 to 9 fraction digits, optional zone.
ISO_8601 = "^" + _DATE_TIME.replace("{sep}", "T") + r"(\.[0-9]{1,9})?" + _ZONE + r"\z"


def _wall_clock(t: Column, fraction_digits: int) -> Column:
    """The date and time fields of matching text as timestamp_ntz, null for a
    date or time that does not exist (such as February 30)."""
    part = lambda pos, n: F.substring(t, pos, n).cast("int")
    frac = F.regexp_extract(t, r"^.{19}\.([0-9]+)", 1)
    frac = F.rpad(F.substring(frac, 1, fraction_digits), 6, "0")
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), frac).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds
    )


def _offset_minutes(t: Column) -> Column:
    zone = F.regexp_extract(t, r"([+-])([0-9]{2}):([0-9]{2})$", 0)
    minutes = F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")
    return F.when(zone == "", F.lit(0)).when(F.substring(zone, 1, 1) == "-", -minutes).otherwise(minutes)


def parse_event_time(c: str | Column) -> Column:
    """ISO 8601 text to the UTC instant as timestamp_ntz; null for anything else.
    The text is read many times, so pass a column, not a costly expression."""
    t = as_column(c)
    wall = _wall_clock(t, 6)
    utc = F.timestamp_add("MINUTE", -_offset_minutes(t), wall)
    return F.when(t.rlike(EVENT_TIME), utc)


def is_iso_8601(c: str | Column) -> Column:
    """True when the whole text is an ISO 8601 date-time with 'T' naming a real
    date; null for null input."""
    t = as_column(c)
    return F.when(t.isNull(), None).otherwise(
        F.coalesce(t.rlike(ISO_8601) & _wall_clock(t, 6).isNotNull(), F.lit(False))
    )


def minute_start(ts: str | Column) -> Column:
    """The start of the minute holding ts, of the same type as ts. Computed on
    epoch microseconds, so the session time zone plays no part."""
    return F.window(as_column(ts), "1 minute").start


_DAY_MICROS = 86_400_000_000


def ntz_to_epoch_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp_ntz read as UTC wall-clock
    time, independent of the session time zone."""
    c = as_column(c)
    day = F.unix_date(F.to_date(c)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c)
    return (day * _DAY_MICROS + F.hour(c).cast("long") * 3_600_000_000
            + F.minute(c).cast("long") * 60_000_000 + (seconds * 1_000_000).cast("long"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    m = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(((m - F.pmod(m, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("int"))


def utc_datetime_parts(ts: str | Column) -> tuple[Column, Column, Column]:
    """Year, month and day of the UTC date of an instant, as integers."""
    d = utc_date(ts)
    return F.year(d), F.month(d), F.dayofmonth(d)
