"""Strict ISO-8601 event-time parsing.

Stored and landed times are text in several precisions.  A value is read only
when it is ``YYYY-MM-DDTHH:MM:SS``, an optional fraction, and an optional
``Z`` or ``+HH:MM``/``-HH:MM`` offset; no offset means UTC.  Anything else,
including ``2024-03-03T12:17`` (no seconds) or an impossible date, is null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def parse_event_time(text: Column) -> Column:
    """Text -> timestamp (UTC session); null for anything not in the strict form.

    One strict pattern test, then: text ending in ``Z`` or without an offset
    is cast directly (the session is UTC); a ``±HH:MM`` offset (hours under
    24, minutes under 60), always the last six characters, is subtracted
    arithmetically, so offsets beyond the JVM's ±18:00 zone range are read too.
    """
    n = F.length(text)
    sign = F.substring(text, n - 5, 1)
    has_offset = sign.isin("+", "-")
    hh = F.substring(text, n - 4, 2).try_cast("int")
    mm = F.substring(text, n - 1, 2).try_cast("int")
    local = F.substring(text, F.lit(1), n - 6).try_cast("timestamp")
    shift = F.make_dt_interval(F.lit(0), hh, mm, F.lit(0))
    return (F.when(~text.rlike(ISO_TIME_PATTERN), F.lit(None).cast("timestamp"))
             .when(~has_offset, text.try_cast("timestamp"))
             .when((hh < 24) & (mm < 60), F.when(sign == "+", local - shift).otherwise(local + shift)))


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
