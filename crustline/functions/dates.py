"""Strict reading of the text dates and times that sales files deliver.

Dates are kept as delivered text.  A date counts only when it is exactly
``yyyy-MM-dd`` and names a real calendar day (``\\z`` in the patterns allows no
final line break, which ``$`` would); a time counts only when it is
exactly ``HH:mm:ss`` with hour 00-23 and minute and second 00-59.  Anything
else (``2023/01/05``, ``2024-02-30``, a leading space, ``7:5:3``) reads as NULL,
so it matches no date filter and falls out of date groupings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date_text(c: Column | str) -> Column:
    """True when the text is exactly yyyy-MM-dd and names a real date, else false."""
    c = _col(c)
    return F.coalesce(c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(), F.lit(False))


def sale_date(c: Column | str) -> Column:
    """The text as a DATE when it is a strict ISO date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def valid_time_text(c: Column | str) -> Column:
    """True when the text is exactly HH:mm:ss with a real time of day, else false."""
    return F.coalesce(_col(c).rlike(ISO_TIME_PATTERN), F.lit(False))


def order_hour(c: Column | str) -> Column:
    """Hour of a strict HH:mm:ss time, NULL for any other text."""
    c = _col(c)
    return F.when(valid_time_text(c), F.substring(c, 1, 2).cast("int"))


def day_of_week(date_text: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday of a strict ISO date, else NULL."""
    return F.dayofweek(sale_date(date_text))


def local_seconds(instant: Column | str) -> Column:
    """Seconds from 1970 to a local date-time, every day having 24 hours, whatever the session's time zone."""
    c = _col(instant)
    of_day = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return F.unix_date(c.cast("date")).cast("long") * 86400 + of_day


def order_instant(date_text: Column | str, time_text: Column | str) -> Column:
    """Date and time read together as a local date-time (TIMESTAMP_NTZ), NULL unless both are strict."""
    d = _col(date_text)
    t = _col(time_text)
    ok = sale_date(d).isNotNull() & valid_time_text(t)
    return F.when(ok, F.to_timestamp_ntz(F.concat(d, F.lit(" "), t), F.lit("yyyy-MM-dd HH:mm:ss")))
