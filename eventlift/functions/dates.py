"""Date expressions: strict day-first parsing, weekends, months and weeks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlift.study import Study

# A till date is valid only as day-month-year with a 1-2 digit day and month,
# a 4-digit year and hyphens, nothing else (``5-4-2025`` or ``05-04-2025``).
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
DAY_FIRST_FORMAT = "d-M-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_day_first_date(text: Column | str) -> Column:
    """True when ``text`` is a real day-first date, False otherwise, NULL for NULL."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(
        t.rlike(DAY_FIRST_PATTERN) & F.try_to_date(t, DAY_FIRST_FORMAT).isNotNull()
    )


def parse_day_first(text: Column | str, strict: bool = False) -> Column:
    """Parse day-first till text into a date.

    Text that is not a real date gives NULL, or fails the job when ``strict``.
    NULL text always stays NULL.
    """
    t = _col(text)
    parsed = F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, DAY_FIRST_FORMAT))
    if not strict:
        return parsed
    return F.when(t.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid day-first date: "), t))
    )


def is_weekend(date: Column | str, study: Study) -> Column:
    return F.weekday(_col(date)).isin(list(study.weekend_days))


def weekend_flag(date: Column | str, study: Study) -> Column:
    """1 on weekend days, else 0."""
    return is_weekend(date, study).cast("int")


def day_type(date: Column | str, study: Study) -> Column:
    return F.when(is_weekend(date, study), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def month_start(date: Column | str) -> Column:
    return F.trunc(_col(date), "month")


def week_number(date: Column | str, anchor: Column | _dt.date) -> Column:
    """1-based week counted from ``anchor``: floor(days since anchor / 7) + 1."""
    a = anchor if isinstance(anchor, Column) else F.lit(anchor)
    return (F.floor(F.datediff(_col(date), a) / F.lit(7)) + F.lit(1)).cast("bigint")
