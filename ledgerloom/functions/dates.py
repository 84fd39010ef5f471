"""Date arithmetic and strict date parsing. All results are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_DATE = r"\d\d\.\d\d\.\d{4}"
_ISO_DATE = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_REFERENCE_MONDAY = date(1970, 1, 5)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC."""
    since_epoch = F.unix_micros(timestamp) * F.expr("interval '0.000001' second")
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'") + since_epoch


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_ntz(timestamp).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def week_end(day: Column | str, today: date) -> Column:
    """Return the Sunday on or after a date, capped at `today`."""
    return F.least(F.date_add(week_start(day), 6), F.lit(today))


def weekday_count(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) from `start_date` to `end_date`, inclusive."""

    def count_weekdays_before(day: Column) -> Column:
        return F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7) * 5 + F.least(
            F.weekday(day), F.lit(5)
        )

    return (
        count_weekdays_before(F.date_add(end_date, 1))
        - count_weekdays_before(start_date)
    ).cast("int")


def day_gaps(dates: Column) -> Column:
    """Return the gaps in days between consecutive elements of a sorted, non-empty date array."""
    return F.transform(
        F.slice(dates, 2, F.size(dates)),
        lambda day, index: F.datediff(day, F.get(dates, index)),
    )


def shift_months(day: date, months: int) -> date:
    """Shift a date by `months`, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(
        year,
        month_index + 1,
        min(day.day, calendar.monthrange(year, month_index + 1)[1]),
    )


def _dotted_to_iso_date(text: Column) -> Column:
    return F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))


def dotted_date(text: Column) -> Column:
    """Strictly parse `dd.MM.yyyy`, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(rf"^{_DOTTED_DATE}\z"), _dotted_to_iso_date(text).try_cast("date")
    )


def dotted_time(text: Column) -> Column:
    """Strictly parse `dd.MM.yyyy HH:mm:ss` as a `timestamp_ntz`, returning null for any other input."""
    iso_text = F.concat(_dotted_to_iso_date(text), text.substr(11, 9))
    return F.when(
        text.rlike(rf"^{_DOTTED_DATE} {_TIME_OF_DAY}\z"),
        iso_text.try_cast("timestamp_ntz"),
    )


def parse_iso_timestamp_ntz(text: Column) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss` as a `timestamp_ntz`, returning null for any other input."""
    return F.regexp_extract(text, rf"^{_ISO_DATE} {_TIME_OF_DAY}\z", 0).try_cast(
        "timestamp_ntz"
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp ending in `Z` or a UTC offset, returning null for any other input."""
    with_seconds = F.when(
        text.rlike(rf"^{_ISO_DATE}T{_TIME_OF_DAY}(?:\.\d+)?{_ZONE}\z"), text
    ).when(
        text.rlike(rf"^{_ISO_DATE}T\d\d:\d\d{_ZONE}\z"),
        F.overlay(text, F.lit(":00"), 17, 0),
    )
    return with_seconds.try_cast("timestamp")
