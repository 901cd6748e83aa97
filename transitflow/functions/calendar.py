"""Operating days, service day types and event timestamps.

The feeds give an operating day as text (``06SEP2026:00:00:00``) and an event
as seconds after the start of that day; 86,400 seconds or more fall on the next
calendar day.  All times are zone-less (``TIMESTAMP_NTZ``): a date is turned
into a timestamp without any zone, so daylight-saving changes never shift an
event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text format of an operating day in both feeds; month names in any case.
OPERATING_DAY_FORMAT = "ddMMMyyyy:HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def operating_date(text: Column | str) -> Column:
    """The calendar date of an operating-day text; null when it does not parse."""
    return F.try_to_date(_col(text), OPERATING_DAY_FORMAT)


def seconds_after(day: Column, seconds: Column | str) -> Column:
    """Midnight of ``day`` (a DATE) plus ``seconds``, as a zone-less timestamp."""
    return F.timestamp_add("SECOND", _col(seconds), day.cast("timestamp_ntz"))


def event_timestamp(opd_date: Column | str, act_time: Column | str) -> Column:
    """Operating day plus seconds after its midnight, rolling past midnight."""
    return seconds_after(operating_date(opd_date), act_time)


def service_key(day: Column) -> Column:
    """'Weekday' for Monday-Friday, 'Saturday' or 'Sunday', from a DATE."""
    weekday = F.weekday(day)
    return (F.when(weekday < 5, F.lit("Weekday"))
            .when(weekday == 5, F.lit("Saturday"))
            .when(weekday == 6, F.lit("Sunday")))


def weekday_type(day_of_week: Column, legacy_labels: bool = False) -> Column:
    """'Weekday' for days 0-4 (Monday = 0), 'Weekend' for 5 and 6.

    With ``legacy_labels`` the legacy labels are kept, which
    call days 0 and 6 (Monday and Sunday) 'Weekend' and the rest 'Weekday'.
    """
    if legacy_labels:
        return (F.when(day_of_week.isin(0, 6), F.lit("Weekend"))
                .when(day_of_week.between(1, 5), F.lit("Weekday")))
    return (F.when(day_of_week.between(0, 4), F.lit("Weekday"))
            .when(day_of_week.between(5, 6), F.lit("Weekend")))


def operating_day_text(day: Column) -> Column:
    """A DATE written the feeds' way: upper-case ``ddMMMyyyy:00:00:00``."""
    return F.concat(F.upper(F.date_format(day, "ddMMMyyyy")), F.lit(":00:00:00"))


def timestamp_text(ts: Column | str) -> Column:
    """A zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` (no zone conversion)."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)
