"""Report date parsing and retail week arithmetic, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.text import strip_ws

# Six-digit year-week labels: YYYYWW with WW from 00 to 53.
_YEAR_WEEK = r"^[0-9]{4}(0[0-9]|[1-4][0-9]|5[0-3])$"
# Date text forms accepted besides year-week labels.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def year_week_saturday(label: Column) -> Column:
    """Saturday before the Monday of week WW of year YYYY.

    Weeks start on Monday and week 1 starts on the year's first Monday
    (strftime ``%W``); week 0 is the partial week before it, whose Monday is
    the one on or before 1 January. The same arithmetic covers both.
    """
    year = F.substring(label, 1, 4)
    week = F.substring(label, 5, 2).cast("int")
    jan1 = F.try_to_date(F.concat(year, F.lit("-01-01")), "yyyy-MM-dd")
    first_monday = F.next_day(F.date_sub(jan1, 1), "Mon")
    return F.date_add(first_monday, week * 7 - 9)


def parse_period(text: Column) -> Column:
    """Date of report date text, or NULL when it is not a readable date.

    Accepts YYYYWW week labels, ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS`` and
    ``M/D/YYYY``; impossible dates give NULL.
    """
    s = strip_ws(text)
    return (
        F.when(s.rlike(_YEAR_WEEK), year_week_saturday(s))
        .when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_ISO_DATE_TIME),
              F.to_date(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(s.rlike(_US_DATE), F.try_to_date(s, "M/d/yyyy"))
    )


def nearest_saturday(day: Column) -> Column:
    """Week-ending Saturday nearest to a date.

    Saturday stays; Sunday to Tuesday go back, Wednesday to Friday go forward.
    Going back four days and taking the next Saturday does exactly that.
    """
    return F.next_day(F.date_sub(day, 4), "Sat")


def week_ending_date(text: Column) -> Column:
    """Week-ending text as staged ('YYYY-MM-DD', optionally with a midnight
    time) as a date; anything else is NULL."""
    s = F.trim(text)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00(\.0+)?)?$"),
        F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"),
    )


def date_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")
