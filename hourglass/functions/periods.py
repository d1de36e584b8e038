"""Resolving shorthand period bounds typed in report requests.

Dates (``resolve_date``): text ending in d, w, m or y is relative to the
request's ``as_of``: the rest is a signed count (0 when unreadable) of days,
weeks, months or years.  Calendar steps keep the day of month and let it roll
over (31 March less a month is 2 March), and the result is rounded to the
nearest UTC midnight.  Other text is read by its length as ``M``, ``MM``,
``yyyy``, ``MM-dd``, ``yyyyMMdd`` or ``yyyy-MM-dd``; missing parts are month 1,
day 1 and the year of ``as_of``.

Months (``resolve_month``): ``M``, ``MM``, ``yyMM``, ``yy-MM``, ``yyyyMM`` or
``yyyy-MM``; two-digit years 69-99 are 19xx and 00-68 are 20xx.

Text is never trimmed.  Steps that lead out of the years 1 to 9999 are rejected.
Rejected text yields NULL and a true ``bad`` flag;
NULL text yields NULL and a false flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_UNITS = ("d", "w", "m", "y")


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when the parts name no real day."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
                  F.try_to_date(text, "yyyy-MM-dd"))


def _calendar_step(as_of: Column, months: Column) -> Column:
    """``as_of`` moved by whole months, keeping day of month and letting it overflow."""
    day = F.to_date(as_of)
    first = F.add_months(F.trunc(day, "MM"), months)
    target = F.date_add(first, F.dayofmonth(day) - 1)
    return F.timestamp_add("DAY", F.datediff(target, day), as_of)


def _step(count: Column, room_back: Column, room_ahead: Column, unit: int = 1) -> Column:
    """``count`` times ``unit`` if that lies within the room on either side, else NULL."""
    fits = count.between(F.ceil(-room_back / unit), F.floor(room_ahead / unit))
    return F.when(fits, count).cast("int") * unit


def resolve_date(text: Column, as_of: Column) -> tuple[Column, Column]:
    """(date, bad) for one shorthand bound."""
    n_chars = F.length(text)
    last = F.substring(text, -1, 1)
    body = F.regexp_extract(text, r"^(.*)[dwmy]$", 1)
    # Digits beyond a 64-bit number are farther away than any date.
    count = F.when(body.rlike(r"^[+-]?[0-9]+\z"), F.coalesce(body.try_cast("long"), F.lit(10 ** 18))).otherwise(F.lit(0))
    day, month = F.to_date(as_of), F.year(as_of) * 12 + F.month(as_of)
    days = F.datediff(day, F.lit("0001-01-02").cast("date")), F.datediff(F.lit("9999-12-30").cast("date"), day)
    months = month - 13, F.lit(9999 * 12 + 11) - month
    moved = (
        F.when(last == "d", F.timestamp_add("DAY", _step(count, *days), as_of))
        .when(last == "w", F.timestamp_add("DAY", _step(count, *days, 7), as_of))
        .when(last == "m", _calendar_step(as_of, _step(count, *months)))
        .when(last == "y", _calendar_step(as_of, _step(count, *months, 12)))
    )
    relative = F.to_date(F.timestamp_add("HOUR", F.lit(12), moved))

    this_year = F.year(as_of)

    def year_or_now(year: Column) -> Column:
        return F.when(year == 0, this_year).otherwise(year)

    absolute = (
        F.when((n_chars == 1) & text.rlike("^[0-9]$"),
               _date_from_parts(this_year, _digits(text, 1, 1), F.lit(1)))
        .when((n_chars == 2) & text.rlike("^[0-9]{2}$"),
              _date_from_parts(this_year, _digits(text, 1, 2), F.lit(1)))
        .when((n_chars == 4) & text.rlike("^[0-9]{4}$"),
              _date_from_parts(year_or_now(_digits(text, 1, 4)), F.lit(1), F.lit(1)))
        .when((n_chars == 5) & text.rlike("^[0-9]{2}-[0-9]{2}$"),
              _date_from_parts(this_year, _digits(text, 1, 2), _digits(text, 4, 2)))
        .when((n_chars == 8) & text.rlike("^[0-9]{8}$"),
              _date_from_parts(year_or_now(_digits(text, 1, 4)), _digits(text, 5, 2), _digits(text, 7, 2)))
        .when((n_chars == 10) & text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
              _date_from_parts(year_or_now(_digits(text, 1, 4)), _digits(text, 6, 2), _digits(text, 9, 2)))
    )
    is_relative = last.isin(*RELATIVE_UNITS)
    value = F.when(text.isNull(), F.lit(None).cast("date")).when(is_relative, relative).otherwise(absolute)
    bad = text.isNotNull() & value.isNull()
    return value, bad


def _two_digit_year(yy: Column) -> Column:
    return F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)


def resolve_month(text: Column, as_of: Column) -> tuple[Column, Column, Column]:
    """(first day, first day of the next month, bad) for one shorthand month."""
    n_chars = F.length(text)
    this_year = F.year(as_of)

    def year_or_now(year: Column) -> Column:
        return F.when(year == 0, this_year).otherwise(year)

    year = (
        F.when((n_chars == 1) & text.rlike("^[0-9]$"), this_year)
        .when((n_chars == 2) & text.rlike("^[0-9]{2}$"), this_year)
        .when((n_chars == 4) & text.rlike("^[0-9]{4}$"), _two_digit_year(_digits(text, 1, 2)))
        .when((n_chars == 5) & text.rlike("^[0-9]{2}-[0-9]{2}$"), _two_digit_year(_digits(text, 1, 2)))
        .when((n_chars == 6) & text.rlike("^[0-9]{6}$"), year_or_now(_digits(text, 1, 4)))
        .when((n_chars == 7) & text.rlike("^[0-9]{4}-[0-9]{2}$"), year_or_now(_digits(text, 1, 4)))
    )
    month = (
        F.when(n_chars == 1, _digits(text, 1, 1))
        .when(n_chars == 2, _digits(text, 1, 2))
        .when(n_chars == 4, _digits(text, 3, 2))
        .when(n_chars == 5, _digits(text, 4, 2))
        .when(n_chars == 6, _digits(text, 5, 2))
        .when(n_chars == 7, _digits(text, 6, 2))
    )
    start = F.when(year.isNotNull() & month.between(1, 12), _date_from_parts(year, month, F.lit(1)))
    bad = text.isNotNull() & start.isNull()
    return start, F.add_months(start, 1), bad
