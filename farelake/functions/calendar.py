"""Date arithmetic for holiday rules, as Spark column expressions (no per-row Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(c: Column, n: int) -> Column:
    return F.floor(c / F.lit(n)).cast("int")


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` (the anonymous Gregorian computus)."""
    a = year % 19
    b = _div(year, 100)
    c = year % 100
    d = _div(b, 4)
    e = b % 4
    f = _div(b + 8, 25)
    g = _div(b - f + 1, 3)
    h = (a * 19 + b - d - g + 15) % 30
    i = _div(c, 4)
    k = c % 4
    l_ = (e * 2 + i * 2 - h - k + 32) % 7
    m = _div(a + h * 11 + l_ * 22, 451)
    n = h + l_ - m * 7 + 114
    return F.make_date(year, _div(n, 31), (n % 31) + 1)


def iso_weekday(d: Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return ((F.dayofweek(d) + 5) % 7) + 1


def fixed_date(year: Column, month: Column, day: Column) -> Column:
    """(year, month, day) when that date exists, else null (e.g. 30 February)."""
    first = F.make_date(year, month, F.lit(1))
    candidate = F.date_add(first, day - 1)
    valid = (day >= 1) & (F.month(candidate) == month)
    return F.when(valid, candidate)


def nth_weekday(year: Column, month: Column, weekday: Column, nth: Column) -> Column:
    """The nth ``weekday`` (1 Monday ... 7 Sunday) of the month; nth = -1 is the last one."""
    first = F.make_date(year, month, F.lit(1))
    first_match = F.date_add(first, (weekday - iso_weekday(first) + 7) % 7)
    forward = F.date_add(first_match, (nth - 1) * 7)
    last = F.last_day(first)
    backward = F.date_sub(last, (iso_weekday(last) - weekday + 7) % 7)
    chosen = F.when(nth == -1, backward).when(nth >= 1, forward)
    return F.when(F.month(chosen) == month, chosen)
