"""Calendar expressions: tolerant date parsing, keys and Spanish names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of

# Spanish month names, January first.
MONTH_NAMES_ES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]
# Spanish day names, Monday first (ISO order).
DAY_NAMES_ES = ["Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"]


def parse_day_first_or_iso(c: Column | str) -> Column:
    """Date from trimmed text shaped ``d/m/yyyy`` (1-2 digit day and month) or
    exactly ``yyyy-mm-dd``. Other shapes and impossible dates give NULL."""
    t = F.trim(col_of(c))
    return (
        F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    )


def date_key(c: Column | str) -> Column:
    """Integer yyyymmdd of a date or wall-clock timestamp."""
    c = col_of(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(col_of(c)) + 1).cast("int")


def month_name_es(c: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES_ES]), F.month(col_of(c)))


def day_name_es(c: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES_ES]), iso_weekday(c))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(col_of(c)), "MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end`` (wall-clock values).

    Works on the calendar fields, so no session time zone can shift it.
    """
    s, e = col_of(start), col_of(end)
    day_part = F.datediff(F.to_date(e), F.to_date(s)).cast("long") * 86400
    return day_part + (_second_of_day(e) - _second_of_day(s)).cast("long")


def _second_of_day(x: Column) -> Column:
    return F.hour(x) * 3600 + F.minute(x) * 60 + F.second(x)
