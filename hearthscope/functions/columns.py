"""Scalar column expressions.

Everything here returns a ``Column`` made of Spark built-ins, so it stays inside whole-stage
code generation. Parsing is strict and never raises under ANSI mode: text that does not read
as the expected format gives null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four valid age bands of the age model, youngest first.
AGE_BANDS = ("18-24", "25-34", "35-49", "50+")

# Full lower-case English month names and their two-digit numbers.
MONTH_NUMBERS = {
    "january": "01",
    "february": "02",
    "march": "03",
    "april": "04",
    "may": "05",
    "june": "06",
    "july": "07",
    "august": "08",
    "september": "09",
    "october": "10",
    "november": "11",
    "december": "12",
}


def _month_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in MONTH_NUMBERS.items() for x in kv])


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """``name`` as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_parts(c: str | Column) -> tuple[Column, Column]:
    """Split release text such as ``2019_march`` into year (characters 1-4) and month text
    (up to nine characters from character 6), so any one-character separator works."""
    c = _col(c)
    return F.substring(c, 1, 4), F.substring(c, 6, 9)


def month_name_to_number(c: str | Column) -> Column:
    """Map a full lower-case English month name to ``01``-``12``; other text passes through."""
    c = _col(c)
    return F.coalesce(F.try_element_at(_month_map(), c), c)


def concat_year_month(year: str | Column, month: str | Column) -> Column:
    """``year-month``; null when either part is null."""
    return F.concat(_col(year), F.lit("-"), _col(month))


def _release_fields(c: str | Column) -> tuple[Column, Column, Column]:
    year_text, month_text = release_parts(c)
    month_num = month_name_to_number(month_text)
    valid = year_text.rlike(r"^[0-9]{4}$") & month_num.rlike(r"^(0[1-9]|1[0-2])$")
    return valid, year_text, month_num


def release_year(c: str | Column) -> Column:
    """Release year as an int when the release text parses as a month, else null."""
    valid, year_text, _ = _release_fields(c)
    return F.when(valid, year_text.cast(T.IntegerType()))


def release_month(c: str | Column) -> Column:
    """First day of the release month as a date, or null when the text does not parse.

    Year must be four digits and the month ``01``-``12`` after month-name mapping, so
    ``2019_March``, ``2019``, ``unknown`` and null give null.
    """
    valid, year_text, month_num = _release_fields(c)
    return F.when(valid, F.make_date(year_text.cast("int"), month_num.cast("int"), F.lit(1)))


def _as_of_column(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def device_age(c: str | Column, as_of: dt.date | str | Column | None = None) -> Column:
    """Months from the release month to ``as_of`` (default: today), as a double.

    12 x year difference + month difference + (day of as_of - 1) / 31; negative for a release
    after ``as_of``; null when the release text does not parse.
    """
    valid, year_text, month_num = _release_fields(c)
    ref = _as_of_column(as_of)
    months = (F.year(ref) - year_text.cast("int")) * 12 + (F.month(ref) - month_num.cast("int"))
    return F.when(valid, months.cast("double") + (F.dayofmonth(ref) - 1).cast("double") / 31.0)


def parse_year_month(c: str | Column) -> Column:
    """Parse ``yyyy-MM`` text to the first instant of that month; null when it does not parse."""
    return F.try_to_timestamp(_col(c), F.lit("yyyy-MM"))


def months_since(c: str | Column, as_of: dt.date | str | Column | None = None) -> Column:
    """Fractional months from ``c`` to ``as_of`` (default today); negative for a later ``c``."""
    return F.months_between(_as_of_column(as_of), _col(c))


def path_component(c: str | Column, index: int) -> Column:
    """Zero-based element of a ``/``-separated path; null when out of range."""
    return F.get(F.split(_col(c), "/"), index)


def flag_when(condition: Column) -> Column:
    """1 when ``condition`` is true, else 0 (null counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def to_whole_decimal(c: str | Column) -> Column:
    """Round to a whole number, halves away from zero, as ``decimal(20,0)``; null on overflow."""
    return F.round(_col(c), 0).try_cast(T.DecimalType(20, 0))


def fold_state(c: str | Column) -> Column:
    """State text with surrounding white space removed, lower-cased; empty and ``none`` (any
    case) become null."""
    s = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when((s != F.lit("")) & (s != F.lit("none")), s)


def month_end(month: str | Column) -> Column:
    """First instant (UTC) after the month named by ``yyyyMM`` text; null for other text."""
    m = _col(month)
    valid = m.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    y = F.substring(m, 1, 4).cast("int")
    mo = F.substring(m, 5, 2).cast("int")
    next_y = y + F.when(mo == 12, 1).otherwise(0)
    next_m = F.when(mo == 12, 1).otherwise(mo + 1)
    return F.when(
        valid,
        F.try_make_timestamp(next_y, next_m, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")),
    )


def _delay_seconds(received_at: str | Column, month: str | Column) -> Column:
    return F.unix_micros(_col(received_at)) - F.unix_micros(month_end(month))


def delay_days(received_at: str | Column, month: str | Column) -> Column:
    """Whole days (floor) from the end of ``month`` to ``received_at``; null for bad months."""
    return F.floor(_delay_seconds(received_at, month) / F.lit(86_400_000_000)).cast("long")


def is_late(received_at: str | Column, month: str | Column, days: int = 30) -> Column:
    """True when a row arrived more than ``days`` days after its month ended; false when the
    month text is not ``yyyyMM`` or the arrival time is unknown."""
    late = _delay_seconds(received_at, month) > F.lit(days * 86_400_000_000)
    return F.coalesce(late, F.lit(False))
