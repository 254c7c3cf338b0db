"""Column-level building blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number counts exported as text: digits with an optional ".0".
COUNT_TEXT = r"^[0-9]+(\.0)?$"

# Spellings of a sale date: "April 9, 2013", "2013-04-09", "2013-04-09 14:30:00".
SALE_DATE_FORMATS = ("MMMM d, yyyy", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """Read a count stored as text.

    Spaces around the text are ignored; digits with an optional ``.0`` give
    that integer and anything else (``''``, ``'n/a'``, ``'12.5'``) gives null
    instead of failing the job.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(COUNT_TEXT), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint"))


def parse_sale_date(c: Column | str, formats: tuple[str, ...] = SALE_DATE_FORMATS) -> Column:
    """Read a date written in one of several spellings, dropping any time of day.

    The text is trimmed first; month names match in any letter case.  Text in
    no known spelling gives null.
    """
    t = F.trim(_col(c))
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as a double; null when either side is null or whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def money_ratio(total: str, count: str) -> Column:
    """``total / count`` for a money total and a count (SQL expressions), rounded half away
    from zero to cents, exactly.

    With S the total in cents and n the count, the rounded quotient in cents
    is ``(2|S| + n) div (2n)`` with the sign of S: whole-number arithmetic, so
    no intermediate decimal rounding can move a half cent however large n
    is.  Null when the count is 0 or null.
    """
    cents = f"CAST(({total}) * 100 AS DECIMAL(38,0))"
    whole = f"((2 * abs({cents}) + ({count})) div (2 * ({count})))"
    return F.expr(
        f"CASE WHEN ({count}) > 0 THEN CAST(CAST(CASE WHEN {cents} < 0 THEN -{whole} ELSE {whole} END"
        f" AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END"
    )


def mean_money(c: str) -> Column:
    """Mean of a decimal money column, rounded half away from zero to cents, exactly (see :func:`money_ratio`)."""
    return money_ratio(f"sum(`{c}`)", f"count(`{c}`)")


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name, as stored; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def same_text_ci(c: Column | str, value: str) -> Column:
    """Equality that ignores letter case (spaces still count)."""
    return F.lower(_col(c)) == F.lit(value.lower())


def timestamp_literal(text: str) -> Column:
    """A time-zone-free timestamp literal such as ``'2020-05-01 00:00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def elapsed(unit: str, start: Column | str, end: Column | str) -> Column:
    """Whole units (``DAY``, ``MINUTE`` or ``MICROSECOND``) from one zone-free timestamp to another, cut toward zero.

    Taken from the interval between them, so the session's time zone and its
    clock changes play no part.
    """
    gap = _col(end) - _col(start)
    days = F.extract(F.lit("DAY"), gap).cast("int")
    if unit == "DAY":
        return days
    minutes = days * 1440 + F.extract(F.lit("HOUR"), gap).cast("int") * 60 + F.extract(F.lit("MINUTE"), gap).cast("int")
    if unit == "MINUTE":
        return minutes
    return minutes.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), gap) * 1_000_000).cast("long")


def split_first(c: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Split text at the first separator.

    Returns (before, after).  Nothing is trimmed, so the part after keeps its
    leading space and any later separators.  Without a separator the whole
    text is the first part and the second is null.
    """
    parts = F.split(_col(c), sep, 2)
    return parts.getItem(0), F.get(parts, 1)


def split_from_right(c: Column | str, pattern: str, count: int, max_parts: int) -> list[Column]:
    """Cut text at every match of ``pattern`` and take the last ``count`` parts.

    Parts are returned left to right and keep their spaces.  A missing or
    empty part is null, and when the text has more than ``max_parts`` parts
    every output is null (the rule of dotted object names, right to left).
    """
    parts = F.split(_col(c), pattern, -1)
    fits = F.size(parts) <= max_parts
    out = []
    for k in range(count, 0, -1):
        piece = F.try_element_at(parts, F.lit(-k))
        out.append(F.when(fits, F.nullif(piece, F.lit(""))))
    return out
