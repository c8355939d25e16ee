"""Scalar column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def ratio_half_away(num: Column | str, den: Column | str, digits: int,
                    as_decimal: tuple[int, int] | None = None) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    ``num`` and ``den`` are integer aggregates (sums and counts). Working in
    decimal integers avoids the binary-fraction ties that make a rounded
    double mean depend on the last bit (1.15 stored as 1.1499...). NULL when
    ``den`` is 0 or NULL. Returns a double, or ``decimal(p, s)`` if asked.
    """
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    scale = 10 ** digits
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    doubled = F.abs(n) * F.lit(2 * scale) + d
    # Spark rounds decimal quotients, so the remainder goes before the division
    q = F.floor((doubled - doubled % (d * F.lit(2))) / (d * F.lit(2)))
    signed = F.when(n < 0, -q).otherwise(q)
    if as_decimal:
        value = (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({as_decimal[0]},{as_decimal[1]})")
    else:
        value = signed.cast("double") / F.lit(float(scale))
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so neither the Python
    process's nor the session's time zone can shift it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if end is earlier)."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def at_clock(day: Column | str, clock: Column | str) -> Column:
    """The moment of a date and a clock time such as '07:30'; NULL if either is missing or no time."""
    return F.concat(F.col(day) if isinstance(day, str) else day, F.lit(" "), F.col(clock) if isinstance(clock, str) else clock).try_cast("timestamp_ntz")


def month_text(ts: Column | str) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 local text of a timestamp, microseconds only when non-zero.

    Spark's JSON writer keeps milliseconds only, so images of rows that carry
    microsecond timestamps are formatted here instead.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(
        fraction == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), fraction))


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^[\s\u00a0\u2000-\u200b\u3000]+|[\s\u00a0\u2000-\u200b\u3000]+$", "")


def blank_to_null(text: Column | str) -> Column:
    """NULL for NULL or text that is empty after trimming, else the text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.trim(text) == F.lit(""), F.lit(None)).otherwise(text)


def like_contains(needle: str) -> str:
    """A LIKE pattern matching ``needle`` literally anywhere in the text."""
    escaped = needle.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return f"%{escaped}%"
