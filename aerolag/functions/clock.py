"""Calendar and clock expressions over the integer fields of the flight layout.

Times of day are local ``hhmm`` integers: 5 is 00:05, 1159 is 11:59 and 2400 is
midnight at the end of the day. Nothing here converts to timestamps, so no time
zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first: the records number Monday as 1.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Default day parts as half-open hhmm ranges [start, end); 2400 is also Night.
DEFAULT_DAY_PARTS: list[tuple[str, int, int]] = [
    ("Night", 0, 600),
    ("Morning", 600, 1200),
    ("Afternoon", 1200, 1800),
    ("Evening", 1800, 2400),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(day: str | Column) -> Column:
    """1..7 become Monday..Sunday; any other value, or null, gives null."""
    d = _col(day)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # get() returns null for an out-of-range index, including negative ones
    return F.when(d.between(1, 7), F.get(names, d - 1))


def date_key(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Unpadded ``Year/Month/Day`` text, such as ``2007/3/9``; null parts are skipped."""
    return F.concat_ws("/", _col(year).cast("string"), _col(month).cast("string"), _col(day).cast("string"))


def clock_text(hhmm: str | Column) -> Column:
    """``HH:MM`` from whole hundreds and the remainder, without validation: 2507 is 25:07."""
    t = _col(hhmm)
    # truncating integer division and remainder, as the hhmm digits are written
    hours = (t - (t % 100)).cast("long") / 100
    hours = hours.cast("int")
    minutes = (t % 100).cast("int")
    return F.when(t.isNotNull(), F.format_string("%02d:%02d", hours, minutes))


def is_valid_clock(hhmm: str | Column, allow_2400: bool = True) -> Column:
    """True for 0..2359 with minutes up to 59 (and 2400 when allowed); false otherwise, null for null."""
    t = _col(hhmm)
    valid = t.between(0, 2359) & ((t % 100) <= 59)
    if allow_2400:
        valid = valid | (t == 2400)
    return valid


def day_part(hhmm: str | Column, parts: list[tuple[str, int, int]] | None = None) -> Column:
    """Name the part of the day of an hhmm time.

    ``parts`` lists ``(label, start, end)`` half-open ranges; the default gives Night
    [0, 600) and 2400, Morning [600, 1200), Afternoon [1200, 1800) and Evening
    [1800, 2400). Invalid clock values (below 0, above 2400, minutes above 59) and
    null give null.
    """
    t = _col(hhmm)
    parts = parts or DEFAULT_DAY_PARTS
    expr = None
    for label, start, end in parts:
        cond = (t >= start) & (t < end)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    midnight_label = next((label for label, start, _ in parts if start == 0), None)
    if midnight_label is not None:
        expr = expr.when(t == 2400, F.lit(midnight_label))
    return F.when(is_valid_clock(t), expr)


def departure_hour(hhmm: str | Column) -> Column:
    """Whole hour of a valid 0..2359 clock time; null for invalid times and 2400."""
    t = _col(hhmm)
    return F.when(is_valid_clock(t, allow_2400=False), (t / 100).cast("int"))


def match_flag(a: str | Column, b: str | Column) -> Column:
    """1 when both values are non-null and equal, else 0."""
    return F.coalesce(_col(a) == _col(b), F.lit(False)).cast("int")
