"""Column expressions with the exact semantics the order job relies on.

Three rules matter and are easy to get wrong in Spark:

- Minute differences count minute boundaries crossed, so 10:00:59 to 10:01:00 is one minute.
  Timestamps are TIMESTAMP_NTZ, and the arithmetic below never consults the session time zone.
- NULL timestamps sort as the largest value: last when ascending, first when descending.
  ``first_key``/``last_key`` build struct keys whose ``min``/``max`` follow that rule, so
  ``min_by``/``max_by`` can pick a first or last row without a window.
- SQL three-valued logic: a NULL in a test rejects the row, as in a WHERE clause.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(ts: str | Column) -> Column:
    """Whole minutes since 1970-01-01 00:00, floored: the minute a timestamp falls in."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (_col(ts) - epoch).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(60)).cast("long")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; negative when ``end`` is earlier."""
    return minute_index(end) - minute_index(start)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ, independent of the time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (_col(ts) - epoch).cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


_LARGEST = 2**63 - 1


def first_key(ts: str | Column) -> Column:
    """Sort key whose minimum is the earliest timestamp, with NULL after every value.

    A long rather than a struct, so ``min_by`` over it keeps a fixed-width buffer and Spark
    can use hash aggregation.
    """
    return F.coalesce(epoch_micros(ts), F.lit(_LARGEST))


def last_key(ts: str | Column) -> Column:
    """Sort key whose maximum is NULL when present, else the latest timestamp."""
    return first_key(ts)


def not_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c NOT IN (values)``: NULL when ``c`` is NULL, so a filter rejects it."""
    return ~_col(c).isin(list(values))


def contains_ord(cn: str | Column) -> Column:
    """Legacy revenue test: the confirmation number contains 'ord' in any letter case."""
    return _col(cn).ilike("%ord%")


def is_masked_legacy(cn: str | Column) -> Column:
    """Legacy booked-revenue mask: LIKE 'ord_%', case-sensitive, '_' being any one character."""
    return _col(cn).like("ord_%")
