"""Built-in column expressions for parsing, keys and guarded arithmetic.

Everything here composes ``pyspark.sql.functions`` only, so it runs inside
whole-stage code generation and never crosses into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that starts with a four-digit year, two-digit month and two-digit day.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A full timestamp, nothing before or after it.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A bare date, nothing after it.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_date(c: ColumnOrName) -> Column:
    """Parse date text; NULL unless the trimmed text starts with a real ``yyyy-MM-dd`` day.

    ``' 2024-03-05 '`` and ``'2024-03-05 10:15:00'`` parse; ``'2024-02-30'``,
    ``'05/03/2024'``, ``'n/a'``, ``''`` and NULL give NULL. Never raises.
    """
    t = F.trim(_col(c))
    # Behind the digit-pattern guard a plain cast is exact (it rejects impossible
    # days) and much cheaper than a pattern-based parser.
    return F.when(t.rlike(DATE_PREFIX), F.substring(t, 1, 10).try_cast("date"))


def exact_timestamp(c: ColumnOrName) -> Column:
    """Parse timestamp text to ``timestamp_ntz``; NULL unless the trimmed text is a real ``yyyy-MM-dd HH:mm:ss``."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def lenient_timestamp(c: ColumnOrName) -> Column:
    """Parse timestamp text to ``timestamp_ntz``; a bare valid date means midnight.

    The trimmed text must be exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``
    with real calendar values; anything else gives NULL.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))
        .when(t.rlike(DATE_TEXT), t.try_cast("date").cast("timestamp_ntz"))
    )


def date_key(d: ColumnOrName) -> Column:
    """``yyyymmdd`` integer of a date; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_number(d: ColumnOrName) -> Column:
    """``yyyymm`` integer of a date; NULL stays NULL."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_start(d: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(d), "MM")


def month_end(d: ColumnOrName) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(d))


def hash_key(c: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the value's text (integers in plain decimal); NULL for NULL."""
    return F.md5(_col(c).cast("string"))


def hash_parts(*parts: ColumnOrName, sep: str = "|") -> Column:
    """MD5 of the parts' text joined by ``sep``; NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def strict_greatest(*cols: ColumnOrName) -> Column:
    """``greatest`` that is NULL when any argument is NULL (Spark's skips NULLs)."""
    cs = [_col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cs))


def exact_quotient(a: ColumnOrName, divisor: int) -> Column:
    """``a / divisor`` for a decimal ``a``, carried to at least 20 decimal places.

    A bare integer literal is typed with its own few digits, which makes Spark
    round the quotient early (``73500.00 / 2080`` becomes ``35.3365385``), so a
    later ``round(..., 6)`` would round twice. A wide decimal divisor keeps the
    quotient exact enough for any half-up rounding that follows.
    """
    return _col(a) / F.lit(divisor).cast("decimal(20,0)")


def div0(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b``, or 0 when ``b`` is 0; NULL when either is NULL."""
    a, b = _col(a), _col(b)
    return F.when(b == 0, F.lit(0)).otherwise(a / b)
