"""Calendars, event periods, interval and as-of joins, latest rows and month spines.

All are compositions of built-in DataFrame operations. Windows are always
partitioned by an entity key (a consultant, a project, a deliverable), never
global, and "latest row per group" is an aggregate, so a hot group is reduced
map-side instead of being gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def calendar_days(spark: SparkSession, start: dt.date, end: dt.date, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def events_to_periods(
    events: DataFrame,
    entity: str,
    start: str,
    tiebreak: str,
    end_name: str = "end_date",
    current_name: str = "is_current",
) -> DataFrame:
    """Turn dated events into validity periods per entity.

    Events are ordered by ``start`` ascending with NULL last, ties by
    ``tiebreak`` ascending. A period ends the day before the next event's start
    (NULL when there is no next event or its start is NULL); it is current
    exactly when that next start is missing.
    """
    w = Window.partitionBy(entity).orderBy(F.col(start).asc_nulls_last(), F.col(tiebreak).asc_nulls_last())
    nxt = F.lead(start).over(w)
    return events.withColumn("__next_start", nxt).withColumns(
        {
            end_name: F.date_sub(F.col("__next_start"), 1),
            current_name: F.col("__next_start").isNull(),
        }
    ).drop("__next_start")


def in_interval(at: Column, start: Column, end: Column, closed_end: bool = True) -> Column:
    """``start <= at`` and ``at <= end`` (or ``< end`` when half-open); a NULL end is open."""
    upper = (at <= end) if closed_end else (at < end)
    return (start <= at) & (end.isNull() | upper)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    at: str,
    start: str,
    end: str,
    how: str = "left",
    closed_end: bool = True,
) -> DataFrame:
    """Join each left row to the right rows of the same key whose interval holds ``at``.

    Plans as an equi-join on ``keys`` with the interval as a residual
    condition, so Spark picks a hash or sort-merge join, never a nested loop.
    Right-side key columns are dropped from the result.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k) == F.col(f"__r_{k}")
        cond = eq if cond is None else cond & eq
    cond = cond & in_interval(F.col(at), F.col(start), F.col(end), closed_end)
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def latest_per_group(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per group: the payload of the row that sorts last by ``order``.

    ``order`` lists sort expressions compared in turn; wrap a column in
    ``nulls_win(c)`` to make NULL the greatest value. Implemented as
    ``max(struct(order..., payload...))``, a partial aggregate, so a huge group
    is reduced on the map side.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])


def nulls_win(c: Column) -> Column:
    """Sort key under which NULL beats every value (NULL is the greatest)."""
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def month_end_spine(
    entities: DataFrame,
    start: str,
    end: str,
    as_of: dt.date,
    calendar_start: dt.date = dt.date(2020, 1, 1),
    calendar_end: dt.date = dt.date(2030, 12, 31),
    name: str = "month_end",
) -> DataFrame:
    """One row per entity and calendar month-end from its start month to min(end, as_of).

    Keeps month-ends ``m`` with ``m >= first day of start's month`` and
    ``m <= least(coalesce(end, as_of), as_of)``, within the calendar. An entity
    whose start is NULL gets no rows. Months are generated per entity with
    ``sequence``, so there is no range join against a calendar.
    """
    upper = F.least(F.coalesce(F.col(end), F.lit(as_of)), F.lit(as_of))
    upper = F.least(upper, F.lit(calendar_end))
    lo_month = F.greatest(F.trunc(F.col(start), "MM"), F.lit(calendar_start))
    hi_month = F.trunc(upper, "MM")
    months = F.when(
        F.col(start).isNotNull() & (lo_month <= hi_month),
        F.sequence(lo_month, hi_month, F.expr("INTERVAL 1 MONTH")),
    )
    return (
        entities.withColumn("__upper", upper)
        .withColumn("__month", F.explode(months))
        .withColumn(name, F.last_day("__month"))
        .filter(F.col(name) <= F.col("__upper"))
        .drop("__month", "__upper")
    )
