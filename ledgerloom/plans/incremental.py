"""Bringing the stored labor fact up to date month by month.

Each load writes only the months that its entries were worked in, to a folder of its
own. Readers take each month from the newest load that has it, so nothing is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.history import ts_text
from ledgerloom.plans import finance as fin
from ledgerloom.plans.staging import Staging
from ledgerloom.sources.store import committed_versions, list_dirs, write_new

#: A load up to this time takes in all entries.
EVERYTHING = dt.datetime(9999, 12, 31)


def _prefix(until: dt.datetime) -> str:
    return f"until={until:%Y%m%dT%H%M%S}."


def _loads(st: Staging, folder: str, until: dt.datetime = EVERYTHING) -> list[str]:
    """The committed loads up to that time, oldest first."""
    return [v for v in committed_versions(st.spark, folder, "until=") if v.rsplit("/", 1)[1] < f"{_prefix(until)}~"]


def _arrived(since: dt.datetime | None, until: dt.datetime) -> Column:
    """Entries without an arrival time belong to the first load."""
    at = F.col("last_update_ts")
    before = at < F.lit(ts_text(until)).cast("timestamp_ntz")
    return F.coalesce(before, F.lit(True)) if since is None else before & (at >= F.lit(ts_text(since)).cast("timestamp_ntz"))


def load_labor_fact(st: Staging, dim_project: DataFrame, folder: str, until: dt.datetime) -> None:
    """Take in the time entries that arrived before ``until`` and after the last load.

    The months that they were worked in are built anew from all their entries, since a
    late one can change a group's first work date and with it the rates. A load that was
    stored before changes nothing.
    """
    done = _loads(st, folder)
    if any(_prefix(until) in path for path in done):
        return
    since = dt.datetime.strptime(done[-1].rsplit("/", 1)[1].split(".")[0], "until=%Y%m%dT%H%M%S") if done else None
    if since and since > until:
        raise ValueError(f"entries up to {since} are stored already")
    touched = st.time_entries.where(_arrived(since, until)).select("year_month_int").distinct()
    months = Staging(st.src)
    months.time_entries = st.time_entries.where(_arrived(None, until)).join(touched, "year_month_int", "left_semi")
    write_new(fin.fact_labor_cost(months, dim_project), folder, _prefix(until), ["month_key"])


def labor_fact(st: Staging, folder: str, until: dt.datetime = EVERYTHING) -> DataFrame:
    """The stored fact as it was after the load up to ``until``, the newest by default."""
    newest = {month: path for path in _loads(st, folder, until) for month in list_dirs(st.spark, path) if month.startswith("month_key=")}
    parts = [st.spark.read.option("basePath", path).parquet(*[f"{path}/{m}" for m, own in newest.items() if own == path]) for path in dict.fromkeys(newest.values())]
    if not parts:
        return st.spark.createDataFrame([], "month_key int, hours_worked decimal(18,2), labor_cost_amount decimal(38,8)")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def incremental_labor_load(st: Staging, dim_project: DataFrame, folder: str, cut: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Load the entries that arrived before ``cut``, then the rest, and compare each month's stored rows, hours and cost before and after."""
    for until in (cut, EVERYTHING):
        load_labor_fact(st, dim_project, folder, until)
    arrived_later = ~_arrived(None, cut)
    entries = st.time_entries.groupBy(F.col("month_end_date_key").alias("month_key")).agg(F.count_if(arrived_later).alias("new_entries"))
    out = entries
    for when, until in (("before", cut), ("after", EVERYTHING)):
        stored = labor_fact(st, folder, until).groupBy("month_key").agg(
            F.count(F.lit(1)).alias(f"rows_{when}"), F.sum("hours_worked").alias(f"hours_{when}"), F.sum("labor_cost_amount").alias(f"labor_cost_{when}"))
        out = out.join(stored, "month_key", "left")
    kinds = {"rows": "long", "hours": "decimal(28,2)", "labor_cost": "decimal(38,8)"}
    return out.select("month_key", "new_entries", *[
        F.coalesce(f"{m}_{when}", F.lit(0)).cast(kind).alias(f"{m}_{when}") for m, kind in kinds.items() for when in ("before", "after")])
