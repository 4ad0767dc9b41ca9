"""Distinct counts, quantiles and heavy hitters over the time entries.

The method is chosen per question, for the error the answer may carry and
the memory it costs:

* Distinct consultants per project-month or per month: two-phase exact
  distinct (group by the pair, then count). The number of pairs is bounded by
  consultants x months, and a HyperLogLog buffer per group (tens of KiB at a
  1% error) would be far larger than the groups themselves; the exact answer
  is cheaper and has no error.
* Hours quantiles per business unit: ``percentile_approx`` (a mergeable
  quantile summary, partial aggregation on the map side), with a rank error
  of 1/accuracy, well inside the 1% allowed. A unit holding a third of all
  entries is summarised per partition, never gathered.
* Top deliverables by hours: a partial-aggregated exact sum per deliverable
  (the hot deliverable collapses to one row per map task) followed by a
  top-k, which Spark evaluates per partition before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import lenient_date, month_number
from ledgerloom.plans.staging import Staging

QUANTILE_ACCURACY = 10_000


def _valid_entries(st: Staging) -> DataFrame:
    return st.src.consultantdeliverable.withColumn("work_date", lenient_date("date")).filter(
        F.col("work_date").isNotNull()
    )


def _distinct(rows: DataFrame, tasks: int) -> DataFrame:
    """Each different row once; the rows are dealt out first, so that no task holds more than its share."""
    return (rows.repartition(tasks, *rows.columns) if tasks > 1 else rows).distinct()


def distinct_consultants_per_project_month(st: Staging) -> DataFrame:
    """Distinct consultants logging valid time per project and month."""
    # Repeats go before the join, so that a busy deliverable costs a row for each consultant and month.
    tasks = st.src.tasks_for("consultantdeliverable")
    e = _valid_entries(st).select("deliverableid", month_number("work_date").alias("year_month_int"), "consultantid")
    deliv = st.deliverable.select(F.col("deliverable_id").alias("deliverableid"), "project_id").hint("shuffle_hash")
    pairs = _distinct(_distinct(e, tasks).join(deliv, "deliverableid").select("project_id", "year_month_int", "consultantid"), tasks)
    return pairs.groupBy("project_id", "year_month_int").agg(F.count("consultantid").alias("consultants"))


def monthly_active_consultants(st: Staging) -> DataFrame:
    """Distinct consultants with any valid time entry, per month."""
    e = _valid_entries(st).select(month_number("work_date").alias("year_month_int"), "consultantid")
    pairs = e.distinct()
    return pairs.groupBy("year_month_int").agg(F.count("consultantid").alias("active_consultants"))


def entry_hours_percentiles(st: Staging, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of hours per entry, per business unit of the consultant."""
    units = st.src.consultant.select("consultantid", F.col("businessunitid").alias("business_unit_id"))
    e = _valid_entries(st).filter(F.col("hours").isNotNull()).join(units, "consultantid", "left")
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    agg = e.groupBy("business_unit_id").agg(F.count(F.lit(1)).alias("entries"), q.alias("q"))
    return agg.select(
        "business_unit_id", "entries",
        F.col("q")[0].cast("decimal(8,2)").alias("p50"),
        F.col("q")[1].cast("decimal(8,2)").alias("p90"),
        F.col("q")[2].cast("decimal(8,2)").alias("p99"),
    )


def top_deliverables_by_hours(st: Staging, top: int = 20) -> DataFrame:
    """The ``top`` deliverables by logged hours over valid entries."""
    totals = _valid_entries(st).groupBy(F.col("deliverableid").alias("deliverable_id")).agg(
        F.sum("hours").cast("decimal(18,2)").alias("estimated_hours")
    )
    w = Window.orderBy(F.col("estimated_hours").desc_nulls_last(), F.col("deliverable_id").asc())
    leaders = totals.orderBy(F.col("estimated_hours").desc_nulls_last(), F.col("deliverable_id").asc()).limit(top)
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "deliverable_id", "estimated_hours")
