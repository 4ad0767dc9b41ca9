"""The project-delivery star: sequence-keyed dimensions and the burn-down fact.

Surrogate keys are gapless 1..n in natural-id order (``with_sequence_key``),
so they shift when rows are inserted and the mart is rebuilt as a whole.
Dimensions read the raw tables directly; delivery dates stay as source text
in the dimensions and are parsed leniently where the fact compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import date_key, lenient_date, month_start
from ledgerloom.operators.keys import Asc, with_sequence_key
from ledgerloom.sources import Sources


def dim_business_unit(src: Sources) -> DataFrame:
    bu = src.businessunit.select(
        F.col("businessunitid").alias("business_unit_id"),
        "business_unit_name",
    )
    return with_sequence_key(bu, "business_unit_key", ["business_unit_id"])


def dim_client(src: Sources) -> DataFrame:
    c = src.client.select(
        F.col("clientid").alias("client_id"),
        "client_name",
        F.col("locationid").alias("location_id"),
        "phone_number",
        "email",
    )
    return with_sequence_key(c, "client_key", ["client_id"])


def dim_project(src: Sources) -> DataFrame:
    p = src.project.select(
        F.col("projectid").alias("project_id"),
        F.col("name").alias("project_name"),
        F.col("type").alias("project_type"),
        F.col("status").alias("project_status"),
        F.col("clientid").alias("client_id"),
        F.col("unitid").alias("business_unit_id"),
        "planned_start_date", "planned_end_date", "actual_start_date", "actual_end_date",
        "planned_hours", "estimated_budget",
        F.col("progress").alias("project_progress"),
    )
    return with_sequence_key(p, "project_key", ["project_id"])


def dim_deliverable(src: Sources) -> DataFrame:
    d = src.deliverable.select(
        F.col("deliverableid").alias("deliverable_id"),
        F.col("projectid").alias("project_id"),
        F.col("name").alias("deliverable_name"),
        F.col("status").alias("deliverable_status"),
        "planned_start_date", "actual_start_date", "due_date", "submission_date", "invoiced_date",
        "planned_hours", "price",
        F.col("progress").alias("deliverable_progress"),
    )
    return with_sequence_key(d, "deliverable_key", ["deliverable_id"])


def dim_date(src: Sources) -> DataFrame:
    """Months holding the valid date of any time entry or expense."""
    months = (
        src.consultantdeliverable.select(month_start(lenient_date("date")).alias("m"))
        .unionByName(src.projectexpense.select(month_start(lenient_date("date")).alias("m")))
        .filter(F.col("m").isNotNull())
        .distinct()
    )
    return months.select(
        date_key("m").alias("date_key"),
        F.col("m").alias("month_start_date"),
        F.month("m").alias("month"),
        F.quarter("m").alias("quarter"),
        F.year("m").alias("year"),
    )


def deliverable_monthly_activity(src: Sources) -> DataFrame:
    """Hours and expenses per deliverable and month, side by side.

    Both sides are aggregated to deliverable x month before the join, so a
    deliverable that carries a large share of all time entries costs one row
    per month in the shuffle. Expenses must match the deliverable's own
    project. An absent side is 0; a present side whose sum is NULL becomes 0
    when the other side exists.
    """
    deliv = src.deliverable.select(F.col("deliverableid").alias("deliverable_id"), F.col("projectid").alias("project_id"))
    hours = (
        src.consultantdeliverable.select(
            F.col("deliverableid").alias("deliverable_id"),
            month_start(lenient_date("date")).alias("month_start_date"),
            "hours",
        )
        .filter(F.col("month_start_date").isNotNull())
        .groupBy("deliverable_id", "month_start_date")
        .agg(F.sum("hours").alias("actual_hours"))
        .join(deliv, "deliverable_id")
        .withColumn("__h", F.lit(True))
    )
    amount = F.col("amount")
    expenses = (
        src.projectexpense.select(
            F.col("projectid").alias("project_id"),
            F.col("deliverableid").alias("deliverable_id"),
            month_start(lenient_date("date")).alias("month_start_date"),
            "amount", "is_billable",
        )
        .filter(F.col("month_start_date").isNotNull())
        .groupBy("project_id", "deliverable_id", "month_start_date")
        .agg(
            F.sum(amount).alias("actual_expenses"),
            F.sum(F.when(F.col("is_billable") == 1, amount).otherwise(F.lit(0))).alias("billable_expenses"),
            F.sum(F.when(F.col("is_billable") == 0, amount).otherwise(F.lit(0))).alias("non_billable_expenses"),
        )
        .join(deliv, ["deliverable_id", "project_id"])
        .withColumn("__e", F.lit(True))
    )
    j = hours.join(expenses, ["deliverable_id", "project_id", "month_start_date"], "full")
    both = F.col("__h").isNotNull() & F.col("__e").isNotNull()

    def side(value: str, present: str, scale: str) -> F.Column:
        v = F.col(value)
        zero = F.lit(0).cast(scale)
        return (
            F.when(both, F.coalesce(v, zero))
            .when(F.col(present).isNotNull(), v)
            .otherwise(zero)
            .cast(scale)
        )

    return j.select(
        "deliverable_id", "project_id", "month_start_date",
        side("actual_hours", "__h", "decimal(18,2)").alias("actual_hours"),
        side("actual_expenses", "__e", "decimal(25,2)").alias("actual_expenses"),
        side("billable_expenses", "__e", "decimal(25,2)").alias("billable_expenses"),
        side("non_billable_expenses", "__e", "decimal(25,2)").alias("non_billable_expenses"),
    )


def fact_project_delivery_snapshot(src: Sources, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """Deliverable-month burn-down and lateness over the delivery dimensions.

    Rows need the deliverable, its project, the project's client and business
    unit and the month to exist in their dimensions. Hours to date is a
    running sum per deliverable, so the window is partitioned by deliverable.
    """
    dims = dict(dims or {})
    builders = {
        "dim_deliverable": dim_deliverable, "dim_project": dim_project, "dim_client": dim_client,
        "dim_business_unit": dim_business_unit, "dim_date": dim_date,
    }
    for name, build in builders.items():
        if name not in dims:
            dims[name] = build(src)
    d_deliv, d_proj, d_client = dims["dim_deliverable"], dims["dim_project"], dims["dim_client"]
    d_bu, d_date = dims["dim_business_unit"], dims["dim_date"]

    act = deliverable_monthly_activity(src)
    rows = (
        act.join(
            d_deliv.select(
                "deliverable_id", "deliverable_key", "planned_hours",
                F.col("deliverable_progress").alias("progress"),
                "deliverable_status", "due_date", "submission_date",
            ),
            "deliverable_id",
        )
        .join(d_proj.select("project_id", "project_key", "client_id", "business_unit_id"), "project_id")
        .join(d_client.select("client_id", "client_key"), "client_id")
        .join(d_bu.select("business_unit_id", "business_unit_key"), "business_unit_id")
        .join(d_date.select("month_start_date", "date_key"), "month_start_date")
    )
    w = Window.partitionBy("deliverable_id").orderBy("month_start_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    due = lenient_date("due_date")
    sub = lenient_date("submission_date")
    e = F.last_day("month_start_date")
    hours_to_date = F.sum("actual_hours").over(w)
    remaining = F.when(
        F.col("planned_hours").isNotNull() & hours_to_date.isNotNull(),
        F.greatest(F.col("planned_hours") - hours_to_date, F.lit(0)),
    )
    delayed = (sub > due) | (sub.isNull() & (e > due) & (F.col("deliverable_status") != "Completed"))
    rows = rows.select(
        "project_key", "deliverable_key", "client_key", "business_unit_key", "date_key",
        "project_id", "deliverable_id", "month_start_date", "planned_hours", "actual_hours",
        "actual_expenses", "billable_expenses", "non_billable_expenses", "progress",
        remaining.cast("decimal(18,2)").alias("forecast_hours_remaining"),
        F.datediff(F.coalesce(sub, e), due).alias("schedule_variance_days"),
        F.when(delayed, F.lit(1)).otherwise(F.lit(0)).alias("is_delayed"),
    )
    return with_sequence_key(
        rows, "project_delivery_snapshot_key", ["project_id", "deliverable_id", "month_start_date"],
    )


def delivery_tables(src: Sources) -> dict[str, DataFrame]:
    dims = {
        "dim_business_unit": dim_business_unit(src),
        "dim_client": dim_client(src),
        "dim_project": dim_project(src),
        "dim_deliverable": dim_deliverable(src),
        "dim_date": dim_date(src),
    }
    dims["fact_project_delivery_snapshot"] = fact_project_delivery_snapshot(src, dims)
    return dims
