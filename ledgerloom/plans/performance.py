"""How projects and business units perform: earned value, profit after overhead, late changes and capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerloom.functions import month_number
from ledgerloom.operators.allocation import allocate
from ledgerloom.operators.temporal import latest_per_group
from ledgerloom.plans import finance
from ledgerloom.plans.finance import dec
from ledgerloom.plans.hr import AVAILABLE_HOURS_PER_MONTH
from ledgerloom.plans.staging import Staging
from ledgerloom.session import checkpointed
from ledgerloom.sources.store import read_version, write_new

MEASURES = {"revenue_recognized": "decimal(38,4)", "labor_cost": "decimal(38,8)", "expense_cost": "decimal(25,2)"}
_PROJECT_MONTH = ["project_id", "year_month_int"]


# ------------------------------------------------------------- earned value


def monthly_progress(st: Staging) -> DataFrame:
    """How much planned work, in hours, each project got done and had due in each month.

    A month's last report of a deliverable counts until the next month that has one, so
    the sum of these changes up to a month is the work done by its end. Reports need not
    be carried over months without any.
    """
    planned = st.deliverable.where("planned_hours > 0").select("deliverable_id", "project_id", "planned_hours", "due_date")
    reports = st.progress_reports.withColumn("year_month_int", month_number("report_date"))
    last = latest_per_group(reports, ["deliverable_id", "year_month_int"], [F.col("report_date"), F.col("record_id")], ["progress_pct"])
    before = F.lag("progress_pct", 1).over(Window.partitionBy("deliverable_id").orderBy("year_month_int"))
    gains = last.withColumn("gain", F.col("progress_pct") - F.coalesce(before, F.lit(0)))
    none = F.lit(0).cast("decimal(38,4)")
    done = gains.join(planned, "deliverable_id").select(*_PROJECT_MONTH, dec(F.col("planned_hours") * F.col("gain"), 38, 4).alias("done"), none.alias("due"))
    due = planned.where("due_date is not null").select(
        "project_id", month_number("due_date").alias("year_month_int"), none.alias("done"), dec("planned_hours", 38, 4).alias("due"))
    return done.unionByName(due).groupBy(*_PROJECT_MONTH).agg(F.sum("done").alias("done"), F.sum("due").alias("due"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def project_earned_value(st: Staging, snapshot_rows: DataFrame) -> DataFrame:
    """Work done and work due of each budgeted project at each month-end, priced at budget, against its cost to date.

    ``snapshot_rows`` is the monthly profit and loss with project ids. Deliverables count
    by their planned hours; a project without any planned hours has no earned or planned value.
    """
    budgets = st.project.where("estimated_budget is not null").select("project_id", "estimated_budget")
    months = snapshot_rows.select(*_PROJECT_MONTH, "month_key", "cumulative_cost").join(budgets, "project_id")
    changes = monthly_progress(st).select(*_PROJECT_MONTH, "done", "due")
    so_far = Window.partitionBy("project_id").orderBy("year_month_int")
    rows = months.unionByName(changes, allowMissingColumns=True).withColumns(
        {"done": F.coalesce(F.sum("done").over(so_far), F.lit(0)), "due": F.coalesce(F.sum("due").over(so_far), F.lit(0))}).where("month_key is not null")
    planned = st.deliverable.where("planned_hours > 0").groupBy("project_id").agg(F.sum("planned_hours").cast("double").alias("planned"))
    budget, cost = F.col("estimated_budget").cast("double"), F.col("cumulative_cost").cast("double")
    rows = rows.join(planned, "project_id", "left").withColumns({
        "earned_value": budget * (F.col("done").cast("double") / F.col("planned")) / 100,
        "planned_value": budget * (F.col("due").cast("double") / F.col("planned")),
    })
    return rows.select(
        "project_id", "month_key", "earned_value", "planned_value", F.col("cumulative_cost").alias("actual_cost"),
        _ratio(F.col("earned_value"), cost).alias("cost_index"), _ratio(F.col("earned_value"), F.col("planned_value")).alias("schedule_index"))


# ------------------------------------------- the months' amounts and overhead


def monthly_amounts(st: Staging, by_title: DataFrame | None = None) -> DataFrame:
    """Revenue, labor cost, expenses and hours of each project and month that has any; absent ones are 0."""
    by_title = finance.labor_by_title(st) if by_title is None else by_title
    parts = [finance.int_project_monthly_revenue(st, by_title), finance.int_project_monthly_labor(st, by_title),
             finance.int_project_monthly_expense(st).drop("billable_expense_amount")]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = {**MEASURES, "total_hours": "decimal(18,2)"}
    return stacked.groupBy(*_PROJECT_MONTH).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m) for m, kind in sums.items()])


def business_unit_overhead(st: Staging) -> DataFrame:
    """Profit of each project and month after its share of its business unit's indirect costs.

    A unit's costs of a month are shared out by the hours that its projects logged in
    it, to the cent. What no project can carry stays in a row without project: costs of
    months in which the unit logged no hours, and postings without a valid unit or month.
    So ``overhead`` adds up to all indirect costs, by unit and month.
    """
    keys = ["business_unit_id", "year_month_int"]
    costs = checkpointed(st.indirect_costs.groupBy(*keys).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("overhead")))
    units = st.project.select("project_id", "business_unit_id")
    projects = checkpointed(monthly_amounts(st).join(units, "project_id", "left"))
    shared = allocate(projects, costs, keys, "overhead", "total_hours", ["project_id"], "overhead")
    carrying = projects.where("total_hours > 0").select(*keys).distinct()
    left = costs.where("overhead <> 0").join(carrying, keys, "left_anti")
    rows = shared.unionByName(left, allowMissingColumns=True)
    amount = {m: F.coalesce(m, F.lit(0)).cast(kind) for m, kind in MEASURES.items()}
    direct = dec(amount["labor_cost"], 28, 8) + amount["expense_cost"]
    return rows.select(
        *keys, "project_id", F.coalesce("total_hours", F.lit(0)).cast("decimal(18,2)").alias("total_hours"),
        amount["revenue_recognized"].alias("revenue_recognized"), direct.cast("decimal(38,8)").alias("direct_cost"), "overhead",
        (dec(amount["revenue_recognized"], 28, 4) - direct - F.col("overhead")).cast("decimal(38,8)").alias("profit_after_overhead"))


# ---------------------------------------------------------- reconciliation


class AmountsDisagree(ValueError):
    """The snapshot and what it leaves out don't add up to the monthly tables."""


def _sums(of: str = "") -> list[Column]:
    return [F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(of + m) for m, kind in MEASURES.items()]


def reconcile_financial_snapshot(st: Staging, dim_project: DataFrame, folder: str, as_of: dt.date = finance.DEFAULT_AS_OF) -> DataFrame:
    """Every monthly amount that the financial snapshot leaves out, with the reason; stored in ``folder``.

    The totals of the monthly tables and of the rows left out are measured while these
    are written. Fails if they differ by anything else than the snapshot's own totals.
    """
    by_title = checkpointed(finance.labor_by_title(st))  # both sides start from the same reduced entries
    every, left = Observation(), Observation()
    months = monthly_amounts(st, by_title).drop("total_hours").observe(every, *_sums())
    spine = finance.project_month_spine(st, dim_project, as_of).select(*_PROJECT_MONTH)
    known = st.project.select("project_id", F.lit(True).alias("known"), month_number(F.coalesce("actual_start_date", "planned_start_date")).alias("first_month"))
    reason = (
        F.when(F.col("known").isNull(), "unknown project")
        .when(F.col("first_month").isNull(), "no start date")
        .when(F.col("year_month_int") < F.col("first_month"), "before start")
        .otherwise("after last month")
    )
    rows = months.join(spine, _PROJECT_MONTH, "left_anti").join(known, "project_id", "left")
    version = write_new(rows.select(*_PROJECT_MONTH, *MEASURES, reason.alias("reason")).observe(left, *_sums()), folder)
    kept = finance.fact_project_financial_snapshot(st, dim_project, as_of, by_title).agg(*_sums()).first()
    wrong = [m for m in MEASURES if every.get[m] != left.get[m] + kept[m]]
    if wrong:
        raise AmountsDisagree("; ".join(f"{m}: {every.get[m]} in all, {left.get[m]} left out, {kept[m]} in the snapshot" for m in wrong))
    return read_version(st.spark, version)


# ------------------------------------------------- late entries and capacity


def prior_period_labor_adjustments(st: Staging) -> DataFrame:
    """Hours and cost of time entries that arrived in a later month than they were worked in, by both months."""
    arrival = month_number("last_update_ts")
    late = st.time_entries.where(arrival > F.col("year_month_int")).withColumn("arrival_month_int", arrival)
    priced = finance.priced_time_entries(st, late)
    keys = ["year_month_int", "arrival_month_int"]
    summed = priced.groupBy("deliverable_id", *keys).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("hours_worked").alias("hours"), F.sum(F.col("hours_worked") * F.col("hourly_cost_rate")).alias("labor_cost"))
    return summed.join(st.deliverable.select("deliverable_id", "project_id"), "deliverable_id").groupBy("project_id", *keys).agg(
        F.sum("entries").alias("entries"), dec(F.sum("hours"), 18, 2).alias("hours"), dec(F.sum("labor_cost"), 38, 8).alias("labor_cost"))


def unit_capacity_outlook(st: Staging, consultants: DataFrame) -> DataFrame:
    """How many months of work each business unit has left, by the planned hours still open and its active staff.

    ``consultants`` is the HR dimension. Open deliverables of unknown projects and staff
    without a unit belong to a unit of their own, NULL.
    """
    spent = st.time_entries.groupBy("deliverable_id").agg(F.sum("hours_worked").alias("spent"))
    opened = st.deliverable.where("submission_date is null and not (deliverable_status <=> 'Completed')").select("deliverable_id", "project_id", "planned_hours")
    remaining = F.greatest(F.lit(0), F.col("planned_hours") - F.coalesce("spent", F.lit(0)))
    work = opened.join(spent, "deliverable_id", "left").join(st.project.select("project_id", "business_unit_id"), "project_id", "left").select(
        "business_unit_id", F.lit(1).alias("open"), F.col("planned_hours").isNull().cast("int").alias("unplanned"),
        F.when(F.col("planned_hours").isNotNull(), remaining).cast("decimal(18,2)").alias("hours"), F.lit(0).alias("staff"))
    staff = consultants.where("hire_date is not null and employment_status = 'Active'").select(
        "business_unit_id", F.lit(0).alias("open"), F.lit(0).alias("unplanned"), F.lit(None).cast("decimal(18,2)").alias("hours"), F.lit(1).alias("staff"))
    units = work.unionByName(staff).groupBy("business_unit_id").agg(
        F.sum("open").alias("open_deliverables"), F.sum("unplanned").alias("unplanned_deliverables"),
        dec(F.coalesce(F.sum("hours"), F.lit(0)), 28, 2).alias("remaining_hours"), F.sum("staff").alias("consultants"))
    capacity = (F.col("consultants") * AVAILABLE_HOURS_PER_MONTH).cast("long")
    return units.withColumn("monthly_capacity_hours", capacity).withColumn(
        "months_of_work", _ratio(F.col("remaining_hours").cast("double"), F.col("monthly_capacity_hours").cast("double")))
