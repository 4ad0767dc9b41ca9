"""The finance star: hash-keyed dimensions and the revenue, cost and profit facts.

Keys are MD5 hashes of natural ids, so facts reach their dimensions without a
lookup where the key is just the hashed id. Project versions come from the
type-2 project history; "current" means the open version.

Time entries are by far the largest input. They are priced once
(``priced_time_entries``) and reduced to project x month x title before any
other join, so the labor cost and the time-and-material revenue both come
from one small aggregate instead of two passes over the entries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import date_key, exact_quotient, hash_key, hash_parts, month_number
from ledgerloom.operators.history import apply_snapshot, version_id
from ledgerloom.operators.temporal import calendar_days, interval_join, month_end_spine
from ledgerloom.plans.staging import SALARIED_EVENTS, Staging

FIXED = "Fixed"
TIME_AND_MATERIAL = "Time and Material"
HOURS_PER_YEAR = 2080
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 5, 3)
FIRST_LOAD_TS = dt.datetime(2026, 1, 1)

# Columns of the project history: the staged project without its two timestamps.
HISTORY_COLUMNS = [
    "project_id", "project_name", "project_type", "client_id", "business_unit_id",
    "contract_value", "estimated_budget", "planned_hours", "planned_start_date",
    "planned_end_date", "project_status", "actual_start_date", "actual_end_date", "progress_pct",
]
# A change in any of these opens a new project version; other columns are not tracked.
TRACKED_COLUMNS = [
    "project_status", "contract_value", "progress_pct", "actual_start_date",
    "actual_end_date", "planned_end_date", "estimated_budget",
]


def dec(c: Column | str, precision: int, scale: int) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(f"decimal({precision},{scale})")


# ---------------------------------------------------------------- dimensions


def fin_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day with date key, parts, names and period-end flags."""
    d = F.col("full_date")
    quarter_end = F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    return calendar_days(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("calendar_month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == quarter_end).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        month_number(d).alias("year_month_int"),
    )


def fin_dim_businessunit(st: Staging) -> DataFrame:
    return st.businessunit.select(
        hash_key("business_unit_id").alias("business_unit_key"), "business_unit_id", "bu_name"
    )


def fin_dim_client(st: Staging) -> DataFrame:
    return st.client.select(
        hash_key("client_id").alias("client_key"),
        "client_id", "client_name", "state", "city", "phone", "email",
    )


def project_load(st: Staging) -> DataFrame:
    """The staged projects as one history load."""
    return st.project.select(*HISTORY_COLUMNS)


def first_load_history(st: Staging, run_ts: dt.datetime = FIRST_LOAD_TS) -> DataFrame:
    """The history after a single load into an empty history: one open version per project."""
    return apply_snapshot(None, project_load(st), "project_id", TRACKED_COLUMNS, run_ts)


def fin_dim_project(history: DataFrame) -> DataFrame:
    """One row per project version; foreign keys are hashes of the natural ids."""
    return history.select(
        F.col("dbt_scd_id").alias("project_key"),
        "project_id", "project_name", "project_type", "project_status",
        hash_key("client_id").alias("client_key"),
        hash_key("business_unit_id").alias("business_unit_key"),
        "client_id", "business_unit_id",
        date_key("planned_start_date").alias("planned_start_date_key"),
        date_key("planned_end_date").alias("planned_end_date_key"),
        date_key("actual_start_date").alias("actual_start_date_key"),
        date_key("actual_end_date").alias("actual_end_date_key"),
        "contract_value", "estimated_budget", "planned_hours", "progress_pct",
        "dbt_valid_from", "dbt_valid_to",
        F.col("dbt_valid_to").isNull().alias("is_current"),
    )


def current_projects(dim_project: DataFrame) -> DataFrame:
    """Open project versions: (project_id, project_key, client_key, business_unit_key)."""
    return dim_project.filter("is_current").select("project_id", "project_key", "client_key", "business_unit_key")


def dim_consultant_title(st: Staging) -> DataFrame:
    return st.title.select(hash_key("title_id").alias("title_key"), "title_id", "title_name", "title_level")


def dim_expense_category(st: Staging) -> DataFrame:
    """Distinct non-NULL category texts among validly dated expenses, exactly as stored."""
    return (
        st.expenses.filter(F.col("category_name").isNotNull())
        .select("category_name").distinct()
        .select(hash_key("category_name").alias("category_key"), "category_name")
    )


def fin_dim_consultant(st: Staging) -> DataFrame:
    """Consultant versions from Hire, Promotion and Raise periods, ended by the first layoff.

    A period that is current in staging and has a layoff ends on the layoff
    date and is 'Terminated'; every other version is 'Active'. Consultants or
    titles missing from their dimensions drop out.
    """
    hist = st.title_history
    periods = hist.filter(F.col("event_type").isin(SALARIED_EVENTS))
    layoffs = (
        hist.filter(F.col("event_type") == "Layoff")
        .groupBy("consultant_id").agg(F.min("start_date").alias("termination_date"))
    )
    consultants = st.consultant.select(
        "consultant_id", "first_name", "last_name", "email", "business_unit_id", "hire_year"
    )
    titles = st.title.select("title_id", "title_name", "title_level")
    j = (
        periods.join(consultants, "consultant_id")
        .join(titles, "title_id")
        .join(layoffs, "consultant_id", "left")
    )
    terminated = F.col("is_current") & F.col("termination_date").isNotNull()
    return j.select(
        _version_key("start_date").alias("consultant_key"),
        "consultant_id", "first_name", "last_name", "email",
        hash_key("business_unit_id").alias("business_unit_key"),
        "hire_year",
        hash_key("title_id").alias("current_title_key"),
        "title_id",
        F.col("title_name").alias("current_title_name"),
        F.col("title_level").alias("current_title_level"),
        F.col("salary").alias("current_salary"),
        F.col("start_date").alias("dbt_valid_from"),
        F.when(terminated, F.col("termination_date")).otherwise(F.col("end_date")).alias("dbt_valid_to"),
        F.when(terminated, F.lit("Terminated")).otherwise(F.lit("Active")).alias("employment_status"),
        "termination_date",
        (F.col("is_current") & F.col("termination_date").isNull()).alias("is_current"),
    )


def fin_dim_deliverable(st: Staging, dim_project: DataFrame) -> DataFrame:
    """Deliverables pointing at the current version of their project."""
    cur = current_projects(dim_project).select("project_id", "project_key")
    d = st.deliverable.join(cur, "project_id", "left")
    return d.select(
        hash_key("deliverable_id").alias("deliverable_key"),
        "deliverable_id", "project_key", "project_id", "deliverable_name",
        date_key("planned_start_date").alias("planned_start_date_key"),
        date_key("due_date").alias("due_date_key"),
        date_key("actual_start_date").alias("actual_start_date_key"),
        date_key("submission_date").alias("submission_date_key"),
        date_key("invoiced_date").alias("invoiced_date_key"),
        "planned_hours", "price", "deliverable_status", "progress_pct",
    )


# ------------------------------------------------------- monthly intermediates


def int_consultant_cost_rate(st: Staging) -> DataFrame:
    """Hourly cost per salaried title period: salary / 2080, half-up to 6 places."""
    return st.title_history.filter(F.col("event_type").isin(SALARIED_EVENTS)).select(
        "consultant_id", "title_id", "salary",
        F.col("start_date").alias("valid_from"),
        F.col("end_date").alias("valid_to"),
        dec(F.round(exact_quotient("salary", HOURS_PER_YEAR), 6), 21, 6).alias("hourly_cost_rate"),
    )


def priced_time_entries(st: Staging, entries: DataFrame | None = None) -> DataFrame:
    """Staged time entries, all by default, with the cost-rate period holding the work date; outside every period, title and rate are NULL."""
    rates = int_consultant_cost_rate(st).select("consultant_id", "valid_from", "valid_to", "title_id", "hourly_cost_rate")
    entries = st.time_entries if entries is None else entries
    return interval_join(entries, rates, ["consultant_id"], "work_date", "valid_from", "valid_to", how="left")


def labor_by_title(st: Staging) -> DataFrame:
    """Hours, cost and entry count per project, month and title period held.

    This is the reduced time-entry stream every labor figure is derived from.
    Entries are summed per deliverable before they meet their deliverable, so one
    that carries a large share of all entries costs a row for each task and group.
    ``has_period`` tells whether a salaried period held the work date and ``costed``
    whether that period had a rate. Periods of one consultant never overlap (each
    ends the day before the next event), so every entry lands in exactly one group.
    Entries on unknown deliverables drop out.
    """
    held = ["year_month_int", "title_id", "has_period", "costed"]
    priced = priced_time_entries(st).withColumns({"has_period": F.col("valid_from").isNotNull(), "costed": F.col("hourly_cost_rate").isNotNull()})
    summed = priced.groupBy("deliverable_id", *held).agg(
        F.sum("hours_worked").alias("hours"),
        F.sum(F.col("hours_worked") * F.col("hourly_cost_rate")).alias("cost"),
        F.count(F.lit(1)).alias("entries"),
    )
    return summed.join(st.deliverable.select("deliverable_id", "project_id"), "deliverable_id").groupBy("project_id", *held).agg(
        F.sum("hours").alias("hours"), F.sum("cost").alias("cost"), F.sum("entries").alias("entries"))


def int_project_monthly_labor(st: Staging, by_title: DataFrame | None = None) -> DataFrame:
    """Hours and cost per project-month, each entry priced at the rate of its own work date."""
    by_title = labor_by_title(st) if by_title is None else by_title
    return by_title.groupBy("project_id", "year_month_int").agg(
        dec(F.sum("cost"), 38, 8).alias("labor_cost"),
        dec(F.sum("hours"), 18, 2).alias("total_hours"),
    )


def int_project_monthly_expense(st: Staging) -> DataFrame:
    return st.expenses.groupBy("project_id", "year_month_int").agg(
        dec(F.sum("expense_amount"), 25, 2).alias("expense_cost"),
        dec(F.sum(F.when(F.col("is_billable"), F.col("expense_amount")).otherwise(F.lit(0))), 25, 2)
        .alias("billable_expense_amount"),
    )


def _projects_of_type(st: Staging, project_type: str) -> DataFrame:
    return st.project.filter(F.col("project_type") == project_type).select("project_id")


def revenue_fixed_price(st: Staging) -> DataFrame:
    """Deliverable prices of fixed-price projects, recognized in the month invoiced."""
    d = st.deliverable.filter(F.col("price").isNotNull() & F.col("invoiced_date").isNotNull())
    return (
        d.join(_projects_of_type(st, FIXED), "project_id")
        .groupBy("project_id", month_number("invoiced_date").alias("year_month_int"))
        .agg(dec(F.sum("price"), 25, 2).alias("revenue_recognized"))
    )


def revenue_tm_labor(st: Staging, by_title: DataFrame | None = None) -> DataFrame:
    """Time-and-material hours times the project's billing rate for the title held.

    Repeated billing rows count repeatedly, so rates are summed per project and
    title before the join; multiplying summed hours by summed rates equals
    summing every entry x rate pair.
    """
    by_title = labor_by_title(st) if by_title is None else by_title
    rates = st.billing_rates.groupBy("project_id", "title_id").agg(F.sum("billing_rate").alias("rate"))
    tm = by_title.filter(F.col("title_id").isNotNull()).join(_projects_of_type(st, TIME_AND_MATERIAL), "project_id")
    return (
        tm.join(rates, ["project_id", "title_id"])
        .groupBy("project_id", "year_month_int")
        .agg(dec(F.sum(F.col("hours") * F.col("rate")), 38, 4).alias("revenue_recognized"))
    )


def revenue_tm_expense(st: Staging) -> DataFrame:
    """Billable time-and-material expenses passed through at cost in their month."""
    return (
        st.expenses.filter(F.col("is_billable"))
        .join(_projects_of_type(st, TIME_AND_MATERIAL), "project_id")
        .groupBy("project_id", "year_month_int")
        .agg(dec(F.sum("expense_amount"), 25, 2).alias("revenue_recognized"))
    )


def int_project_monthly_revenue(st: Staging, by_title: DataFrame | None = None) -> DataFrame:
    streams = [
        revenue_fixed_price(st),
        revenue_tm_labor(st, by_title),
        revenue_tm_expense(st),
    ]
    stacked = streams[0].select("project_id", "year_month_int", dec("revenue_recognized", 28, 4).alias("r"))
    for s in streams[1:]:
        stacked = stacked.unionByName(s.select("project_id", "year_month_int", dec("revenue_recognized", 28, 4).alias("r")))
    return stacked.groupBy("project_id", "year_month_int").agg(dec(F.sum("r"), 38, 4).alias("revenue_recognized"))


# ----------------------------------------------------------------- the facts


def _project_months(st: Staging, dim_project: DataFrame, as_of: dt.date) -> DataFrame:
    """The staged projects that have a current version, with its keys, once for each month-end that they span."""
    projects = st.project.withColumns({
        "eff_start": F.coalesce("actual_start_date", "planned_start_date"),
        "eff_end": F.coalesce("actual_end_date", "planned_end_date"),
    }).join(current_projects(dim_project), "project_id")
    spine = month_end_spine(projects, "eff_start", "eff_end", as_of, CALENDAR_START, CALENDAR_END)
    return spine.withColumns({"month_key": date_key("month_end"), "year_month_int": month_number("month_end")})


def project_month_spine(st: Staging, dim_project: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per project with a current version and each calendar month-end it spans."""
    return _project_months(st, dim_project, as_of).select("project_id", "project_key", "month_key", "month_end", "year_month_int")


SNAPSHOT_COLUMNS = [
    "month_key", "project_key", "client_key", "business_unit_key", "contract_value",
    "revenue_recognized", "cumulative_revenue", "labor_cost", "expense_cost", "total_cost",
    "cumulative_cost", "forecast_remaining_cost", "expected_total_cost", "expected_profit",
    "profit_margin_pct", "progress_pct",
]


def fact_project_financial_snapshot(st: Staging, dim_project: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                                    by_title: DataFrame | None = None) -> DataFrame:
    """Monthly profit and loss per project with running totals and a budget-based forecast."""
    return financial_snapshot_rows(st, dim_project, as_of, by_title).select(*SNAPSHOT_COLUMNS)


def monthly_labor_figures(st: Staging, by_title: DataFrame | None = None) -> DataFrame:
    """Labor cost, hours and time-and-material labor revenue per project-month, in one aggregate.

    Equal to ``int_project_monthly_labor`` joined with the labor stream of
    ``revenue_tm_labor``, but the reduced time entries are read once.
    """
    by_title = labor_by_title(st) if by_title is None else by_title
    rates = st.billing_rates.groupBy("project_id", "title_id").agg(F.sum("billing_rate").alias("rate"))
    tm = _projects_of_type(st, TIME_AND_MATERIAL).withColumn("is_tm", F.lit(True))
    j = by_title.join(tm, "project_id", "left").join(rates, ["project_id", "title_id"], "left")
    tm_revenue = F.when(F.col("is_tm").isNotNull(), F.col("hours") * F.col("rate"))
    return j.groupBy("project_id", "year_month_int").agg(
        dec(F.sum("cost"), 38, 8).alias("labor_cost"),
        dec(F.sum("hours"), 18, 2).alias("total_hours"),
        dec(F.sum(tm_revenue), 38, 4).alias("tm_labor_revenue"),
    )


def other_monthly_revenue(st: Staging) -> DataFrame:
    """Fixed-price invoices plus time-and-material billable expenses per project-month."""
    a = revenue_fixed_price(st).select("project_id", "year_month_int", dec("revenue_recognized", 25, 2).alias("r"))
    b = revenue_tm_expense(st).select("project_id", "year_month_int", dec("revenue_recognized", 25, 2).alias("r"))
    return a.unionByName(b).groupBy("project_id", "year_month_int").agg(dec(F.sum("r"), 28, 2).alias("other_revenue"))


def financial_snapshot_rows(st: Staging, dim_project: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                            by_title: DataFrame | None = None) -> DataFrame:
    """The snapshot with ``project_id``, ``year_month_int`` and the month's ``total_hours`` attached.

    Every monthly input is reduced to project x month before it meets the
    spine, and the time entries are reduced once for cost, hours and revenue.
    """
    ym = ["project_id", "year_month_int"]
    rows = (
        _project_months(st, dim_project, as_of)
        .join(monthly_labor_figures(st, by_title), ym, "left")
        .join(other_monthly_revenue(st), ym, "left")
        .join(int_project_monthly_expense(st).select(*ym, "expense_cost"), ym, "left")
    )
    rows = rows.withColumn(
        "revenue_recognized",
        dec(F.coalesce("tm_labor_revenue", F.lit(0)), 28, 4) + dec(F.coalesce("other_revenue", F.lit(0)), 28, 2),
    )
    revenue = dec(F.coalesce("revenue_recognized", F.lit(0)), 28, 4)
    labor = dec(F.coalesce("labor_cost", F.lit(0)), 28, 8)
    expense = dec(F.coalesce("expense_cost", F.lit(0)), 25, 2)
    w = Window.partitionBy("project_key").orderBy("month_key")
    rows = rows.select(
        "project_id", "year_month_int", "total_hours",
        "month_key", "project_key", "client_key", "business_unit_key", "contract_value",
        "estimated_budget", "progress_pct", "project_type",
        revenue.alias("revenue_recognized"),
        labor.alias("labor_cost"),
        expense.alias("expense_cost"),
        dec(labor + expense, 30, 8).alias("total_cost"),
    )
    rows = rows.withColumns(
        {
            "cumulative_revenue": dec(F.sum("revenue_recognized").over(w), 28, 4),
            "cumulative_cost": dec(F.sum("total_cost").over(w), 30, 8),
        }
    )
    budget = F.coalesce(F.col("estimated_budget"), F.lit(0))
    forecast = dec(F.greatest(F.lit(0), budget - F.col("cumulative_cost")), 30, 8)
    rows = rows.withColumn("forecast_remaining_cost", forecast)
    rows = rows.withColumn("expected_total_cost", dec(F.col("cumulative_cost") + F.col("forecast_remaining_cost"), 31, 8))
    fixed = (F.col("project_type") == FIXED) & F.col("contract_value").isNotNull()
    basis = dec(F.when(fixed, F.col("contract_value")).otherwise(F.col("cumulative_revenue")), 28, 4)
    margin_base = dec(
        F.when(fixed & (F.col("contract_value") != 0), F.col("contract_value")).otherwise(F.col("cumulative_revenue")), 28, 4
    )
    margin = F.when(
        margin_base != 0,
        (margin_base - F.col("expected_total_cost")).cast("double") / margin_base.cast("double") * F.lit(100.0),
    )
    return rows.select(
        "project_id", "year_month_int", "total_hours",
        "month_key", "project_key", "client_key", "business_unit_key", "contract_value",
        dec("revenue_recognized", 38, 4).alias("revenue_recognized"),
        dec("cumulative_revenue", 38, 4).alias("cumulative_revenue"),
        dec("labor_cost", 38, 8).alias("labor_cost"),
        dec("expense_cost", 25, 2).alias("expense_cost"),
        dec("total_cost", 38, 8).alias("total_cost"),
        dec("cumulative_cost", 38, 8).alias("cumulative_cost"),
        dec("forecast_remaining_cost", 38, 8).alias("forecast_remaining_cost"),
        dec("expected_total_cost", 38, 8).alias("expected_total_cost"),
        dec(basis - F.col("expected_total_cost"), 38, 8).alias("expected_profit"),
        margin.alias("profit_margin_pct"),
        "progress_pct",
    )


def _version_key(start: Column | str) -> Column:
    """Key of the consultant version that starts on a day."""
    return hash_parts("consultant_id", F.date_format(start, "yyyy-MM-dd"))


def fact_labor_cost(st: Staging, dim_project: DataFrame, dim_consultant: DataFrame | None = None, by_year: bool = False) -> DataFrame:
    """Hours per consultant, deliverable and month, costed and billed as of the first work date.

    Entries are dealt out by consultant once, for their sums and both kinds of periods;
    projects meet their deliverables before the entries do. Hashed keys are as long as
    all else in a row, so they are made last. ``by_year`` deals the rows out for storage
    by calendar year before that.
    """
    dim_consultant = fin_dim_consultant(st) if dim_consultant is None else dim_consultant
    groups = st.time_entries.repartition("consultant_id").groupBy("consultant_id", "deliverable_id", "year_month_int", "month_end_date_key").agg(
        F.sum("hours_worked").alias("hours_worked"),
        F.min("work_date").alias("first_work_date"),
    )
    rates = int_consultant_cost_rate(st).select("consultant_id", "valid_from", "valid_to", "title_id", "hourly_cost_rate")
    g = interval_join(groups, rates, ["consultant_id"], "first_work_date", "valid_from", "valid_to", how="left")
    versions = dim_consultant.select("consultant_id", "dbt_valid_from", "dbt_valid_to")
    g = interval_join(g, versions, ["consultant_id"], "first_work_date", "dbt_valid_from", "dbt_valid_to", how="left")
    cur = dim_project.filter("is_current").select("project_id", F.col("dbt_valid_from").alias("project_since"))
    deliv = (
        st.deliverable.select("deliverable_id", "project_id")
        .join(st.project.select("project_id", "project_type"), "project_id")
        .join(cur, "project_id", "left")
    )
    titles = st.title.select("title_id", F.lit(True).alias("known_title"))
    billing = st.billing_rates.select("project_id", "title_id", "billing_rate")
    g = (
        g.join(deliv, "deliverable_id")
        .join(titles, "title_id", "left")
        .join(billing, ["project_id", "title_id"], "left")
    )
    if by_year:
        g = g.withColumn("__year", (F.col("month_end_date_key") / 10000).cast("int")).hint("rebalance", F.col("__year"))
    hours = dec("hours_worked", 12, 2)
    billing_rate = F.when(F.col("project_type") == TIME_AND_MATERIAL, F.col("billing_rate"))
    return g.select(
        F.col("month_end_date_key").alias("month_key"),
        _version_key("dbt_valid_from").alias("consultant_key"), hash_key("deliverable_id").alias("deliverable_key"),
        version_id("project_id", "project_since").alias("project_key"),
        F.when(F.col("known_title"), hash_key("title_id")).alias("title_key"),
        dec("hours_worked", 18, 2).alias("hours_worked"),
        dec("hourly_cost_rate", 21, 6).alias("internal_cost_rate"),
        dec(hours * F.col("hourly_cost_rate"), 38, 8).alias("labor_cost_amount"),
        dec(billing_rate, 8, 2).alias("billing_rate"),
        dec(hours * billing_rate, 38, 4).alias("billing_amount"),
    )


def fact_project_expense(st: Staging, dim_project: DataFrame) -> DataFrame:
    """One row per validly dated expense line with hash and dimension keys.

    Every non-NULL staged category is in ``dim_expense_category`` by
    construction, so its key is the category's hash without a lookup.
    """
    cur = current_projects(dim_project).select("project_id", "project_key")
    known_deliverables = st.deliverable.select("deliverable_id", hash_key("deliverable_id").alias("deliverable_key"))
    e = st.expenses.join(cur, "project_id", "left").join(known_deliverables, "deliverable_id", "left")
    return e.select(
        hash_key("expense_id").alias("expense_key"),
        "expense_id",
        F.col("expense_date_key").alias("date_key"),
        "project_key", "deliverable_key",
        hash_key("category_name").alias("category_key"),
        "expense_amount", "is_billable", "description",
    )


class Finance:
    """The finance star over one staging set and one project history."""

    def __init__(self, st: Staging, history: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF):
        self.st = st
        self.history = first_load_history(st) if history is None else history
        self.as_of = as_of
        self.dim_project = fin_dim_project(self.history)

    def tables(self, by_year: bool = False) -> dict[str, DataFrame]:
        """All tables by name; ``by_year`` has the labor fact dealt out for storage."""
        st, dp = self.st, self.dim_project
        dim_consultant = fin_dim_consultant(st)
        return {
            "fin_dim_date": fin_dim_date(st.spark),
            "fin_dim_businessunit": fin_dim_businessunit(st),
            "fin_dim_client": fin_dim_client(st),
            "fin_dim_project": dp,
            "fin_dim_consultant": dim_consultant,
            "dim_consultant_title": dim_consultant_title(st),
            "dim_expense_category": dim_expense_category(st),
            "fin_dim_deliverable": fin_dim_deliverable(st, dp),
            "fact_labor_cost": fact_labor_cost(st, dp, dim_consultant, by_year),
            "fact_project_expense": fact_project_expense(st, dp),
            "fact_project_financial_snapshot": fact_project_financial_snapshot(st, dp, self.as_of),
        }
