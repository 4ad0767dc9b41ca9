"""Analyst reports over the marts and raw tables.

Each report is a declarative aggregate over a mart; "latest row" reports use
``max(struct(...))`` so that no group is gathered into one task, and top-k
reports use a ranked window that Spark turns into a per-partition group
limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import exact_quotient, lenient_date
from ledgerloom.operators.quality import reconcile
from ledgerloom.operators.temporal import interval_join
from ledgerloom.plans import finance as fin
from ledgerloom.plans.staging import Staging

DEFAULT_YEAR = 2024


def billable_expense_by_category_source(st: Staging, year: int = DEFAULT_YEAR) -> DataFrame:
    """Billable expenses of one year by category, straight from the raw expense table.

    NULL categories form their own group; amounts are rounded half up to cents.
    """
    raw = st.src.projectexpense
    d = lenient_date("date")
    rows = raw.filter((F.col("is_billable") == 1) & (F.year(d) == year))
    return (
        rows.groupBy(F.col("category").alias("category_name"))
        .agg(
            F.count(F.lit(1)).alias("expense_count"),
            F.round(F.sum("amount"), 2).cast("decimal(25,2)").alias("total_amount"),
        )
        .orderBy(F.col("total_amount").desc_nulls_last())
    )


def billable_expense_by_category_mart(
    st: Staging, fact_expense: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The same question through the finance star: fact, category and calendar.

    Rows without a category or dated outside the calendar drop out. The
    calendar is filtered to one year (at most 366 rows) before it is broadcast.
    """
    cal = fin.fin_dim_date(st.spark).filter(F.col("calendar_year") == year).select("date_key")
    cats = fin.dim_expense_category(st)
    rows = (
        fact_expense.filter(F.col("is_billable"))
        .join(F.broadcast(cal), "date_key")
        .join(cats, "category_key")
    )
    return (
        rows.groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("expense_count"),
            F.round(F.sum("expense_amount"), 2).cast("decimal(25,2)").alias("total_amount"),
        )
        .orderBy(F.col("total_amount").desc_nulls_last())
    )


def reconcile_source_mart(source: DataFrame, mart: DataFrame) -> DataFrame:
    """Category-by-category comparison of the raw and star answers."""
    r = reconcile(
        source.select("category_name", F.col("expense_count").alias("count"), F.col("total_amount").alias("amount")),
        mart.select("category_name", F.col("expense_count").alias("count"), F.col("total_amount").alias("amount")),
        keys=["category_name"],
        measures=["count", "amount"],
        left_prefix="source_",
        right_prefix="mart_",
    )
    return r.select(
        "category_name", "source_count", "mart_count", "source_amount", "mart_amount", "matches"
    )


def reconcile_expense_rows(st: Staging, fact_expense: DataFrame) -> DataFrame:
    """Raw to staging to fact row counts for expenses, with bad-date rows accounted for.

    The three inputs are stacked and counted in one global aggregate.
    """
    zero = F.lit(0).cast("long")
    raw = st.src.projectexpense.select(
        F.lit(1).cast("long").alias("source_rows"),
        lenient_date("date").isNull().cast("long").alias("bad_date_rows"),
        zero.alias("staged_rows"), zero.alias("fact_rows"),
    )
    staged = st.expenses.select(zero.alias("source_rows"), zero.alias("bad_date_rows"),
                                F.lit(1).cast("long").alias("staged_rows"), zero.alias("fact_rows"))
    fact = fact_expense.select(zero.alias("source_rows"), zero.alias("bad_date_rows"),
                               zero.alias("staged_rows"), F.lit(1).cast("long").alias("fact_rows"))
    counts = raw.unionByName(staged).unionByName(fact).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ["source_rows", "bad_date_rows", "staged_rows", "fact_rows"]]
    )
    return counts.select(
        "source_rows", "bad_date_rows", "staged_rows", "fact_rows",
        ((F.col("source_rows") == F.col("staged_rows") + F.col("bad_date_rows"))
         & (F.col("staged_rows") == F.col("fact_rows"))).alias("matches"),
    )


# ------------------------------------------------------ financial snapshot reports


def _snapshot_ids(dim_project: DataFrame) -> DataFrame:
    return dim_project.select("project_key", "project_id")


def monthly_revenue_by_unit(snapshot: DataFrame, st: Staging) -> DataFrame:
    """Recognized revenue per business unit and month over the snapshot's spine months."""
    units = fin.fin_dim_businessunit(st)
    per_key = snapshot.groupBy("business_unit_key", "month_key").agg(
        F.sum("revenue_recognized").cast("decimal(38,4)").alias("revenue_recognized"),
        F.count_distinct("project_key").alias("projects"),
    )
    return per_key.join(units, "business_unit_key", "left").select(
        "business_unit_key", "business_unit_id", "bu_name", "month_key", "revenue_recognized", "projects"
    )


def ytd_margin_by_project_type(snapshot: DataFrame, dim_project: DataFrame, st: Staging) -> DataFrame:
    """Revenue, cost and margin per project type and calendar year of the snapshot."""
    types = _snapshot_ids(dim_project).join(st.project.select("project_id", "project_type"), "project_id", "left")
    rows = snapshot.join(types.select("project_key", "project_type"), "project_key", "left")
    agg = rows.groupBy("project_type", (F.col("month_key") / 10000).cast("int").alias("calendar_year")).agg(
        F.sum("revenue_recognized").cast("decimal(38,4)").alias("revenue"),
        F.sum("total_cost").cast("decimal(38,8)").alias("cost"),
        F.count_distinct("project_key").alias("projects"),
    )
    margin = F.when(
        F.col("revenue") != 0,
        (F.col("revenue").cast("decimal(30,4)") - F.col("cost").cast("decimal(30,8)")).cast("double")
        / F.col("revenue").cast("double") * F.lit(100.0),
    )
    return agg.select("project_type", "calendar_year", "revenue", "cost", margin.alias("margin_pct"), "projects")


def ytd_labor_cost(rows_with_ids: DataFrame) -> DataFrame:
    """Labor cost and hours per calendar year over the snapshot's project-months.

    ``rows_with_ids`` is the financial snapshot with the month's
    ``total_hours`` still attached (absent months carry NULL hours).
    """
    return rows_with_ids.groupBy((F.col("year_month_int") / 100).cast("int").alias("calendar_year")).agg(
        F.sum("labor_cost").cast("decimal(38,8)").alias("labor_cost"),
        F.sum("total_hours").cast("decimal(18,2)").alias("total_hours"),
    )


def project_profitability_latest(snapshot: DataFrame) -> DataFrame:
    """Each project's position in its last snapshot month (taken, never summed)."""
    fields = ["month_key", "contract_value", "cumulative_revenue", "cumulative_cost",
              "forecast_remaining_cost", "expected_profit", "profit_margin_pct", "progress_pct"]
    best = F.max(F.struct(*[F.col(f) for f in fields])).alias("b")
    return snapshot.groupBy("project_key").agg(best).select("project_key", *[F.col(f"b.{f}").alias(f) for f in fields])


def hours_based_cost_forecast(rows_with_ids: DataFrame, st: Staging) -> DataFrame:
    """Remaining planned hours times the average cost per hour to date, per snapshot row.

    ``rows_with_ids`` is the financial snapshot with ``project_id`` and the
    month's ``total_hours`` still attached.
    """
    planned = st.project.select("project_id", "planned_hours")
    rows = rows_with_ids.select("project_key", "project_id", "month_key", "labor_cost", "total_hours").join(
        planned, "project_id", "left"
    )
    w = Window.partitionBy("project_key").orderBy("month_key")
    rows = rows.withColumns(
        {
            "cumulative_hours": F.sum(F.coalesce(F.col("total_hours"), F.lit(0).cast("decimal(18,2)"))).over(w)
            .cast("decimal(28,2)"),
            "cumulative_labor_cost": F.sum("labor_cost").over(w).cast("decimal(38,8)"),
        }
    )
    rate = F.when(
        F.col("cumulative_hours") != 0,
        F.col("cumulative_labor_cost").cast("double") / F.col("cumulative_hours").cast("double"),
    )
    rows = rows.withColumn("avg_cost_rate", rate)
    forecast = (F.col("planned_hours").cast("double") - F.col("cumulative_hours").cast("double")) * F.col("avg_cost_rate")
    return rows.select(
        "project_key", "month_key", "cumulative_hours", "cumulative_labor_cost", "avg_cost_rate",
        forecast.alias("forecast_remaining_cost_hours"),
    )


def client_revenue_top(monthly_revenue: DataFrame, st: Staging, top: int = 10) -> DataFrame:
    """The ``top`` clients by recognized revenue in each calendar year.

    Ranked with ``row_number`` and a rank filter, which Spark plans as a group
    limit applied before the shuffle, so only the leading clients of each map
    partition move.
    """
    rows = monthly_revenue.join(
        st.project.filter(F.col("client_id").isNotNull()).select("project_id", "client_id"), "project_id"
    )
    per_client = rows.groupBy((F.col("year_month_int") / 100).cast("int").alias("calendar_year"), "client_id").agg(
        F.sum("revenue_recognized").cast("decimal(38,4)").alias("revenue")
    )
    w = Window.partitionBy("calendar_year").orderBy(F.col("revenue").desc_nulls_last(), F.col("client_id").asc())
    ranked = per_client.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    names = st.client.select("client_id", "client_name")
    return ranked.join(names, "client_id", "left").select("calendar_year", "rank", "client_id", "client_name", "revenue")


# ------------------------------------------------------------- labor leakage


def tm_revenue_leakage(by_title: DataFrame, st: Staging) -> DataFrame:
    """Time-and-material hours that earn nothing: no title period, or no rate for the title."""
    tm = st.project.filter(F.col("project_type") == fin.TIME_AND_MATERIAL).select("project_id")
    rated = st.billing_rates.select("project_id", "title_id").dropDuplicates().withColumn("rated", F.lit(True))
    rows = by_title.join(tm, "project_id").join(rated, ["project_id", "title_id"], "left")
    no_title = ~F.col("has_period")
    no_rate = F.col("has_period") & F.col("rated").isNull()
    zero = F.lit(0).cast("decimal(18,2)")
    agg = rows.groupBy("project_id", "year_month_int").agg(
        F.sum(F.when(no_title, F.col("hours")).otherwise(zero)).cast("decimal(18,2)").alias("hours_without_title"),
        F.sum(F.when(no_rate, F.col("hours")).otherwise(zero)).cast("decimal(18,2)").alias("hours_without_rate"),
        F.sum(F.when(no_title | no_rate, F.col("entries")).otherwise(F.lit(0))).alias("__unrated"),
    )
    return agg.filter(F.col("__unrated") > 0).drop("__unrated")


def uncosted_labor_hours(by_title: DataFrame) -> DataFrame:
    """Hours logged while the consultant had no cost rate, per project and month."""
    return (
        by_title.filter(~F.col("costed"))
        .groupBy("project_id", "year_month_int")
        .agg(
            F.sum("hours").cast("decimal(18,2)").alias("uncosted_hours"),
            F.sum("entries").cast("long").alias("uncosted_entries"),
        )
    )


# ---------------------------------------------------------- payroll reports


def payroll_vs_salary(st: Staging) -> DataFrame:
    """Monthly pay against one twelfth of the annual salary in force at month-end."""
    paid = st.payroll.groupBy("consultant_id", "year_month_int").agg(
        F.sum("amount").cast("decimal(25,2)").alias("paid"),
        F.max("payment_date").alias("__any_day"),
    ).withColumn("__month_end", F.last_day("__any_day"))
    rates = fin.int_consultant_cost_rate(st).select("consultant_id", "valid_from", "valid_to", "salary")
    j = interval_join(paid, rates, ["consultant_id"], "__month_end", "valid_from", "valid_to", how="left")
    best = F.max(F.struct(F.col("valid_from"), F.col("salary"))).alias("b")
    per = j.groupBy("consultant_id", "year_month_int", "paid").agg(best)
    expected = F.round(exact_quotient("b.salary", 12), 2).cast("decimal(15,2)")
    return per.select(
        "consultant_id", "year_month_int", "paid", expected.alias("expected"),
    ).withColumn("difference", (F.col("paid") - F.col("expected")).cast("decimal(26,2)"))


def payroll_cost_rate(st: Staging) -> DataFrame:
    """Month's pay divided by the consultant's logged hours that month."""
    pay = st.payroll.groupBy("consultant_id", "year_month_int").agg(
        F.sum("amount").cast("decimal(25,2)").alias("payroll_amount")
    )
    hours = st.time_entries.groupBy("consultant_id", "year_month_int").agg(
        F.sum("hours_worked").cast("decimal(18,2)").alias("hours")
    )
    j = pay.join(
        hours.withColumnsRenamed({"consultant_id": "__c", "year_month_int": "__m"}),
        F.col("consultant_id").eqNullSafe(F.col("__c")) & F.col("year_month_int").eqNullSafe(F.col("__m")),
        "full",
    )
    rate = F.when(
        F.col("payroll_amount").isNotNull() & (F.col("hours") > 0),
        F.col("payroll_amount").cast("double") / F.col("hours").cast("double"),
    )
    return j.select(
        F.coalesce("consultant_id", "__c").alias("consultant_id"),
        F.coalesce("year_month_int", "__m").alias("year_month_int"),
        "payroll_amount", "hours", rate.alias("payroll_cost_rate"),
    )


# ------------------------------------------------------- delivery reports


def late_deliverables_current(delivery_fact: DataFrame) -> DataFrame:
    """Deliverables whose latest snapshot month is flagged delayed."""
    fields = ["month_start_date", "is_delayed", "schedule_variance_days", "project_id", "planned_hours"]
    per = delivery_fact.groupBy("deliverable_id").agg(
        F.max(F.struct(*[F.col(f) for f in fields])).alias("b"),
        F.sum("actual_hours").cast("decimal(28,2)").alias("actual_hours_to_date"),
    )
    return per.filter(F.col("b.is_delayed") == 1).select(
        "deliverable_id",
        F.col("b.project_id").alias("project_id"),
        F.col("b.month_start_date").alias("month_start_date"),
        F.col("b.schedule_variance_days").alias("schedule_variance_days"),
        "actual_hours_to_date",
        F.col("b.planned_hours").alias("planned_hours"),
    )


def deliverable_schedule_summary(st: Staging, as_of: dt.date = fin.DEFAULT_AS_OF) -> DataFrame:
    """Per project: deliverables submitted late, on time, open past due, or undated."""
    d = st.src.deliverable.select(
        F.col("projectid").alias("project_id"),
        lenient_date("due_date").alias("due"),
        lenient_date("submission_date").alias("sub"),
        "status",
    )
    late = F.col("sub") > F.col("due")
    on_time = F.col("sub") <= F.col("due")
    open_overdue = F.col("sub").isNull() & (F.col("due") < F.lit(as_of)) & ~F.col("status").eqNullSafe("Completed")
    return d.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("deliverables"),
        F.count_if(late).alias("late"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(open_overdue).alias("open_overdue"),
        F.count_if(F.col("due").isNull()).alias("undated"),
        F.avg(F.when(late, F.datediff("sub", "due"))).cast("double").alias("avg_days_late"),
    )


def fixed_price_backlog(st: Staging, as_of: dt.date = fin.DEFAULT_AS_OF) -> DataFrame:
    """Per fixed-price project: contract value, invoiced to date, and the backlog still to bill.

    Deliverable prices invoiced on or before ``as_of`` count as billed; priced
    deliverables not yet invoiced by then are counted as open.
    """
    d = st.deliverable.filter(F.col("price").isNotNull())
    billed = F.col("invoiced_date").isNotNull() & (F.col("invoiced_date") <= F.lit(as_of))
    per = d.groupBy("project_id").agg(
        F.sum(F.when(billed, F.col("price"))).alias("invoiced"),
        F.count_if(~billed).alias("open"),
    )
    fixed = st.project.filter(F.col("project_type") == fin.FIXED).select("project_id", "contract_value")
    j = fixed.join(per, "project_id", "left")
    invoiced = F.coalesce(F.col("invoiced"), F.lit(0)).cast("decimal(25,2)")
    return j.select(
        "project_id", "contract_value",
        invoiced.alias("invoiced_to_date"),
        (F.col("contract_value") - invoiced).cast("decimal(26,2)").alias("backlog"),
        F.coalesce(F.col("open"), F.lit(0)).cast("long").alias("uninvoiced_deliverables"),
    )


def invoice_lag_by_project(st: Staging) -> DataFrame:
    """Days from submission to invoice per project, over deliverables with both dates valid."""
    d = st.deliverable.filter(F.col("submission_date").isNotNull() & F.col("invoiced_date").isNotNull())
    lag = F.datediff("invoiced_date", "submission_date")
    return d.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("invoiced_deliverables"),
        F.avg(lag).cast("double").alias("avg_days_to_invoice"),
        F.max(lag).cast("int").alias("max_days_to_invoice"),
    )


def deliverable_estimate_accuracy(st: Staging) -> DataFrame:
    """How well planned hours predicted the work, per project, over submitted deliverables.

    A deliverable counts once its submission date is valid. Its actual hours are
    the hours of its time entries with a valid work date (repeated entries count
    again, as in the labor fact); a deliverable without entries has 0. It runs
    over when its planned hours are known and fewer than its actual hours. The
    ratio is actual over planned hours and is NULL when no planned hours are
    known or they sum to 0.

    Entries are reduced to one row per deliverable first (a map-side partial
    aggregate, so a hot deliverable costs one row per task), then joined to the
    deliverables, which are far fewer.
    """
    logged = st.time_entries.groupBy("deliverable_id").agg(F.sum("hours_worked").alias("logged"))
    done = st.deliverable.filter(F.col("submission_date").isNotNull()).select(
        "deliverable_id", "project_id", "planned_hours"
    )
    rows = done.join(logged, "deliverable_id", "left").withColumn(
        "actual", F.coalesce(F.col("logged"), F.lit(0)).cast("decimal(28,2)")
    )
    over = F.col("planned_hours").isNotNull() & (F.col("actual") > F.col("planned_hours"))
    per = rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("submitted_deliverables"),
        F.sum("planned_hours").cast("decimal(28,2)").alias("planned_hours"),
        F.sum("actual").cast("decimal(38,2)").alias("actual_hours"),
        F.sum(over.cast("int")).cast("long").alias("overrun_deliverables"),
    )
    ratio = F.when(
        F.col("planned_hours") != 0, F.col("actual_hours").cast("double") / F.col("planned_hours").cast("double")
    )
    return per.select(
        "project_id", "submitted_deliverables", "planned_hours", "actual_hours",
        (F.col("actual_hours") - F.coalesce(F.col("planned_hours"), F.lit(0))).cast("decimal(38,2)")
        .alias("hours_variance"),
        "overrun_deliverables", ratio.alias("actual_to_planned_ratio"),
    )


# ---------------------------------------------------------------- HR reports


def utilization_by_unit_month(hr_fact: DataFrame) -> DataFrame:
    """Headcount, hours and utilization per business unit and month of the HR fact."""
    agg = hr_fact.groupBy("business_unit_key", "month_start_date").agg(
        F.sum("headcount_flag").cast("long").alias("headcount"),
        F.sum("billable_hours").cast("decimal(28,2)").alias("billable_hours"),
        F.sum("non_billable_hours").cast("decimal(28,2)").alias("non_billable_hours"),
        F.sum("payroll_amount").cast("decimal(35,2)").alias("payroll_amount"),
    )
    util = F.when(
        F.col("headcount") != 0,
        F.col("billable_hours").cast("double") / (F.lit(160.0) * F.col("headcount").cast("double")),
    )
    return agg.select("business_unit_key", "month_start_date", "headcount", "billable_hours",
                      "non_billable_hours", util.alias("utilization_rate"), "payroll_amount")


def bench_by_unit_month(hr_fact: DataFrame) -> DataFrame:
    """Consultants on the books but without billable work, per business unit and month.

    A consultant is employed in a month when the HR fact counts them in
    headcount, and on the bench when they are employed but logged no billable
    hours that month. The HR fact repeats a consultant-month for each extra
    promotion, so rows are first reduced to one per consultant and month; both
    steps aggregate map-side before they shuffle.
    """
    per_consultant = (
        hr_fact.filter(F.col("headcount_flag") == 1)
        .groupBy("business_unit_key", "month_start_date", "consultant_id")
        .agg(F.max("billable_hours").alias("billable_hours"))
    )
    idle = F.coalesce(F.col("billable_hours"), F.lit(0)) == 0
    agg = per_consultant.groupBy("business_unit_key", "month_start_date").agg(
        F.count(F.lit(1)).alias("employed_consultants"),
        F.sum(idle.cast("int")).cast("long").alias("bench_consultants"),
    )
    return agg.select(
        "business_unit_key", "month_start_date", "employed_consultants", "bench_consultants",
        (F.col("bench_consultants").cast("double") / F.col("employed_consultants").cast("double")).alias("bench_rate"),
    )
