"""The HR star: title and consultant dimensions and the consultant-month fact.

The fact borrows the delivery mart's business-unit and month dimensions, so
its month key is NULL for a month without project activity. Invalid dates are
kept as a NULL month; NULL keys never join, so such rows carry zero measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import div0, lenient_date, month_start
from ledgerloom.operators.keys import Asc, with_sequence_key
from ledgerloom.operators.temporal import interval_join
from ledgerloom.plans.staging import SALARIED_EVENTS, Staging
from ledgerloom.sources import Sources

AVAILABLE_HOURS_PER_MONTH = 160


def dim_title(src: Sources) -> DataFrame:
    t = src.title.select(
        F.col("titleid").alias("title_id"),
        "title_name",
        F.substring("titleid", 2, 1 << 20).try_cast("int").alias("level_rank"),
    )
    return with_sequence_key(t, "title_key", ["title_id"])


def consultant_tenure(src: Sources) -> DataFrame:
    """Per consultant: business unit, first valid hire date and last valid layoff date."""
    ev = src.consultanttitlehistory.select(
        F.col("consultantid").alias("consultant_id"), "event_type", lenient_date("start_date").alias("sd")
    )
    facts = ev.groupBy("consultant_id").agg(
        F.min(F.when(F.col("event_type") == "Hire", F.col("sd"))).alias("hire_date"),
        F.max(F.when(F.col("event_type") == "Layoff", F.col("sd"))).alias("termination_date"),
    )
    c = src.consultant.select(F.col("consultantid").alias("consultant_id"), F.col("businessunitid").alias("business_unit_id"))
    return c.join(facts, "consultant_id", "left")


def attrition_by_unit_year(src: Sources) -> DataFrame:
    """Hires, leavers and year-end headcount per business unit and calendar year.

    Uses the HR consultant dimension's rules: a consultant joins at the first
    hire, leaves at the last layoff, and counts at a year end when hired by
    then and not terminated by then. Headcount is a running sum of +1 at the
    hire year and -1 at the leaving year per unit, so no unit x year grid is
    built. One row per unit and year in which any of its consultants was
    hired or left.
    """
    t = consultant_tenure(src)
    hired = t.filter(F.col("hire_date").isNotNull()).select(
        "business_unit_id", F.year("hire_date").alias("year"),
        F.lit(1).alias("hires"), F.lit(0).alias("leavers"), F.lit(1).alias("delta"),
    )
    left = t.filter(F.col("termination_date").isNotNull()).select(
        "business_unit_id", F.year("termination_date").alias("year"),
        F.lit(0).alias("hires"), F.lit(1).alias("leavers"), F.lit(0).alias("delta"),
    )
    # Leaving removes a consultant from the year-end count in the leaving year,
    # or in the hire year when the recorded layoff precedes the hire.
    exits = t.filter(F.col("termination_date").isNotNull() & F.col("hire_date").isNotNull()).select(
        "business_unit_id", F.greatest(F.year("termination_date"), F.year("hire_date")).alias("year"),
        F.lit(0).alias("hires"), F.lit(0).alias("leavers"), F.lit(-1).alias("delta"),
    )
    per_year = hired.unionByName(left).unionByName(exits).groupBy("business_unit_id", "year").agg(
        F.sum("hires").cast("long").alias("hires"),
        F.sum("leavers").cast("long").alias("leavers"),
        F.sum("delta").alias("delta"),
    )
    w = Window.partitionBy("business_unit_id").orderBy("year")
    out = per_year.withColumn("headcount_end", F.sum("delta").over(w).cast("long"))
    return out.filter((F.col("hires") > 0) | (F.col("leavers") > 0)).select(
        "business_unit_id", F.col("year").cast("int").alias("year"), "hires", "leavers", "headcount_end"
    )


def dim_consultant(src: Sources) -> DataFrame:
    """One row per consultant: first hire, last layoff, status, latest title and salary.

    The latest event orders by start date descending with an undated event
    first, then by the higher record id; it is found with one aggregate.
    """
    ev = src.consultanttitlehistory.select(
        F.col("consultantid").alias("consultant_id"),
        "recordid", "titleid", "event_type", "salary",
        lenient_date("start_date").alias("sd"),
    )
    latest = F.struct(
        F.col("sd").isNull().alias("undated"), F.col("sd").alias("sd"), F.col("recordid").alias("rid"),
        F.col("titleid").alias("title_id"), F.col("salary").alias("salary"),
    )
    facts = ev.groupBy("consultant_id").agg(
        F.min(F.when(F.col("event_type") == "Hire", F.col("sd"))).alias("hire_date"),
        F.max(F.when(F.col("event_type") == "Layoff", F.col("sd"))).alias("termination_date"),
        F.max(latest).alias("latest"),
    )
    c = src.consultant.select(
        F.col("consultantid").alias("consultant_id"), "first_name", "last_name", "email",
        F.col("businessunitid").alias("business_unit_id"), "hire_year",
    )
    rows = c.join(facts, "consultant_id", "left").select(
        "consultant_id", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "email", "business_unit_id", "hire_year", "hire_date", "termination_date",
        F.when(F.col("termination_date").isNotNull(), F.lit("Terminated")).otherwise(F.lit("Active"))
        .alias("employment_status"),
        F.col("latest.title_id").alias("current_title_id"),
        F.col("latest.salary").alias("current_annual_salary"),
    )
    return with_sequence_key(rows, "consultant_key", ["consultant_id"])


def fact_hr_monthly(
    src: Sources,
    d_title: DataFrame,
    d_consultant: DataFrame,
    d_business_unit: DataFrame,
    d_date: DataFrame,
) -> DataFrame:
    """One row per consultant-month with hours or pay, repeated per extra promotion that month.

    Hours and pay are reduced to consultant x month first and joined NULL-safely
    in one full join, which yields exactly one row per distinct pair. Title and
    salary come from the latest event dated on or before the first of the month
    (an as-of join through half-open event periods, one match per row).
    """
    hours = (
        src.non_billable_hours.select(
            F.col("consultantid").alias("cid"),
            month_start(lenient_date("date")).alias("m"),
            "billable_hours", "table_nonbillablehours",
        )
        .groupBy("cid", "m")
        .agg(F.sum("billable_hours").alias("bh"), F.sum("table_nonbillablehours").alias("nbh"))
    )
    pay = (
        src.payroll.select(
            F.col("consultantid").alias("pcid"),
            month_start(lenient_date("payment_date")).alias("pm"),
            "amount",
        )
        .groupBy("pcid", "pm")
        .agg(F.sum("amount").alias("pay"))
    )
    pairs = hours.join(
        pay, F.col("cid").eqNullSafe(F.col("pcid")) & F.col("m").eqNullSafe(F.col("pm")), "full"
    ).select(
        F.coalesce("cid", "pcid").alias("consultant_id"),
        F.coalesce("m", "pm").alias("month_start_date"),
        "bh", "nbh", "pay",
    )
    keyed = F.col("consultant_id").isNotNull() & F.col("month_start_date").isNotNull()

    def measure(c: str, scale: str) -> F.Column:
        zero = F.lit(0).cast(scale)
        return F.when(keyed, F.coalesce(F.col(c), zero)).otherwise(zero).cast(scale)

    pairs = pairs.select(
        "consultant_id", "month_start_date",
        measure("bh", "decimal(18,2)").alias("billable_hours"),
        measure("nbh", "decimal(18,2)").alias("non_billable_hours"),
        measure("pay", "decimal(25,2)").alias("payroll_amount"),
    )

    events = src.consultanttitlehistory.select(
        F.col("consultantid").alias("consultant_id"), "recordid", "event_type",
        F.col("titleid").alias("title_id"), "salary",
        lenient_date("start_date").alias("sd"),
    )
    promotions = events.filter((F.col("event_type") == "Promotion") & F.col("sd").isNotNull()).select(
        "consultant_id", month_start("sd").alias("month_start_date"), F.lit(1).alias("promoted")
    )
    pairs = pairs.join(promotions, ["consultant_id", "month_start_date"], "left")

    w = Window.partitionBy("consultant_id").orderBy("sd", "recordid")
    periods = events.filter(F.col("sd").isNotNull()).select(
        "consultant_id", "title_id", "salary", "sd", F.lead("sd").over(w).alias("next_sd")
    )
    pairs = interval_join(pairs, periods, ["consultant_id"], "month_start_date", "sd", "next_sd",
                          how="left", closed_end=False)

    cons = d_consultant.select("consultant_id", "consultant_key", "business_unit_id", "hire_date", "termination_date")
    rows = (
        pairs.join(cons, "consultant_id", "left")
        .join(d_title.select("title_id", "title_key"), "title_id", "left")
        .join(d_business_unit.select("business_unit_id", "business_unit_key"), "business_unit_id", "left")
        .join(d_date.select("month_start_date", "date_key"), "month_start_date", "left")
    )
    month_end = F.last_day("month_start_date")
    counted = (F.col("hire_date") <= month_end) & (
        F.col("termination_date").isNull() | (F.col("termination_date") > month_end)
    )
    rows = rows.select(
        "consultant_key", "title_key", "business_unit_key", "date_key", "consultant_id", "month_start_date",
        "billable_hours", "non_billable_hours",
        (F.col("billable_hours") + F.col("non_billable_hours")).cast("decimal(19,2)").alias("total_hours_worked"),
        F.lit(AVAILABLE_HOURS_PER_MONTH).cast("int").alias("available_hours"),
        div0(F.col("billable_hours").cast("double"), F.lit(float(AVAILABLE_HOURS_PER_MONTH))).alias("utilization_rate"),
        F.col("salary").alias("annual_salary"),
        "payroll_amount",
        F.when(F.col("promoted").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("is_promoted"),
        F.when(counted, F.lit(1)).otherwise(F.lit(0)).alias("headcount_flag"),
    )
    return with_sequence_key(
        rows, "hr_monthly_key", [Asc("consultant_id"), Asc("month_start_date")]
    )


def employment_spells(st: Staging) -> DataFrame:
    """Each consultant's periods of employment, rehires included.

    A layoff ends the period that is open, and any other event starts one if none is;
    so someone without a hire on record is employed from the first event on. Events
    without a consultant, a date or a known type are left out.
    """
    events = st.title_history.where(F.col("consultant_id").isNotNull() & F.col("start_date").isNotNull() & F.col("event_type").isin(*SALARIED_EVENTS, "Layoff"))
    in_order = Window.partitionBy("consultant_id").orderBy("start_date", "record_id")
    leaves = F.col("event_type") == "Layoff"
    was_out = F.coalesce(F.lag(leaves).over(in_order), F.lit(True))
    rows = events.withColumns({"leaves": leaves, "was_out": was_out}).where("not (leaves and was_out)")
    rows = rows.withColumn("spell", F.sum(F.col("was_out").cast("int")).over(in_order).cast("int"))
    last = F.max(F.when(~F.col("leaves"), F.struct("start_date", "record_id", "title_id", "salary")))
    return rows.groupBy("consultant_id", "spell").agg(
        F.min("start_date").alias("start_date"), F.max(F.when(F.col("leaves"), F.col("start_date"))).alias("end_date"), last.alias("last")
    ).select("consultant_id", "spell", "start_date", "end_date", F.col("last.title_id").alias("last_title_id"), F.col("last.salary").alias("last_salary"))


def hr_tables(src: Sources, d_business_unit: DataFrame, d_date: DataFrame) -> dict[str, DataFrame]:
    t = dim_title(src)
    c = dim_consultant(src)
    return {
        "dim_title": t,
        "dim_consultant": c,
        "fact_hr_monthly": fact_hr_monthly(src, t, c, d_business_unit, d_date),
    }
