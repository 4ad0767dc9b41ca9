"""Staging: rename, type and parse each raw table once.

Every staged table is a lazy DataFrame over its raw scan. Dates are parsed
leniently (see ``lenient_date``); time entries, expenses and payments whose
date does not parse are dropped here and kept by ``quarantine``. Nothing is
deduplicated: repeated source rows stay repeated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    date_key,
    lenient_date,
    exact_timestamp,
    lenient_timestamp,
    month_end,
    month_number,
)
from ledgerloom.operators.temporal import events_to_periods
from ledgerloom.sources import Sources

# Exact title names and the level each one carries; any other name has no level.
TITLE_LEVELS = [
    ("Junior Consultant", 1),
    ("Consultant", 2),
    ("Senior Consultant", 3),
    ("Lead Consultant", 4),
    ("Project Manager", 5),
    ("Vice President", 6),
]

# Event types that open a salaried title period.
SALARIED_EVENTS = ["Hire", "Promotion", "Raise"]


def stg_businessunit(src: Sources) -> DataFrame:
    return src.businessunit.select(
        F.col("businessunitid").alias("business_unit_id"),
        F.col("business_unit_name").alias("bu_name"),
    )


def stg_location(src: Sources) -> DataFrame:
    """One location per nation: the nation is the city, its region the state."""
    region = src.region.select("r_regionkey", "r_name")
    return src.nation.join(region, F.col("n_regionkey") == F.col("r_regionkey"), "left").select(
        F.col("n_nationkey").cast("long").alias("location_id"),
        F.col("r_name").alias("state"),
        F.col("n_name").alias("city"),
    )


def stg_client(src: Sources) -> DataFrame:
    """Clients with their location's state and city; unknown locations give NULLs.

    The location side has one row per nation. No size is promised for it, so
    no broadcast is forced: Spark broadcasts it only when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides
    otherwise.
    """
    loc = stg_location(src)
    return src.client.join(
        loc, F.col("locationid") == F.col("location_id"), "left"
    ).select(
        F.col("clientid").alias("client_id"),
        "client_name",
        F.col("locationid").alias("location_id"),
        "state",
        "city",
        F.col("phone_number").alias("phone"),
        "email",
        lenient_timestamp("last_update").alias("last_update_ts"),
    )


def stg_consultant(src: Sources) -> DataFrame:
    return src.consultant.select(
        F.col("consultantid").alias("consultant_id"),
        F.col("businessunitid").alias("business_unit_id"),
        "first_name",
        "last_name",
        "email",
        "contact",
        "hire_year",
        lenient_timestamp("last_update").alias("last_update_ts"),
    )


def title_level(name_col) -> F.Column:
    expr = None
    for name, level in TITLE_LEVELS:
        expr = (F.when(name_col == name, F.lit(level)) if expr is None else expr.when(name_col == name, F.lit(level)))
    return expr.cast("int")


def stg_title(src: Sources) -> DataFrame:
    return src.title.select(
        F.col("titleid").alias("title_id"),
        "title_name",
        title_level(F.col("title_name")).alias("title_level"),
    )


def stg_consultanttitlehistory(src: Sources) -> DataFrame:
    """Title events as periods: each ends the day before the consultant's next event of any type."""
    events = src.consultanttitlehistory.select(
        F.col("recordid").alias("record_id"),
        F.col("consultantid").alias("consultant_id"),
        F.col("titleid").alias("title_id"),
        lenient_date("start_date").alias("start_date"),
        "event_type",
        "salary",
        exact_timestamp("last_update").alias("last_update_ts"),
    )
    periods = events_to_periods(events, "consultant_id", "start_date", "record_id")
    return periods.select(
        "record_id", "consultant_id", "title_id", "start_date", "end_date",
        "event_type", "salary", "last_update_ts", "is_current",
    )


def stg_project(src: Sources) -> DataFrame:
    return src.project.select(
        F.col("projectid").alias("project_id"),
        lenient_timestamp("created_at").alias("created_at_ts"),
        F.col("clientid").alias("client_id"),
        F.col("unitid").alias("business_unit_id"),
        F.col("name").alias("project_name"),
        F.col("type").alias("project_type"),
        F.col("price").alias("contract_value"),
        "estimated_budget",
        "planned_hours",
        lenient_date("planned_start_date").alias("planned_start_date"),
        lenient_date("planned_end_date").alias("planned_end_date"),
        F.col("status").alias("project_status"),
        lenient_date("actual_start_date").alias("actual_start_date"),
        lenient_date("actual_end_date").alias("actual_end_date"),
        F.col("progress").alias("progress_pct"),
        lenient_timestamp("last_update").alias("last_update_ts"),
    )


def stg_deliverable(src: Sources) -> DataFrame:
    return src.deliverable.select(
        F.col("deliverableid").alias("deliverable_id"),
        F.col("projectid").alias("project_id"),
        F.col("name").alias("deliverable_name"),
        lenient_timestamp("created_at").alias("created_at_ts"),
        "price",
        lenient_date("planned_start_date").alias("planned_start_date"),
        lenient_date("actual_start_date").alias("actual_start_date"),
        "planned_hours",
        lenient_date("due_date").alias("due_date"),
        F.col("status").alias("deliverable_status"),
        F.col("progress").alias("progress_pct"),
        lenient_date("submission_date").alias("submission_date"),
        lenient_date("invoiced_date").alias("invoiced_date"),
        lenient_timestamp("last_update").alias("last_update_ts"),
    )


def stg_deliverable_progress_history(src: Sources) -> DataFrame:
    """Progress reports with a valid date and a progress."""
    return src.deliverable_progress_history.select(
        F.col("recordid").alias("record_id"),
        F.col("deliverableid").alias("deliverable_id"),
        lenient_date("as_of_date").alias("report_date"),
        F.col("progress").alias("progress_pct"),
    ).filter(F.col("report_date").isNotNull() & F.col("progress_pct").isNotNull())


def stg_indirect_costs(src: Sources) -> DataFrame:
    """Overhead postings; a month that isn't ``YYYYMM``, with or without blanks around it, is NULL."""
    month = F.trim("yearmonth")
    return src.indirect_costs.select(
        F.col("recordid").alias("record_id"),
        F.col("businessunitid").alias("business_unit_id"),
        F.when(month.rlike("^[0-9]{4}(0[1-9]|1[0-2])$"), month.try_cast("int")).alias("year_month_int"),
        F.col("category").alias("category_name"),
        "amount",
    )


def stg_consultantdeliverable(src: Sources) -> DataFrame:
    """Time entries with a valid work date, with month number and month-end date key."""
    parsed = src.consultantdeliverable.withColumn("work_date", lenient_date("date")).filter(
        F.col("work_date").isNotNull()
    )
    return parsed.select(
        F.col("recordid").alias("record_id"),
        F.col("consultantid").alias("consultant_id"),
        F.col("deliverableid").alias("deliverable_id"),
        "work_date",
        F.col("hours").alias("hours_worked"),
        exact_timestamp("last_update").alias("last_update_ts"),
        month_number("work_date").alias("year_month_int"),
        date_key(month_end("work_date")).alias("month_end_date_key"),
    )


def stg_projectexpense(src: Sources) -> DataFrame:
    """Expenses with a valid date; billable only when the flag is exactly 1."""
    parsed = src.projectexpense.withColumn("expense_date", lenient_date("date")).filter(
        F.col("expense_date").isNotNull()
    )
    return parsed.select(
        F.col("recordid").alias("expense_id"),
        F.col("projectid").alias("project_id"),
        F.col("deliverableid").alias("deliverable_id"),
        "expense_date",
        F.col("amount").alias("expense_amount"),
        "description",
        F.col("category").alias("category_name"),
        F.col("is_billable").eqNullSafe(1).alias("is_billable"),
        month_number("expense_date").alias("year_month_int"),
        date_key("expense_date").alias("expense_date_key"),
    )


def stg_payroll(src: Sources) -> DataFrame:
    parsed = src.payroll.withColumn("payment_date", lenient_date("payment_date")).filter(
        F.col("payment_date").isNotNull()
    )
    return parsed.select(
        F.col("recordid").alias("record_id"),
        F.col("consultantid").alias("consultant_id"),
        "amount",
        "payment_date",
        month_number("payment_date").alias("year_month_int"),
    )


def stg_projectbillingrate(src: Sources) -> DataFrame:
    return src.projectbillingrate.select(
        F.col("projectid").alias("project_id"),
        F.col("titleid").alias("title_id"),
        F.col("rate").alias("billing_rate"),
    )


def quarantine_unparsable_dates(src: Sources) -> DataFrame:
    """Source rows that staging drops for an unparsable date, with the raw date text."""

    def rejected(table: str, date_col: str) -> DataFrame:
        raw = src.table(table)
        return raw.filter(lenient_date(date_col).isNull()).select(
            F.lit(table).alias("source_table"),
            F.col("recordid").alias("record_id"),
            F.col(date_col).alias("raw_date"),
        )

    return (
        rejected("consultantdeliverable", "date")
        .unionByName(rejected("projectexpense", "date"))
        .unionByName(rejected("payroll", "payment_date"))
    )


class Staging:
    """All staged tables of one source set, built lazily and shared by the marts."""

    def __init__(self, src: Sources):
        self.src = src
        self.spark = src.spark

    @cached_property
    def businessunit(self) -> DataFrame:
        return stg_businessunit(self.src)

    @cached_property
    def location(self) -> DataFrame:
        return stg_location(self.src)

    @cached_property
    def client(self) -> DataFrame:
        return stg_client(self.src)

    @cached_property
    def consultant(self) -> DataFrame:
        return stg_consultant(self.src)

    @cached_property
    def title(self) -> DataFrame:
        return stg_title(self.src)

    @cached_property
    def title_history(self) -> DataFrame:
        return stg_consultanttitlehistory(self.src)

    @cached_property
    def project(self) -> DataFrame:
        return stg_project(self.src)

    @cached_property
    def deliverable(self) -> DataFrame:
        return stg_deliverable(self.src)

    @cached_property
    def progress_reports(self) -> DataFrame:
        return stg_deliverable_progress_history(self.src)

    @cached_property
    def indirect_costs(self) -> DataFrame:
        return stg_indirect_costs(self.src)

    @cached_property
    def time_entries(self) -> DataFrame:
        return stg_consultantdeliverable(self.src)

    @cached_property
    def expenses(self) -> DataFrame:
        return stg_projectexpense(self.src)

    @cached_property
    def payroll(self) -> DataFrame:
        return stg_payroll(self.src)

    @cached_property
    def billing_rates(self) -> DataFrame:
        return stg_projectbillingrate(self.src)


STAGED_VIEWS = {
    "stg_businessunit": "businessunit", "stg_location": "location", "stg_client": "client",
    "stg_consultant": "consultant", "stg_title": "title", "stg_consultanttitlehistory": "title_history",
    "stg_project": "project", "stg_deliverable": "deliverable", "stg_consultantdeliverable": "time_entries",
    "stg_projectexpense": "expenses", "stg_payroll": "payroll", "stg_projectbillingrate": "billing_rates",
}


def register_staging_views(st: Staging, prefix: str = "") -> list[str]:
    """Publish every staged table as a temporary view, without storing it.

    Views are lazy: a query over ``stg_project`` reads the raw table and parses
    it when it runs, so analysts get the cleaned tables with no extra copy.
    Returns the view names.
    """
    names = []
    for view, attr in STAGED_VIEWS.items():
        getattr(st, attr).createOrReplaceTempView(prefix + view)
        names.append(prefix + view)
    return names
