"""The monthly billing run: invoice lines that add up to the revenue recognized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import month_number
from ledgerloom.plans import finance as fin
from ledgerloom.plans.finance import dec
from ledgerloom.plans.staging import Staging
from ledgerloom.sources.store import read_version, write_new

INVOICE = ["project_id", "year_month_int"]


class InvoicesDisagree(ValueError):
    """Some invoices don't add up to the revenue recognized for their project and month."""


def invoice_lines(st: Staging, by_title: DataFrame) -> DataFrame:
    """One line per deliverable invoiced, title worked or expense category passed on, for each project and month."""
    projects = st.project.select("project_id", "client_id", "project_type")
    fixed, tm = (projects.where(F.col("project_type") == kind).drop("project_type") for kind in (fin.FIXED, fin.TIME_AND_MATERIAL))
    keys = ["client_id", *INVOICE]

    def lines(rows: DataFrame, kind: str, item: str, amount: Column, hours: Column | None = None, rate: Column | None = None) -> DataFrame:
        none = F.lit(None)
        return rows.groupBy(*keys, F.col(item).alias("item")).agg(
            dec(none if hours is None else F.sum(hours), 18, 2).alias("hours"), dec(none if rate is None else F.max(rate), 8, 2).alias("billing_rate"),
            dec(F.sum(amount), 38, 4).alias("amount")).withColumn("line_type", F.lit(kind))

    priced = st.deliverable.where("price is not null and invoiced_date is not null").withColumn("year_month_int", month_number("invoiced_date"))
    # Copies of a billing rate each bill the hours again, as the recognized revenue has it.
    rates = st.billing_rates.groupBy("project_id", "title_id").agg(
        F.max("billing_rate").alias("rate"), F.sum("billing_rate").alias("rates"), F.count(F.lit(1)).alias("copies"))
    worked = by_title.where("title_id is not null").join(tm, "project_id").join(rates, ["project_id", "title_id"])
    parts = [
        lines(priced.join(fixed, "project_id"), "deliverable", "deliverable_id", F.col("price")),
        lines(worked, "labor", "title_id", F.col("hours") * F.col("rates"), F.col("hours") * F.col("copies"), F.col("rate")),
        lines(st.expenses.where("is_billable").join(tm, "project_id"), "expense", "category_name", F.col("expense_amount")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def client_invoices(st: Staging, folder: str) -> DataFrame:
    """Store the invoice lines of all projects and months in ``folder``, with each invoice's total.

    Fails if a total differs from the month's recognized revenue, or if either has a month that the other lacks.
    """
    by_title = fin.labor_by_title(st)
    lines = invoice_lines(st, by_title)
    totals = lines.groupBy(*INVOICE).agg(dec(F.sum("amount"), 38, 4).alias("invoice_total"))
    columns = ["client_id", *INVOICE, "line_type", "item", "hours", "billing_rate", "amount", "invoice_total"]
    stored = read_version(st.spark, write_new(lines.join(totals, INVOICE).select(*columns), folder))
    invoices = stored.groupBy(*INVOICE).agg(F.max("invoice_total").alias("invoice_total"), F.lit(True).alias("invoiced"))
    revenue = fin.int_project_monthly_revenue(st, by_title).withColumn("earned", F.lit(True))
    same = F.col("invoiced") & F.col("earned") & F.col("invoice_total").eqNullSafe(F.col("revenue_recognized"))
    wrong = invoices.join(revenue, INVOICE, "full").where(~F.coalesce(same, F.lit(False))).select(*INVOICE).take(5)
    if wrong:
        raise InvoicesDisagree("; ".join(f"{r.project_id} in {r.year_month_int}" for r in wrong))
    return stored
