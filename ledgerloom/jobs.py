"""One function per named job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw tables as ``<table>.parquet``.
Queries return a lazy DataFrame, but those with sequence keys run Spark jobs to
number their rows when they are called. Jobs that store tables (mart builds,
history capture, streams) write under the storage root (see
``ledgerloom.session.storage_root``) in a folder derived from ``source_dir``,
and return a DataFrame over what they stored.

Fixed parameters match the firm's reporting conventions: ``as_of`` is
2026-05-03, the first history load runs at 2026-01-01 00:00:00 and the
expense validation year is 2024. Each job also exists in the plan modules
with every parameter exposed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import approx as apx
from ledgerloom.plans import audit as aud
from ledgerloom.plans import billing, controls
from ledgerloom.plans import delivery as dlv
from ledgerloom.plans import finance as fin
from ledgerloom.plans import forecasting as fc
from ledgerloom.plans import hr as hrm
from ledgerloom.plans import incremental, marts
from ledgerloom.plans import performance as perf
from ledgerloom.plans import reports as rep
from ledgerloom.plans import staging as stg
from ledgerloom.plans.staging import Staging
from ledgerloom.session import dataset_folder
from ledgerloom.streaming import jobs as strm
from ledgerloom.sources import Sources
from ledgerloom.sources.store import write_new

# The load time of a refresh that names none.
NIGHTLY_RUN_TS = dt.datetime(2026, 5, 3)


def staging(spark: SparkSession, source_dir: str) -> Staging:
    return Staging(Sources(spark, source_dir))


def finance(spark: SparkSession, source_dir: str) -> fin.Finance:
    return fin.Finance(staging(spark, source_dir))


# ------------------------------------------------------------------ staging

def stg_businessunit(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).businessunit


def stg_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).location


def stg_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).client


def stg_consultant(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).consultant


def stg_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).title


def stg_consultanttitlehistory(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).title_history


def stg_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).project


def stg_deliverable(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).deliverable


def stg_consultantdeliverable(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).time_entries


def stg_projectexpense(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).expenses


def stg_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).payroll


def stg_projectbillingrate(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging(spark, source_dir).billing_rates


# ------------------------------------------------------------------ finance

def fin_dim_businessunit(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.fin_dim_businessunit(staging(spark, source_dir))


def fin_dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.fin_dim_client(staging(spark, source_dir))


def fin_dim_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance(spark, source_dir).dim_project


def fin_dim_consultant(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.fin_dim_consultant(staging(spark, source_dir))


def dim_consultant_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.dim_consultant_title(staging(spark, source_dir))


def dim_expense_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.dim_expense_category(staging(spark, source_dir))


def fin_dim_deliverable(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return fin.fin_dim_deliverable(f.st, f.dim_project)


def int_consultant_cost_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.int_consultant_cost_rate(staging(spark, source_dir))


def int_project_monthly_labor(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.int_project_monthly_labor(staging(spark, source_dir))


def int_project_monthly_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.int_project_monthly_expense(staging(spark, source_dir))


def revenue_fixed_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.revenue_fixed_price(staging(spark, source_dir))


def revenue_tm_labor(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.revenue_tm_labor(staging(spark, source_dir))


def revenue_tm_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.revenue_tm_expense(staging(spark, source_dir))


def int_project_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return fin.int_project_monthly_revenue(staging(spark, source_dir))


def project_month_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return fin.project_month_spine(f.st, f.dim_project, f.as_of)


def fact_project_financial_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return fin.fact_project_financial_snapshot(f.st, f.dim_project, f.as_of)


def fact_labor_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return fin.fact_labor_cost(f.st, f.dim_project)


def fact_project_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return fin.fact_project_expense(f.st, f.dim_project)


# ------------------------------------------------------- validation reports

def billable_expense_by_category_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.billable_expense_by_category_source(staging(spark, source_dir))


def billable_expense_by_category_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return rep.billable_expense_by_category_mart(f.st, fin.fact_project_expense(f.st, f.dim_project))


def reconcile_source_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    source = rep.billable_expense_by_category_source(f.st)
    mart = rep.billable_expense_by_category_mart(f.st, fin.fact_project_expense(f.st, f.dim_project))
    return rep.reconcile_source_mart(source, mart)


def reconcile_expense_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return rep.reconcile_expense_rows(f.st, fin.fact_project_expense(f.st, f.dim_project))


def quarantine_unparsable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg.quarantine_unparsable_dates(Sources(spark, source_dir))


# ----------------------------------------------------------------- delivery


def dim_business_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.dim_business_unit(Sources(spark, source_dir))


def dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.dim_client(Sources(spark, source_dir))


def dim_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.dim_project(Sources(spark, source_dir))


def dim_deliverable(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.dim_deliverable(Sources(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.dim_date(Sources(spark, source_dir))


def deliverable_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.deliverable_monthly_activity(Sources(spark, source_dir))


def fact_project_delivery_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return dlv.fact_project_delivery_snapshot(Sources(spark, source_dir))


# ----------------------------------------------------------------------- HR

def dim_title(spark: SparkSession, source_dir: str) -> DataFrame:
    return hrm.dim_title(Sources(spark, source_dir))


def dim_consultant(spark: SparkSession, source_dir: str) -> DataFrame:
    return hrm.dim_consultant(Sources(spark, source_dir))


def fact_hr_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return hrm.fact_hr_monthly(
        src, hrm.dim_title(src), hrm.dim_consultant(src), dlv.dim_business_unit(src), dlv.dim_date(src)
    )


# ------------------------------------------------------------------ reports

def _snapshot_parts(spark: SparkSession, source_dir: str):
    f = finance(spark, source_dir)
    by_title = fin.labor_by_title(f.st)
    rows = fin.financial_snapshot_rows(f.st, f.dim_project, f.as_of, by_title)
    return f, by_title, rows


def monthly_revenue_by_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    f, _, rows = _snapshot_parts(spark, source_dir)
    return rep.monthly_revenue_by_unit(rows, f.st)


def ytd_margin_by_project_type(spark: SparkSession, source_dir: str) -> DataFrame:
    f, _, rows = _snapshot_parts(spark, source_dir)
    return rep.ytd_margin_by_project_type(rows, f.dim_project, f.st)


def ytd_labor_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, rows = _snapshot_parts(spark, source_dir)
    return rep.ytd_labor_cost(rows)


def project_profitability_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, rows = _snapshot_parts(spark, source_dir)
    return rep.project_profitability_latest(rows)


def hours_based_cost_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    f, _, rows = _snapshot_parts(spark, source_dir)
    return rep.hours_based_cost_forecast(rows, f.st)


def client_revenue_top(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging(spark, source_dir)
    return rep.client_revenue_top(fin.int_project_monthly_revenue(st), st)


def tm_revenue_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staging(spark, source_dir)
    return rep.tm_revenue_leakage(fin.labor_by_title(st), st)


def uncosted_labor_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.uncosted_labor_hours(fin.labor_by_title(staging(spark, source_dir)))


def payroll_vs_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.payroll_vs_salary(staging(spark, source_dir))


def payroll_cost_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.payroll_cost_rate(staging(spark, source_dir))


def late_deliverables_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.late_deliverables_current(dlv.fact_project_delivery_snapshot(Sources(spark, source_dir)))


def deliverable_schedule_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.deliverable_schedule_summary(staging(spark, source_dir))


def utilization_by_unit_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.utilization_by_unit_month(fact_hr_monthly(spark, source_dir))


def bench_by_unit_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.bench_by_unit_month(fact_hr_monthly(spark, source_dir))


# -------------------------------------------------------------- performance

def project_earned_value(spark: SparkSession, source_dir: str) -> DataFrame:
    f, _, rows = _snapshot_parts(spark, source_dir)
    return perf.project_earned_value(f.st, rows)


def business_unit_overhead(spark: SparkSession, source_dir: str) -> DataFrame:
    return perf.business_unit_overhead(staging(spark, source_dir))


def reconcile_financial_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    folder = dataset_folder(spark, source_dir, "reconciliation") + "/financial_snapshot"
    return perf.reconcile_financial_snapshot(f.st, f.dim_project, folder, f.as_of)


def prior_period_labor_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    return perf.prior_period_labor_adjustments(staging(spark, source_dir))


def unit_capacity_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    return perf.unit_capacity_outlook(staging(spark, source_dir), dim_consultant(spark, source_dir))


def employment_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    return hrm.employment_spells(staging(spark, source_dir))


def client_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.client_invoices(staging(spark, source_dir), dataset_folder(spark, source_dir, "billing") + "/client_invoices")


def incremental_labor_load(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return incremental.incremental_labor_load(f.st, f.dim_project, dataset_folder(spark, source_dir, "incremental") + "/labor_cost")


def finance_star_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks the stored finance mart, which is built first if it isn't there."""
    wh = warehouse(spark, source_dir)
    if not all(wh.exists("finance", t) for t in marts.FINANCE_TABLES):
        marts.build_finance_mart(wh, staging(spark, source_dir))
    return controls.finance_star_cardinality({t: wh.read("finance", t) for t in marts.FINANCE_TABLES})


def reconcile_finance_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    f = finance(spark, source_dir)
    return controls.reconcile_finance_delivery(
        f.st, f.tables(), fin.int_project_monthly_labor(f.st), fin.int_project_monthly_expense(f.st),
        dlv.fact_project_delivery_snapshot(Sources(spark, source_dir)))


# ------------------------------------------------------------------- approx

def approx_distinct_consultants_per_project_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return apx.distinct_consultants_per_project_month(staging(spark, source_dir))


def approx_entry_hours_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return apx.entry_hours_percentiles(staging(spark, source_dir))


def approx_top_deliverables_by_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return apx.top_deliverables_by_hours(staging(spark, source_dir))


def approx_monthly_active_consultants(spark: SparkSession, source_dir: str) -> DataFrame:
    return apx.monthly_active_consultants(staging(spark, source_dir))


# ------------------------------------------------------------------ quality

def source_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return aud.source_load_audit(Sources(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return aud.check_not_null(Sources(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return aud.check_unique(Sources(spark, source_dir))


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    return aud.check_relationships(Sources(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return aud.check_accepted_values(Sources(spark, source_dir))


def profile_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return aud.profile_value_counts(Sources(spark, source_dir))


# ------------------------------------------------------- stored marts, history

def warehouse(spark: SparkSession, source_dir: str, area: str = "warehouse") -> marts.Warehouse:
    """Stored marts and history of one source folder. The nightly refresh has an
    area of its own, as its later loads would make an earlier-dated capture look
    out of order."""
    return marts.Warehouse(spark, dataset_folder(spark, source_dir, area))


def capture_project_history(spark: SparkSession, source_dir: str, run_ts: dt.datetime = fin.FIRST_LOAD_TS) -> DataFrame:
    return marts.capture_project_history(warehouse(spark, source_dir), staging(spark, source_dir), run_ts)


def build_finance_mart(spark: SparkSession, source_dir: str, as_of: dt.date = fin.DEFAULT_AS_OF) -> DataFrame:
    """Builds on the history that ``capture_project_history`` stored."""
    return marts.build_finance_mart(warehouse(spark, source_dir), staging(spark, source_dir), as_of)


def build_delivery_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.build_delivery_mart(warehouse(spark, source_dir), Sources(spark, source_dir))


def build_hr_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.build_hr_mart(warehouse(spark, source_dir), Sources(spark, source_dir))


def run_declared_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.run_declared_tests(warehouse(spark, source_dir), Sources(spark, source_dir))


def nightly_refresh(spark: SparkSession, source_dir: str, run_ts: dt.datetime = NIGHTLY_RUN_TS,
                    as_of: dt.date = fin.DEFAULT_AS_OF) -> DataFrame:
    """Each night's ``run_ts`` gives new tables; the same one again finishes what was left undone."""
    return marts.nightly_refresh(warehouse(spark, source_dir, "nightly"), Sources(spark, source_dir), run_ts, as_of)


def quarantine_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the rows staging drops for a bad date and return the stored table."""
    folder = dataset_folder(spark, source_dir, "quarantine") + "/unparsable_dates"
    return spark.read.parquet(write_new(stg.quarantine_unparsable_dates(Sources(spark, source_dir)), folder))


# ---------------------------------------------------------------- streaming

def _stream_folder(spark: SparkSession, source_dir: str, name: str) -> str:
    return dataset_folder(spark, source_dir, "streams") + f"/{name}"


def stream_project_monthly_labor(spark: SparkSession, source_dir: str) -> DataFrame:
    return strm.stream_project_monthly_labor(spark, source_dir, _stream_folder(spark, source_dir, "project_monthly_labor"))


def stream_project_monthly_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    return strm.stream_project_monthly_expense(
        spark, source_dir, _stream_folder(spark, source_dir, "project_monthly_expense"))


def stream_time_entry_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return strm.stream_time_entry_quarantine(
        spark, source_dir, _stream_folder(spark, source_dir, "time_entry_quarantine"))


def stream_consultant_monthly_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return strm.stream_consultant_monthly_hours(
        spark, source_dir, _stream_folder(spark, source_dir, "consultant_monthly_hours"))


# -------------------------------------------------------------- forecasting

def late_deliverable_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.late_deliverable_risk(staging(spark, source_dir))


def project_cost_at_completion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.project_cost_at_completion_model(staging(spark, source_dir))


def fixed_price_revenue_by_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    return fc.fixed_price_revenue_by_progress(staging(spark, source_dir))


# ------------------------------------------------------------ added reports

def fixed_price_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.fixed_price_backlog(staging(spark, source_dir))


def invoice_lag_by_project(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.invoice_lag_by_project(staging(spark, source_dir))


def deliverable_estimate_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return rep.deliverable_estimate_accuracy(staging(spark, source_dir))


def attrition_by_unit_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return hrm.attrition_by_unit_year(Sources(spark, source_dir))
