"""Reports over a small firm, counted by hand: one fixed-price project and one billed by the hour."""

import datetime as dt

import pytest

from builders import sources
from ledgerloom.plans import delivery, finance, hr, reports
from ledgerloom.plans.staging import Staging

D = dt.date


@pytest.fixture(scope="module")
def src(spark):
    entries = [("D1", "2024-01-20", 10), ("D1", "2024-02-20", 2), ("D2", "2024-02-20", 4)]
    return sources(
        spark,
        businessunit=[{"businessunitid": 1, "business_unit_name": "North"}],
        client=[{"clientid": 7, "client_name": "Acme"}, {"clientid": 8, "client_name": "Bolt"}],
        consultant=[{"consultantid": "C1", "businessunitid": 1, "first_name": "Ada", "last_name": "Lo", "hire_year": 2023}, {"consultantid": "C2", "first_name": "Bo"}],
        title=[{"titleid": "T1", "title_name": "Consultant"}, {"titleid": "T2", "title_name": "Senior Consultant"}],
        consultanttitlehistory=[
            {"recordid": "H1", "consultantid": "C1", "titleid": "T1", "start_date": "2023-01-01", "event_type": "Hire", "salary": 208000},
            {"recordid": "H2", "consultantid": "C1", "titleid": "T2", "start_date": "2024-05-01", "event_type": "Promotion", "salary": 220000}],
        project=[
            {"projectid": "P1", "clientid": 7, "unitid": 1, "type": "Fixed", "price": 1000, "estimated_budget": 800, "planned_hours": 20,
             "actual_start_date": "2024-01-05", "actual_end_date": "2024-03-31"},
            {"projectid": "P2", "clientid": 8, "unitid": 1, "type": "Time and Material", "actual_start_date": "2024-02-01", "actual_end_date": "2024-02-29"}],
        deliverable=[{"deliverableid": "D1", "projectid": "P1", "price": 600, "invoiced_date": "2024-02-10", "due_date": "2024-02-25", "planned_hours": 11, "status": "In Progress"},
                     {"deliverableid": "D2", "projectid": "P2", "due_date": "2024-02-20", "submission_date": "2024-02-19", "planned_hours": 9}],
        projectbillingrate=[{"projectid": "P2", "titleid": "T1", "rate": 150}],
        consultantdeliverable=[{"recordid": f"E{i}", "consultantid": "C1", "deliverableid": d, "date": day, "hours": h} for i, (d, day, h) in enumerate(entries)],
        projectexpense=[{"recordid": "X1", "projectid": "P2", "deliverableid": "D2", "date": "2024-02-05", "amount": 50, "category": "Travel", "is_billable": 1}],
        non_billable_hours=[{"consultantid": "C1", "date": "2024-02-05", "billable_hours": 80, "table_nonbillablehours": 8}],
        payroll=[{"recordid": "PR1", "consultantid": "C1", "amount": 17000, "payment_date": "2024-02-28"}],
    )


@pytest.fixture(scope="module")
def snapshot(src):
    st = Staging(src)
    dim = finance.fin_dim_project(finance.first_load_history(st))
    return st, dim, finance.financial_snapshot_rows(st, dim).cache()


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_snapshot_reports(snapshot):
    st, dim, months = snapshot
    key = {r.project_id: r.project_key for r in dim.collect()}
    assert rows(reports.monthly_revenue_by_unit(months, st), "business_unit_id", "bu_name", "month_key", "revenue_recognized", "projects") == [
        (1, "North", 20240131, 0, 1), (1, "North", 20240229, 1250, 2), (1, "North", 20240331, 0, 1)]
    by_type = rows(reports.ytd_margin_by_project_type(months, dim, st))
    assert by_type == [("Fixed", 2024, 600, 1200, -100.0, 1), ("Time and Material", 2024, 650, 450, pytest.approx(200 / 6.5), 1)]
    assert rows(reports.ytd_labor_cost(months)) == [(2024, 1600, 16)]
    latest = {tuple(r)[0]: tuple(r)[1:] for r in reports.project_profitability_latest(months).collect()}
    assert latest == {key["P1"]: (20240331, 1000, 600, 1200, 0, -200, -20.0, None),
                      key["P2"]: (20240229, None, 650, 450, 0, 200, pytest.approx(200 / 6.5), None)}
    forecast = {r.month_key: tuple(r)[2:] for r in reports.hours_based_cost_forecast(months, st).collect() if r.project_key == key["P1"]}
    assert forecast == {20240131: (10, 1000, 100.0, 1000.0), 20240229: (12, 1200, 100.0, 800.0), 20240331: (12, 1200, 100.0, 800.0)}


def test_revenue_by_client_and_by_the_hour(snapshot):
    st, _, _ = snapshot
    assert rows(finance.revenue_tm_labor(st)) == [("P2", 202402, 600)]
    assert rows(finance.int_project_monthly_revenue(st)) == [("P1", 202402, 600), ("P2", 202402, 650)]
    assert rows(reports.client_revenue_top(finance.int_project_monthly_revenue(st), st)) == [(2024, 1, 8, "Bolt", 650), (2024, 2, 7, "Acme", 600)]


def test_delivery_fact_and_late_deliverables(src):
    fact = delivery.fact_project_delivery_snapshot(src)
    assert rows(fact, "deliverable_id", "month_start_date", "actual_hours", "actual_expenses", "forecast_hours_remaining", "schedule_variance_days", "is_delayed") == [
        ("D1", D(2024, 1, 1), 10, 0, 1, -25, 0), ("D1", D(2024, 2, 1), 2, 0, 0, 4, 1), ("D2", D(2024, 2, 1), 4, 50, 5, -1, 0)]
    assert rows(reports.late_deliverables_current(fact)) == [("D1", "P1", D(2024, 2, 1), 4, 12, 11)]


def test_people(src):
    assert rows(hr.dim_consultant(src), "consultant_key", "consultant_id", "full_name", "hire_date", "termination_date", "employment_status", "current_title_id", "current_annual_salary") == [
        (1, "C1", "Ada Lo", D(2023, 1, 1), None, "Active", "T2", 220000), (2, "C2", None, None, None, "Active", None, None)]
    fact = hr.fact_hr_monthly(src, hr.dim_title(src), hr.dim_consultant(src), delivery.dim_business_unit(src), delivery.dim_date(src))
    assert rows(fact, "hr_monthly_key", "title_key", "billable_hours", "total_hours_worked", "utilization_rate", "annual_salary", "payroll_amount", "headcount_flag") == [
        (1, 1, 80, 88, 0.5, 208000, 17000, 1)]
    assert rows(reports.utilization_by_unit_month(fact)) == [(1, D(2024, 2, 1), 1, 80, 8, 0.5, 17000)]


def test_calendar_days(spark):
    days = {r.date_key: tuple(r)[1:] for r in finance.fin_dim_date(spark).where("date_key in (20240229, 20260331, 20301231, 20231001)").collect()}
    assert days == {
        20240229: (D(2024, 2, 29), 2024, 1, 2, "February", 29, "Thursday", True, False, False, False, 202402),
        20260331: (D(2026, 3, 31), 2026, 1, 3, "March", 31, "Tuesday", True, True, False, False, 202603),
        20301231: (D(2030, 12, 31), 2030, 4, 12, "December", 31, "Tuesday", True, True, True, False, 203012),
        20231001: (D(2023, 10, 1), 2023, 4, 10, "October", 1, "Sunday", False, False, False, True, 202310)}
