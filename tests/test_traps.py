"""Hand-computed edge cases of the marts, on small tables built by each test."""

import datetime as dt
from decimal import Decimal

from builders import sources, staging
from ledgerloom.plans import delivery, finance, hr

D = dt.date


def _people(events, consultant="C1", unit=1):
    return dict(
        consultant=[{"consultantid": consultant, "businessunitid": unit, "first_name": "Ada", "last_name": "Lo"}],
        title=[{"titleid": "T1", "title_name": "Consultant"}, {"titleid": "T2", "title_name": "Senior Consultant"}],
        consultanttitlehistory=[
            {"recordid": f"TH{i}", "consultantid": consultant, "titleid": t, "start_date": s, "event_type": e,
             "salary": sal} for i, (t, s, e, sal) in enumerate(events, start=1)
        ],
        businessunit=[{"businessunitid": unit, "business_unit_name": "North"}],
    )


def test_layoff_then_rehire(spark):
    tables = _people([("T1", "2024-01-10", "Hire", 60000), ("T1", "2024-06-15", "Layoff", None),
                      ("T1", "2024-09-01", "Hire", 62000)])
    st = staging(spark, **tables)
    rows = sorted(finance.fin_dim_consultant(st).collect(), key=lambda r: r.dbt_valid_from)
    first, second = rows
    assert (first.employment_status, first.dbt_valid_to, first.is_current) == ("Active", D(2024, 6, 14), False)
    assert first.termination_date == D(2024, 6, 15)
    assert (second.employment_status, second.dbt_valid_from, second.dbt_valid_to) == ("Terminated", D(2024, 9, 1), D(2024, 6, 15))
    assert second.is_current is False
    hr_row = hr.dim_consultant(sources(spark, **tables)).first()
    assert hr_row.employment_status == "Terminated" and hr_row.termination_date == D(2024, 6, 15)
    assert hr_row.hire_date == D(2024, 1, 10)


def test_layoff_only_keeps_last_version_active(spark):
    st = staging(spark, **_people([("T1", "2024-01-10", "Hire", 60000), ("T1", "2024-06-15", "Layoff", None)]))
    (row,) = finance.fin_dim_consultant(st).collect()
    assert row.employment_status == "Active" and row.dbt_valid_to == D(2024, 6, 14)


def _one_project(type_="Time and Material", start="2024-01-01", end="2024-03-31", price=None, budget=None):
    return dict(
        project=[{"projectid": "P1", "clientid": 1, "unitid": 1, "type": type_, "price": price,
                  "estimated_budget": budget, "actual_start_date": start, "actual_end_date": end,
                  "status": "In Progress"}],
        deliverable=[{"deliverableid": "D1", "projectid": "P1", "planned_hours": None, "due_date": "2024-12-31"}],
        client=[{"clientid": 1, "client_name": "Acme"}],
    )


def test_mid_month_raise_prices_entries_and_groups_differently(spark):
    tables = _people([("T1", "2024-01-01", "Hire", 104000), ("T1", "2024-03-15", "Raise", 124800)])
    tables.update(_one_project())
    tables["consultantdeliverable"] = [
        {"recordid": "CD1", "consultantid": "C1", "deliverableid": "D1", "date": "2024-03-10", "hours": 8},
        {"recordid": "CD2", "consultantid": "C1", "deliverableid": "D1", "date": "2024-03-20", "hours": 8},
    ]
    st = staging(spark, **tables)
    (labor,) = finance.int_project_monthly_labor(st).collect()
    assert labor.labor_cost == Decimal("880") and labor.total_hours == Decimal("16")
    f = finance.Finance(st)
    (fact,) = finance.fact_labor_cost(st, f.dim_project).collect()
    assert fact.labor_cost_amount == Decimal("800") and fact.internal_cost_rate == Decimal("50")


def test_hours_without_rate_earn_nothing_but_cost(spark):
    tables = _people([("T2", "2024-01-01", "Hire", 104000)])
    tables.update(_one_project())
    tables["projectbillingrate"] = [{"projectid": "P1", "titleid": "T1", "rate": 150}]
    tables["consultantdeliverable"] = [
        {"recordid": "CD1", "consultantid": "C1", "deliverableid": "D1", "date": "2024-02-10", "hours": 8}]
    st = staging(spark, **tables)
    assert finance.revenue_tm_labor(st).count() == 0
    f = finance.Finance(st)
    (fact,) = finance.fact_labor_cost(st, f.dim_project).collect()
    assert fact.labor_cost_amount == Decimal("400") and fact.billing_rate is None and fact.billing_amount is None


def test_fixed_price_forecast_profit_and_margin(spark):
    tables = _one_project(type_="Fixed", price=10000, budget=6000)
    tables["projectexpense"] = [
        {"recordid": "E1", "projectid": "P1", "date": "2024-01-15", "amount": 2000, "is_billable": 0},
        {"recordid": "E2", "projectid": "P1", "date": "2024-02-15", "amount": 5000, "is_billable": 0},
    ]
    st = staging(spark, **tables)
    f = finance.Finance(st)
    rows = sorted(finance.fact_project_financial_snapshot(st, f.dim_project).collect(), key=lambda r: r.month_key)
    assert [r.month_key for r in rows] == [20240131, 20240229, 20240331]
    jan, feb, mar = rows
    assert (jan.forecast_remaining_cost, jan.expected_profit, round(jan.profit_margin_pct, 9)) == (4000, 4000, 40)
    assert (feb.forecast_remaining_cost, feb.expected_profit, round(feb.profit_margin_pct, 9)) == (0, 3000, 30)
    assert mar.cumulative_cost == 7000


def test_spine_drops_last_partial_month_and_its_revenue(spark):
    tables = _one_project(type_="Fixed", start="2024-01-10", end="2024-03-15", price=10000)
    tables["deliverable"] = [{"deliverableid": "D1", "projectid": "P1", "price": 500, "invoiced_date": "2024-03-10"}]
    st = staging(spark, **tables)
    f = finance.Finance(st)
    snap = finance.fact_project_financial_snapshot(st, f.dim_project).collect()
    assert sorted(r.month_key for r in snap) == [20240131, 20240229]
    assert sum(r.revenue_recognized for r in snap) == 0
    (rev,) = finance.int_project_monthly_revenue(st).collect()
    assert rev.year_month_int == 202403 and rev.revenue_recognized == 500


def test_time_and_material_margin_can_be_far_below_zero(spark):
    tables = _one_project(budget=6000)
    tables["projectexpense"] = [
        {"recordid": "E1", "projectid": "P1", "date": "2024-01-15", "amount": 100, "is_billable": 1},
        {"recordid": "E2", "projectid": "P1", "date": "2024-01-16", "amount": 400, "is_billable": 0},
    ]
    st = staging(spark, **tables)
    f = finance.Finance(st)
    jan = min(finance.fact_project_financial_snapshot(st, f.dim_project).collect(), key=lambda r: r.month_key)
    assert jan.cumulative_revenue == 100 and jan.cumulative_cost == 500
    assert jan.expected_profit == -5900 and round(jan.profit_margin_pct, 9) == -5900


def test_unplanned_deliverable_has_no_hours_forecast(spark):
    tables = _one_project()
    tables["businessunit"] = [{"businessunitid": 1, "business_unit_name": "North"}]
    tables["consultantdeliverable"] = [
        {"recordid": "CD1", "consultantid": "C1", "deliverableid": "D1", "date": "2024-02-10", "hours": 8}]
    (row,) = delivery.fact_project_delivery_snapshot(sources(spark, **tables)).collect()
    assert row.actual_hours == 8 and row.forecast_hours_remaining is None


def test_expense_without_deliverable_and_null_billable_flag(spark):
    tables = _one_project()
    tables["projectexpense"] = [
        {"recordid": "E1", "projectid": "P1", "deliverableid": None, "date": "2024-02-10", "amount": 70, "is_billable": 1},
        {"recordid": "E2", "projectid": "P1", "deliverableid": "D1", "date": "2024-02-11", "amount": 50, "is_billable": None},
    ]
    src = sources(spark, **tables)
    st = staging(spark, **tables)
    f = finance.Finance(st)
    assert finance.fact_project_expense(st, f.dim_project).count() == 2
    (m,) = finance.int_project_monthly_expense(st).collect()
    assert m.expense_cost == 120 and m.billable_expense_amount == 70
    (act,) = delivery.deliverable_monthly_activity(src).collect()
    assert (act.actual_expenses, act.billable_expenses, act.non_billable_expenses) == (50, 0, 0)
    assert act.actual_hours == 0


def test_mid_month_hire_counts_without_title_and_bad_dates_make_a_null_month(spark):
    tables = _people([("T1", "2024-03-15", "Hire", 60000)])
    tables["non_billable_hours"] = [
        {"consultantid": "C1", "date": "2024-03-20", "billable_hours": 80, "table_nonbillablehours": 0},
        {"consultantid": "C1", "date": "n/a", "billable_hours": 8, "table_nonbillablehours": 0},
    ]
    src = sources(spark, **tables)
    fact = hr.fact_hr_monthly(src, hr.dim_title(src), hr.dim_consultant(src),
                              delivery.dim_business_unit(src), delivery.dim_date(src))
    rows = {r.month_start_date: r for r in fact.collect()}
    march = rows[D(2024, 3, 1)]
    assert march.utilization_rate == 0.5 and march.headcount_flag == 1
    assert march.annual_salary is None and march.title_key is None
    undated = rows[None]
    assert undated.billable_hours == 0 and undated.headcount_flag == 0


def test_two_promotions_in_a_month_repeat_the_row(spark):
    tables = _people([("T1", "2024-01-10", "Hire", 60000), ("T2", "2024-05-02", "Promotion", 70000),
                      ("T2", "2024-05-20", "Promotion", 75000)])
    tables["payroll"] = [{"recordid": "PR1", "consultantid": "C1", "amount": 5000, "payment_date": "2024-05-28"}]
    src = sources(spark, **tables)
    fact = hr.fact_hr_monthly(src, hr.dim_title(src), hr.dim_consultant(src),
                              delivery.dim_business_unit(src), delivery.dim_date(src)).collect()
    may = [r for r in fact if r.month_start_date == D(2024, 5, 1)]
    assert len(may) == 2 and all(r.is_promoted == 1 for r in may)
    assert sorted(r.hr_monthly_key for r in fact) == [1, 2]


def test_undated_event_wins_latest_and_makes_two_rows_current(spark):
    tables = _people([("T1", "2024-01-10", "Hire", 60000), ("T2", "n/a", "Raise", 65000)])
    src = sources(spark, **tables)
    row = hr.dim_consultant(src).first()
    assert row.current_title_id == "T2" and row.current_annual_salary == 65000
    th = staging(spark, **tables).title_history.collect()
    assert all(r.is_current for r in th)
