"""Invoices, incremental loads, employment spells and controls over the marts, counted by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import sources, staging
from ledgerloom.plans import billing, controls, delivery, finance, hr, incremental
from ledgerloom.plans.staging import Staging
from ledgerloom.sources.store import list_dirs

D = dt.date


def test_spells_of_rehired_staff(spark):
    events = [("C1", "2020-01-01", "Hire", "T1", 10), ("C1", "2021-01-01", "Raise", None, 12), ("C1", "2022-01-01", "Layoff", "T9", 99), ("C1", "2022-02-01", "Layoff", None, None),
              ("C1", "2023-01-01", "Hire", "T2", 20), ("C2", "2020-05-01", "Layoff", None, None), ("C2", "2020-05-01", "Promotion", "T3", None), ("C3", "n/a", "Hire", "T1", 1),
              ("C3", "2020-01-01", "hire", "T1", 1), (None, "2020-01-01", "Hire", "T1", 1)]
    st = staging(spark, consultanttitlehistory=[
        {"recordid": f"H{i}", "consultantid": c, "start_date": d, "event_type": e, "titleid": t, "salary": s} for i, (c, d, e, t, s) in enumerate(events)])
    assert sorted(map(tuple, hr.employment_spells(st).collect())) == [
        ("C1", 1, D(2020, 1, 1), D(2022, 1, 1), None, 12), ("C1", 2, D(2023, 1, 1), None, "T2", 20), ("C2", 1, D(2020, 5, 1), None, "T3", None)]


def _firm(rates=1):
    return dict(
        businessunit=[{"businessunitid": 1, "business_unit_name": "North"}, {"businessunitid": 2, "business_unit_name": "Idle"}],
        client=[{"clientid": 7, "client_name": "Acme"}],
        consultant=[{"consultantid": "C1", "businessunitid": 1}],
        title=[{"titleid": "T1", "title_name": "Consultant"}],
        consultanttitlehistory=[{"recordid": "H1", "consultantid": "C1", "titleid": "T1", "start_date": "2024-01-10", "event_type": "Hire", "salary": 208000}],
        project=[{"projectid": "P1", "clientid": 7, "unitid": 1, "type": "Fixed", "actual_start_date": "2024-01-01", "actual_end_date": "2024-02-29"},
                 {"projectid": "P2", "clientid": 7, "unitid": 1, "type": "Time and Material", "actual_start_date": "2024-01-01", "actual_end_date": "2024-02-29"}],
        deliverable=[{"deliverableid": "D1", "projectid": "P1", "price": 500, "invoiced_date": "2024-02-02"}, {"deliverableid": "D2", "projectid": "P2"},
                     {"deliverableid": "D3", "projectid": "P9"}],
        projectbillingrate=[{"projectid": "P2", "titleid": "T1", "rate": 50}] * rates,
        consultantdeliverable=[
            {"recordid": f"E{i}", "consultantid": "C1", "deliverableid": d, "date": day, "hours": h, "last_update": at} for i, (d, day, h, at) in enumerate([
                ("D2", "2024-01-20", 3, "2024-01-21 00:00:00"), ("D2", "2024-02-20", 4, None), ("D3", "2024-02-20", 5, "2024-02-21 00:00:00"),
                ("D2", "2024-01-05", 2, "2024-03-01 00:00:00"), ("D1", "2024-03-05", 1, "2024-03-06 00:00:00")])],
        projectexpense=[{"recordid": f"X{i}", "projectid": p, "deliverableid": d, "date": "2024-02-05", "amount": a, "category": c, "is_billable": b}
                        for i, (p, d, a, c, b) in enumerate([("P2", "D2", 9, "Travel", 1), ("P2", "D2", -2, "Travel", 1), ("P2", None, 4, None, 1), ("P2", "D2", 5, "Food", 0), ("P1", "D1", 6, "Food", 1)])],
    )


def test_invoices_add_up_to_recognized_revenue(spark, scratch, monkeypatch):
    st = staging(spark, **_firm(rates=2))
    found = sorted((tuple(r)[:-1] + (r.invoice_total,) for r in billing.client_invoices(st, f"{scratch}/invoices").collect()), key=str)
    assert found == sorted([
        (7, "P1", 202402, "deliverable", "D1", None, None, 500, 500),
        # The billing rate is stored twice, so its hours are billed twice.
        (7, "P2", 202401, "labor", "T1", 6, 50, 300, 300), (7, "P2", 202402, "labor", "T1", 8, 50, 400, 411),
        (7, "P2", 202402, "expense", "Travel", None, None, 7, 411), (7, "P2", 202402, "expense", None, None, None, 4, 411)], key=str)
    revenue = finance.int_project_monthly_revenue
    monkeypatch.setattr(finance, "int_project_monthly_revenue", lambda *a: revenue(*a).where("project_id = 'P2'"))
    with pytest.raises(billing.InvoicesDisagree, match="P1 in 202402"):
        billing.client_invoices(st, f"{scratch}/invoices")


def test_late_entries_rewrite_only_their_months(spark, scratch):
    st, folder = staging(spark, **_firm()), f"{scratch}/labor"
    dim = finance.fin_dim_project(finance.first_load_history(st))
    for _ in range(2):
        rows = incremental.incremental_labor_load(st, dim, folder, dt.datetime(2024, 3, 1)).collect()
        # The late entry of 5 January, before the hire, takes the rate from the whole group.
        assert sorted(map(tuple, rows)) == [
            (20240131, 1, 1, 1, 3, 5, 300, 0), (20240229, 0, 1, 1, 4, 4, 400, 400), (20240331, 1, 0, 1, 0, 1, 0, 100)]
        loads = list_dirs(spark, folder)
        assert [sorted(list_dirs(spark, f"{folder}/{load}")) for load in loads] == [["month_key=20240131", "month_key=20240229"], ["month_key=20240131", "month_key=20240331"]]
    whole = finance.fact_labor_cost(st, dim)
    assert sorted(map(str, incremental.labor_fact(st, folder).select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_keys_between_facts_and_dimensions(spark):
    st = staging(spark, **_firm())
    tables = finance.Finance(st, None, D(2024, 6, 30)).tables()
    found = {(r.fact_table.split("_")[-1], r.key_column): tuple(r)[3:] for r in controls.finance_star_cardinality(tables).collect()}
    assert len(found) == 13
    assert found["snapshot", "business_unit_key"] == (0, 0, 0, 1, False)  # one unit is idle
    assert found["cost", "consultant_key"] == (1, 0, 0, 0, False)  # the group that began before the hire
    assert found["cost", "deliverable_key"] == (0, 0, 0, 1, True) and found["cost", "project_key"] == (0, 0, 0, 0, True)
    tables["fin_dim_deliverable"] = tables["fin_dim_deliverable"].where("deliverable_id = 'D1'").unionByName(tables["fin_dim_deliverable"].where("deliverable_id = 'D1'"))
    twice = [tuple(r)[3:] for r in controls.finance_star_cardinality(tables).collect() if (r.fact_table, r.key_column) == ("fact_labor_cost", "deliverable_key")]
    assert twice == [(0, 2, 1, 0, False)]


def test_marts_and_source_report_the_same_hours(spark):
    tables = _firm()
    src = sources(spark, **tables)
    st = Staging(src)
    args = finance.int_project_monthly_labor(st), finance.int_project_monthly_expense(st), delivery.fact_project_delivery_snapshot(src)
    found = controls.reconcile_finance_delivery(st, finance.Finance(st).tables(), *args).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("P1", 202402, 0, 0, 0, 6, 6, 6, True, True), ("P1", 202403, 1, 1, 1, 0, 0, 0, True, True), ("P2", 202401, 5, 5, 5, 0, 0, 0, True, True),
        # The delivery mart leaves out an expense without deliverable.
        ("P2", 202402, 4, 4, 4, 16, 16, 12, True, False), (None, 202402, 5, 0, 0, 0, 0, 0, False, True)], key=str)
    assert isinstance(found[0].source_hours, Decimal)
