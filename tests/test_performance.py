"""Earned value, overhead, reconciliation, late entries and capacity, counted by hand."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from builders import sources, staging
from ledgerloom.operators.allocation import allocate
from ledgerloom.plans import finance, hr, performance

AS_OF = dt.date(2024, 6, 30)


def test_shares_add_up_to_the_cent_whatever_the_weights(spark):
    rng = random.Random(4)
    members = [(k % 5, i, Decimal(rng.choice([0, 1, 1, 33, 250, 999999])) / 100) for i, k in enumerate(range(200))]
    members += [(7, 1000, Decimal(0)), (7, 1001, None), (None, 1002, Decimal(1)), (8, 1003, Decimal(-3)), (8, 1004, Decimal(3))]
    pots = {0: Decimal("100.00"), 1: Decimal("-0.07"), 2: Decimal("99999999.99"), 3: Decimal("0.00"), 7: Decimal("5.00"), 8: Decimal("1.01")}
    rows = spark.createDataFrame(members, "g int, id int, w decimal(12,2)").repartition(7)
    out = allocate(rows, spark.createDataFrame(list(pots.items()), "g int, amount decimal(18,2)"), ["g"], "amount", "w", ["id"]).collect()
    sums, shares = defaultdict(Decimal), {r.id: r.share for r in out}
    for r in out:
        sums[r.g] += r.share
    assert len(out) == len(members)
    assert sums == {0: pots[0], 1: pots[1], 2: pots[2], 3: 0, 4: 0, 7: 0, None: 0, 8: pots[8]}
    assert (shares[1003], shares[1004]) == (0, Decimal("1.01"))
    for g in (0, 1, 2):
        own = [(i, w) for k, i, w in members if k == g]
        whole = sum(w for _, w in own)
        assert all(abs(shares[i] - pots[g] * w / whole) < Decimal("0.01") for i, w in own)


def _people(*consultants):
    return dict(
        consultant=[{"consultantid": c, "businessunitid": unit} for c, unit in consultants],
        title=[{"titleid": "T1", "title_name": "Consultant"}],
        consultanttitlehistory=[{"recordid": f"H{c}", "consultantid": c, "titleid": "T1", "start_date": "2023-01-01",
                                 "event_type": "Hire", "salary": 208000} for c, _ in consultants],
    )


def _entry(n, deliverable, date, hours, arrived=None, consultant="C1"):
    return {"recordid": f"E{n}", "consultantid": consultant, "deliverableid": deliverable, "date": date, "hours": hours, "last_update": arrived}


def test_earned_value_carries_reports_over_gaps(spark):
    st = staging(
        spark, **_people(("C1", 1)),
        project=[{"projectid": "P1", "type": "Fixed", "estimated_budget": 1000, "actual_start_date": "2024-02-10", "actual_end_date": "2024-05-31"},
                 {"projectid": "P2", "type": "Fixed", "actual_start_date": "2024-02-10", "actual_end_date": "2024-05-31"},
                 {"projectid": "P3", "estimated_budget": 500, "planned_start_date": "2024-05-02", "planned_end_date": "2024-05-31"}],
        deliverable=[{"deliverableid": "A", "projectid": "P1", "planned_hours": 30, "due_date": "2024-03-31"},
                     {"deliverableid": "B", "projectid": "P1", "planned_hours": 10, "due_date": "2024-04-01"},
                     {"deliverableid": "C", "projectid": "P1", "planned_hours": 0, "due_date": "2024-02-01"},
                     {"deliverableid": "D", "projectid": "P3", "due_date": "2024-02-01"}],
        deliverable_progress_history=[
            {"recordid": r, "deliverableid": d, "as_of_date": day, "progress": p} for r, d, day, p in [
                ("R1", "A", "2024-01-20", 20), ("R2", "A", "2024-04-05", 60), ("R4", "A", "2024-04-20", 40), ("R3", "A", "2024-04-20", 90),
                ("R5", "A", "2024-04-30", None), ("R6", "A", "n/a", 100), ("R7", "B", "2024-05-31", 100), ("R8", "C", "2024-02-01", 100), ("R9", "A", "2024-06-01", 100)]],
        consultantdeliverable=[_entry(1, "A", "2024-03-05", 4)],
    )
    rows = finance.financial_snapshot_rows(st, finance.fin_dim_project(finance.first_load_history(st)), AS_OF)
    found = {(r.project_id, r.month_key): tuple(r)[2:] for r in performance.project_earned_value(st, rows).collect()}
    # A counts three times as much as B: 20 % of A, then 40 %, then also all of B.
    assert found == {
        ("P1", 20240229): (150.0, 0.0, Decimal(0), None, None),
        ("P1", 20240331): (150.0, 750.0, Decimal(400), 0.375, 0.2),
        ("P1", 20240430): (300.0, 1000.0, Decimal(400), 0.75, 0.3),
        ("P1", 20240531): (550.0, 1000.0, Decimal(400), 1.375, 0.55),
        ("P3", 20240531): (None, None, Decimal(0), None, None),
    }


def test_overhead_is_shared_by_hours_and_nothing_is_lost(spark):
    st = staging(
        spark, **_people(("C1", 1)),
        project=[{"projectid": "P1", "unitid": 1, "type": "Fixed"}, {"projectid": "P2", "unitid": 1}, {"projectid": "P3", "unitid": 2}],
        deliverable=[{"deliverableid": "A", "projectid": "P1", "price": 5000, "invoiced_date": "2024-03-09"}, {"deliverableid": "B", "projectid": "P2"},
                     {"deliverableid": "C", "projectid": "P3"}],
        consultantdeliverable=[_entry(1, "A", "2024-03-05", 2), _entry(2, "B", "2024-03-06", 1), _entry(3, "C", "2024-04-05", 8)],
        indirect_costs=[{"recordid": f"I{i}", "businessunitid": u, "yearmonth": m, "amount": a} for i, (u, m, a) in enumerate([
            (1, " 202403 ", "60.00"), (1, "202403", "40.00"), (1, "202404", "7.00"), (2, "202413", "3.00"), (None, "202403", "2.00"), (2, "202404", None), (2, None, "-1.00")])],
    )
    rows = performance.business_unit_overhead(st).collect()
    assert {(r.business_unit_id, r.year_month_int, r.project_id): r.overhead for r in rows} == {
        (1, 202403, "P1"): Decimal("66.67"), (1, 202403, "P2"): Decimal("33.33"), (2, 202404, "P3"): 0,
        (1, 202404, None): 7, (2, None, None): 2, (None, 202403, None): 2}
    (best,) = [r for r in rows if r.project_id == "P1"]
    assert (best.revenue_recognized, best.direct_cost, best.profit_after_overhead) == (5000, 200, Decimal("4733.33"))


def _left_out(spark):
    return staging(
        spark, **_people(("C1", 1)),
        project=[{"projectid": "P1", "actual_start_date": "2024-02-10", "actual_end_date": "2024-04-10", "planned_start_date": "2023-01-01"}, {"projectid": "P2"}],
        deliverable=[{"deliverableid": "A", "projectid": "P1"}, {"deliverableid": "B", "projectid": "P2"}, {"deliverableid": "C", "projectid": "P9"}],
        consultantdeliverable=[_entry(i, d, day, 1) for i, (d, day) in enumerate([
            ("A", "2024-01-31"), ("A", "2024-02-01"), ("A", "2024-03-01"), ("A", "2024-04-01"), ("B", "2024-03-01"), ("C", "2024-03-01")])],
        projectexpense=[{"recordid": "X1", "date": "2024-03-01", "amount": 5}, {"recordid": "X2", "projectid": "P1", "date": "2024-03-01", "amount": 6}],
    )


def test_amounts_outside_the_snapshot_have_a_reason(spark, scratch, monkeypatch):
    st = _left_out(spark)
    dim = finance.fin_dim_project(finance.first_load_history(st))
    rows = performance.reconcile_financial_snapshot(st, dim, f"{scratch}/left", AS_OF).collect()
    assert {(r.project_id, r.year_month_int): (r.labor_cost, r.expense_cost, r.reason) for r in rows} == {
        ("P1", 202401): (100, 0, "before start"), ("P1", 202404): (100, 0, "after last month"), ("P2", 202403): (100, 0, "no start date"),
        ("P9", 202403): (100, 0, "unknown project"), (None, 202403): (0, 5, "unknown project")}
    # A snapshot that misses a month it should have is reported.
    whole = finance.fact_project_financial_snapshot
    monkeypatch.setattr(finance, "fact_project_financial_snapshot", lambda *a: whole(*a).where("month_key <> 20240331"))
    with pytest.raises(performance.AmountsDisagree, match="labor_cost: 600"):
        performance.reconcile_financial_snapshot(st, dim, f"{scratch}/left", AS_OF)


def test_late_entries_count_in_both_months(spark):
    st = staging(
        spark, **_people(("C1", 1)), deliverable=[{"deliverableid": "A", "projectid": "P1"}, {"deliverableid": "B"}],
        consultantdeliverable=[
            _entry(1, "A", "2024-01-31", 2, "2024-02-01 00:00:00"), _entry(1, "A", "2024-01-31", 2, "2024-02-01 00:00:00"), _entry(2, "A", "2024-01-01", 2, "2024-01-31 10:00:00"),
            _entry(3, "A", "2024-01-05", -1, "2024-02-09 10:00:00", "C9"), _entry(4, "B", "2024-01-05", None, "2025-01-09 10:00:00", "C9"),
            _entry(5, "A", "2024-01-05", 5), _entry(6, "X", "2024-01-05", 5, "2024-02-09 10:00:00"), _entry(7, "A", "2024-05-05", 5, "2024-02-09 10:00:00")])
    assert sorted(map(tuple, performance.prior_period_labor_adjustments(st).collect()), key=str) == [
        ("P1", 202401, 202402, 3, 3, 400), (None, 202401, 202501, 1, None, None)]


def test_capacity_of_units(spark):
    tables = dict(
        _people(("C1", 1), ("C2", 1), ("C3", 3), ("C4", None)),
        project=[{"projectid": "P1", "unitid": 1}, {"projectid": "P2", "unitid": 2}],
        deliverable=[{"deliverableid": d, "projectid": p, "planned_hours": h, "status": s, "submission_date": sub} for d, p, h, s, sub in [
            ("A", "P1", 100, None, None), ("B", "P1", None, "In Progress", "n/a"), ("C", "P1", 50, "Completed", None), ("D", "P1", 50, "completed", "2024-01-01"),
            ("E", "P2", 10, "Not Started", None), ("F", "P8", 7, "Not Started", None)]],
        consultantdeliverable=[_entry(1, "A", "2024-01-31", 20), _entry(1, "A", "2024-01-31", 20), _entry(2, "E", "2024-01-31", 20), _entry(3, "A", "bad", 9)])
    found = performance.unit_capacity_outlook(staging(spark, **tables), hr.dim_consultant(sources(spark, **tables))).collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 2, 1, 60, 2, 320, 0.1875), (2, 1, 0, 0, 0, 0, None), (3, 0, 0, 0, 1, 160, 0.0), (None, 1, 0, 7, 1, 160, 0.04375)]
