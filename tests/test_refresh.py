"""Extracts taken in one after another: history, marts and their dates."""

import datetime as dt
import threading
from pathlib import Path

from pyspark.sql import functions as F

from builders import sources
from ledgerloom.plans import finance, marts
from ledgerloom.plans.staging import Staging
from ledgerloom.sources.store import committed_versions, write_new

JANUARY, FEBRUARY = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def _extract(spark, status, extra_months=0):
    return sources(
        spark,
        businessunit=[{"businessunitid": 1, "business_unit_name": "North"}],
        client=[{"clientid": 1, "client_name": "Acme"}],
        consultant=[{"consultantid": "C1", "businessunitid": 1}],
        title=[{"titleid": "T1", "title_name": "Consultant"}],
        consultanttitlehistory=[{"recordid": "H1", "consultantid": "C1", "titleid": "T1", "start_date": "2023-01-01", "event_type": "Hire", "salary": 208000}],
        project=[{"projectid": "P1", "clientid": 1, "unitid": 1, "status": status, "actual_start_date": "2024-01-01", "actual_end_date": "2024-03-31"},
                 {"projectid": "P2", "clientid": 1, "unitid": 1, "status": "Completed", "actual_start_date": "2024-01-01", "actual_end_date": "2024-01-31"}],
        deliverable=[{"deliverableid": "D1", "projectid": "P1"}],
        consultantdeliverable=[{"recordid": "E1", "consultantid": "C1", "deliverableid": "D1", "date": "2024-02-05", "hours": 3}],
        projectexpense=[{"recordid": "X1", "projectid": "P1", "date": "2024-02-05", "amount": 9, "category": "Travel"}],
    )


def _usage(wh):
    return sorted(
        ((r.project_id, r.project_status, r.dbt_valid_from, r.dbt_valid_to, r.is_current, r.snapshot_rows, r.labor_rows, r.expense_rows, r.labor_cost)
         for r in marts.project_version_usage(wh).collect()), key=str)


def test_facts_follow_the_newest_project_version(spark, scratch):
    wh = marts.Warehouse(spark, scratch)
    first, second = (Staging(_extract(spark, status)) for status in ("In Progress", "Completed"))
    marts.take_in_extract(wh, first, JANUARY)
    assert _usage(wh) == [("P1", "In Progress", JANUARY, None, True, 3, 1, 1, 300), ("P2", "Completed", JANUARY, None, True, 1, 0, 0, 0)]
    marts.take_in_extract(wh, second, FEBRUARY)
    after = [("P1", "Completed", FEBRUARY, None, True, 3, 1, 1, 300), ("P1", "In Progress", JANUARY, FEBRUARY, False, 0, 0, 0, 0),
             ("P2", "Completed", JANUARY, None, True, 1, 0, 0, 0)]
    assert _usage(wh) == after
    stored = [committed_versions(spark, wh.path("finance", t)) for t in marts.FINANCE_TABLES]
    for extract, run_ts in ((first, JANUARY), (second, FEBRUARY)):
        marts.take_in_extract(wh, extract, run_ts)
    assert [committed_versions(spark, wh.path("finance", t)) for t in marts.FINANCE_TABLES] == stored
    assert all(len(v) == 2 and v[0].endswith("run_ts=20260101T000000.as_of=20260503") for v in stored) and _usage(wh) == after


def test_finance_mart_holds_what_each_table_states(spark, scratch):
    wh, st = marts.Warehouse(spark, scratch), Staging(_extract(spark, "In Progress"))
    counts = {r.table_name: r.rows for r in marts.build_finance_mart(wh, st, dt.date(2024, 2, 29)).collect()}
    assert counts == {
        "fin_dim_date": 4018, "fin_dim_businessunit": 1, "fin_dim_client": 1, "fin_dim_project": 2, "fin_dim_consultant": 1, "dim_consultant_title": 1,
        "dim_expense_category": 1, "fin_dim_deliverable": 1, "fact_labor_cost": 1, "fact_project_expense": 1, "fact_project_financial_snapshot": 3}
    assert wh.history().versions() == []  # a build captures nothing
    tables = finance.Finance(st, None, dt.date(2024, 2, 29)).tables()
    for name in counts:
        assert sorted(map(str, wh.read("finance", name).collect())) == sorted(map(str, tables[name].collect())), name


def test_each_night_gives_new_tables_and_a_stopped_one_goes_on(spark, scratch, monkeypatch):
    wh = marts.Warehouse(spark, scratch)
    build = marts.build_hr_mart
    monkeypatch.setattr(marts, "build_hr_mart", lambda *a: 1 / 0)  # the first try stops half-way
    try:
        marts.nightly_refresh(wh, _extract(spark, "In Progress"), JANUARY)
    except ZeroDivisionError:
        pass
    monkeypatch.setattr(marts, "build_hr_mart", build)
    counts = {r.table_name: r.rows for r in marts.nightly_refresh(wh, _extract(spark, "In Progress"), JANUARY).collect()}
    assert len(committed_versions(spark, wh.path("finance", "fin_dim_project"))) == 1 and len(counts) == 21
    assert (counts["project_snapshot"], counts["fact_project_financial_snapshot"], counts["dim_consultant"], counts["fact_project_delivery_snapshot"]) == (2, 4, 1, 1)
    again = {r.table_name: r.rows for r in marts.nightly_refresh(wh, _extract(spark, "Completed"), FEBRUARY, dt.date(2024, 1, 31)).collect()}
    assert (again["project_snapshot"], again["fin_dim_project"], again["fact_project_financial_snapshot"]) == (3, 3, 2)


def test_finance_and_delivery_marts_are_built_at_the_same_time(spark, scratch, monkeypatch):
    both = threading.Barrier(2, timeout=300)
    for name in ("build_finance_mart", "build_delivery_mart"):
        monkeypatch.setattr(marts, name, lambda *a, build=getattr(marts, name): both.wait() >= 0 and build(*a))
    assert marts.nightly_refresh(marts.Warehouse(spark, scratch), _extract(spark, "In Progress"), JANUARY).count() == 21


def test_files_of_a_partitioned_table_follow_its_size(spark, scratch):
    rows = spark.range(0, 4000, 1, 40).select("id", (F.lit(2020) + F.col("id") % 5).alias("year"))
    path = write_new(rows, f"{scratch}/fact", partition_by=["year"])
    assert [len(list(year.glob("part-*"))) for year in Path(path).glob("year=*")] == [1] * 5


def test_stored_labor_rows_are_dealt_out_before_they_get_hashed_keys(spark):
    f = finance.Finance(Staging(_extract(spark, "In Progress")))
    fact = f.tables(by_year=True)["fact_labor_cost"]
    assert fact.collect() == finance.fact_labor_cost(f.st, f.dim_project).collect() != []
    above, below = fact._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert above.count("md5(") == 4 and "md5(" not in below
