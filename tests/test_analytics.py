"""Approximate answers within their error bounds; models judged on held-out rows."""

import math

import pandas as pd
from pyspark.sql import functions as F

from builders import staging
from ledgerloom import jobs
from ledgerloom.plans import approx, forecasting
from ledgerloom.plans.staging import Staging
from ledgerloom.sources import Sources, raw


def _auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    ranks, i = [0.0] * len(pairs), 0
    while i < len(pairs):
        j = i
        while j + 1 < len(pairs) and pairs[j + 1][0] == pairs[i][0]:
            j += 1
        for k in range(i, j + 1):
            ranks[k] = (i + j) / 2 + 1
        i = j + 1
    pos = sum(1 for _, y in pairs if y)
    neg = len(pairs) - pos
    rank_sum = sum(r for r, (_, y) in zip(ranks, pairs) if y)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_percentiles_lie_within_one_percent_of_rank(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = {r.business_unit_id: r for r in jobs.approx_entry_hours_percentiles(spark, src).collect()}
    e = pd.read_parquet(f"{src}/consultantdeliverable.parquet")
    c = pd.read_parquet(f"{src}/consultant.parquet")[["consultantid", "businessunitid"]]
    e = e[e["date"].str.strip().str.match(r"^\d{4}-\d{2}-\d{2}", na=False)]
    e = e[pd.to_datetime(e["date"].str.strip().str[:10], format="%Y-%m-%d", errors="coerce").notna()]
    e = e[e["hours"].notna()].merge(c, on="consultantid", how="left")
    for unit, grp in e.groupby(e["businessunitid"].astype("Int64"), dropna=False):
        values = sorted(float(h) for h in grp["hours"])
        row = got[None if pd.isna(unit) else int(unit)]
        assert row.entries == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * len(values))
            slack = max(1, math.ceil(0.01 * len(values)))
            lo = values[max(0, exact_rank - 1 - slack)]
            hi = values[min(len(values) - 1, exact_rank - 1 + slack)]
            assert lo <= float(est) <= hi


def test_top_deliverables_equal_exact_totals(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    top = jobs.approx_top_deliverables_by_hours(spark, src).collect()
    st = Staging(Sources(spark, src))
    exact = st.time_entries.groupBy("deliverable_id").agg(F.sum("hours_worked").alias("h")).orderBy(F.desc("h")).limit(20)
    assert [r.rank for r in top] == list(range(1, 21))
    assert sorted(float(r.estimated_hours) for r in top) == sorted(float(r.h) for r in exact.collect())


def test_late_risk_ranks_holdout_better_than_chance(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    st = Staging(Sources(spark, src))
    scored = forecasting.late_deliverable_risk(st)
    labels = {r.deliverable_id: r.submission_date > r.due_date
              for r in st.deliverable.filter("due_date is not null and submission_date is not null").collect()}
    rows = scored.collect()
    holdout = [r for r in rows if r.in_holdout]
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)
    assert all(r.deliverable_id.endswith("0") for r in holdout)
    assert len(holdout) >= 500
    assert _auc([r.late_probability for r in holdout], [labels[r.deliverable_id] for r in holdout]) >= 0.60


def test_cost_at_completion_beats_the_mean_on_held_out_projects(spark, data_dir):
    st = Staging(Sources(spark, f"{data_dir}/sf0.1"))
    held = F.col("project_id").endswith("0") | F.col("project_id").endswith("5")
    out = forecasting.project_cost_at_completion_model(st, exclude_from_training=held).withColumn("held", held).collect()
    done = [r for r in out if r.project_status == "Completed"]
    rows, train = [r for r in done if r.held], [r.cost_to_date for r in done if r.in_training]
    assert len(rows) > 50 and not any(r.in_training for r in rows) and len(train) > 500
    mean = sum(train) / len(train)
    model_err = sum((r.predicted_cost_at_completion - r.cost_to_date) ** 2 for r in rows)
    assert model_err < 0.75 * sum((mean - r.cost_to_date) ** 2 for r in rows)
    assert sum(abs(r.predicted_cost_at_completion - r.cost_to_date) for r in rows) < 0.7 * sum(abs(mean - r.cost_to_date) for r in rows)
    # Predictions of completed projects aren't raised to the known answer.
    assert sum(r.predicted_cost_at_completion < r.cost_to_date for r in rows) > len(rows) / 4
    in_progress = [r for r in out if r.project_status == "In Progress"]
    assert in_progress and all(r.predicted_cost_at_completion >= r.cost_to_date and not r.in_training for r in in_progress)


def test_progress_revenue_adds_up_to_price_times_progress(spark):
    st = staging(
        spark,
        project=[{"projectid": "P1", "type": "Fixed"}, {"projectid": "P2", "type": "Time and Material"}],
        deliverable=[
            {"deliverableid": "D1", "projectid": "P1", "price": 1000, "progress": 50,
             "actual_start_date": "2024-01-15", "submission_date": "2024-03-15"},
            {"deliverableid": "D2", "projectid": "P1", "price": 300, "progress": 100,
             "actual_start_date": "2024-02-01", "submission_date": "2024-02-01"},
            {"deliverableid": "D3", "projectid": "P2", "price": 999, "progress": 100, "actual_start_date": "2024-01-01"},
        ],
    )
    rows = forecasting.fixed_price_revenue_by_progress(st).collect()
    per = {}
    for r in rows:
        per[r.deliverable_id] = per.get(r.deliverable_id, 0.0) + r.revenue_recognized
    assert set(per) == {"D1", "D2"}
    assert math.isclose(per["D1"], 500.0) and math.isclose(per["D2"], 300.0)
    assert sorted(r.year_month_int for r in rows if r.deliverable_id == "D1") == [202401, 202402, 202403]


def test_progress_revenue_follows_the_reports(spark):
    fixed = {"projectid": "P1", "price": 1000}
    st = staging(
        spark,
        project=[{"projectid": "P1", "type": "Fixed"}],
        deliverable=[
            {**fixed, "deliverableid": "D1", "progress": 100, "actual_start_date": "2024-01-01", "submission_date": "2024-05-20"},
            {**fixed, "deliverableid": "D2", "progress": 40, "submission_date": "2024-02-10"},
            {**fixed, "deliverableid": "D3", "progress": 60, "actual_start_date": "2024-04-01", "submission_date": "2024-03-05"},
        ],
        deliverable_progress_history=[
            {"recordid": "R1", "deliverableid": "D1", "as_of_date": "2024-01-10", "progress": 5},
            {"recordid": "R2", "deliverableid": "D1", "as_of_date": "2024-01-31", "progress": 10},
            {"recordid": "R3", "deliverableid": "D1", "as_of_date": "2024-01-31", "progress": 20},
            {"recordid": "R4", "deliverableid": "D1", "as_of_date": "2024-03-02", "progress": 80},
            {"recordid": "R5", "deliverableid": "D1", "as_of_date": "2024-04-02", "progress": 70},
            {"recordid": "R6", "deliverableid": "D1", "as_of_date": "2024-04-31", "progress": 90},
        ],
    )
    rows = forecasting.fixed_price_revenue_by_progress(st).collect()
    assert {(r.deliverable_id, r.year_month_int): round(r.revenue_recognized, 6) for r in rows} == {
        ("D1", 202401): 200, ("D1", 202403): 600, ("D1", 202404): -100, ("D1", 202405): 300, ("D2", 202402): 400, ("D3", 202403): 600}


def test_distinct_counts_are_exact(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    st = Staging(Sources(spark, src))
    got = {r.year_month_int: r.active_consultants for r in approx.monthly_active_consultants(st).collect()}
    exact = st.time_entries.groupBy("year_month_int").agg(F.countDistinct("consultant_id").alias("n")).collect()
    assert got == {r.year_month_int: r.n for r in exact}


def test_deliverable_estimate_accuracy_against_hand_count(spark):
    from decimal import Decimal as D

    from ledgerloom.plans import reports

    st = staging(
        spark,
        deliverable=[
            # P1: D1 runs over plan, D2 has no entries, D3 is not submitted, D4 has a bad submission date.
            {"deliverableid": "D1", "projectid": "P1", "planned_hours": D("10.00"), "submission_date": "2024-03-01"},
            {"deliverableid": "D2", "projectid": "P1", "planned_hours": D("5.00"), "submission_date": " 2024-04-02 "},
            {"deliverableid": "D3", "projectid": "P1", "planned_hours": D("7.00"), "submission_date": None},
            {"deliverableid": "D4", "projectid": "P1", "planned_hours": D("3.00"), "submission_date": "2024-02-30"},
            # P2: planned hours unknown, so no ratio and no overrun.
            {"deliverableid": "D5", "projectid": "P2", "planned_hours": None, "submission_date": "2024-05-01"},
        ],
        consultantdeliverable=[
            {"recordid": "R1", "consultantid": "C1", "deliverableid": "D1", "date": "2024-02-01", "hours": D("6.00")},
            # A repeated copy counts again.
            {"recordid": "R1", "consultantid": "C1", "deliverableid": "D1", "date": "2024-02-01", "hours": D("6.00")},
            # An unparsable work date is left out.
            {"recordid": "R2", "consultantid": "C1", "deliverableid": "D1", "date": "not a date", "hours": D("50.00")},
            {"recordid": "R3", "consultantid": "C2", "deliverableid": "D3", "date": "2024-02-02", "hours": D("4.00")},
            {"recordid": "R4", "consultantid": "C2", "deliverableid": "D5", "date": "2024-02-03", "hours": D("2.50")},
        ],
    )
    got = {r.project_id: r for r in reports.deliverable_estimate_accuracy(st).collect()}
    assert set(got) == {"P1", "P2"}
    p1, p2 = got["P1"], got["P2"]
    assert (p1.submitted_deliverables, p1.planned_hours, p1.actual_hours) == (2, D("15.00"), D("12.00"))
    assert (p1.hours_variance, p1.overrun_deliverables) == (D("-3.00"), 1)
    assert math.isclose(p1.actual_to_planned_ratio, 12 / 15)
    assert (p2.submitted_deliverables, p2.planned_hours, p2.actual_hours) == (1, None, D("2.50"))
    assert (p2.hours_variance, p2.overrun_deliverables, p2.actual_to_planned_ratio) == (D("2.50"), 0, None)


def test_bench_by_unit_month_counts_each_consultant_once(spark):
    import datetime as dt
    from decimal import Decimal as D

    from ledgerloom.plans import reports

    jan = dt.date(2024, 1, 1)
    fact = spark.createDataFrame(
        [
            # C1 has two rows in January (two promotions) and billable work: employed, not benched.
            (1, jan, "C1", D("12.00"), 1),
            (1, jan, "C1", D("12.00"), 1),
            # C2 logged nothing billable, C3 has no hours recorded: both benched.
            (1, jan, "C2", D("0.00"), 1),
            (1, jan, "C3", None, 1),
            # C4 is outside headcount (already left), so it counts nowhere.
            (1, jan, "C4", D("0.00"), 0),
            (2, jan, "C5", D("8.00"), 1),
        ],
        "business_unit_key int, month_start_date date, consultant_id string, billable_hours decimal(18,2), "
        "headcount_flag int",
    )
    got = {r.business_unit_key: r for r in reports.bench_by_unit_month(fact).collect()}
    assert (got[1].employed_consultants, got[1].bench_consultants) == (3, 2)
    assert math.isclose(got[1].bench_rate, 2 / 3)
    assert (got[2].employed_consultants, got[2].bench_consultants, got[2].bench_rate) == (1, 0, 0.0)


def test_distinct_consultants_are_counted_in_bounded_shares(spark, monkeypatch):
    monkeypatch.setattr(raw, "ROWS_A_TASK", 3)
    entries = [{"consultantid": c, "deliverableid": d, "date": day} for c, d, day in [
        ("A", "D1", "2025-01-01"), ("A", "D1", "2025-01-09"), ("A", "D2", "2025-01-09"), ("B", "D2", "2025-01-30"), (None, "D2", "2025-02-01"),
        ("B", "D3", "2025-01-01"), ("B", "D9", "2025-01-01"), ("C", "D1", "no date")]]
    st = staging(spark, consultantdeliverable=entries, deliverable=[{"deliverableid": d, "projectid": p} for d, p in [("D1", "P1"), ("D2", "P1"), ("D3", "P2")]])
    counts = approx.distinct_consultants_per_project_month(st)
    assert sorted(map(tuple, counts.collect())) == [("P1", 202501, 2), ("P1", 202502, 0), ("P2", 202501, 1)]
    # Both times that repeats are dropped, each task has its share of the rows.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 2
