"""Physical plans stay JVM-side, avoid nested loops and read only needed columns."""

import pytest

from ledgerloom import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
             "CartesianProduct"]

HEAVY = [
    "int_project_monthly_labor", "revenue_tm_labor", "fact_project_financial_snapshot", "fact_labor_cost",
    "fact_project_expense", "project_month_spine", "deliverable_monthly_activity", "fact_project_delivery_snapshot",
    "fact_hr_monthly", "dim_consultant", "fin_dim_consultant", "payroll_vs_salary", "tm_revenue_leakage",
    "client_revenue_top", "check_relationships", "source_load_audit", "approx_entry_hours_percentiles",
]


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_or_nested_loop_operators(spark, data_dir, name):
    plan = _executed(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_time_entry_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.int_project_monthly_labor(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "consultantdeliverable.parquet" in line]
    assert scans
    for line in scans:
        assert "last_update" not in line and "recordid" not in line


def test_expense_filter_reaches_the_scan(spark, data_dir):
    df = jobs.billable_expense_by_category_source(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(is_billable), EqualTo(is_billable,1)]" in plan


def test_top_clients_limit_each_year_before_the_shuffle(spark, data_dir):
    plan = _executed(jobs.client_revenue_top(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan
