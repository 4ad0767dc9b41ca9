"""Checks report violations on bad rows and pass on clean ones."""

from pyspark.sql import functions as F

from builders import sources
from ledgerloom.operators import quality as q
from ledgerloom.plans import audit
from ledgerloom.sources import SchemaMismatch, Sources, raw

import pytest


def test_null_unique_orphan_and_domain_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", 3)], "k string, v int")
    nulls = {r.column_name: r.null_rows for r in q.null_counts(df, "t").collect()}
    assert nulls == {"k": 1, "v": 1}
    dupes = [(r.value, r.occurrences) for r in q.duplicate_values(df, "t", ["k"]).collect()]
    assert dupes == [("a", 2)]
    assert q.duplicate_values(df, "t", ["k", "v"]).count() == 0
    parent = spark.createDataFrame([("a",)], "k string")
    orphans = [(r.value, r.child_rows) for r in q.orphans(df, "k", parent, "k", "t.k").collect()]
    assert orphans == [("b", 1)]
    bad = [(r.value, r.value_rows) for r in q.unaccepted_values(df, "k", ["a"], "t.k").collect()]
    assert bad == [("b", 1)]
    counts = {r.value: r.value_rows for r in q.value_counts(df, "k", "t.k").collect()}
    assert counts == {"a": 2, None: 1, "b": 1}


def test_reconcile_flags_mismatches_and_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2), ("y", 3)], "k string, m int")
    right = spark.createDataFrame([(None, 1), ("x", 5)], "k string, m int")
    out = {r.k: r.matches for r in q.reconcile(left, right, ["k"], ["m"]).collect()}
    assert out == {None: True, "x": False, "y": False}


def test_source_audit_counts_repeats_and_enforces_schema(spark):
    rows = [{"recordid": "PE1", "amount": 5}, {"recordid": "PE1", "amount": 5}, {"recordid": None}]
    src = sources(spark, projectexpense=rows)
    got = {r.table_name: r for r in audit.source_load_audit(src).collect()}
    assert (got["projectexpense"].rows, got["projectexpense"].distinct_rows, got["projectexpense"].null_first_column) == (3, 2, 1)
    assert got["businessunit"].rows == 0
    wrong = sources(spark).with_tables({"title": spark.createDataFrame([(1, "x")], "titleid int, title_name string")})
    with pytest.raises(SchemaMismatch):
        wrong.verify("title")


def test_declared_tests_cover_56_assertions_and_catch_bad_rows(spark):
    assert len(audit.DECLARED_TESTS) == 56
    tables = {t: spark.createDataFrame([], "x int") for t in []}
    good = spark.createDataFrame([(1, "T1", "A", 1)], "title_key long, title_id string, title_name string, level_rank int")
    bad = spark.createDataFrame([(1, "T1", "A", None), (1, "T2", None, 2)],
                                "title_key long, title_id string, title_name string, level_rank int")
    tests = [t for t in audit.DECLARED_TESTS if t[0] == "dim_title"]
    tables = {"dim_title": good}
    assert all(r.passed for r in audit.run_declared_tests(tables, tests).collect())
    tables = {"dim_title": bad}
    failed = {(r.column_name, r.test): r.failures for r in audit.run_declared_tests(tables, tests).collect() if not r.passed}
    assert failed == {("title_key", "unique"): 1, ("title_name", "not_null"): 1, ("level_rank", "not_null"): 1}


def test_one_bad_file_among_good_ones_fails_the_audit(spark, scratch):
    folder = f"{scratch}/title.parquet"
    good = spark.createDataFrame([("x", "T1"), ("y", "T2")], "TITLE_NAME string, titleid string")
    good.repartition(2).write.parquet(folder)
    src = Sources(spark, scratch)
    src.verify("title")
    for bad, problem in [("T3 titleid", "missing column title_name"), ("T3 titleid,'x' title_name,1 extra", "undeclared column extra"),
                         ("3 titleid,'x' title_name", "titleid is int, declared string")]:
        other = f"{scratch}/{len(problem)}"
        good.write.parquet(f"{other}/title.parquet")
        spark.range(1).selectExpr(*bad.replace("T3", "'T3'").split(",")).coalesce(1).write.mode("append").parquet(f"{other}/title.parquet")
        with pytest.raises(SchemaMismatch, match=problem):
            Sources(spark, other).verify("title")


def test_column_tests_share_one_scan(spark, scratch):
    rows = [("a", 1, 0), ("a", None, 2), (None, 2, 2), ("b", 2, 1), ("b", 3, None)]
    spark.createDataFrame(rows, "k string, v int, flag int").write.parquet(f"{scratch}/t")
    tests = [("k", "not_null", None), ("k", "unique", None), ("v", "unique", None), ("flag", "accepted_values", [0, 1]), ("k", "accepted_values", ["a"]), ("v", "not_null", None)]
    found = q.column_failures(spark.read.parquet(f"{scratch}/t"), "t", tests)
    assert [(r.column_name, r.test, r.failures) for r in found.collect()] == [(c, t, n) for (c, t, _), n in zip(tests, [1, 2, 1, 1, 1, 1])]
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    none = q.column_failures(spark.createDataFrame([], "k string, v int, flag int"), "t", tests)
    assert [r.failures for r in none.collect()] == [0] * 6


def _grouped_in_shares(rows):
    return "RepartitionByExpression" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_source_audit_groups_bounded_shares_of_rows(spark, monkeypatch):
    monkeypatch.setattr(raw, "ROWS_A_TASK", 2)
    rows = [{"recordid": r, "amount": a} for r, a in [("PE1", 5), ("PE1", 5), ("PE1", None), ("PE1", None), (None, None), (None, None), ("PE2", 5)]]
    audited = audit.source_load_audit(sources(spark, projectexpense=rows))
    got = {r.table_name: r for r in audited.collect()}
    assert (got["projectexpense"].rows, got["projectexpense"].distinct_rows, got["projectexpense"].null_first_column) == (7, 4, 2)
    assert _grouped_in_shares(audited)


def test_unique_check_groups_bounded_shares_of_rows(spark, monkeypatch):
    monkeypatch.setattr(raw, "ROWS_A_TASK", 2)
    src = sources(spark, payroll=[{"recordid": r} for r in ("R1", "R2", "R1", "r1", None, None, "R3", "R1", "R3")])
    found = audit.check_unique(src, {"payroll": ["recordid"]})
    assert sorted(map(tuple, found.collect())) == [("payroll", "R1", 3), ("payroll", "R3", 2)]
    assert _grouped_in_shares(found)
