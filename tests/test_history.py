"""Type-2 capture: every transition, idempotent reruns, versioned storage and replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import staging
from ledgerloom.operators.history import HistoryStore, RejectedLoad, apply_snapshot
from ledgerloom.plans import finance, marts
from ledgerloom.sources.store import committed_versions, read_version, write_new

T1, T2, T3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
SCHEMA = "project_id string, project_name string, project_status string"


def _load(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _versions(df):
    return sorted((r.project_id, r.project_name, r.project_status, r.dbt_valid_from, r.dbt_valid_to) for r in df.collect())


def test_each_transition(spark):
    first = apply_snapshot(None, _load(spark, [("P1", "a", "Open"), ("P2", "b", "Open"), ("P3", "c", "Open")]),
                           "project_id", ["project_status"], T1)
    second_load = _load(spark, [("P1", "a", "Done"), ("P2", "renamed", "Open"), ("P4", "d", "Open")])
    second = apply_snapshot(first, second_load, "project_id", ["project_status"], T2)
    assert _versions(second) == [
        ("P1", "a", "Done", T2, None),
        ("P1", "a", "Open", T1, T2),
        ("P2", "b", "Open", T1, None),
        ("P3", "c", "Open", T1, T2),
        ("P4", "d", "Open", T2, None),
    ]
    third = apply_snapshot(second, _load(spark, [("P1", "a", "Done"), ("P2", "b", "Open"), ("P3", "c", "Open"),
                                                 ("P4", "d", "Open")]), "project_id", ["project_status"], T3)
    assert ("P3", "c", "Open", T3, None) in _versions(third)
    open_per_key = third.filter(F.col("dbt_valid_to").isNull()).groupBy("project_id").count()
    assert open_per_key.filter("count > 1").count() == 0


def test_rerun_changes_nothing(spark):
    load = _load(spark, [("P1", "a", None), ("P2", "b", "Open")])
    once = apply_snapshot(None, load, "project_id", ["project_status"], T1)
    twice = apply_snapshot(once, load, "project_id", ["project_status"], T1)
    assert _versions(once) == _versions(twice)


def test_scd_id_is_md5_of_key_and_time(spark):
    (row,) = apply_snapshot(None, _load(spark, [("P1", "a", "Open")]), "project_id", ["project_status"], T1).collect()
    assert row.dbt_scd_id == __import__("hashlib").md5(b"P1|2026-01-01 00:00:00").hexdigest()


def test_store_keeps_versions_and_rejects_bad_loads(spark, scratch):
    load_schema = _load(spark, []).schema
    store = HistoryStore(spark, f"{scratch}/h", load_schema, "project_id", ["project_status"])
    store.capture(_load(spark, [("P1", "a", "Open")]), T1)
    store.capture(_load(spark, [("P1", "a", "Done")]), T2)
    assert store.versions() == ["run_ts=20260101T000000", "run_ts=20260201T000000"]
    assert store.read("run_ts=20260101T000000").count() == 1
    assert store.capture(_load(spark, [("P1", "a", "Done")]), T2).count() == 2
    with pytest.raises(RejectedLoad):
        store.capture(_load(spark, [("P1", "a", "Open"), ("P1", "b", "Open")]), T3)
    with pytest.raises(RejectedLoad):
        store.capture(_load(spark, [(None, "a", "Open")]), T3)
    with pytest.raises(ValueError):
        store.capture(_load(spark, [("P1", "a", "Open")]), T1 - dt.timedelta(days=1))
    assert len(store.versions()) == 2


def test_replay_applies_loads_in_order_and_resumes(spark, scratch):
    loads = [
        (T3, _load(spark, [("P1", "a", "Done")])),
        (T1, _load(spark, [("P1", "a", "Open"), ("P2", "b", "Open")])),
        (T2, _load(spark, [("P1", "a", "Open")])),
    ]
    history = marts.replay_history(spark, scratch, [(ts, _full(spark, df)) for ts, df in loads])
    got = sorted((r.project_id, r.project_status, r.dbt_valid_from, r.dbt_valid_to) for r in history.collect())
    assert got == [("P1", "Done", T3, None), ("P1", "Open", T1, T3), ("P2", "Open", T1, T2)]
    again = marts.replay_history(spark, scratch, [(ts, _full(spark, df)) for ts, df in loads])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, history.collect()))


def _full(spark, df):
    """Widen a three-column load to the project history's columns (others NULL)."""
    from pyspark.sql import functions as F

    schema = finance.project_load(staging(spark)).schema
    return df.select(*[
        F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


def test_first_load_history_matches_stored_capture(spark, scratch):
    projects = [{"projectid": "P1", "name": "a", "status": "Open"}, {"projectid": "P2", "name": "b"}]
    st = staging(spark, project=projects)
    wh = marts.Warehouse(spark, scratch)
    stored = marts.capture_project_history(wh, st)
    memory = finance.first_load_history(st)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, memory.select(*stored.columns).collect()))


def test_views_over_staging_and_stored_marts(spark, scratch):
    from ledgerloom.plans.staging import register_staging_views
    from builders import sources

    src = sources(spark, project=[{"projectid": "P1", "name": "a", "actual_start_date": " 2024-01-05 "}],
                  businessunit=[{"businessunitid": 1, "business_unit_name": "North"}])
    st = staging(spark, project=[{"projectid": "P1", "name": "a", "actual_start_date": " 2024-01-05 "}])
    names = register_staging_views(st, prefix="t_")
    assert "t_stg_project" in names
    row = spark.sql("SELECT project_id, actual_start_date FROM t_stg_project").first()
    assert row.project_id == "P1" and row.actual_start_date == dt.date(2024, 1, 5)
    wh = marts.Warehouse(spark, scratch)
    marts.build_delivery_mart(wh, src)
    wh.register_views("delivery", ["dim_business_unit"], prefix="t_")
    assert spark.sql("SELECT business_unit_key FROM t_dim_business_unit").first()[0] == 1
    marts.build_delivery_mart(wh, src)
    assert len(committed_versions(spark, wh.path("delivery", "dim_business_unit"))) == 2


def test_empty_partitioned_version_keeps_its_schema(spark, scratch):
    df = spark.createDataFrame([], "month_key int, amount decimal(18,2)").withColumn("year", F.col("month_key"))
    path = write_new(df, f"{scratch}/empty_fact", partition_by=["year"])
    back = read_version(spark, path)
    assert back.count() == 0
    assert back.select("month_key", "amount").schema == df.select("month_key", "amount").schema
    full = spark.createDataFrame([(202401, 5)], "month_key int, amount int")
    assert read_version(spark, write_new(full, f"{scratch}/full")).collect() == [(202401, 5)]
