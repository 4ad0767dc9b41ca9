"""Sequence keys are exactly 1..n in key order, however many partitions there are."""

from pyspark.sql import functions as F

from ledgerloom.operators.keys import Asc, with_sequence_key


def _brute_force(rows, key):
    return sorted(rows, key=key)


def test_few_rows_match_sorted_order(spark):
    df = spark.createDataFrame([(f"P{i:04d}",) for i in (5, 3, 9, 1)], "id string")
    out = with_sequence_key(df, "k", ["id"]).orderBy("k").collect()
    assert [r.k for r in out] == [1, 2, 3, 4]
    assert [r.id for r in out] == ["P0001", "P0003", "P0005", "P0009"]


def test_many_partitions_are_gapless_and_ordered(spark):
    n = 5000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("v"), F.col("id").alias("payload")).repartition(13)
    out = with_sequence_key(df, "k", ["v"], partitions=17).collect()
    assert sorted(r.k for r in out) == list(range(1, n + 1))
    by_key = sorted(out, key=lambda r: r.k)
    assert [r.v for r in by_key] == sorted(r.v for r in out)


def test_hot_key_and_nulls_last_across_partitions(spark):
    # A third of the rows share one key value; NULL keys must come last.
    rows = [("hot", i) for i in range(400)] + [(f"k{i:04d}", i) for i in range(700)] + [(None, i) for i in range(100)]
    df = spark.createDataFrame(rows, "c string, m int")
    out = with_sequence_key(df, "k", [Asc("c"), Asc("m")], partitions=17).collect()
    assert sorted(r.k for r in out) == list(range(1, len(rows) + 1))
    ordered = sorted(out, key=lambda r: r.k)
    expected = _brute_force(rows, key=lambda t: (t[0] is None, t[0] or "", t[1]))
    assert [(r.c, r.m) for r in ordered] == expected


def test_many_more_partitions_than_the_rows_fill(spark):
    df = spark.range(60_000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 5000).alias("v"), "id")
    out = with_sequence_key(df, "k", ["v"], partitions=2000).orderBy("k").collect()
    assert [r.k for r in out] == list(range(1, 60_001))
    assert [r.v for r in out] == sorted((r.v for r in out), key=lambda v: (v is None, v or 0))


def test_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert with_sequence_key(df, "k", ["id"]).count() == 0
