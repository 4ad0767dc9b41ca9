import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import date_key, exact_quotient, hash_parts, lenient_date, lenient_timestamp, strict_greatest


def test_lenient_date_accepts_only_real_iso_prefixes(spark):
    cases = [
        ("2024-03-05", dt.date(2024, 3, 5)),
        (" 2024-03-05 ", dt.date(2024, 3, 5)),
        ("2024-03-05 10:15:00", dt.date(2024, 3, 5)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2024-02-30", None),
        ("2023-02-29", None),
        ("05/03/2024", None),
        ("2024/03/05", None),
        ("2024-3-5", None),
        ("0000-00-00", None),
        ("n/a", None),
        ("TBD", None),
        ("", None),
        ("-", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_lenient_timestamp_takes_full_timestamps_and_bare_dates(spark):
    cases = [
        ("2024-03-05 10:15:30", dt.datetime(2024, 3, 5, 10, 15, 30)),
        (" 2024-03-05 ", dt.datetime(2024, 3, 5)),
        ("2024-03-05", dt.datetime(2024, 3, 5)),
        ("2024-02-30 10:00:00", None),
        ("2024-03-05 25:00:00", None),
        ("05/03/2024", None),
        ("unknown", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    out = df.select(lenient_timestamp("s").alias("t"))
    assert out.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert [r[0] for r in out.collect()] == [e for _, e in cases]


def test_keys_and_guards(spark):
    df = spark.createDataFrame([("C1", dt.date(2024, 1, 9), 1, None)], "a string, d date, x int, y int")
    r = df.select(
        date_key("d").alias("k"),
        hash_parts("a", F.date_format("d", "yyyy-MM-dd")).alias("h"),
        hash_parts("a", "y").alias("hn"),
        strict_greatest("x", "y").alias("g"),
    ).first()
    assert r.k == 20240109
    assert r.h == __import__("hashlib").md5(b"C1|2024-01-09").hexdigest()
    assert r.hn is None
    assert r.g is None


def test_exact_quotient_rounds_once(spark):
    df = spark.createDataFrame([("73500.00",)], "s string").select(F.col("s").cast("decimal(15,2)").alias("s"))
    got = df.select(F.round(exact_quotient("s", 2080), 6).alias("r")).first().r
    assert str(got) == "35.336538"
