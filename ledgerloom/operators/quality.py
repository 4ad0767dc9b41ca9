"""Data-quality assertions and reconciliation as violation DataFrames.

Each check returns the rows that violate it, so it passes on an empty result
and its output says exactly what is wrong. Every check is a single
aggregate or anti join per table; none collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, from one pass over the table."""
    columns = list(df.columns) if columns is None else list(columns)
    sums = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_rows"))
        for i, c in enumerate(columns)
    ])
    return sums.select(F.inline(pairs)).select(F.lit(table).alias("table_name"), "column_name", "null_rows")


def duplicate_values(df: DataFrame, table: str, columns: list[str], sep: str = "|") -> DataFrame:
    """(table_name, value, occurrences) for values, or column sets, held by more than one row.

    NULL values, and sets with any NULL part, are ignored. A set's value is its
    parts' text joined by ``sep``.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    not_null = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
    value = cols[0].cast("string") if len(cols) == 1 else F.concat_ws(sep, *[c.cast("string") for c in cols])
    counted = df.filter(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.filter(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"),
        (F.col(f"`{columns[0]}`").cast("string") if len(columns) == 1
         else F.concat_ws(sep, *[F.col(f"`{c}`").cast("string") for c in columns])).alias("value"),
        "occurrences",
    )


def column_failures(df: DataFrame, table: str, tests: list[tuple[str, str, list | None]]) -> DataFrame:
    """(table_name, column_name, test, failures) for all of a table's column tests, from one scan.

    ``tests`` has column, test and accepted values. Failures are NULL rows for
    ``not_null``, values held by more than one row for ``unique`` and different values
    outside the list for ``accepted_values``; the last two ignore NULL. Each column's
    values are counted by their text, on the map side first.
    """
    counted = {c for c, test, _ in tests if test != "not_null"}
    names = list(dict.fromkeys(c for c, _, _ in tests))
    texts = [F.col(f"`{c}`").cast("string") if c in counted else F.when(F.col(f"`{c}`").isNotNull(), F.lit("")) for c in names]
    values = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("c"), t.alias("v")) for i, t in enumerate(texts)])).alias("s"))
    counts = values.groupBy("s.c", "s.v").agg(F.count(F.lit(1)).alias("n"))

    def failures(column: str, test: str, accepted: list | None) -> Column:
        own, value = F.col("c") == names.index(column), F.col("v")
        if test == "not_null":
            return F.coalesce(F.sum(F.when(own & value.isNull(), F.col("n"))), F.lit(0))
        if test == "unique":
            return F.count_if(own & value.isNotNull() & (F.col("n") > 1))
        return F.count_if(own & value.isNotNull() & ~value.isin([str(a) for a in accepted]))

    sums = counts.agg(*[failures(*test).cast("long").alias(f"f{i}") for i, test in enumerate(tests)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(test).alias("test"), F.col(f"f{i}").alias("failures")) for i, (c, test, _) in enumerate(tests)])
    return sums.select(F.inline(rows)).select(F.lit(table).alias("table_name"), "column_name", "test", "failures")


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, relation: str) -> DataFrame:
    """(relation, value, child_rows) for non-NULL child values with no parent row.

    Child values are counted before the anti join, so a hot value costs one
    row in the shuffle, not one per child row.
    """
    counted = (
        child.filter(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("__v"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_col).alias("__p")).filter(F.col("__p").isNotNull())
    missing = counted.join(parents, F.col("__v") == F.col("__p"), "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col("__v").cast("string").alias("value"), "child_rows")


def unaccepted_values(df: DataFrame, column: str, accepted: list, check_name: str) -> DataFrame:
    """(check_name, value, value_rows) for non-NULL values outside ``accepted``; exact comparison."""
    c = F.col(f"`{column}`")
    return (
        df.filter(c.isNotNull() & ~c.isin(accepted))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("value_rows"))
        .select(F.lit(check_name).alias("check_name"), "value", "value_rows")
    )


def value_counts(df: DataFrame, column: str, column_name: str) -> DataFrame:
    """(column_name, value, value_rows) for every distinct value, NULL included."""
    c = F.col(f"`{column}`")
    return (
        df.groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("value_rows"))
        .select(F.lit(column_name).alias("column_name"), "value", "value_rows")
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    measures: list[str],
    left_prefix: str = "left_",
    right_prefix: str = "right_",
) -> DataFrame:
    """Full outer join on ``keys`` (NULL matches NULL) with both sides' measures and a match flag.

    ``matches`` is true exactly when every measure agrees, NULL equal to NULL.
    """
    lk = left.select(*[F.col(k).alias(f"__lk{i}") for i, k in enumerate(keys)],
                     *[F.col(m).alias(f"{left_prefix}{m}") for m in measures])
    rk = right.select(*[F.col(k).alias(f"__rk{i}") for i, k in enumerate(keys)],
                      *[F.col(m).alias(f"{right_prefix}{m}") for m in measures])
    cond = reduce(lambda a, b: a & b, [F.col(f"__lk{i}").eqNullSafe(F.col(f"__rk{i}")) for i in range(len(keys))])
    j = lk.join(rk, cond, "full")
    agree = reduce(lambda a, b: a & b, [F.col(f"{left_prefix}{m}").eqNullSafe(F.col(f"{right_prefix}{m}")) for m in measures])
    return j.select(
        *[F.coalesce(F.col(f"__lk{i}"), F.col(f"__rk{i}")).alias(k) for i, k in enumerate(keys)],
        *[F.col(f"{left_prefix}{m}") for m in measures],
        *[F.col(f"{right_prefix}{m}") for m in measures],
        agree.alias("matches"),
    )
