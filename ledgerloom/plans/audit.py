"""Source audits, default data-quality checks and the marts' declared assertions.

All checks are violation queries (see ``ledgerloom.operators.quality``); the
job-level functions here only choose which tables and columns to check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators import quality as q
from ledgerloom.sources import RAW_SCHEMAS, RAW_TABLES, Sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_load_audit(src: Sources) -> DataFrame:
    """Rows, distinct rows and NULL first-column rows per raw table, before staging.

    Each file's stored schema is checked against the declared one first (a
    footer read); a missing or mistyped column fails the job. The three counts
    come from one aggregate per table: rows are grouped on every column (NULL
    equal to NULL), a bounded number of them in each task.
    """
    frames = []
    for name in RAW_TABLES:
        src.verify(name)
        df = src.dealt(name, src.table(name).columns)
        cols = [F.col(f"`{c}`") for c in df.columns]
        first = df.columns[0]
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("distinct_rows"),
                F.coalesce(F.sum(F.when(F.col(f"`{first}`").isNull(), F.col("__n"))), F.lit(0))
                .cast("long").alias("null_first_column"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "null_first_column")
        )
    return _union(frames)


def check_not_null(src: Sources, checks: dict[str, list[str]] | None = None) -> DataFrame:
    """NULL counts for the requested columns (default: every column of every raw table)."""
    checks = checks or {t: [f.name for f in RAW_SCHEMAS[t].fields] for t in RAW_TABLES}
    return _union([q.null_counts(src.table(t), t, cols) for t, cols in checks.items()])


def check_unique(src: Sources, checks: dict[str, list[str]] | None = None) -> DataFrame:
    """Values held by more than one row (default: the first column of each raw table)."""
    checks = checks or {t: [RAW_SCHEMAS[t].fields[0].name] for t in RAW_TABLES}
    return _union([q.duplicate_values(src.dealt(t, cols), t, cols) for t, cols in checks.items()])


# Foreign keys between raw tables: (child table, column, parent table, column).
DEFAULT_RELATIONS = [
    ("consultantdeliverable", "deliverableid", "deliverable", "deliverableid"),
    ("consultantdeliverable", "consultantid", "consultant", "consultantid"),
    ("projectexpense", "projectid", "project", "projectid"),
    ("deliverable", "projectid", "project", "projectid"),
    ("project", "clientid", "client", "clientid"),
]


def check_relationships(src: Sources, relations: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    relations = relations or DEFAULT_RELATIONS
    return _union([
        q.orphans(src.table(ct), cc, src.table(pt), pc, f"{ct}.{cc}") for ct, cc, pt, pc in relations
    ])


# Accepted values of the source domains.
DEFAULT_ACCEPTED = [
    ("consultanttitlehistory", "event_type", ["Hire", "Promotion", "Raise", "Layoff"]),
    ("project", "type", ["Fixed", "Time and Material"]),
    ("project", "status", ["Not Started", "In Progress", "Completed"]),
    ("deliverable", "status", ["Not Started", "In Progress", "Completed"]),
]


def check_accepted_values(src: Sources, checks: list[tuple[str, str, list]] | None = None) -> DataFrame:
    checks = checks or DEFAULT_ACCEPTED
    return _union([q.unaccepted_values(src.table(t), c, vals, f"{t}.{c}") for t, c, vals in checks])


DEFAULT_PROFILES = [
    ("projectexpense", "category"),
    ("projectexpense", "is_billable"),
    ("project", "type"),
    ("project", "status"),
    ("deliverable", "status"),
    ("consultanttitlehistory", "event_type"),
]


def profile_value_counts(src: Sources, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    columns = columns or DEFAULT_PROFILES
    return _union([q.value_counts(src.table(t), c, f"{t}.{c}") for t, c in columns])


# ------------------------------------------------------- declared assertions
# The marts' declared tests: (table, column, test, argument). Tests are
# not_null, unique, relationships (argument: parent table and column) and
# accepted_values (argument: the accepted list).
DECLARED_TESTS: list[tuple[str, str, str, object]] = [
    ("dim_consultant", "consultant_key", "not_null", None),
    ("dim_consultant", "consultant_key", "unique", None),
    ("dim_consultant", "consultant_id", "not_null", None),
    ("dim_consultant", "consultant_id", "unique", None),
    ("dim_consultant", "full_name", "not_null", None),
    ("dim_consultant", "business_unit_id", "not_null", None),
    ("dim_consultant", "business_unit_id", "relationships", ("dim_business_unit", "business_unit_id")),
    ("dim_consultant", "hire_date", "not_null", None),
    ("dim_consultant", "employment_status", "not_null", None),
    ("dim_consultant", "employment_status", "accepted_values", ["Active", "Terminated"]),
    ("dim_title", "title_key", "not_null", None),
    ("dim_title", "title_key", "unique", None),
    ("dim_title", "title_id", "not_null", None),
    ("dim_title", "title_id", "unique", None),
    ("dim_title", "title_name", "not_null", None),
    ("dim_title", "level_rank", "not_null", None),
    ("fact_hr_monthly", "hr_monthly_key", "not_null", None),
    ("fact_hr_monthly", "hr_monthly_key", "unique", None),
    ("fact_hr_monthly", "consultant_key", "not_null", None),
    ("fact_hr_monthly", "consultant_key", "relationships", ("dim_consultant", "consultant_key")),
    ("fact_hr_monthly", "title_key", "relationships", ("dim_title", "title_key")),
    ("fact_hr_monthly", "business_unit_key", "relationships", ("dim_business_unit", "business_unit_key")),
    ("fact_hr_monthly", "date_key", "not_null", None),
    ("fact_hr_monthly", "date_key", "relationships", ("dim_date", "date_key")),
    ("fact_hr_monthly", "month_start_date", "not_null", None),
    ("fact_hr_monthly", "billable_hours", "not_null", None),
    ("fact_hr_monthly", "utilization_rate", "not_null", None),
    ("fact_hr_monthly", "headcount_flag", "not_null", None),
    ("fact_hr_monthly", "headcount_flag", "accepted_values", [0, 1]),
    ("fact_hr_monthly", "is_promoted", "not_null", None),
    ("fact_hr_monthly", "is_promoted", "accepted_values", [0, 1]),
    ("dim_project", "project_key", "not_null", None),
    ("dim_project", "project_key", "unique", None),
    ("dim_project", "project_id", "not_null", None),
    ("dim_project", "project_id", "unique", None),
    ("dim_deliverable", "deliverable_key", "not_null", None),
    ("dim_deliverable", "deliverable_key", "unique", None),
    ("dim_deliverable", "deliverable_id", "not_null", None),
    ("dim_deliverable", "deliverable_id", "unique", None),
    ("dim_client", "client_key", "not_null", None),
    ("dim_client", "client_key", "unique", None),
    ("dim_client", "client_id", "not_null", None),
    ("dim_client", "client_id", "unique", None),
    ("dim_business_unit", "business_unit_key", "not_null", None),
    ("dim_business_unit", "business_unit_key", "unique", None),
    ("dim_business_unit", "business_unit_id", "not_null", None),
    ("dim_business_unit", "business_unit_id", "unique", None),
    ("dim_date", "date_key", "not_null", None),
    ("dim_date", "date_key", "unique", None),
    ("dim_date", "month_start_date", "not_null", None),
    ("dim_date", "month_start_date", "unique", None),
    ("fact_project_delivery_snapshot", "project_delivery_snapshot_key", "not_null", None),
    ("fact_project_delivery_snapshot", "project_delivery_snapshot_key", "unique", None),
    ("fact_project_delivery_snapshot", "project_key", "not_null", None),
    ("fact_project_delivery_snapshot", "deliverable_key", "not_null", None),
    ("fact_project_delivery_snapshot", "date_key", "not_null", None),
]


def run_declared_tests(tables: dict[str, DataFrame], tests=None) -> DataFrame:
    """One row per declared assertion: (table_name, column_name, test, failures, passed).

    ``failures`` is the number of rows the assertion's violation query returns: NULL
    rows, repeated values, orphan child rows or distinct unaccepted values. All column
    tests of a table share a single scan.
    """
    tests = tests or DECLARED_TESTS
    by_table: dict[str, list] = {}
    for table, column, test, arg in tests:
        if test != "relationships":
            by_table.setdefault(table, []).append((column, test, arg))
    frames = [q.column_failures(tables[table], table, own) for table, own in by_table.items()]
    for table, column, test, arg in tests:
        if test == "relationships":
            parent, pcol = arg
            missing = q.orphans(tables[table], column, tables[parent], pcol, f"{table}.{column}")
            frames.append(missing.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("failures")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures"))
    return _union(frames).withColumn("passed", F.col("failures") == 0)
