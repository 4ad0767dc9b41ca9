"""Build, store and refresh the three marts and the project history.

Layout under one storage folder::

    history/project_snapshot/run_ts=YYYYMMDDTHHMMSS.<token>/  immutable history versions
    finance/<table>/v=<token>/  delivery/...  hr/...           versions of each mart table
    tests/run_ts=.../v=<token>/                                declared-test results per run
    refresh/run_ts=.../<step>.done                             restart markers of a refresh

Every table is written whole to a new version folder and then counted from
storage, which reads only Parquet footers; readers see the newest committed
version, so a rebuild replaces the table without deleting anything (see
``ledgerloom.sources.store``). Facts are partitioned by calendar year.

Tables that do not depend on each other are stored concurrently from a small
thread pool (four threads by default): each write is its own Spark job, and
jobs from several threads share the cluster, so small or single-task stages
of one table leave room for the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.operators.history import HistoryStore, version_token
from ledgerloom.sources.store import (
    committed_versions, latest_version, path_exists, read_version, touch, write_new,
)
from ledgerloom.plans import audit, delivery, finance, hr
from ledgerloom.plans.staging import Staging, stg_project
from ledgerloom.sources import Sources

BUILD_THREADS = 4

COUNT_SCHEMA = StructType([StructField("table_name", StringType(), False), StructField("rows", LongType(), False)])

# Facts and the calendar year each one is partitioned by.
FACT_YEAR: dict[str, Callable[[], Column]] = {
    "fact_labor_cost": lambda: (F.col("month_key") / 10000).cast("int"),
    "fact_project_expense": lambda: (F.col("date_key") / 10000).cast("int"),
    "fact_project_financial_snapshot": lambda: (F.col("month_key") / 10000).cast("int"),
    "fact_project_delivery_snapshot": lambda: F.year("month_start_date"),
}
PARTITION_COLUMN = "year"
# Facts whose plan deals the rows out by year itself.
DEALT_BY_YEAR = {"fact_labor_cost"}

FINANCE_TABLES = [
    "fin_dim_date", "fin_dim_businessunit", "fin_dim_client", "fin_dim_project", "fin_dim_consultant",
    "dim_consultant_title", "dim_expense_category", "fin_dim_deliverable", "fact_labor_cost",
    "fact_project_expense", "fact_project_financial_snapshot",
]
DELIVERY_DIMS = ["dim_business_unit", "dim_client", "dim_project", "dim_deliverable", "dim_date"]
DELIVERY_TABLES = DELIVERY_DIMS + ["fact_project_delivery_snapshot"]
HR_TABLES = ["dim_title", "dim_consultant", "fact_hr_monthly"]


class Warehouse:
    """The stored marts and history of one source folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, area: str, table: str) -> str:
        return f"{self.root}/{area}/{table}"

    def history(self) -> HistoryStore:
        return HistoryStore(self.spark, f"{self.root}/history/project_snapshot", _project_load_schema(self.spark),
                            "project_id", finance.TRACKED_COLUMNS)

    def store(self, area: str, table: str, df: DataFrame, label: str = "") -> int:
        """Commit ``df`` as the newest version of ``area/table``; return its row count."""
        if table in FACT_YEAR:
            write_new(df.withColumn(PARTITION_COLUMN, FACT_YEAR[table]()), self.path(area, table),
                      partition_by=[PARTITION_COLUMN], label=label, dealt=table in DEALT_BY_YEAR)
        else:
            write_new(df, self.path(area, table), label=label)
        return self.read(area, table).count()

    def read(self, area: str, table: str) -> DataFrame:
        version = latest_version(self.spark, self.path(area, table))
        if version is None:
            raise FileNotFoundError(f"{area}/{table} has no stored version")
        df = read_version(self.spark, version)
        return df.drop(PARTITION_COLUMN) if _is_fact(table) else df

    def exists(self, area: str, table: str) -> bool:
        return bool(committed_versions(self.spark, self.path(area, table)))

    def has_build(self, area: str, tables: list[str], label: str) -> bool:
        """Whether every table has a version with this label."""
        return all(any(v.endswith(f".{label}") for v in committed_versions(self.spark, self.path(area, t))) for t in tables)

    def store_all(self, area: str, tables: dict[str, DataFrame], threads: int = BUILD_THREADS, label: str = "") -> list[tuple[str, int]]:
        """Store independent tables concurrently; (name, rows) in the order given."""
        names = list(tables)
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            rows = list(pool.map(lambda n: self.store(area, n, tables[n], label), names))
        return list(zip(names, rows))

    def counts(self, pairs: list[tuple[str, str]]) -> DataFrame:
        rows = [(t, self.read(a, t).count()) for a, t in pairs]
        return self.spark.createDataFrame(rows, COUNT_SCHEMA)

    def register_views(self, area: str, tables: list[str], prefix: str = "") -> list[str]:
        """Publish the newest stored version of each table as a temporary view."""
        for table in tables:
            self.read(area, table).createOrReplaceTempView(prefix + table)
        return [prefix + t for t in tables]

    def marker(self, run_ts: dt.datetime, step: str) -> str:
        return f"{self.root}/refresh/{version_token(run_ts)}/{step}.done"

    def step_done(self, run_ts: dt.datetime, step: str) -> bool:
        return path_exists(self.spark, self.marker(run_ts, step))

    def mark_done(self, run_ts: dt.datetime, step: str) -> None:
        touch(self.spark, self.marker(run_ts, step))


def _is_fact(table: str) -> bool:
    return table in FACT_YEAR


def _project_load_schema(spark: SparkSession) -> StructType:
    empty = Sources.from_frames(spark, {})
    return finance.project_load(Staging(empty)).schema


# ------------------------------------------------------------------ history


def capture_project_history(wh: Warehouse, st: Staging, run_ts: dt.datetime = finance.FIRST_LOAD_TS) -> DataFrame:
    """Apply the staged projects as one load at ``run_ts`` and return the whole stored history."""
    return wh.history().capture(finance.project_load(st), run_ts)


def replay_history(spark: SparkSession, root: str, loads: list[tuple[dt.datetime, DataFrame]]) -> DataFrame:
    """Apply project loads in ``run_ts`` order into their own history, resuming after a stop.

    Each load is stored as its own version before the next is applied; a load
    whose version is already committed is skipped, so a rerun after a stop
    continues with the first load not yet applied. Returns the final history.
    """
    store = HistoryStore(spark, f"{root.rstrip('/')}/replay/project_snapshot",
                         _project_load_schema(spark), "project_id", finance.TRACKED_COLUMNS)
    last = None
    for run_ts, load in sorted(loads, key=lambda pair: pair[0]):
        last = store.capture(load.select(*finance.HISTORY_COLUMNS), run_ts)
    return last if last is not None else store.empty()


# -------------------------------------------------------------------- builds


def _build_label(history_version: str, as_of: dt.date) -> str:
    return f"{history_version}.as_of={as_of:%Y%m%d}"


def build_finance_mart(wh: Warehouse, st: Staging, as_of: dt.date = finance.DEFAULT_AS_OF, run_ts: dt.datetime | None = None) -> DataFrame:
    """Store the eleven finance tables; return (table_name, rows) as stored.

    The project dimension is the history captured at ``run_ts``, by default the newest.
    Each table's version is labelled with it. Without any captured history, the staged
    projects count as a first load. The history itself stays as it is.
    """
    store = wh.history()
    versions = [version_token(run_ts)] if run_ts else store.versions()[-1:]
    history = store.read(versions[0]) if versions else finance.first_load_history(st)
    tables = finance.Finance(st, history, as_of).tables(by_year=True)
    label = _build_label(*(versions or ["first-load"]), as_of)
    counts = wh.store_all("finance", {name: tables[name] for name in FINANCE_TABLES}, label=label)
    return wh.spark.createDataFrame(counts, COUNT_SCHEMA)


def take_in_extract(wh: Warehouse, st: Staging, run_ts: dt.datetime, as_of: dt.date = finance.DEFAULT_AS_OF) -> None:
    """Capture the projects of one source extract, then build the finance mart on that history.

    An extract that was taken in before, with the same ``run_ts`` and ``as_of``, changes nothing.
    """
    capture_project_history(wh, st, run_ts)
    if not wh.has_build("finance", FINANCE_TABLES, _build_label(version_token(run_ts), as_of)):
        build_finance_mart(wh, st, as_of, run_ts)


def project_version_usage(wh: Warehouse) -> DataFrame:
    """Each stored project version with the number of fact rows that point to it, and their labor cost."""
    counts = ["snapshot_rows", "labor_rows", "expense_rows"]
    facts = ["fact_project_financial_snapshot", "fact_labor_cost", "fact_project_expense"]
    used = None
    for own, fact in zip(counts, facts):
        cost = F.sum("labor_cost") if fact == "fact_project_financial_snapshot" else F.lit(None)
        rows = wh.read("finance", fact).groupBy("project_key").agg(F.count(F.lit(1)).alias(own), cost.cast("decimal(38,8)").alias("labor_cost"))
        used = rows if used is None else used.unionByName(rows, allowMissingColumns=True)
    used = used.groupBy("project_key").agg(*[F.sum(c).alias(c) for c in counts], F.sum("labor_cost").alias("labor_cost"))
    versions = wh.read("finance", "fin_dim_project").select("project_id", "project_key", "project_status", "dbt_valid_from", "dbt_valid_to", "is_current")
    return versions.join(used, "project_key", "left").select(
        "project_id", "project_key", "project_status", "dbt_valid_from", "dbt_valid_to", "is_current",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("labor_cost", F.lit(0)).cast("decimal(38,8)").alias("labor_cost"))


def build_delivery_mart(wh: Warehouse, src: Sources) -> DataFrame:
    """Store the five delivery dimensions, then the fact over the stored dimensions."""
    builders = {
        "dim_business_unit": delivery.dim_business_unit, "dim_client": delivery.dim_client,
        "dim_project": delivery.dim_project, "dim_deliverable": delivery.dim_deliverable,
        "dim_date": delivery.dim_date,
    }
    counts = wh.store_all("delivery", {name: builders[name](src) for name in DELIVERY_DIMS})
    dims = {name: wh.read("delivery", name) for name in DELIVERY_DIMS}
    fact = delivery.fact_project_delivery_snapshot(src, dims)
    counts.append(("fact_project_delivery_snapshot", wh.store("delivery", "fact_project_delivery_snapshot", fact)))
    return wh.spark.createDataFrame(counts, COUNT_SCHEMA)


def build_hr_mart(wh: Warehouse, src: Sources) -> DataFrame:
    """Store the HR tables; the shared delivery dimensions are read from storage, or built first."""
    for name, build in (("dim_business_unit", delivery.dim_business_unit), ("dim_date", delivery.dim_date)):
        if not wh.exists("delivery", name):
            wh.store("delivery", name, build(src))
    counts = wh.store_all("hr", {"dim_title": hr.dim_title(src), "dim_consultant": hr.dim_consultant(src)})
    fact = hr.fact_hr_monthly(
        src, wh.read("hr", "dim_title"), wh.read("hr", "dim_consultant"),
        wh.read("delivery", "dim_business_unit"), wh.read("delivery", "dim_date"),
    )
    counts.append(("fact_hr_monthly", wh.store("hr", "fact_hr_monthly", fact)))
    return wh.spark.createDataFrame(counts, COUNT_SCHEMA)


def stored_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored delivery and HR tables by name."""
    out = {t: wh.read("delivery", t) for t in DELIVERY_TABLES}
    out.update({t: wh.read("hr", t) for t in HR_TABLES})
    return out


def run_declared_tests(wh: Warehouse, src: Sources, run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the declared assertions on the stored delivery and HR marts (built first if absent)."""
    if not all(wh.exists("delivery", t) for t in DELIVERY_TABLES):
        build_delivery_mart(wh, src)
    if not all(wh.exists("hr", t) for t in HR_TABLES):
        build_hr_mart(wh, src)
    results = audit.run_declared_tests(stored_tables(wh))
    if run_ts is None:
        return results
    stamped = results.withColumn("run_ts", F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    return read_version(wh.spark, write_new(stamped, f"{wh.root}/tests/{version_token(run_ts)}"))


def nightly_refresh(wh: Warehouse, src: Sources, run_ts: dt.datetime, as_of: dt.date = finance.DEFAULT_AS_OF) -> DataFrame:
    """Snapshot, rebuild the three marts, then run the declared tests, in that order.

    The finance mart shares no table with the other two, so they are built at the same
    time. Each finished step leaves a marker for ``run_ts`` and ``as_of``; rerunning the
    same ones after a stop skips finished steps, and the history store never
    applies a load twice, so the result equals one uninterrupted run. Test
    failures are stored and reported, not raised.
    """
    st = Staging(src)
    capture_project_history(wh, st, run_ts)
    steps = {
        "finance": lambda: build_finance_mart(wh, st, as_of, run_ts),
        "delivery": lambda: build_delivery_mart(wh, src),
        "hr": lambda: build_hr_mart(wh, src),
        "tests": lambda: run_declared_tests(wh, src, run_ts),
    }

    def finish(*names: str) -> None:
        for name in names:
            if not wh.step_done(run_ts, f"{name}.{as_of:%Y%m%d}"):
                steps[name]()
                wh.mark_done(run_ts, f"{name}.{as_of:%Y%m%d}")

    with ThreadPoolExecutor(max_workers=2) as pool:
        for built in [pool.submit(finish, "finance"), pool.submit(finish, "delivery", "hr")]:
            built.result()
    finish("tests")
    pairs = [("finance", t) for t in FINANCE_TABLES] + [("delivery", t) for t in DELIVERY_TABLES] + \
        [("hr", t) for t in HR_TABLES]
    history_rows = wh.history().current().count()
    counts = wh.counts(pairs)
    return wh.spark.createDataFrame([("project_snapshot", history_rows)], COUNT_SCHEMA).unionByName(counts)
