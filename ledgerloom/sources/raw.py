"""Declared schemas of the raw operational tables and a loader that enforces them.

Every raw column may be NULL. Dates and timestamps arrive as text and are
parsed in the staging layer, never here. Money is ``decimal(15,2)``, hours and
rates ``decimal(8,2)`` and progress ``decimal(5,2)``.

The firm has no location table of its own; the shared ``nation`` and
``region`` tables stand in for it (nation = city, region = state).
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_FOOTERS_AT_ONCE = 16
#: So many rows fit into a task's memory with room to spare, even when they are all different.
ROWS_A_TASK = 500_000

MONEY = DecimalType(15, 2)
QTY = DecimalType(8, 2)
PCT = DecimalType(5, 2)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S = StringType()
L = LongType()
I = IntegerType()

RAW_SCHEMAS: dict[str, StructType] = {
    "businessunit": _schema(("businessunitid", L), ("business_unit_name", S)),
    "title": _schema(("titleid", S), ("title_name", S)),
    "client": _schema(
        ("clientid", L), ("client_name", S), ("locationid", L),
        ("phone_number", S), ("email", S), ("last_update", S),
    ),
    "consultant": _schema(
        ("consultantid", S), ("businessunitid", L), ("first_name", S), ("last_name", S),
        ("email", S), ("contact", S), ("hire_year", I), ("last_update", S),
    ),
    "consultanttitlehistory": _schema(
        ("recordid", S), ("consultantid", S), ("titleid", S), ("start_date", S),
        ("event_type", S), ("salary", MONEY), ("last_update", S),
    ),
    "payroll": _schema(("recordid", S), ("consultantid", S), ("amount", MONEY), ("payment_date", S)),
    "non_billable_hours": _schema(
        ("consultantid", S), ("date", S), ("billable_hours", QTY),
        ("table_nonbillablehours", QTY), ("yearmonth", I),
    ),
    "project": _schema(
        ("projectid", S), ("created_at", S), ("clientid", L), ("unitid", L), ("name", S),
        ("type", S), ("price", MONEY), ("estimated_budget", MONEY), ("planned_hours", I),
        ("planned_start_date", S), ("planned_end_date", S), ("status", S),
        ("actual_start_date", S), ("actual_end_date", S), ("progress", PCT), ("last_update", S),
    ),
    "deliverable": _schema(
        ("deliverableid", S), ("projectid", S), ("name", S), ("created_at", S), ("price", MONEY),
        ("planned_start_date", S), ("actual_start_date", S), ("planned_hours", QTY),
        ("due_date", S), ("status", S), ("progress", PCT), ("submission_date", S),
        ("invoiced_date", S), ("last_update", S),
    ),
    "consultantdeliverable": _schema(
        ("recordid", S), ("consultantid", S), ("deliverableid", S), ("date", S),
        ("hours", QTY), ("last_update", S),
    ),
    "projectexpense": _schema(
        ("recordid", S), ("projectid", S), ("deliverableid", S), ("date", S), ("amount", MONEY),
        ("description", S), ("category", S), ("is_billable", I),
    ),
    "projectbillingrate": _schema(("projectid", S), ("titleid", S), ("rate", QTY)),
}

# Tables beside the audited ones: reference tables that stand in for the firm's location source, overhead postings and progress reports.
SHARED_SCHEMAS: dict[str, StructType] = {
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "region": _schema(("r_regionkey", I), ("r_name", S)),
    "indirect_costs": _schema(("recordid", S), ("businessunitid", L), ("yearmonth", S), ("category", S), ("amount", MONEY)),
    "deliverable_progress_history": _schema(("recordid", S), ("deliverableid", S), ("as_of_date", S), ("progress", PCT)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


class SchemaMismatch(ValueError):
    """A raw file has other columns than declared, or stores one with another type."""


def _declared(name: str) -> StructType:
    if name in RAW_SCHEMAS:
        return RAW_SCHEMAS[name]
    if name in SHARED_SCHEMAS:
        return SHARED_SCHEMAS[name]
    raise KeyError(f"unknown source table {name!r}")


def _check_schema(name: str, actual: StructType) -> None:
    declared = {f.name: f.dataType for f in _declared(name.split()[0]).fields}
    stored = {f.name.lower(): f.dataType for f in actual.fields}
    problems = [f"missing column {c}" for c in declared if c not in stored]
    problems += [f"undeclared column {c}" for c in stored if c not in declared]
    problems += [f"{c} is {stored[c].simpleString()}, declared {kind.simpleString()}" for c, kind in declared.items() if stored.get(c, kind) != kind]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


class Sources:
    """Lazy access to the raw tables of one source folder.

    ``Sources(spark, "/data/raw")`` reads ``/data/raw/<table>.parquet`` with the
    declared schema, so a scan reads only the columns a plan needs and never
    infers types. ``Sources.from_frames`` wraps in-memory DataFrames instead,
    which is how tests feed hand-built rows through the same code.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/") if source_dir else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Sources":
        return cls(spark, None, frames)

    def with_tables(self, frames: Mapping[str, DataFrame]) -> "Sources":
        """These sources with some tables replaced."""
        return Sources(self.spark, self.source_dir, self._frames | dict(frames))

    def path(self, name: str) -> str:
        if self.source_dir is None:
            raise ValueError("these sources are in-memory frames and have no path")
        return f"{self.source_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The raw table ``name`` with its declared column names and types."""
        if name not in self._frames:
            if self.source_dir is None:
                # An in-memory source set without this table behaves as an empty table.
                self._frames[name] = self.spark.createDataFrame([], _declared(name))
            else:
                self._frames[name] = self.spark.read.schema(_declared(name)).parquet(self.path(name))
        return self._frames[name]

    def tasks_for(self, name: str) -> int:
        """How many tasks share the rows of a table when each gets about ``ROWS_A_TASK``; stored files are counted by their footers."""
        return -(-self.table(name).count() // ROWS_A_TASK) or 1

    def dealt(self, name: str, columns: list[str]) -> DataFrame:
        """The table with rows that are equal in ``columns`` in one task, for grouping by them.

        Grouping rows as they are stored holds all groups of a file's part, and then of
        a coalesced partition, in the memory of one task. A small table stays as it is.
        """
        tasks = self.tasks_for(name)
        return self.table(name).repartition(tasks, *[F.col(f"`{c}`") for c in columns]) if tasks > 1 else self.table(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            _declared(name)
        except KeyError as exc:
            raise AttributeError(name) from exc
        return self.table(name)

    def verify(self, name: str) -> None:
        """Fail when any stored file has other columns than declared, or other types.

        Spark reads the footer of each file on its own, several at a time; letter case
        and order of columns don't matter. In-memory frames are checked the same way.
        """
        if self.source_dir is None:
            _check_schema(name, self.table(name).schema)
            return
        files = self.table(name).inputFiles()
        with ThreadPoolExecutor(_FOOTERS_AT_ONCE) as pool:
            for file, schema in zip(files, pool.map(lambda f: self.spark.read.parquet(f).schema, files)):
                _check_schema(f"{name} ({file})", schema)
