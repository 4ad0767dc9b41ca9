"""Keep monthly aggregates and staged time entries current as raw rows arrive.

Each job reads a raw table as an unbounded file stream (new Parquet files in
the table's folder are new rows) and writes through ``foreachBatch``:
micro-batch N goes to its own ``batch_id=N/attempt=<token>`` folder, a batch
that already committed is not written again, and readers take exactly one
committed attempt per batch. So a batch replayed after a failure never adds to
an earlier attempt, nothing is overwritten or deleted, and with the checkpoint
folder a restart neither skips nor double-counts rows.

The monthly tables are sums of partial sums. Each batch is reduced by the same
code as the stored marts, and only its sums are written; reading adds them up.
The stream keeps no state, and an entry that arrives a year late still lands in
its own month. Once many batches have gathered, their sums are written together
and readers start from there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerloom.functions import lenient_date, month_start
from ledgerloom.plans import finance
from ledgerloom.plans.staging import Staging
from ledgerloom.sources import RAW_SCHEMAS, Sources
from ledgerloom.sources.store import committed, is_file, list_dirs, new_token


def stream_table(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table ``table`` as a file stream with its declared schema.

    A table stored as a folder streams its files; a table stored as a single
    file is matched by a glob that names only that file (the file source
    needs a folder or a pattern).
    """
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    if is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass
class StreamFolders:
    """Checkpoint and output folders of one streaming job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def _batch_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    folder = f"{path}/batch_id={batch_id}"
    return any(committed(spark, f"{folder}/{d}") for d in list_dirs(spark, folder) if d.startswith("attempt="))


def _write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, unless an earlier attempt of this batch committed."""
    if not _batch_committed(df.sparkSession, path, batch_id):
        df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(
            f"{path}/batch_id={batch_id}/attempt={new_token()}"
        )


def batch_paths(spark: SparkSession, path: str, after: int = -1) -> list[str]:
    """One committed attempt folder per micro-batch later than ``after``, in batch order."""
    out = []
    batches = [d for d in list_dirs(spark, path) if d.startswith("batch_id=") and int(d.split("=", 1)[1]) > after]
    for b in sorted(batches, key=lambda d: int(d.split("=", 1)[1])):
        folder = f"{path}/{b}"
        attempts = [d for d in list_dirs(spark, folder) if d.startswith("attempt=") and committed(spark, f"{folder}/{d}")]
        if attempts:
            out.append(f"{folder}/{attempts[0]}")
    return out


def _run_to_end(stream: DataFrame, folders: StreamFolders, mode: str, sink) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", folders.checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------ monthly sums

#: So many batches are read one by one before their sums are written together.
COMPACT_AFTER = 50


@dataclass
class PartialSums:
    """A table of sums kept as one set of partial sums for each micro-batch."""

    spark: SparkSession
    path: str
    keys: list[str]
    schema: StructType

    def add(self, sums: DataFrame, batch_id: int) -> None:
        _write_attempt(sums.select(*self.schema.names), self.path, batch_id)

    def _compacted(self) -> tuple[int, list[str]]:
        """The last batch whose sums were written together with those before it, and where."""
        folder = f"{self.path}/compacted"
        done = [d for d in list_dirs(self.spark, folder) if committed(self.spark, f"{folder}/{d}")]
        last = max(done, key=lambda d: int(d.split(".")[0]), default=None)
        return (int(last.split(".")[0]), [f"{folder}/{last}"]) if last else (-1, [])

    def _summed(self, paths: list[str]) -> DataFrame:
        """Keys may be NULL and then group together; a sum without any value is NULL."""
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        return rows.groupBy(*self.keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in self.keys])

    def read(self) -> DataFrame:
        last, base = self._compacted()
        return self._summed(base + batch_paths(self.spark, self.path, last))

    def compact(self) -> None:
        last, base = self._compacted()
        more = batch_paths(self.spark, self.path, last)
        if len(more) >= COMPACT_AFTER:
            newest = int(more[-1].split("batch_id=")[1].split("/")[0])
            self._summed(base + more).write.mode("errorifexists").parquet(f"{self.path}/compacted/{newest}.{new_token()}")


def _stream_sums(spark: SparkSession, source_dir: str, folder: str, table: str, max_files_per_trigger: int | None,
                 keys: list[str], reduce: Callable[[Staging], DataFrame]) -> DataFrame:
    """Run ``reduce`` over each micro-batch of ``table`` that has arrived, and return the sums of all so far."""
    folders = StreamFolders(folder)
    src = Sources(spark, source_dir)

    def of(rows: DataFrame) -> DataFrame:
        return reduce(Staging(src.with_tables({table: rows})))

    sums = PartialSums(spark, folders.output("sums"), keys, of(spark.createDataFrame([], RAW_SCHEMAS[table])).schema)
    _run_to_end(stream_table(spark, source_dir, table, max_files_per_trigger), folders, "append", lambda df, batch_id: sums.add(of(df), batch_id))
    sums.compact()
    return sums.read()


def stream_project_monthly_labor(spark: SparkSession, source_dir: str, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Hours and cost per project and month, each entry priced at the rate valid on its work date."""
    return _stream_sums(spark, source_dir, folder, "consultantdeliverable", max_files_per_trigger,
                        ["project_id", "year_month_int"], finance.int_project_monthly_labor)


def stream_project_monthly_expense(spark: SparkSession, source_dir: str, folder: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream_sums(spark, source_dir, folder, "projectexpense", max_files_per_trigger,
                        ["project_id", "year_month_int"], finance.int_project_monthly_expense)


def consultant_hours(st: Staging) -> DataFrame:
    return st.src.non_billable_hours.groupBy(
        F.col("consultantid").alias("consultant_id"),
        month_start(lenient_date("date")).alias("month_start_date"),
    ).agg(
        F.sum("billable_hours").cast("decimal(18,2)").alias("billable_hours"),
        F.sum("table_nonbillablehours").cast("decimal(18,2)").alias("non_billable_hours"),
    )


def stream_consultant_monthly_hours(spark: SparkSession, source_dir: str, folder: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream_sums(spark, source_dir, folder, "non_billable_hours", max_files_per_trigger,
                        ["consultant_id", "month_start_date"], consultant_hours)


# ------------------------------------------------------------- quarantine


def stream_time_entry_quarantine(spark: SparkSession, source_dir: str, folder: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Route each arriving time entry to the staged table or the quarantine, exactly once.

    Returns the quarantine: record id, raw date text and raw last_update of
    every entry whose date does not parse.
    """
    folders = StreamFolders(folder)
    staged_path, quarantine_path = folders.output("staged"), folders.output("quarantine")
    raw = stream_table(spark, source_dir, "consultantdeliverable", max_files_per_trigger)
    tagged = raw.withColumn("__work_date", lenient_date("date"))

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        good = df.filter(F.col("__work_date").isNotNull())
        staged = Staging(Sources.from_frames(spark, {"consultantdeliverable": good.drop("__work_date")})).time_entries
        _write_attempt(staged, staged_path, batch_id)
        rejected = df.filter(F.col("__work_date").isNull()).select(
            F.col("recordid").alias("record_id"), F.col("date").alias("raw_date"), "last_update"
        )
        _write_attempt(rejected, quarantine_path, batch_id)
        df.unpersist()

    _run_to_end(tagged, folders, "append", route)
    schema = StructType([StructField("record_id", StringType()), StructField("raw_date", StringType()),
                         StructField("last_update", StringType()), StructField("batch_id", LongType())])
    paths = batch_paths(spark, quarantine_path)
    if not paths:
        return spark.createDataFrame([], schema).drop("batch_id")
    return spark.read.schema(schema).parquet(*paths).drop("batch_id")


def staged_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The staged time entries written by ``stream_time_entry_quarantine``."""
    return spark.read.parquet(*batch_paths(spark, StreamFolders(folder).output("staged"))).drop("batch_id")
