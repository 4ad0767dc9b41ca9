"""Type-2 change capture without MERGE, and a versioned history store.

``apply_snapshot`` compares the open versions of a history with a new full
load, key by key: a new key opens a version; a NULL-safe difference in any
tracked column closes the open version and opens another; a key missing from
the load is closed; unchanged keys (including changes to untracked columns)
stay as they are. Applying the same load twice changes nothing.

``HistoryStore`` keeps every applied load as its own immutable folder
(``run_ts=YYYYMMDDTHHMMSS.<token>``), so a run never overwrites the version
it reads, an interrupted run leaves only an uncommitted folder that is
ignored, and a rerun of a load that already committed returns the stored
result unchanged. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ledgerloom.sources.store import committed, list_dirs, new_token

SCD_ID = "dbt_scd_id"
UPDATED_AT = "dbt_updated_at"
VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"
META_FIELDS = [
    StructField(SCD_ID, StringType(), True),
    StructField(UPDATED_AT, TimestampNTZType(), True),
    StructField(VALID_FROM, TimestampNTZType(), True),
    StructField(VALID_TO, TimestampNTZType(), True),
]


class RejectedLoad(ValueError):
    """A load with NULL or repeated keys; it is not applied."""


def ts_text(run_ts: dt.datetime) -> str:
    return run_ts.strftime("%Y-%m-%d %H:%M:%S")


def history_schema(load_schema: StructType) -> StructType:
    return StructType(list(load_schema.fields) + META_FIELDS)


def check_load(load: DataFrame, key: str) -> None:
    """Raise ``RejectedLoad`` when ``key`` is NULL or repeated in the load."""
    bad = (
        load.groupBy(key).count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .limit(1)
        .count()
    )
    if bad:
        raise RejectedLoad(f"load has NULL or repeated {key}")


def version_id(key: str, opened: Column | str) -> Column:
    """Id of the version of ``key`` that was opened at a time without fractions of a second; NULL without one."""
    return F.md5(F.concat(F.col(key).cast("string"), F.lit("|"), (F.col(opened) if isinstance(opened, str) else opened).cast("string")))


def _opened(rows: DataFrame, key: str, run_ts: dt.datetime) -> DataFrame:
    ts = F.lit(ts_text(run_ts)).cast("timestamp_ntz")
    return rows.withColumns(
        {
            SCD_ID: version_id(key, F.lit(ts_text(run_ts))),
            UPDATED_AT: ts,
            VALID_FROM: ts,
            VALID_TO: F.lit(None).cast("timestamp_ntz"),
        }
    )


def apply_snapshot(
    history: DataFrame | None,
    load: DataFrame,
    key: str,
    tracked: list[str],
    run_ts: dt.datetime,
) -> DataFrame:
    """The history after applying one full load at ``run_ts``.

    ``load`` carries the versioned columns (its schema is the history's minus
    the four validity columns). The version id is the MD5 of key, ``'|'`` and
    the opening time as ``yyyy-MM-dd HH:mm:ss``.
    """
    cols = load.columns
    if history is None:
        return _opened(load, key, run_ts)

    ts = F.lit(ts_text(run_ts)).cast("timestamp_ntz")
    closed = history.filter(F.col(VALID_TO).isNotNull())
    open_ = history.filter(F.col(VALID_TO).isNull())
    o = open_.select(*[F.col(c).alias(f"o__{c}") for c in history.columns])
    joined = o.join(load, F.col(f"o__{key}") == F.col(key), "full")

    has_old = F.col(f"o__{key}").isNotNull()
    has_new = F.col(key).isNotNull()
    same = reduce(lambda a, b: a & b, [F.col(f"o__{c}").eqNullSafe(F.col(c)) for c in tracked])
    close_old = has_old & (~has_new | ~same)

    old_rows = joined.filter(has_old).select(
        *[F.col(f"o__{c}").alias(c) for c in history.columns if c != VALID_TO],
        F.when(close_old, ts).otherwise(F.col(f"o__{VALID_TO}")).alias(VALID_TO),
    ).select(*history.columns)
    new_rows = _opened(
        joined.filter(has_new & (~has_old | ~same)).select(*cols), key, run_ts
    ).select(*history.columns)
    return closed.unionByName(old_rows).unionByName(new_rows)


def version_token(run_ts: dt.datetime) -> str:
    return "run_ts=" + run_ts.strftime("%Y%m%dT%H%M%S")


class HistoryStore:
    """Immutable, versioned storage of one type-2 history."""

    def __init__(self, spark: SparkSession, root: str, load_schema: StructType, key: str, tracked: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = history_schema(load_schema)
        self.key = key
        self.tracked = list(tracked)

    def _committed_dirs(self) -> dict[str, str]:
        """Load token -> the first committed folder written for it."""
        out: dict[str, str] = {}
        for d in list_dirs(self.spark, self.root):
            if d.startswith("run_ts=") and committed(self.spark, f"{self.root}/{d}"):
                out.setdefault(d.split(".", 1)[0], d)
        return out

    def versions(self) -> list[str]:
        """Tokens (``run_ts=YYYYMMDDTHHMMSS``) of the committed loads, oldest first."""
        return sorted(self._committed_dirs())

    def read(self, token: str) -> DataFrame:
        folder = self._committed_dirs()[token]
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{folder}")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        done = self.versions()
        return self.read(done[-1]) if done else self.empty()

    def capture(self, load: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Apply ``load`` at ``run_ts`` and store the result as a new version.

        A load already committed for ``run_ts`` is not applied again. A load
        older than the newest stored version is refused, as is a load with NULL
        or repeated keys (``RejectedLoad``); the stored history is untouched.
        """
        token = version_token(run_ts)
        done = self.versions()
        if token in done:
            return self.read(token)
        if done and done[-1] > token:
            raise ValueError(f"{token} is older than the stored version {done[-1]}")
        check_load(load, self.key)
        previous = self.read(done[-1]) if done else None
        new = apply_snapshot(previous, load, self.key, self.tracked, run_ts)
        # A fresh folder per attempt: an interrupted attempt stays uncommitted and unread.
        new.write.mode("errorifexists").parquet(f"{self.root}/{token}.{new_token()}")
        return self.read(token)
