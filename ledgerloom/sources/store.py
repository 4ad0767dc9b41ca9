"""Write-once storage of tables on any Hadoop-compatible file system.

Nothing is ever deleted or overwritten. Each write goes to a fresh folder
named by a sortable token (UTC time plus a random suffix); Spark's
``_SUCCESS`` marker commits it. Readers take the newest committed folder, so
"replacing" a table means committing a newer version, and an interrupted
write leaves only an uncommitted folder that no reader ever sees. Old
versions stay until the storage's retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"


def new_token() -> str:
    """A unique token that sorts by creation time."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and not fs.getFileStatus(p).isDirectory()


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (never replaces an existing one)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.create(p, False).close()


def write_new(df: DataFrame, folder: str, prefix: str = "v=", partition_by: list[str] | None = None, label: str = "", dealt: bool = False) -> str:
    """Write ``df`` to a new version folder under ``folder``; return its path.

    A partitioned table is dealt out by its partition columns first, so that the
    number of files follows the size of the data; large partitions are split. Rows that
    are ``dealt`` out that way already stay where they are. The folder's name ends in ``label``, which tells what the version was made from.
    """
    path = f"{folder.rstrip('/')}/{prefix}{new_token()}{label and '.' + label}"
    if partition_by:
        rows = df if dealt else df.hint("rebalance", *[F.col(c) for c in partition_by])
        writer = rows.write.partitionBy(*partition_by)
    else:
        writer = df.write
    writer.mode("errorifexists").parquet(path)
    # A partitioned write of no rows leaves no data file to infer a schema
    # from; the schema beside the data keeps such a version readable. Spark's
    # Parquet reader skips files whose names start with an underscore.
    fs, p = _fs(df.sparkSession, f"{path}/{SCHEMA_FILE}")
    out = fs.create(p, False)
    try:
        out.write(bytearray(df.schema.json().encode("utf-8")))
    finally:
        out.close()
    return path


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read one stored version, using its saved schema when there is one."""
    fs, p = _fs(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if not fs.exists(p):
        return spark.read.parquet(path)
    stream = fs.open(p)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return spark.read.schema(StructType.fromJson(json.loads(text))).parquet(path)


def committed_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[str]:
    """Paths of the committed version folders under ``folder``, oldest first."""
    folder = folder.rstrip("/")
    return [f"{folder}/{d}" for d in list_dirs(spark, folder)
            if d.startswith(prefix) and committed(spark, f"{folder}/{d}")]


def latest_version(spark: SparkSession, folder: str, prefix: str = "v=") -> str | None:
    done = committed_versions(spark, folder, prefix)
    return done[-1] if done else None
