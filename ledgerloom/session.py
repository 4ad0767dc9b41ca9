"""Session settings and the storage location for stored marts and state."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

STORAGE_CONF = "spark.ledgerloom.storage.dir"

# Settings every job relies on: adaptive execution (runtime coalescing, skew
# splitting), UTC so that dates never shift, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "ledgerloom",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session for single-machine runs with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there.

    A ``local[...]`` session that names no folder gets a fresh one.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return df.checkpoint()


def storage_root(spark: SparkSession) -> str:
    """Root folder for stored marts, history versions and stream state.

    Taken from ``spark.ledgerloom.storage.dir`` if set, else a folder inside the
    shared checkpoint directory. Only a ``local[...]`` session with neither
    set gets a fresh scratch folder; on a cluster the job fails instead, since
    every executor must see the same folder.
    """
    explicit = spark.conf.get(STORAGE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/ledgerloom"
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Single-machine session with nothing configured: this machine's disk is
        # the only disk, so a fresh scratch folder serves as the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        return sc.getCheckpointDir().rstrip("/") + "/ledgerloom"
    raise RuntimeError(
        f"set {STORAGE_CONF} or spark.checkpoint.dir to a folder every executor can reach"
    )


def dataset_folder(spark: SparkSession, source_dir: str, area: str) -> str:
    """A storage folder for outputs derived from one source folder.

    Different source folders never share stored state; the folder name is a
    short digest of the source path.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{tag}/{area}"
