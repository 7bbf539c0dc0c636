"""Session helpers: building a session and locating shared working storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the batch jobs: adaptive execution re-plans joins and
# partition counts at run time, including skewed-partition splitting.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "sensorframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Fallback folders of local sessions without spark.checkpoint.dir, per application.
_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own (core settings cannot be
    changed on a running session, so it is kept here and registered as the
    checkpoint folder); a cluster session without it is an error, because a
    machine-local folder is not visible to the other executors.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="sensorframe-")
        _LOCAL_DIRS[app] = path
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{path}/rdd-checkpoints")
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write into the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd-checkpoints")


def checkpointed(df):
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    The rows are persisted while the checkpoint is written: a reliable
    checkpoint of unpersisted data computes it a second time to write it.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
