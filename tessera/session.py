"""Session construction and the shared working folder.

Jobs that write outputs, checkpoints or quarantine tables put them under the
cluster's shared folder named by ``spark.checkpoint.dir``. When that setting is
absent (a local test session), a fresh private folder is created and used as the
checkpoint directory; on a cluster an unset folder is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job relies on (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads the session's checkpoint directory; sets one only where none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job's output, next to the session's checkpoints: the same for all sessions that share these."""
    return "/".join([shared_dir(spark).rstrip("/").rpartition("/")[0], "outputs", job, *parts])


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has been completed."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for intermediate tables."""
    return "/".join([shared_dir(spark).rstrip("/"), "scratch", f"{label}-{uuid.uuid4().hex}"])


def job_path(spark: SparkSession, job: str, root: str) -> str:
    """The default output folder of ``job`` run on the tables under ``root``.

    Keyed by the input folder as well, so runs on different inputs in one session
    never share (or replace) each other's output.
    """
    import hashlib

    return output_path(spark, job, hashlib.sha1(root.encode()).hexdigest()[:12])
