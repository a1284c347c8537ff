"""Session settings and the shared working folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a narrow table that every task can hold.
BROADCAST_ROWS = 1_000_000

# Settings every editscope job expects: adaptive execution for runtime
# re-planning (partition coalescing, skew splits, broadcast conversion),
# UTC for any session-zone conversion, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "editscope", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, pass the cluster's master and a shuffle partition count
    sized so one partition holds roughly 128-256 MB of shuffled data.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor can
    reach; it is required there. Only a local-mode session without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="editscope-ckpt-"))
    return sc.getCheckpointDir()


def broadcast_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, marked for broadcast when it has at most ``limit`` rows."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= limit else df


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one job's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
