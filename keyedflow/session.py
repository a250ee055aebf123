"""Session settings and the shared work folder used for checkpoints, stream state and staged outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps (event times are epoch based) and adaptive execution, so that
# small sides of joins are broadcast only after their runtime size is known and skewed shuffles are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect; meant for local runs and tests."""
    builder = SparkSession.builder.master(master).appName("keyedflow")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the session settings that change results (time zone) before a job runs."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; it is read from the session. Only a local session without the
    setting gets a fresh folder of its own, and the setting is then recorded so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        root = tempfile.mkdtemp(prefix="keyedflow-")
        sc.setCheckpointDir(root)
    root = sc.getCheckpointDir() or root
    if root.startswith("file:") and sc.master.startswith("local"):
        root = root[len("file:"):]
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
