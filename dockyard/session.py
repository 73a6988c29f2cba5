"""Session settings and the shared working folder.

Jobs that store intermediate or published tables write them below the folder
the cluster names in ``spark.checkpoint.dir``: every executor can reach it and
it survives the loss of any one of them.  A local session without that setting
gets a fresh temporary folder, which is only sound when driver and executors
share one machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

# Settings every job in this library assumes: ANSI arithmetic, adaptive
# execution with skew-join splitting, and no web UI for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
               max_partitions: int = 200_000) -> dict[str, str]:
    """Settings sized to the bytes a job reads.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (adaptive execution then coalesces small ones and splits skewed ones),
    scans split files at the same size, and a side is broadcast only when it
    is measured under 64 MB.
    """
    partitions = max(200, min(max_partitions, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(master: str | None = None, app_name: str = "dockyard",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and stored tables.

    Reads the session's checkpoint folder.  Only a local session may fall back
    to a new temporary folder, which is then installed as its checkpoint folder.
    A session without a local context (Spark Connect) reads the setting only.
    """
    try:
        sc = spark.sparkContext
    except (AttributeError, PySparkNotImplementedError):
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder on storage "
                           "that every executor can reach")
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dockyard-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on storage "
        "that every executor can reach")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class Workspace:
    """A fresh folder and catalog database for one run of a job.

    Each run gets its own names, so concurrent or repeated runs never see each
    other's tables, streaming checkpoints or ledgers.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.run_id = uuid.uuid4().hex[:12]
        base = root or os.path.join(_strip_scheme(shared_dir(spark)), "dockyard")
        self.root = os.path.join(base, f"{job}-{self.run_id}")
        self.database = f"{job}_{self.run_id}".lower()
        self._database_ready = False

    def path(self, *parts: str) -> str:
        """A path inside this run's folder."""
        return os.path.join(self.root, *parts)

    def table(self, name: str) -> str:
        """The qualified name of table ``name``; the database is created on first use."""
        if not self._database_ready:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                           f"LOCATION '{self.path('_database')}'")
            self._database_ready = True
        return f"`{self.database}`.`{name}`"
