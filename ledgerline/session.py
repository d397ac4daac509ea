"""Session settings and shared storage locations.

Jobs that write (marts, quarantine tables, stream sinks, CSV exports) store
their output under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the same
files. Only a local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "ledgerline",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC, UI off, ANSI SQL."""
    return (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. When unset and the session is local, a private
    folder is made and registered as the checkpoint folder; on a cluster an
    unset value is an error, because a machine-local folder would not be
    visible to other executors.
    """
    value = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        CHECKPOINT_CONF, None)
    if value:
        return value
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "ledgerline", job,
                        uuid.uuid4().hex)
    return path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as a new Parquet table in the shared folder and read it back.

    Later steps then start from files that outlive lost executors, instead of
    repeating the work that led to them.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
