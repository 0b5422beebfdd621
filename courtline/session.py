"""Session helpers: building a session, lineage cuts and output locations."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "courtline",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution stays on so that Spark can coalesce small shuffle
    partitions, split skewed ones and switch joins to broadcast at run time
    from measured sizes. The session time zone is UTC because load times are
    stored in UTC. The web UI and the console progress bar are off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Jobs build thousands of column expressions; recording the Python
        # call site of each one costs a JVM round trip per call.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context). Only a local-mode session without one gets a fresh folder of its
    own, since a machine-local folder is not visible to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="courtline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a frame reading it back.

    Used before iterative work (model fitting, repeated scoring) so that a
    lost executor re-reads a small written table instead of replaying the
    whole lineage from the raw point log.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str) -> str:
    """Folder for a named output table.

    ``courtline.output.dir`` wins when set; otherwise tables go under the
    checkpoint folder, which every executor can reach.
    """
    base = spark.conf.get("courtline.output.dir", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "tables")
    return base.rstrip("/") + "/" + name
