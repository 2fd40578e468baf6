"""Session settings and the shared working folder.

Jobs never pick machine-local folders: intermediate tables and outputs go
under the checkpoint folder the cluster names in ``spark.checkpoint.dir``
(or an output folder a caller sets in ``tidemark.output.dir``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "tidemark.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, ANSI, no web UI.

    A checkpoint folder is created only when none is configured, as on a
    single machine.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


LOCAL_CHECKPOINT_CONF = "tidemark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder: ``spark.checkpoint.dir`` of the session.

    Only a session on a single machine (a ``local`` master) with no folder
    configured gets a folder of its own; on a cluster an unset folder is an
    error, since a machine-local folder is not visible to other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_CHECKPOINT_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set(LOCAL_CHECKPOINT_CONF, d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder for written tables: ``tidemark.output.dir`` or a folder under the
    shared checkpoint folder, fixed for the life of the session."""
    d = spark.conf.get(OUTPUT_CONF, None)
    if not d:
        d = f"{shared_dir(spark)}/tidemark-output-{uuid.uuid4().hex[:12]}"
        spark.conf.set(OUTPUT_CONF, d)
    return d.rstrip("/")
