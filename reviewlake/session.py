"""Session settings and working folders.

Every job pins the session time zone to UTC (an offset can move a row into
another year) and keeps the CORRECTED time-parser policy, under which
``try_to_timestamp`` never raises.

Jobs that write silver, gold or bronze data need a folder that every
executor can reach.  It is taken from ``spark.reviewlake.dir`` when set,
else from the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
without either gets a fresh temporary folder, which then also becomes its
checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_KEY = "spark.reviewlake.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "CORRECTED")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of equal keys counts
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs create their own folders."""
    root = spark.conf.get(LAKE_DIR_KEY, None) or _checkpoint_root(spark)
    if root:
        if _checkpoint_root(spark) is None:
            spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/_checkpoints")
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir or spark.reviewlake.dir to a folder "
            "shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="reviewlake-")
    spark.sparkContext.setCheckpointDir(root + "/_checkpoints")
    spark.conf.set(LAKE_DIR_KEY, root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused by another run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    shared_root(spark)
