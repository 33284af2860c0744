"""Session-level settings the jobs rely on.

Work folders (store versions written by jobs, streaming checkpoints, lineage
cuts) live below the shared folder named by ``spark.checkpoint.dir``. A cluster
must name that folder; only a local session without it gets a private scratch
folder, so tests can run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

HISTORY_LIMIT = 90
"""Default number of earlier values a baseline is computed from."""

UTC_CONF = {"spark.sql.session.timeZone": "UTC"}


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps are interpreted and rendered in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext). Only when it is
    unset and the session runs in local mode is a scratch folder created.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder "
                "for checkpoints and written tables"
            )
        root = tempfile.mkdtemp(prefix="assayer-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder below the checkpoint root for one job run.

    The first write creates it, on whatever file system holds it.
    """
    return f"{checkpoint_root(spark)}/assayer/{purpose}/{uuid.uuid4().hex}"


def cut(df):
    """Cut a DataFrame's lineage: ``checkpoint()`` into the shared checkpoint folder.

    Later steps (and a lost executor) recompute from the written checkpoint,
    never from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
