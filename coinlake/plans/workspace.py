"""Where jobs write intermediate tables.

Intermediate tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder:
any executor may need to read them, and they must survive the loss of the
machine that wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error if the session names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a shared filesystem path"
        )
    return root


def shared_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/coinlake/{job}/{uuid.uuid4().hex}"
