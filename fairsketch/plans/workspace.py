"""Where jobs keep their outputs, quarantines and streaming state.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (set on the session or with
``SparkContext.setCheckpointDir``), never on a machine-local disk, so that
their tables and checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs and state")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{work_root(spark)}/fairsketch/{job}/{uuid.uuid4().hex}"
