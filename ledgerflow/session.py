"""Session helpers: the shared checkpoint folder and per-run work folders.

Jobs that cut lineage, keep streaming progress or store tables write below
the folder the cluster names in ``spark.checkpoint.dir``. That folder must
be on shared storage so a lost executor's work can be recomputed elsewhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads the SparkContext's checkpoint directory, or the
    ``spark.checkpoint.dir`` setting when the context has none yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerflow/{job}/{uuid.uuid4().hex}"
