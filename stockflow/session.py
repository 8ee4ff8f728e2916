"""Session and output-location helpers.

Jobs write their results (and cut lineage) under the shared folder the cluster
names in ``spark.checkpoint.dir``; the setting is read from the session, never
guessed. A local session for scripts and tests may set it when it is unset.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "stockflow", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI).

    When the session has no checkpoint folder yet, ``checkpoint_dir`` (or a fresh
    temporary folder, which is only sensible on a single machine) is used.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get(CHECKPOINT_CONF, None):
        folder = checkpoint_dir or tempfile.mkdtemp(prefix="stockflow-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is unset."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Deterministic output folder of one job over one input folder.

    Rerunning a job over the same input overwrites the same location, so reruns
    are idempotent and different inputs never collide.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/stockflow/{job}/{tag}"
