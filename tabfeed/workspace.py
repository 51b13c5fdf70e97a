"""Where jobs keep their outputs, checkpoints and saved models.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names shared storage every executor can reach. Each run takes a fresh subfolder,
so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a local-mode session without one gets a fresh folder of its own; a cluster
    session must name shared storage in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep outputs and progress there"
        )
    folder = tempfile.mkdtemp(prefix="tabfeed-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder ``<checkpoint dir>/<name>-<random>`` for one run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
