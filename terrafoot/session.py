"""Session-level helpers: where jobs write, and how they cut lineage.

Jobs that write tables (validated PoIs, prepared road segments, upsert
targets, stream state) need a folder every executor can reach. That folder is
the one the cluster names in ``spark.checkpoint.dir``; each job takes a fresh
sub-folder of it so that runs never overwrite each other.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset, a local session gets a fresh folder of its own; on a
    cluster, whose executors could not read that, this fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs of this library write their "
            "tables and checkpoints below that shared folder"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint (survives executor loss)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into at least twice as many
    partitions as the cluster has cores, before a compute-heavy Python step.

    Adaptive execution sizes partitions by bytes, so a small table of shapes
    that each need much work (overlays, buffers, folds) would otherwise be
    packed into a few tasks. There is one partition more than shuffles have: Spark
    would leave out a repartition that repeats the one below it, and then
    pack those partitions after all.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")) + 1, 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)
