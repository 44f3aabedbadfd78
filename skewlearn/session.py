"""Session-level settings the jobs rely on.

Jobs that must write tables or cut long lineages use the shared folder named by
``spark.checkpoint.dir``. The cluster sets it; the library never invents a
machine-local fallback, so a missing setting is an error.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder.

    Raises when neither is set; the library never falls back to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the tables of ``job`` over the input folder ``source``.

    Reruns over the same input reuse the folder, which is what lets the
    incremental jobs resume and merge.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/skewlearn/{job}/{tag}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/skewlearn/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short plan.

    Uses a reliable checkpoint, so lost executors do not force recomputation
    from the original scan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/skewlearn/rdd-checkpoints")
    # Persist first so the checkpoint writes the computed rows instead of
    # running the plan a second time.
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
