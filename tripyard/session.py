"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Trip times are wall-clock times stored as timestamps; calendar parts must be
# taken in UTC so that they come out as written.
TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (calendar parts depend on it)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged files, warehouse tables and stream progress.

    The cluster names it in ``spark.checkpoint.dir``; it must be visible to
    every executor. Only a local session without that setting gets a fresh
    folder of its own, which is then recorded as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tripyard-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder name below the work root for one run."""
    return path_join(work_root(spark), *parts, uuid.uuid4().hex[:12])


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the cluster's shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def path_join(root: str, *parts: str) -> str:
    """Join path parts; works for URIs (``hdfs://``, ``s3a://``) as well as local paths."""
    out = root.rstrip("/")
    for p in parts:
        if p:
            out = out + "/" + p.strip("/")
    return out

