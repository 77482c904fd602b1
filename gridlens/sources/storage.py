"""Where jobs write, and how a table write becomes visible all at once.

Tables are Parquet folders.  A write lands in a fresh attempt folder first and
is renamed onto its final path only after Spark has committed every task, so a
reader never sees a half-written table and a rerun can tell finished outputs
from leftovers of a stopped attempt.  Scratch space always lives under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on one
machine's local disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a table whose write committed."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    p_src, fs = _hadoop_path(spark, src)
    p_dst, _ = _hadoop_path(spark, dst)
    parent = p_dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(p_src, p_dst):
        raise OSError(f"could not move {src} to {dst}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from the session.  Only a local-mode session without one gets a
    folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="gridlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gridlens/{label}-{uuid.uuid4().hex[:12]}"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (an unpublished attempt)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                reuse_complete: bool = False,
                verify: Callable[[DataFrame], None] | None = None,
                observe: dict[str, Column] | None = None,
                check_observed: Callable[[dict], None] | None = None,
                options: dict[str, object] | None = None) -> str:
    """Write ``df`` as Parquet and publish it at ``path`` in one rename.

    With ``reuse_complete`` a table already committed at ``path`` is kept as it
    is; that is how a restarted build skips the steps it has finished.  An
    existing table is never overwritten: callers write each table version to a
    new path.  ``verify`` sees the written data before it is published; if it
    raises, nothing becomes visible and the attempt is removed.  ``observe``
    names aggregate expressions that Spark computes while writing (no extra
    pass over the data); ``check_observed`` receives their values before the
    table is published and may refuse it the same way.  ``options`` go to the
    Parquet writer.
    """
    spark = df.sparkSession
    if is_complete_table(spark, path):
        if reuse_complete:
            return path
        raise FileExistsError(f"table already written at {path}; write versions to new paths")
    # A hidden sibling: Spark skips names starting with '.' when it lists a
    # folder, so an unfinished attempt is never read as part of a table.
    parent, _, leaf = path.rstrip("/").rpartition("/")
    attempt = f"{parent}/.{leaf}.attempt-{uuid.uuid4().hex[:12]}"
    observation = None
    if observe:
        observation = Observation(f"write-{uuid.uuid4().hex[:12]}")
        df = df.observe(observation, *[c.alias(n) for n, c in observe.items()])
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    try:
        if observation is not None and check_observed is not None:
            check_observed(observation.get)
        if verify is not None:
            verify(spark.read.parquet(attempt))
    except Exception:
        remove_own(spark, attempt)
        raise
    rename(spark, attempt, path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
