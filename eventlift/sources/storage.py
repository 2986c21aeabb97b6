"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write side tables, CSV exports or streaming state without being
given a location put them in a fresh folder under ``spark.checkpoint.dir``,
which a cluster points at shared storage, so every executor sees the same
files and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Takes less room than Spark's default.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = current.get() if current.isDefined() else None
    if not base:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the shared folder so ``DataFrame.checkpoint`` works."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    base = shared_dir(spark)
    sc.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/eventlift/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but stores compressed
    columnar files.  Used where a plan must read the same rows twice (ids
    assigned from per-partition counts): recomputation after a lost executor
    then reads the written files instead of re-running a nondeterministic step.

    ``check`` gets the stored rows, so that ``df`` is computed only once.  If it raises, the new folder is removed.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path, compression=COMPRESSION)
    stored = spark.read.parquet(path)
    if check:
        try:
            check(stored)
        except Exception:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            raise
    return stored


def replace_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run's files."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path, compression=COMPRESSION)


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written versions under ``path``, in order; none when it doesn't exist."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("version=")]
    done = [f for f in folders if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS"))]
    return sorted(int(f.getName().removeprefix("version=")) for f in done)


def latest_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest completely written version of the table at ``path``, or None when there is none."""
    found = versions(spark, path)
    return spark.read.parquet(f"{path}/version={found[-1]}") if found else None


def write_next_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the newest version of the table at ``path``; it counts once Spark has marked it complete."""
    number = max(versions(df.sparkSession, path), default=0) + 1
    replace_parquet(df, f"{path}/version={number}")
