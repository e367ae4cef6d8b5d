"""Where jobs keep the tables they write.

Stored logs, staging copies and stream checkpoints live under the shared
folder named by the session's ``spark.checkpoint.dir``, so every executor
and a restarted driver see the same files.  A local-mode session without the
setting gets a fresh folder of its own; a cluster session without it is an
error, since a machine-local folder would not survive losing that machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (e.g. on a distributed file system)"
            )
        current = tempfile.mkdtemp(prefix="daymon-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.removeprefix("file:")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop so remote file systems work too."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


@contextmanager
def scratch_copies(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes a DataFrame to the shared folder and reads it back.

    The copies are computed once, survive lost executors and no longer depend
    on their sources.  They are deleted at the end of the ``with`` block, so
    nothing that is read later may be built on them.
    """
    folder = new_run_dir(spark, "scratch")

    def copied(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield copied
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
