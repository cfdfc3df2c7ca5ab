"""Shared storage for intermediate tables, checkpoints and job outputs.

Iterative and resumable jobs write to the folder the cluster names in ``spark.checkpoint.dir``; on a cluster
that folder must be on shared storage (HDFS, S3, ...). Only a local-mode session without that setting gets a
fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_folders", default=None)


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job tables, and make it the checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, S3, ...) so that "
                    "checkpoints and job tables survive the loss of an executor"
                )
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="corpusrank-")
        root = _LOCAL_ROOTS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the storage root, for outputs and state that a rerun must find again."""
    return "/".join([storage_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the storage root, for one run's own outputs."""
    return job_path(spark, *parts, uuid.uuid4().hex)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written within the block once it ends, also if it fails.

    For jobs that store their result: nothing that is read after the block may depend on those tables. Only folders from
    ``temporary_path`` go, each of which was new and named at random in this block.
    """
    token = _TEMPORARY.set([])
    try:
        yield
    finally:
        made = _TEMPORARY.get()
        _TEMPORARY.reset(token)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def temporary_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path for data that is of no use after the job: deleted with the ``temporary_stages`` around it, if any."""
    path, made = fresh_path(spark, *parts), _TEMPORARY.get()
    if made is not None:
        made.append(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    storage_root(spark)


def materialize(df: DataFrame, name: str = "stage", rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet under the storage root and return a DataFrame reading it back.

    Used where one result feeds two branches of a plan (Spark would otherwise compute it twice) and to cut
    lineage durably: unlike a cached or locally checkpointed result, the files survive executor loss.
    With ``rows_per_file``, files are cut at that many rows. Spark gives a task only so many files, so small ones
    bound the rows of each task that reads them.
    """
    spark = df.sparkSession
    path = temporary_path(spark, "stages", name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)
