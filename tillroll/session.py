"""Session settings and the shared folder that jobs write into.

Jobs that change a table never write over their input: they write a new
version into a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read it back, which also cuts the lineage so a
lost executor only recomputes from the written version.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

_given_out: set[str] = set()
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def build_session(master: str | None = None, app_name: str = "tillroll", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts from real sizes at
    run time and splits skewed join partitions; the shuffle partition count is
    the starting point it coalesces from.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    It is the session's ``spark.checkpoint.dir``. A local-mode session without
    one gets a fresh folder on the local disk, which is shared by every task of
    a local session; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that no earlier run has used: under the shared folder, or under ``label`` if it is a path."""
    base = label if "/" in label else f"{shared_dir(spark)}/{label}"
    path = f"{base}-{uuid.uuid4().hex[:12]}"
    _given_out.add(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_folder`` has named in this process; any other path is an error."""
    if path not in _given_out:
        raise ValueError(f"{path} was not made by this run")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _given_out.remove(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Remove on leaving what ``stage`` has stored since entering.

    For work whose result has been written elsewhere, or fetched, before the
    block ends: DataFrames built inside cannot be read after it.
    """
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            remove_folder(spark, path)


def committed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` whose write has completed; none if the folder is missing."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if s.isDirectory() and fs.exists(hadoop.Path(s.getPath(), "_SUCCESS")))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def stage(df, label: str = "stage"):
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    Used where one expensive intermediate result feeds both a population
    statistic and the rows compared with it: it is computed once, and later
    stages (and task retries) start from the stored files.
    """
    path = new_folder(df.sparkSession, label)
    made = _passing.get()
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
