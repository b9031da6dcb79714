"""Session helpers: building a session and finding shared work folders.

Jobs that write intermediate or output data need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``; the
helpers here read it from the session and never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: adaptive execution with skew-join splitting
#: and partition coalescing, a fixed session time zone so event times
#: without a zone are read the same way everywhere, and removal of checkpoint
#: files that nothing refers to any more.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lakewatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``master`` is left to ``spark-submit`` when not given, so the same code
    runs on a cluster and in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """``settings`` for the time of the block, where the session has none of its own."""
    missing = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  When neither is set, a local session uses the catalog's
    warehouse folder; on a cluster that folder may lie on one machine, so a
    ``ValueError`` asks for the setting.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return str(root).rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/lakewatch/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (scratch data), recursively."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


@contextmanager
def written(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` written to a new scratch folder and read back, for several passes.

    Later passes (model fitting, sorting, counting) read the written columns
    instead of recomputing scans and shuffles, and a lost executor re-reads files
    instead of replaying the whole plan.  The folder is removed at the end, so
    results must be complete by then.
    """
    spark = df.sparkSession
    path = work_dir(spark, job)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_own_folder(spark, path)
