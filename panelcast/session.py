"""Session helpers: a tuned session for local runs and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "panelcast",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster leave ``master`` unset so that spark-submit decides, and
    size ``shuffle_partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir`` (a shared file system
    folder every executor can reach).  Only when the session names none,
    as in local tests, a fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="panelcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stable(df):
    """Cut the lineage of a small, reused intermediate table.

    The table is written once as Parquet below the shared checkpoint folder
    and read back, so later actions (and recomputation after a lost
    executor) read those files instead of re-running the plan that built it.
    """
    path = fresh_folder(df.sparkSession, "stage")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared work folder."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def input_state(*tables) -> tuple:
    """Names, sizes and times of the files that tables are read from, to tell whether stored results still hold."""
    folders = sorted({f.rpartition("/")[0] for t in tables for f in t.inputFiles()})
    state = []
    for folder in folders:
        hpath, fs = _hadoop_path(tables[0].sparkSession, folder)
        state += [(str(s.getPath()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath)]
    return tuple(sorted(state))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))
