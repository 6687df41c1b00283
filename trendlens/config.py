"""Session settings and shared storage locations.

Jobs never pick a machine-local folder for their own output: everything they
write (tables, CSV reports, streaming checkpoints, lineage cuts) lives under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only when a
session leaves that unset (a developer laptop, a unit test) does the
warehouse folder serve instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    * UTC session time zone: batch grids, dates and report anchors are UTC.
    * Adaptive execution: coalesces small shuffles and splits skewed ones.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` or the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/trendlens/{job}/{uuid.uuid4().hex}"


def run_suffix() -> str:
    """A short unique token for table names created by one run."""
    return uuid.uuid4().hex[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/trendlens/rdd-checkpoints")
    return sc.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch_once(df, folder: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write a micro-batch's rows to ``folder`` unless an earlier attempt completed it.

    Each attempt writes to a folder of its own, which readers skip, and takes its final name when all rows are there.
    A half-written attempt thus never shows, and nothing is deleted.  Returns whether rows were written.
    """
    spark = df.sparkSession
    if path_exists(spark, folder):
        return False
    attempt = f"{folder.rpartition('/')[0]}/_attempts/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(attempt)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(attempt).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(new_path(attempt), new_path(folder)):
        raise OSError(f"cannot move {attempt} to {folder}")
    return True


def write_batch_parts(df, folder: str, part: str, batch_id: int) -> list[str]:
    """Write a micro-batch's rows to ``<part>=<value>/batch_id=<id>`` below ``folder``; return the values of ``part``.

    Every such folder appears only when complete.  A replayed batch adds those that a broken-off attempt left out.
    """
    spark = df.sparkSession
    attempt = f"{folder}/_attempts/{uuid.uuid4().hex}"
    df.write.partitionBy(part).parquet(attempt)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = new_path(attempt).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    values = []
    for found in files.listStatus(new_path(attempt)):
        name = found.getPath().getName()
        if not name.startswith(f"{part}="):
            continue
        values.append(name.partition("=")[2])
        target = new_path(f"{folder}/{name}/batch_id={batch_id}")
        if not files.exists(target):
            files.mkdirs(target.getParent())
            if not files.rename(found.getPath(), target):
                raise OSError(f"cannot move {found.getPath()} to {target}")
    return values
