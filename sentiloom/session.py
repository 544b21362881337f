"""Session helpers: table access and the shared folder that jobs write to.

Jobs that persist intermediate tables, model artefacts or stream checkpoints
write below the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage (HDFS, S3, ...); it is read from the
session and never invented.  Only a ``local[...]`` session without the setting
gets a fresh temporary folder, so tests and single-machine runs work as-is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """Root folder for tables, models and checkpoints written by jobs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "that every executor can reach"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="sentiloom-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder below the shared folder, for one run."""
    return f"{shared_dir(spark)}/sentiloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the input a
    single time (a reliable RDD checkpoint evaluates it twice unless cached)
    and keeps the columnar layout, so later scans prune columns and push
    filters down.  Rows of several megabytes need ``rows_at_once``: Parquet holds
    a hundred rows or more before it looks at their size, and reads them together again.
    """
    path = new_output_dir(df.sparkSession, name)
    limits = {} if rows_at_once is None else {"parquet.block.row.count.limit": rows_at_once}
    df.write.options(**limits).parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
