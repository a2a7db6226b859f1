"""Table scans and sinks over Parquet folders and JDBC.

A *table* here is a Parquet dataset addressed by a path.  Reads are lazy and
declarative, so column pruning and filter pushdown reach the scan; writes use
Spark's overwrite/append modes.  Only paths given by the caller are touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``base_dir`` (``name.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table's rows and schema (an empty input still leaves a readable schema)."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Insert rows with no merge or deduplication; a missing table is created."""
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output (``spark.checkpoint.dir``).

    Read from the session; in local mode only, a fresh temporary folder is
    taken when the setting is unset.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile
        path = tempfile.mkdtemp(prefix="meterline-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run's tables."""
    import uuid
    return os.path.join(shared_folder(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
