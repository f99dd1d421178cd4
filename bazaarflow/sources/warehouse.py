"""Stored tables: Parquet writes that replace earlier copies, and reads.

Jobs that materialise tables write them under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders of a table that was written export by export carry this name and the export's number.
EXPORT_COLUMN = "export_number"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as Parquet table ``name`` under ``root``, replacing any earlier copy."""
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan stored table ``name`` under ``root``, the rows of all exports if it has several."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}").drop(EXPORT_COLUMN)


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for stored tables and stream state.

    It is the one named by ``spark.checkpoint.dir``.  A local session without
    that setting uses Spark's warehouse folder, which its only process sees;
    a cluster session without it is refused, because its executors could not
    read what each of them wrote to its own disk.
    """
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        checkpoint = jdir.get() if jdir.isDefined() else None
    if checkpoint:
        return checkpoint.rstrip("/")
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def application_root(spark: SparkSession) -> str:
    """A folder for this application's intermediate tables, removed when its JVM ends."""
    root = f"{shared_root(spark)}/bazaarflow/{spark.sparkContext.applicationId}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    return root


def fresh_path(spark: SparkSession) -> str:
    """A path for a new table in the application's own folder."""
    return f"{application_root(spark)}/{uuid.uuid4().hex}"


def job_root(spark: SparkSession, job: str, source_dir: str) -> str:
    """A stable folder for one job over one source, so reruns replace their own output."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/bazaarflow/{job}/{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, store it as a table and return a scan of that table.

    For results that several branches of one plan read: without it, each
    branch re-runs the joins beneath.  Writing a table computes ``df`` exactly
    once (a reliable ``checkpoint()`` would compute it twice) and cuts the
    lineage.  The table survives the loss of an executor and goes with the
    application's own folder, so callers that need it longer store it themselves.
    """
    spark = df.sparkSession
    path = fresh_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
