"""Where jobs keep the tables, checkpoints and files they write.

Every stored table lives under one shared folder.  On a cluster that folder is
the one the cluster names in ``spark.checkpoint.dir``, so every executor can
reach it and lineage can be cut there.  Only a local session without that
setting gets a private temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  A local session where it
    is unset gets a fresh temporary folder, which is also set as the
    checkpoint folder; a cluster session where it is unset is an error,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not root and jdir.isDefined():
        root = jdir.get()
    if root:
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="fareline-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run (never an input or a setting)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def dataset_tag(path: str) -> str:
    """Short stable tag for an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(path)
    base = re.sub(r"[^0-9A-Za-z]+", "_", os.path.basename(norm)).strip("_").lower() or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}_{digest}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/runs/{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """The one folder in which ``job`` keeps its results for the feeds in ``source_dir``, run after run."""
    return f"{storage_root(spark)}/jobs/{dataset_tag(source_dir)}/{job}"


def _files(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of change of every data file at ``path``, by name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = {}, fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        if not f.getPath().getName().startswith(("_", ".")):
            found[f.getPath().toString()] = f"{f.getLen()} {f.getModificationTime()}"
    return found


def stream_dir(spark: SparkSession, source_dir: str, feed: str, job: str) -> str:
    """The folder in which a stream ``job`` over the table ``feed`` goes on from its last run.

    Files added to the feed are read by the next run.  If a file that an earlier
    run has read was changed or removed, the earlier result no longer stands for
    the feed, so the job starts again in a new folder.
    """
    base = job_dir(spark, source_dir, job)
    now = _files(spark, f"{source_dir.rstrip('/')}/{feed}.parquet")
    number = 1
    while path_exists(spark, f"{base}/{number + 1}/files"):
        number += 1
    record = f"{base}/{number}/files"
    if path_exists(spark, record):
        known = {r.file: r.state for r in spark.read.parquet(record).collect()}
        if known == now:
            return f"{base}/{number}"
        if any(now.get(file) != state for file, state in known.items()):
            number += 1
    spark.createDataFrame(list(now.items()), "file string, state string").coalesce(1).write.mode("overwrite").parquet(f"{base}/{number}/files")
    return f"{base}/{number}"


@dataclass
class Warehouse:
    """A namespace of stored tables kept as Parquet folders under one location.

    Tables are external catalog tables whose files sit at ``<location>/<name>``,
    so a new session can re-register them and a rerun replaces them in place.
    """

    spark: SparkSession
    location: str
    database: str = "trips_dw"

    @classmethod
    def for_input(cls, spark: SparkSession, source_dir: str, database: str = "trips_dw") -> "Warehouse":
        """The warehouse that holds tables built from the feeds in ``source_dir``."""
        loc = f"{storage_root(spark)}/warehouse/{dataset_tag(source_dir)}/{database}"
        wh = cls(spark, loc, database)
        wh.ensure_namespace()
        return wh

    def ensure_namespace(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.location}'")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def save_table(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name``, replacing it; returns the stored table.

        The rows go to a new folder, and the table reads it once it is complete,
        so a write that fails leaves the earlier table as it was.
        """
        path = f"{self.path(name)}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.repoint(name, path)

    def folder(self, name: str) -> str:
        """The folder that table ``name`` reads now."""
        details = self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(name)}")
        return details.where("col_name = 'Location'").first().data_type

    def save_view(self, df: DataFrame, name: str) -> DataFrame:
        """Keep ``df`` as a named view; nothing is stored, every read re-runs it."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def repoint(self, name: str, path: str) -> DataFrame:
        """Make table ``name`` read the Parquet files at ``path``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} USING parquet LOCATION '{path}'")
        return self.spark.table(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))
