"""Where jobs keep their outputs and checkpoints.

On a cluster every folder must be shared by all executors, so jobs take their
base folder from ``spark.checkpoint.dir``. Only a local-mode session without
that setting gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the whole cluster"
            )
        base = tempfile.mkdtemp(prefix="fundlens-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet under the shared folder."""
    return os.path.join(shared_base(spark), f"{label}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder and cut its plan.

    A reliable checkpoint survives lost executors, unlike a local one.
    """
    shared_base(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.isFile(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, none if it does not exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker (create, no overwrite)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def publish(spark: SparkSession, draft: str, path: str, text: str) -> None:
    """Write a small file and move it into place whole; refused if the place is taken."""
    write_marker(spark, draft, text)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (draft, path))
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)
