"""Working folders for jobs that write: under the cluster's shared checkpoint folder.

Jobs never pick a machine-local temporary folder. The root comes from the
session's ``spark.checkpoint.dir`` (or the context's checkpoint directory),
which a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder named by the session; an error when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the job's working data")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/eventgate/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``, sorted; none when it does not exist."""
    files, at = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(at)) if files.exists(at) else []


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    files, at = _file_system(spark, path)
    return files.exists(at)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder fits the path ``pattern``."""
    files, at = _file_system(spark, pattern)
    return bool(files.globStatus(at))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file, read without a Spark job."""
    files, at = _file_system(spark, path)
    source = files.open(at)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def write_whole(spark: SparkSession, path: str, text: str) -> None:
    """Make a small text file appear whole at ``path``; an error if there is one already."""
    files, at = _file_system(spark, path)
    part = at.suffix(f".{uuid.uuid4().hex}")
    out = files.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if files.exists(at) or not files.rename(part, at):
        raise FileExistsError(path)
