"""Run folders under the session's shared checkpoint folder.

Jobs that hand results to later steps (splits, dictionaries, models) write them to a
folder every executor can reach. The folder is the one the cluster names in
`spark.checkpoint.dir`; nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_made: list[str] = []


class NoSharedFolderError(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; also makes it the checkpoint folder of the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not root:
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(root)
        return root.rstrip("/")
    return (root or current).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path for one run of a job, under the shared root."""
    folder = f"{shared_root(spark)}/flightlab-runs/{name}-{uuid.uuid4().hex[:12]}"
    _made.append(folder)
    return folder


def delete_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder on whatever file system it is. Only for folders that the caller has made."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def remove_run_folders(spark: SparkSession) -> int:
    """Delete the run folders that this process has made; returns how many there were.

    Call it when the results have been stored elsewhere: DataFrames over these folders, saved
    models included, cannot be read afterwards.
    """
    removed = 0
    while _made:
        removed += delete_folder(spark, _made.pop())
    return removed
