"""Intermediate tables in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``. Only a session in local mode without that
setting gets a temporary folder of its own; on a cluster the missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables; also makes ``DataFrame.checkpoint`` usable."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="llm-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


class SharedTables:
    """Tables that one run of an operator writes, reads again and removes when it needs them no more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
        self.written = 0

    def write(self, table: DataFrame) -> tuple[DataFrame, str]:
        """Write a table and return it as read again, with its path."""
        self.written += 1
        path = f"{self.folder}/{self.written}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path), path

    def remove(self, path: str) -> None:
        """Remove a table that this object wrote."""
        if not path.startswith(self.folder + "/"):
            raise ValueError(f"not written here: {path}")
        self._delete(path)

    def clear(self) -> None:
        """Remove all tables that this object wrote."""
        self._delete(self.folder)

    def _delete(self, path: str) -> None:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
