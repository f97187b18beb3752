"""Streaming reads of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dealflow.sources.schemas import TABLES
from dealflow.sources.tables import table_path


def stream_path(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over table ``name`` of ``base_dir`` with its declared schema.

    A table stored as a folder is streamed as is; a table stored as one file is streamed from
    its parent folder through a file-name filter (file streams need a folder). ``files_per_batch``
    bounds the files that one micro-batch reads.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)
