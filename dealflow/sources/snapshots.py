"""Publishing tables as immutable snapshots.

Parquet has no UPDATE, MERGE or transactions, so a job that changes a table writes a complete new
version into its own directory and then moves a small pointer to it. Readers follow the pointer,
so they see the old version until the new one is complete, and a refused change leaves the old
version untouched. Each run writes a fresh folder, so a stopped run leaves at most an
unreferenced folder behind and a rerun publishes the same content again.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dealflow.sources.tables import if_written

_PART_LIST = StructType([StructField("part", IntegerType()), StructField("path", StringType())])


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for the tables this library writes, under the cluster's checkpoint folder.

    The shared folder comes from ``spark.checkpoint.dir``. Only a local-mode session without
    one gets a fresh local folder, which is then also set as its checkpoint folder.
    """
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        base = tempfile.mkdtemp(prefix="dealflow-")
        spark.sparkContext.setCheckpointDir(base)
    root = base.rstrip("/") + "/dealflow"
    return "/".join([root, *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a reliable checkpoint in the session's checkpoint folder.

    Used where a plan branches into several consumers of one expensive intermediate result: it
    is computed once, and a retry after a lost executor re-reads it instead of recomputing it.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint()


class SnapshotStore:
    """Versioned tables under one root folder.

    Each publication writes ``<root>/<table>/<version>-<run>`` and then appends one line to
    ``<root>/<table>/_log``; the current version is the last line. Nothing is ever deleted or
    overwritten, so a reader never sees a half-written table and a refused change leaves the
    current version as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, table: str) -> str:
        return f"{self.root}/{table}/_log"

    def publish(self, df: DataFrame, table: str, version: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``table`` and make it current; returns its path."""
        run = uuid.uuid4().hex[:12]
        path = f"{self.root}/{table}/{version}-{run}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        stamp = time.time_ns()
        self.spark.createDataFrame([(stamp, version, path)], "published_ns BIGINT, version STRING, path STRING") \
            .coalesce(1).write.mode("append").json(self._log_path(table))
        return path

    def current_path(self, table: str) -> str | None:
        log = if_written(lambda: self.spark.read.schema("published_ns BIGINT, version STRING, path STRING")
                         .json(self._log_path(table)))
        if log is None:
            return None
        row = log.orderBy(F.desc("published_ns"), F.desc("path")).select("path").first()
        return row["path"] if row else None

    def read(self, table: str, schema: StructType | None = None) -> DataFrame | None:
        """The current version of ``table``, or None before the first publication."""
        path = self.current_path(table)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)


class PartitionedTable:
    """A table of a :class:`SnapshotStore` that is split into parts by the hash of its key.

    A change writes only the parts it touches. Each version is a list that names the folder of
    every part, so untouched parts are shared between versions. Choose ``parts`` so that one part
    is a comfortable file (some hundred MB); it must stay the same for the table's lifetime.
    """

    def __init__(self, store: SnapshotStore, name: str, key: list[str], parts: int):
        self.store, self.name, self.key, self.parts = store, name, key, parts

    def part(self) -> Column:
        """The part that a row belongs to."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int")

    def paths(self) -> dict[int, str]:
        """The folder of every part that holds rows, in the current version."""
        listed = self.store.read(f"{self.name}_parts", _PART_LIST)
        return {} if listed is None else {row["part"]: row["path"] for row in listed.collect()}

    def holds(self, version: str) -> bool:
        """True when ``version`` is the current version."""
        path = self.store.current_path(f"{self.name}_parts")
        return path is not None and path.rsplit("/", 1)[-1].startswith(f"{version}-")

    def read(self, schema: StructType, parts: list[int] | None = None) -> DataFrame:
        """The current rows of all parts or of the given ones."""
        paths = [path for part, path in self.paths().items() if parts is None or part in parts]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame, version: str) -> list[int]:
        """Publish a version in which ``rows`` replace the whole content of the parts they belong to.

        Returns the parts that were written.
        """
        path = f"{self.store.root}/{self.name}/{version}-{uuid.uuid4().hex[:12]}"
        placed = rows.withColumn("_part", self.part()).repartition("_part").sortWithinPartitions("_part", *self.key)
        placed.write.partitionBy("_part").parquet(path)
        written = self.store.spark.read.schema(placed.schema).parquet(path).select("_part").distinct()
        changed = {row["_part"]: f"{path}/_part={row['_part']}" for row in written.collect()}
        listed = self.store.spark.createDataFrame(sorted((self.paths() | changed).items()), _PART_LIST)
        self.store.publish(listed.coalesce(1), f"{self.name}_parts", version)
        return sorted(changed)
