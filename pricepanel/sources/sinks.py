"""Table sinks: atomic whole-table replacement and partition-level merge.

Tables live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see them.

* :func:`publish_table` replaces a table atomically. Each write goes to a new
  version folder and becomes visible only when Spark's job commit has written
  its ``_SUCCESS`` marker; readers take the newest committed version. A write
  that stops midway leaves an uncommitted folder that readers ignore, so a
  rerun gives the same table. Older versions stay as history.
* :class:`MergedTable` upserts rows into a partitioned table: it writes the
  partitions that the new rows touch beside the old ones and then switches over.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricepanel.operators.quality import Check, failures_of

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_VERSION_PREFIX = "v="


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    return root.rstrip("/")


def workspace(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Folder for tables derived from the inputs under ``source_root``."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_root(spark), "pricepanel", tag, *parts])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return []
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(_VERSION_PREFIX) and fs.exists(path_class(status.getPath(), "_SUCCESS")):
            names.append(name)
    return [f"{target.rstrip('/')}/{n}" for n in sorted(names)]


def write_version(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``target``, which readers ignore until it is committed; returns its path."""
    path = f"{target.rstrip('/')}/{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    df.sparkSession.sparkContext.setJobDescription(f"write {target}")
    writer.parquet(path)
    return path


def commit_version(spark: SparkSession, path: str) -> None:
    """Make a written version the current one."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


class FailedChecks(ValueError):
    """A table was not published because some of its rows fail a check."""


def publish_table(df: DataFrame, target: str, partition_by: list[str] | None = None, checks: Sequence[Check] = ()) -> str:
    """Replace the table at ``target`` as a whole, atomically; returns the new version path.

    With ``checks``, the new version is written first and checked as written. If any
    row fails one, :class:`FailedChecks` is raised and the previous version stays current.
    """
    spark = df.sparkSession
    path = write_version(df, target, partition_by)
    if checks:
        failed = failures_of(spark.read.schema(df.schema).parquet(path), target, checks).where("failures > 0").collect()
        if failed:
            raise FailedChecks(f"{target}: " + ", ".join(f"{r.column_name} {r.check_name} fails in {r.failures} rows" for r in failed))
    commit_version(spark, path)
    return path


@contextmanager
def in_small_files(df: DataFrame, target: str, most_rows: int) -> Iterator[DataFrame]:
    """``df`` read back from files of at most ``most_rows`` rows, which lie under ``target`` until the end of the block.

    A task reads at least one row group of a file, however large its writer made it. A task
    that deals out what it reads holds all of it, so such tables are cut up first.
    """
    spark = df.sparkSession
    path = f"{target.rstrip('/')}/{uuid.uuid4().hex}"
    try:
        df.write.option("maxRecordsPerFile", most_rows).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, p = _fs(spark, path)
        fs.delete(p, True)


def publish_views(models: dict[str, DataFrame]) -> None:
    """Expose lazily built models as temporary views for SQL; no data moves."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)


def read_published(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """The newest committed version of a table written by :func:`publish_table`."""
    versions = committed_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no committed version under {target}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versions[-1])


class Release:
    """Tables that are replaced together.

    Each table is written beside the current one. :meth:`commit` then publishes one small
    list of where all of them lie, so readers see either all old tables or all new ones.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the release and read it back."""
        self.paths[name] = write_version(df, f"{self.target}/{name}")
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def commit(self) -> None:
        publish_table(self.spark.createDataFrame(list(self.paths.items()), "name string, path string").coalesce(1), f"{self.target}/release")

    def current(self, name: str) -> DataFrame:
        """A table of the newest committed release."""
        paths = {r.name: r.path for r in read_published(self.spark, f"{self.target}/release").collect()}
        return self.spark.read.parquet(paths[name])


class MergedTable:
    """A table kept by partition, of which each commit replaces some partitions or none.

    A commit writes the new partitions to a new folder and then publishes a small
    manifest: the folder of every partition and the names of what has been applied.
    Readers follow the newest manifest, so a stop at any moment leaves the table as it
    was, and a restart sees what is still to be applied.
    """

    def __init__(self, spark: SparkSession, target: str, schema: StructType, partition_col: str):
        self.spark, self.target, self.schema, self.partition_col = spark, target.rstrip("/"), schema, partition_col

    def manifest(self) -> tuple[dict[int, str], list[str]] | None:
        """Folder by partition value, and the names applied; ``None`` before the first commit."""
        if not committed_versions(self.spark, f"{self.target}/manifest"):
            return None
        rows = read_published(self.spark, f"{self.target}/manifest").collect()
        return {r.part: r.name for r in rows if r.part is not None}, [r.name for r in rows if r.part is None]

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """The table's rows, or those of some partitions."""
        folders, _ = self.manifest() or ({}, [])
        chosen = [f for part, f in sorted(folders.items()) if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def commit(self, rows: DataFrame, parts: list[int], applied: list[str]) -> None:
        """Make ``rows``, which have the partition column, the whole content of ``parts``."""
        folder = f"{self.target}/data/{uuid.uuid4().hex}"
        rows.hint("rebalance", self.partition_col).write.partitionBy(self.partition_col).parquet(folder)
        fs, p = _fs(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
        folders, _ = self.manifest() or ({}, [])
        kept = {part: f for part, f in folders.items() if part not in parts}
        kept |= {int(n.partition("=")[2]): f"{folder}/{n}" for n in names if n.startswith(f"{self.partition_col}=")}
        lines = [*kept.items(), *((None, name) for name in applied)]
        publish_table(self.spark.createDataFrame(lines, "part int, name string").coalesce(1), f"{self.target}/manifest")


def file_versions(df: DataFrame) -> dict[str, str]:
    """Each input file of ``df`` by its name, length and time of change."""
    found = {}
    for name in df.inputFiles():
        fs, p = _fs(df.sparkSession, name)
        status = fs.getFileStatus(p)
        found[f"{name} {status.getLen()} {status.getModificationTime()}"] = name
    return found
