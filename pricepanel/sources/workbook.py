"""Distributed scan of binary workbook files into the cell table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources.tables import CELLS_SCHEMA
from pricepanel.sources.xlsx import decode_batches


def scan_workbooks(spark: SparkSession, root: str, pattern: str = "*.xlsx") -> DataFrame:
    """Read every workbook under ``root`` into ``(file, sheet, row, col, value)``.

    Each workbook is one ``binaryFile`` row and is decoded whole inside one
    task, so parallelism is per workbook. Input partitions, and so the Arrow
    batches handed to the decoder, are bounded by
    ``spark.sql.files.maxPartitionBytes`` plus one workbook. ``file`` is the
    path relative to ``root``.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    qualified = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = qualified.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = str(fs.makeQualified(qualified))
    return files.mapInPandas(decode_batches(base), CELLS_SCHEMA)
