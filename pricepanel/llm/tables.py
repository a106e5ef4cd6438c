"""Intermediate tables, and joins whose keys may be very frequent."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.sources.sinks import shared_root


def _shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder; a local session that names none gets a new one."""
    try:
        return shared_root(spark)
    except ValueError:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricepanel-"))
        return shared_root(spark)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The plan is cut there: later steps read the table instead of repeating the
    work, also after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{_shared_folder(spark)}/pricepanel/llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slice_count(spark: SparkSession) -> int:
    """Into how many slices the rows of one key are dealt: as many as there are shuffle partitions."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], by: str | Column, how: str = "inner") -> DataFrame:
    """Join ``table``, which has one row a key, to ``rows``, of which one key may have a large share.

    The rows of a key are dealt into slices by a hash of ``by``. The table's row is
    first copied to the slices that its key has, so no task gets all rows of a key.
    """
    n = slice_count(rows.sparkSession)
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(by), F.lit(n)))
    copies = sliced.select(*keys, "_slice").distinct().join(table, keys)
    return sliced.join(copies, [*keys, "_slice"], how).drop("_slice")
