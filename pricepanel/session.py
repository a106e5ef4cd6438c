"""A SparkSession configured for the panel's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pricepanel.sources.sinks import CHECKPOINT_SETTING


def build_session(
    app_name: str = "pricepanel",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Get or create a session with adaptive execution and UTC time.

    ``checkpoint_dir`` names the shared folder for tables and stream
    checkpoints; it is set only when the session does not name one already.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_SETTING, checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if checkpoint_dir and not (sc.getConf().get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(checkpoint_dir)
    return spark
