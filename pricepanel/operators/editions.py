"""Edition operators for the landed modern tables.

A landed edition re-publishes many past weeks, so a (date, country) key recurs
across editions. The *current* rows of a key are all rows of the edition with
the greatest ``(loaded_at, edition_id)``.

The current rule is computed as a partial-then-final aggregate of one small
struct per key, followed by a semi-join back on
``(date, country_code, loaded_at, edition_id)``. The aggregate combines
map-side, and the semi-join hashes on the edition as well as the key, so a hot
key whose rows span many editions is spread over many tasks; a window
partitioned by key would put all of that key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["date", "country_code"]
EDITION = ["loaded_at", "edition_id"]


def keyed_rows(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL date and country code."""
    return df.where(F.col("date").isNotNull() & F.col("country_code").isNotNull())


def latest_edition_per_key(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One row per key: the ``loaded_at`` and ``edition_id`` of its newest edition."""
    return (
        df.groupBy(*key)
        .agg(F.max(F.struct(*EDITION)).alias("_latest"))
        .select(*key, "_latest.loaded_at", "_latest.edition_id")
    )


def current_rows(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Every row of the newest edition of each key; exact repeats stay."""
    keyed = keyed_rows(df)
    return keyed.join(latest_edition_per_key(keyed, key), key + EDITION, "left_semi")

