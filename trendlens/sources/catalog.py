"""Summary tables in the session catalog.

Stored summaries are Parquet catalog tables partitioned by ``batch_date`` so
that reports prune to the days they need.  Rewrites replace only the date
partitions they touch: ``insertInto(..., overwrite=True)`` under the session
setting ``spark.sql.sources.partitionOverwriteMode=dynamic``.  That setting is
checked right before every overwrite, because given only as a writer option
it is ignored and the whole table would be replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import HISTORY_TABLE, KINDS, TERM_COLUMN

PARTITION_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def summary_table_name(database: str, kind: str) -> str:
    """Qualified name of a kind's summary table."""
    return f"{database}.{HISTORY_TABLE[kind]}"


def summary_columns(kind: str) -> list[str]:
    """Columns of a kind's summary table, partition column last."""
    return [TERM_COLUMN[kind], "total", "batch_ts", "batch_id", "batch_date"]


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at a given folder."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def ensure_summary_table(spark: SparkSession, database: str, kind: str) -> str:
    """Create a kind's summary table if it is missing; returns its name."""
    name = summary_table_name(database, kind)
    term = TERM_COLUMN[kind]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ("
        f"`{term}` STRING, total BIGINT, batch_ts TIMESTAMP, batch_id BIGINT, batch_date DATE"
        f") USING parquet PARTITIONED BY (batch_date)"
    )
    return name


def ensure_summary_tables(spark: SparkSession, database: str) -> dict[str, str]:
    """Create the database and the four summary tables if missing; returns their names by kind."""
    ensure_database(spark, database)
    return {k: ensure_summary_table(spark, database, k) for k in KINDS}


def append_summary(df: DataFrame, table: str) -> None:
    """Append rows (matched to the table's columns by name)."""
    spark = df.sparkSession
    cols = [f.name for f in spark.table(table).schema.fields]
    df.select(*cols).write.insertInto(table, overwrite=False)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the ``batch_date`` partitions present in ``df``."""
    spark = df.sparkSession
    spark.conf.set(PARTITION_OVERWRITE, "dynamic")
    if spark.conf.get(PARTITION_OVERWRITE).lower() != "dynamic":
        raise RuntimeError("dynamic partition overwrite is not in effect; refusing to replace the whole table")
    cols = [f.name for f in spark.table(table).schema.fields]
    df.select(*cols).write.insertInto(table, overwrite=True)


def drop_other_dates(df: DataFrame, table: str, first: dt.date, last: dt.date) -> None:
    """Drop the partitions from ``first`` to ``last`` for which ``df`` has no rows, so that no stale ones stay."""
    spark = df.sparkSession
    kept = {r[0] for r in df.select("batch_date").distinct().collect()}
    stored = spark.table(table).where(F.col("batch_date").between(F.lit(first), F.lit(last)))
    for (day,) in stored.select("batch_date").distinct().collect():
        if day not in kept:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (batch_date = DATE'{day}')")


def replace_table(df: DataFrame, table: str) -> None:
    """Replace the whole content of a table with ``df``."""
    spark = df.sparkSession
    spark.conf.set(PARTITION_OVERWRITE, "static")
    cols = [f.name for f in spark.table(table).schema.fields]
    df.select(*cols).write.insertInto(table, overwrite=True)


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """A stored summary table, read by name."""
    return spark.table(table)
