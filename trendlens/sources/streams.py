"""Streaming sources over landed tables or a message broker.

A landed table ``<name>.parquet`` may be a folder of part files (new files
are picked up as they land) or a single file; a single file is streamed by
listing its folder with a file-name filter.  The broker path uses Spark's
Kafka source and needs its connector on the classpath.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .tables import table_path


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table as a streaming DataFrame (schema taken from the table)."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Records of a Kafka topic with Spark's column names mapped to the landed ones."""
    df = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**options)
        .load()
    )
    return df.selectExpr(
        "offset AS msg_offset", "partition AS kafka_partition", "topic", "value", "timestamp AS arrived_at"
    )
