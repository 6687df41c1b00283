"""How late posts reach the topic, measured over a stream of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import prepare_session, run_dir, write_batch_once
from ..operators.records import summary_lateness
from ..sources.messages import RECORD_KEY, parse_object
from ..sources.streams import read_table_stream
from ..sources.tables import POST_TOPIC


def stream_summaries_lateness(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per five-minute batch, how long after its end the summarizer must still take in posts.

    The stream keeps only the place and time of each record; a rerun with the same ``out_dir`` adds what is new.
    """
    prepare_session(spark)
    root = out_dir or run_dir(spark, "stream_summaries_lateness")
    is_post = parse_object(F.col("value").cast("string"), "extended_tweet STRING")["extended_tweet"].isNotNull()
    records = read_table_stream(spark, tables_dir, "topic_messages", max_files_per_trigger).where(F.col("topic") == POST_TOPIC)
    writer = records.select(*RECORD_KEY, "arrived_at", is_post.alias("is_post")).writeStream
    writer = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
    writer.foreachBatch(lambda batch, i: write_batch_once(batch, f"{root}/arrivals/batch_id={i}") and None).start().awaitTermination()
    schema = "kafka_partition INT, msg_offset BIGINT, arrived_at TIMESTAMP, is_post BOOLEAN"
    return summary_lateness(spark.read.schema(schema).parquet(f"{root}/arrivals").dropDuplicates(list(RECORD_KEY)))
