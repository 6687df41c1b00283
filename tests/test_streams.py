"""Streaming jobs give the batch answer however the input is split, and survive reruns."""

import os

import builders as B
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlens.config import write_batch_once, write_batch_parts
from trendlens.operators.summaries import all_summaries
from trendlens.sources import catalog as C
from trendlens.sources.messages import decode_posts
from trendlens.sources.tables import read_topic
from trendlens.streaming import relay, summarizer


def _split_table(spark, src_dir, dst_dir, name, order, parts):
    """Land a table as several files, in the given order, one append per file."""
    src = spark.read.parquet(f"{src_dir}/{name}.parquet")
    numbered = src.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(f"{dst_dir}/{name}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_summaries_stream_equals_batch_in_many_triggers(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    _split_table(spark, sf0001, tables, "topic_messages", ["kafka_partition", "msg_offset"], 4)
    assert len([f for f in os.listdir(f"{tables}/topic_messages.parquet") if f.endswith(".parquet")]) == 4
    expected = _rows(all_summaries(decode_posts(read_topic(spark, sf0001))).select("kind", "term", "total", "batch_ts", "batch_date"))
    db = "stream_test_many"
    ckpt = str(tmp_path / "ckpt")
    first = _rows(summarizer.stream_summaries(spark, tables, database=db, checkpoint=ckpt, max_files_per_trigger=1))
    assert first == expected
    again = _rows(summarizer.stream_summaries(spark, tables, database=db, checkpoint=ckpt, max_files_per_trigger=1))
    assert again == expected
    from trendlens.sources.messages import quarantine_records

    bad_schema = "kafka_partition INT, msg_offset BIGINT, reason STRING"
    quarantined = spark.read.schema(bad_schema).parquet(f"{ckpt}/quarantined").select("kafka_partition", "msg_offset", "reason")
    batch_bad = quarantine_records(read_topic(spark, sf0001)).select("kafka_partition", "msg_offset", "reason")
    assert _rows(quarantined) == _rows(batch_bad)


def test_late_partitions_and_new_checkpoints_lose_nothing(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    topic = read_topic(spark, sf0001, topic=None)
    for i in range(3):  # one trigger for each partition: the later ones are days behind
        topic.where(F.col("kafka_partition") % 3 == i).coalesce(1).write.mode("append").parquet(f"{tables}/topic_messages.parquet")
    expected = _rows(all_summaries(decode_posts(read_topic(spark, sf0001))))
    for ckpt in ("first", "second"):
        found = summarizer.stream_summaries(spark, tables, "stream_test_late", str(tmp_path / ckpt), max_files_per_trigger=1)
        assert _rows(found) == expected


def test_summarizer_finishes_a_replacement_that_broke_off(spark, tmp_path, monkeypatch):
    db = "stream_test_replay"
    C.ensure_database(spark, db, str(tmp_path / "wh"))
    tables = C.ensure_summary_tables(spark, db)
    ckpt = str(tmp_path / "ckpt")

    def batch(offset, minute):
        return B.topic(spark, [(offset, B.post_json("ann", "flu", ["a"], offset), B.at(13, minute))])

    summarizer.summarize_batch(spark, batch(1, 1), 0, tables, ckpt)
    with monkeypatch.context() as m:
        m.setattr(C, "overwrite_partitions", lambda rows, table: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            summarizer.summarize_batch(spark, batch(2, 11), 1, tables, ckpt)
    spark.sql(f"TRUNCATE TABLE {tables['author']}")  # as if the crash had taken the old rows
    for _ in range(2):
        summarizer.summarize_batch(spark, batch(2, 11), 1, tables, ckpt)
        assert spark.table(tables["author"]).count() == 2
    summarizer.summarize_batch(spark, batch(3, 2), 2, tables, ckpt)
    assert sorted(r.total for r in spark.table(tables["author"]).collect()) == [1, 2]


def test_a_trigger_opens_only_the_hours_it_touches(spark, tmp_path):
    db = "stream_test_hours"
    C.ensure_database(spark, db, str(tmp_path / "wh"))
    tables, ckpt = C.ensure_summary_tables(spark, db), str(tmp_path / "ckpt")

    def batch(i, hour):
        return B.topic(spark, [(i, B.post_json("ann", "flu", ["a"], i), B.at(hour, 1)), (i + 50, "{bad", B.at(hour, 1))])  # made up

    for i in range(5):
        summarizer.summarize_batch(spark, batch(i, i), i, tables, ckpt, f"{ckpt}/quarantined")
    for folder in ("posts", "quarantined"):  # files that no reader could open
        for hour in range(4):
            for file in (tmp_path / "ckpt" / folder / f"arrived_hour=2025-11-04-0{hour}" / f"batch_id={hour}").glob("*.parquet"):
                file.write_bytes(b"unreadable")
    summarizer.summarize_batch(spark, batch(5, 4), 5, tables, ckpt, f"{ckpt}/quarantined")
    assert sorted(r.total for r in spark.table(tables["author"]).collect()) == [1, 1, 1, 1, 2]


def test_a_replayed_batch_adds_only_the_missing_hours(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "i INT, hour STRING")
    assert sorted(write_batch_parts(rows, str(tmp_path), "hour", 0)) == ["a", "b"]
    (tmp_path / "hour=b" / "batch_id=0").rename(tmp_path / "_lost")  # as if the first attempt had broken off
    for _ in range(2):
        assert sorted(write_batch_parts(rows, str(tmp_path), "hour", 0)) == ["a", "b"]
        assert spark.read.parquet(str(tmp_path)).count() == 2


def test_half_written_batches_do_not_show(spark, tmp_path):
    sink = str(tmp_path / "sink")
    fail = F.udf(lambda i: i if i < 3 else 1 // 0, "long")
    with pytest.raises(Exception):
        write_batch_once(spark.range(0, 10, 1, 2).select(fail("id").alias("id")), f"{sink}/batch_id=0")
    assert write_batch_once(spark.range(10), f"{sink}/batch_id=0")
    assert not write_batch_once(spark.range(10), f"{sink}/batch_id=0")
    assert spark.read.parquet(sink).count() == 10


def test_relay_stream_same_in_many_triggers_and_after_restart(spark, sf0001, tmp_path):
    tables = str(tmp_path / "tables")
    _split_table(spark, sf0001, tables, "feed_lines", ["feed_seq"], 3)
    one = _rows(relay.relay_extended_posts(spark, sf0001, out_dir=str(tmp_path / "one"), cap=3))
    out = str(tmp_path / "many")
    many = _rows(relay.relay_extended_posts(spark, tables, out_dir=out, cap=3, max_files_per_trigger=1))
    assert many == one
    assert _rows(relay.relay_extended_posts(spark, tables, out_dir=out, cap=3, max_files_per_trigger=1)) == one
    per_cycle = {}
    for r in one:
        per_cycle[r[1]] = per_cycle.get(r[1], 0) + 1
    assert max(per_cycle.values()) <= 3


def test_relay_cap_keeps_earliest_lines(spark):
    lines = [(i, f"2025-11-04 13:0{i % 10}:00", '{"id": %d, "extended_tweet": {}}' % i) for i in range(6)]
    feed = spark.createDataFrame(lines, "feed_seq BIGINT, received_at STRING, line STRING").withColumn(
        "received_at", F.to_timestamp("received_at")
    )
    kept = relay.cap_per_cycle(relay.qualifying(feed), cap=4).collect()
    assert sorted(r.feed_seq for r in kept) == [0, 1, 2, 3]


def test_sliding_and_sessions_streams_equal_batch(spark, sf0001, tmp_path):
    from trendlens.plans import explore
    from trendlens.streaming import windows

    tables = str(tmp_path / "tables")
    _split_table(spark, sf0001, tables, "topic_messages", ["kafka_partition", "msg_offset"], 3)
    sliding = _rows(windows.sliding_trending_hashtags_stream(spark, tables, out_dir=str(tmp_path / "sl"), max_files_per_trigger=1))
    assert sliding == _rows(explore.sliding_trending_hashtags(spark, sf0001))
    sess = _rows(windows.author_sessions_stream(spark, tables, out_dir=str(tmp_path / "se"), max_files_per_trigger=1))
    assert sess == _rows(explore.author_sessions(spark, sf0001))
