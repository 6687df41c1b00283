"""Jobs over the sample feed: retweets, deletion notices, and the whole service from feed to reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import prepare_session, run_dir, run_suffix
from ..functions.timegrid import utc_date
from ..operators import reports as R
from ..sources import catalog as C
from ..sources.csv_reports import export_csv, read_csv_report
from ..sources.messages import RECORD_KEY, parse_object
from ..sources.streams import read_table_stream
from ..sources.tables import KINDS, POST_TOPIC, TERM_COLUMN, read_feed, read_table, table_path
from ..streaming import relay, summarizer
from .live import LIVE_AS_OF
from .stored import REPORT_LOOKBACK

# A value of another type than declared reads as null, so an id is a 64-bit JSON integer or missing.
POST_SCHEMA = """id BIGINT, user STRUCT<screen_name: STRING>,
    retweeted_status STRUCT<id: BIGINT, user: STRUCT<screen_name: STRING>>, delete STRUCT<status: STRUCT<id: BIGINT>>"""


def retweet_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each original post spread through retweets: how many, by how many accounts, and when."""
    prepare_session(spark)
    post, line = F.from_json("line", POST_SCHEMA), F.col("line")
    retweets = read_feed(spark, tables_dir).where(relay.is_object(line)).select("received_at", "feed_seq", post.alias("post"))
    original = F.col("post.retweeted_status")
    return (
        retweets.where(original["id"].isNotNull())
        .groupBy(original["id"].alias("original_id"))
        .agg(
            F.min_by(F.struct(original["user"]["screen_name"].alias("name")), F.struct("received_at", "feed_seq"))["name"].alias("author"),
            F.count_distinct("post.id").alias("retweets"),
            F.count_distinct("post.user.screen_name").alias("retweeters"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )


def _is_post(line: Column) -> Column:
    keys = F.json_object_keys(line)
    return F.coalesce(relay.is_object(line) & ~F.array_contains(keys, "delete") & ~F.array_contains(keys, "limit"), F.lit(False))


def json_text(line: Column, found: Column, name: str) -> Column:
    """The string field ``name``, which Spark read as ``found``; null if the JSON value is a number, boolean, list or object.

    Only texts that could stand for one of those are looked at again.
    """
    value = F.try_variant_get(F.try_parse_json(line), f"$.{name}", "variant")
    is_text = F.schema_of_variant(value) == "STRING"
    return F.when(~found.rlike(r"^(true$|false$|[-0-9\[{])") | is_text, found)


def volume_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed posts by day, language and extended or not, with all subtotals; the ``all_`` flags tell those from missing values."""
    prepare_session(spark)
    post, line = parse_object(F.col("line"), "lang STRING, extended_tweet STRING"), F.col("line")
    posts = read_feed(spark, tables_dir).where(_is_post(line)).select(
        utc_date("received_at").alias("day"), json_text(line, post["lang"], "lang").alias("lang"), post["extended_tweet"].isNotNull().alias("is_extended")
    )
    flags = [F.grouping(column).cast("boolean").alias(flag) for column, flag in (("day", "all_days"), ("lang", "all_langs"), ("is_extended", "all_kinds"))]
    return posts.cube("day", "lang", "is_extended").agg(*flags, F.count("*").alias("posts"))


def _without(rows: DataFrame, key: list[str], is_post: Column, text: Column, deleted: DataFrame) -> DataFrame:
    """``rows`` but for posts that are, or retweet, a ``deleted`` one."""
    post = F.from_json(text, POST_SCHEMA)
    named = rows.where(is_post).select(*key, F.explode(F.array(post["id"], post["retweeted_status"]["id"])).alias("id"))
    return rows.join(named.where("id is not null").join(deleted, "id").select(*key).distinct(), key, "left_anti")


def purge_deleted_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove every post that its author deleted, and retweets of it, from the landed feed and topic.

    Writes both tables anew below ``out_dir`` and returns how often each remaining post occurs in them.
    """
    prepare_session(spark)
    out = out_dir or run_dir(spark, "purge_deleted_posts")
    feed, topic = read_feed(spark, tables_dir), read_table(spark, tables_dir, "topic_messages")
    line, value = F.col("line"), F.col("value").cast("string")
    notices = feed.where(relay.is_object(line) & F.array_contains(F.json_object_keys(line), "delete"))
    deleted = notices.select(F.from_json(line, POST_SCHEMA)["delete"]["status"]["id"].alias("id")).where("id is not null").distinct()
    is_record = (F.col("topic") == POST_TOPIC) & F.coalesce(relay.is_object(value), F.lit(False))
    _without(feed, ["feed_seq"], _is_post(line), line, deleted).write.parquet(table_path(out, "feed_lines"))
    _without(topic, ["topic", *RECORD_KEY], is_record, value, deleted).write.parquet(table_path(out, "topic_messages"))

    def ids(posts: DataFrame, text: Column, in_feed: int) -> DataFrame:
        return posts.select(F.from_json(text, POST_SCHEMA)["id"].alias("post_id"), F.lit(in_feed).alias("in_feed"))

    kept = ids(read_feed(spark, out).where(_is_post(line)), line, 1)
    kept = kept.union(ids(read_table(spark, out, "topic_messages").where(is_record).dropDuplicates(list(RECORD_KEY)), value, 0))
    counts = [F.count_if(F.col("in_feed") == x).alias(name) for x, name in ((1, "feed_posts"), (0, "topic_posts"))]
    return kept.where("post_id is not null").groupBy("post_id").agg(*counts)


def feed_to_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str | None = None, as_of: str = LIVE_AS_OF, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Relay the landed feed, summarize what it forwards, and save the four trend reports of the summary tables.

    Rerunning with the same ``out_dir`` and ``database`` takes in what is new; each run saves its own reports.
    """
    prepare_session(spark)
    root = out_dir or run_dir(spark, "feed_to_reports")
    db = database or f"trendlens_service_{run_suffix()}"
    C.ensure_database(spark, db, f"{root}/tables")
    tables = C.ensure_summary_tables(spark, db)
    sink, once = f"{root}/messages", {"availableNow": True}
    relay.start_relay(read_table_stream(spark, tables_dir, "feed_lines", max_files_per_trigger), sink, f"{root}/relay", once).awaitTermination()
    messages = relay.forwarded_messages(spark, sink, max_files_per_trigger)
    summarizer.start_summaries(messages, tables, f"{root}/summarizer", f"{root}/quarantined", once).awaitTermination()
    reports, saved = run_suffix(), []
    for kind in KINDS:
        report = R.trending(C.read_summary(spark, tables[kind]), TERM_COLUMN[kind], as_of, REPORT_LOOKBACK[kind], date_col="batch_date")
        path = f"{root}/reports/{reports}/{kind}"
        export_csv(report, path)
        saved.append(read_csv_report(spark, path, "term STRING, total BIGINT").select(F.lit(kind).alias("kind"), "term", "total"))
    return reduce(DataFrame.unionByName, saved)
