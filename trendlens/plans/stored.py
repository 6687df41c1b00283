"""Jobs over the stored summary histories: CSV reports, clean-ups and table upkeep.

Jobs that write create their own database or folder under the shared root
for each run, so reruns never append to an earlier run's output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir, prepare_session, run_dir, run_suffix
from ..functions.timegrid import half_open
from ..operators import history as H
from ..operators import reports as R
from ..operators.summaries import all_summaries
from ..sources import catalog as C
from ..sources.csv_reports import export_csv, export_csv_per_group, read_csv_report
from ..sources.messages import decode_posts
from ..sources.tables import KINDS, TERM_COLUMN, read_histories, read_history, read_topic, tag_history
from ..streaming.summarizer import stream_summaries

# Anchor of the stored-summary reports (UTC).
STORED_AS_OF = "2025-11-01 14:00:00"
# The stored watchlist report is taken at 14:00 on each stored day (UTC).
STORED_DAY_ANCHORS = ("2025-10-31 14:00:00", "2025-11-01 14:00:00", "2025-11-02 14:00:00")
# Lookback of each report kind.
REPORT_LOOKBACK = {"hashtag": R.ONE_HOUR, "keyword": R.ONE_HOUR, "author": R.TWELVE_HOURS, "watchlist": R.ONE_HOUR}


def _report_csv(spark: SparkSession, tables_dir: str, kind: str, as_of: str, out_dir: str | None) -> DataFrame:
    prepare_session(spark)
    term = TERM_COLUMN[kind]
    report = R.trending(read_history(spark, tables_dir, kind), term, as_of, REPORT_LOOKBACK[kind], date_col="batch_date")
    out = out_dir or run_dir(spark, f"{kind}_report_csv")
    export_csv(report, out)
    return read_csv_report(spark, out, f"`{term}` STRING, total BIGINT")


def hashtag_report_csv(spark: SparkSession, tables_dir: str, as_of: str = STORED_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Top 10 stored hashtags of the trailing hour, saved as CSV and read back."""
    return _report_csv(spark, tables_dir, "hashtag", as_of, out_dir)


def keyword_report_csv(spark: SparkSession, tables_dir: str, as_of: str = STORED_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Top 10 stored keywords of the trailing hour, saved as CSV and read back."""
    return _report_csv(spark, tables_dir, "keyword", as_of, out_dir)


def author_report_csv(spark: SparkSession, tables_dir: str, as_of: str = STORED_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The 10 most active stored authors of the trailing 12 hours, saved as CSV and read back."""
    return _report_csv(spark, tables_dir, "author", as_of, out_dir)


def watchlist_report_csv(spark: SparkSession, tables_dir: str, as_of: str = STORED_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Stored watched-word totals of the trailing hour, largest first, saved as CSV and read back."""
    return _report_csv(spark, tables_dir, "watchlist", as_of, out_dir)


def watchlist_by_day_csv(
    spark: SparkSession,
    tables_dir: str,
    anchors: Sequence[str] = STORED_DAY_ANCHORS,
    out_dir: str | None = None,
) -> DataFrame:
    """The stored watchlist report at 14:00 on each stored day, one CSV folder per anchor."""
    prepare_session(spark)
    rep = R.report_at_anchors(read_history(spark, tables_dir, "watchlist"), "keyword", anchors, R.ONE_HOUR, date_col="batch_date")
    labelled = rep.select(F.date_format("as_of", "yyyy-MM-dd HH:mm:ss").alias("as_of"), "keyword", "total")
    out = out_dir or run_dir(spark, "watchlist_by_day_csv")
    export_csv_per_group(labelled, out, "as_of", [F.desc("total"), F.asc("keyword")])
    back = read_csv_report(spark, out, "keyword STRING, total BIGINT, as_of STRING")
    return back.select(F.to_timestamp("as_of").alias("as_of"), "keyword", "total")


def trailing_totals(
    spark: SparkSession, tables_dir: str, as_of: str = STORED_AS_OF, lookback: dt.timedelta = R.ONE_HOUR
) -> DataFrame:
    """Every stored term total of every kind over a trailing range, without the top-10 cut."""
    prepare_session(spark)
    return H.trailing_totals(read_histories(spark, tables_dir), as_of, lookback)


def summary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute slots a stored summary missed between its first and last slot of a day."""
    prepare_session(spark)
    return H.summary_gaps(read_histories(spark, tables_dir))


def normalize_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored summaries of old and new writers on one grid, de-duplicated and summed per slot."""
    prepare_session(spark)
    return H.normalize_history(read_histories(spark, tables_dir))


def _run_database(spark: SparkSession, job: str) -> str:
    db = f"trendlens_{job}_{run_suffix()}"
    C.ensure_database(spark, db, run_dir(spark, job))
    return db


def _untag(df: DataFrame, kind: str) -> DataFrame:
    return df.where(F.col("kind") == kind).withColumnRenamed("term", TERM_COLUMN[kind]).drop("kind")


def _read_tagged(spark: SparkSession, tables: dict[str, str], with_batch_id: bool = True) -> DataFrame:
    parts = [tag_history(spark.table(tables[k]), k, with_batch_id) for k in KINDS]
    return reduce(DataFrame.unionByName, parts)


def dedupe_history(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Collapse rows appended more than once, keeping the number of copies.

    The de-duplicated rows replace the content of each summary table in ``database`` (a fresh one per run by
    default).  Tables that are still empty take the landed history first.
    """
    prepare_session(spark)
    tables = _seed_tables(spark, tables_dir, "dedupe_history", database)
    ensure_checkpoint_dir(spark)
    deduped = H.dedupe_history(_read_tagged(spark, tables)).checkpoint(eager=True)
    for k in KINDS:
        C.replace_table(_untag(deduped.drop("copies"), k), tables[k])
    return deduped


def summary_table_roundtrip(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Append the four histories to date-partitioned catalog tables and read them back by name."""
    prepare_session(spark)
    db = database or _run_database(spark, "summary_table_roundtrip")
    tables = C.ensure_summary_tables(spark, db)
    for k in KINDS:
        C.append_summary(read_history(spark, tables_dir, k), tables[k])
    return _read_tagged(spark, tables).select(*H.HISTORY_COLUMNS)


def _seed_tables(spark: SparkSession, tables_dir: str, job: str, database: str | None) -> dict[str, str]:
    """Run-scoped copies of the four stored histories to rewrite."""
    db = database or _run_database(spark, job)
    tables = C.ensure_summary_tables(spark, db)
    for k in KINDS:
        if spark.table(tables[k]).isEmpty():  # new, or left unfilled by a run that broke off
            C.append_summary(read_history(spark, tables_dir, k), tables[k])
    return tables


def backfill_summaries(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2025-11-03",
    last: str = "2025-11-05",
    database: str | None = None,
) -> DataFrame:
    """Rebuild the four summary tables for ``[first, last]`` batch dates from the topic.

    Batches are computed from all records (the 00:00 batch includes posts of
    the day before) and only the date partitions in range are replaced, so a
    rerun or a run after a partial failure leaves the same tables.
    """
    prepare_session(spark)
    tables = _seed_tables(spark, tables_dir, "backfill_summaries", database)
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    midnight = dt.datetime.combine(lo, dt.time())
    end = dt.datetime.combine(hi, dt.time()) + dt.timedelta(days=1)
    posts = decode_posts(read_topic(spark, tables_dir)).where(half_open("ts", midnight - dt.timedelta(minutes=5), end))
    fresh = all_summaries(posts).where(F.col("batch_date").between(F.lit(lo), F.lit(hi)))
    ensure_checkpoint_dir(spark)
    fresh = fresh.withColumn("batch_id", F.lit(None).cast("long")).checkpoint(eager=True)
    for k in KINDS:
        C.overwrite_partitions(_untag(fresh, k), tables[k])
        C.drop_other_dates(fresh.where(F.col("kind") == k), tables[k], lo, hi)
    out = _read_tagged(spark, tables, with_batch_id=False)
    return out.where(F.col("batch_date").between(F.lit(lo), F.lit(hi)))


def merge_summaries(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Upsert recomputed summaries: each stored ``(kind, batch_ts)`` they cover is replaced.

    Only the date partitions holding a replaced batch are rewritten; the
    merged rows are checkpointed first, because a table cannot be overwritten
    while the plan still reads it.
    """
    prepare_session(spark)
    tables = _seed_tables(spark, tables_dir, "merge_summaries", database)
    stored = _read_tagged(spark, tables)
    new = all_summaries(decode_posts(read_topic(spark, tables_dir))).withColumn("batch_id", F.lit(None).cast("long"))
    ensure_checkpoint_dir(spark)
    new = new.checkpoint(eager=True)
    touched = new.select("batch_date").distinct()
    rewritten = H.merge_batches(stored.join(touched, "batch_date", "left_semi"), new).checkpoint(eager=True)
    for k in KINDS:
        C.overwrite_partitions(_untag(rewritten, k), tables[k])
    return _read_tagged(spark, tables, with_batch_id=False)


def summary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the stored summaries: rows that the topic's records do not give, or give in another number.

    The summarizer runs anew over the whole topic; batch numbers and dates play no part in the comparison.
    """
    columns = ("kind", "term", "total", "batch_ts")
    recomputed = stream_summaries(spark, tables_dir).select(*columns)
    return H.drift(read_histories(spark, tables_dir, with_batch_id=False).select(*columns), recomputed)
