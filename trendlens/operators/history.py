"""Operators over stored summary histories.

Histories are appended by several summarizer instances, old ones on the wall
clock and new ones on the five-minute grid, so the same batch can hold more
than five rows, rows can be appended twice and batches can be missing.  The
operators here take the four histories as one tagged relation
``kind, term, total, batch_ts, batch_date, batch_id`` (see
``sources.tables.read_histories``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timegrid import between_inclusive, date_range_filter, range_bounds, slot_ceil, utc_date

HISTORY_COLUMNS = ("kind", "term", "total", "batch_ts", "batch_date", "batch_id")
FIVE_MINUTES = dt.timedelta(minutes=5)


def trailing_totals(histories: DataFrame, as_of: str | dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """``kind, term, total``: stored totals summed over ``[as_of - lookback, as_of]``.

    Null terms are skipped; repeated rows all count.  The ``batch_date``
    filter prunes stored date partitions before the timestamp filter runs.
    """
    lo, hi = range_bounds(as_of, lookback)
    return (
        histories.where(date_range_filter("batch_date", lo, hi) & between_inclusive("batch_ts", lo, hi))
        .where(F.col("term").isNotNull())
        .groupBy("kind", "term")
        .agg(F.sum("total").cast("long").alias("total"))
    )


def dedupe_history(histories: DataFrame) -> DataFrame:
    """One row per distinct stored row with ``copies``; nulls compare equal."""
    return histories.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def with_slot(histories: DataFrame) -> DataFrame:
    """Add ``slot``: ``batch_ts`` rounded up to the five-minute grid."""
    return histories.withColumn("slot", slot_ceil("batch_ts"))


def normalize_history(histories: DataFrame) -> DataFrame:
    """Old and new writers on one grid: distinct rows, no null terms, summed per slot."""
    return (
        with_slot(histories.dropDuplicates(list(HISTORY_COLUMNS)))
        .where(F.col("term").isNotNull())
        .groupBy("kind", "term", "slot")
        .agg(F.sum("total").cast("long").alias("total"), F.count(F.lit(1)).alias("rows"))
    )


def summary_gaps(histories: DataFrame) -> DataFrame:
    """Grid slots with no rows strictly between a kind's first and last slot of a day.

    Each ``(kind, day)`` expands its own span with ``sequence`` (at most 288
    slots a day), and an anti join against the occupied slots leaves the gaps.
    """
    occupied = with_slot(histories).select("kind", "slot").distinct().withColumn("day", utc_date("slot"))
    spans = (
        occupied.groupBy("kind", "day")
        .agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )
    step = F.lit(FIVE_MINUTES)
    grid = spans.select(
        "kind",
        F.explode(F.sequence(F.col("first"), F.col("last"), step)).alias("slot"),
        "first",
        "last",
    ).where((F.col("slot") > F.col("first")) & (F.col("slot") < F.col("last")))
    return grid.join(occupied, ["kind", "slot"], "left_anti").select("kind", "slot")


def merge_batches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace every stored ``(kind, batch_ts)`` that the new rows cover.

    Stored rows of other batches stay exactly as they are, repeated rows and
    null terms included.  Merging the same new rows again changes nothing.
    Both inputs carry the same columns, at least ``kind, batch_ts``.
    """
    covered = new.select("kind", "batch_ts").distinct()
    kept = stored.join(covered, ["kind", "batch_ts"], "left_anti")
    return kept.select(*stored.columns).unionByName(new.select(*stored.columns))


def drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Rows of which the two relations hold different numbers of copies, with ``stored_rows`` and ``recomputed_rows``.

    Both have the same columns; nulls equal nulls.  The counts are added up before anything is shuffled.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = stored.select("*", one.alias("s"), none.alias("r")).unionByName(recomputed.select("*", none.alias("s"), one.alias("r")))
    counts = sides.groupBy(*stored.columns).agg(F.sum("s").alias("stored_rows"), F.sum("r").alias("recomputed_rows"))
    return counts.where("stored_rows != recomputed_rows")
