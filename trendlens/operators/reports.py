"""Trailing-range reports over per-batch summaries.

A report keeps summary rows whose ``batch_ts`` lies in ``[as_of - lookback,
as_of]`` (both ends count, so one hour covers 13 batches), sums ``total`` per
term and returns the n largest, ties broken by the smaller term.  Reports
over stored summaries also filter the ``batch_date`` partition column, which
Spark cannot derive from the timestamp filter on its own.

Reports at several anchors (one per day, one per hour) never join: each
summary row lists, from a literal array of anchors, the anchors whose range
holds it, and the result is grouped per anchor and cut with a per-anchor
``row_number`` limit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import between_inclusive, date_range_filter, range_bounds, ts_lit, to_timestamp_literal

REPORT_SIZE = 10
ONE_HOUR = dt.timedelta(hours=1)
TWELVE_HOURS = dt.timedelta(hours=12)


def trailing_range(
    summary: DataFrame,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = ONE_HOUR,
    ts_col: str = "batch_ts",
    date_col: str | None = None,
) -> DataFrame:
    """Rows with ``as_of - lookback <= ts_col <= as_of``; prunes ``date_col`` partitions if given."""
    lo, hi = range_bounds(as_of, lookback)
    cond = between_inclusive(ts_col, lo, hi)
    if date_col is not None:
        cond = date_range_filter(date_col, lo, hi) & cond
    return summary.where(cond)


def sum_totals(summary: DataFrame, term: str) -> DataFrame:
    """``term, total``: stored totals summed per term; null terms are skipped."""
    return (
        summary.where(F.col(term).isNotNull())
        .groupBy(term)
        .agg(F.sum("total").cast("long").alias("total"))
    )


def top_terms(totals: DataFrame, term: str, n: int = REPORT_SIZE) -> DataFrame:
    """The n largest totals, largest first, ties by term ascending."""
    return totals.orderBy(F.desc("total"), F.asc(term)).limit(n)


def trending(
    summary: DataFrame,
    term: str,
    as_of: str | dt.datetime,
    lookback: dt.timedelta = ONE_HOUR,
    n: int = REPORT_SIZE,
    date_col: str | None = None,
) -> DataFrame:
    """Top n terms of a trailing range: ``term, total``."""
    return top_terms(sum_totals(trailing_range(summary, as_of, lookback, date_col=date_col), term), term, n)


def anchors_holding(ts_col: str, anchors: Sequence[str | dt.datetime], lookback: dt.timedelta) -> F.Column:
    """The anchors ``a`` (from a literal list) with ``a - lookback <= ts <= a``."""
    lits = [ts_lit(to_timestamp_literal(a)) for a in anchors]
    look = F.lit(lookback)
    return F.filter(F.array(*lits), lambda a: (F.col(ts_col) >= a - look) & (F.col(ts_col) <= a))


def hourly_anchors(first: str | dt.datetime, last: str | dt.datetime) -> list[dt.datetime]:
    """Every full hour from ``first`` to ``last`` inclusive."""
    a, b = to_timestamp_literal(first), to_timestamp_literal(last)
    out = []
    while a <= b:
        out.append(a)
        a += ONE_HOUR
    return out


def report_at_anchors(
    summary: DataFrame,
    term: str,
    anchors: Sequence[str | dt.datetime],
    lookback: dt.timedelta = ONE_HOUR,
    n: int = REPORT_SIZE,
    date_col: str | None = None,
) -> DataFrame:
    """The trailing-range report at each anchor: ``as_of, rank, term, total``."""
    ts_anchors = sorted(to_timestamp_literal(a) for a in anchors)
    rows = summary.where(F.col(term).isNotNull())
    if date_col is not None:
        dates = sorted({(a - lookback).date() for a in ts_anchors} | {a.date() for a in ts_anchors})
        rows = rows.where(F.col(date_col).isin(dates))
    per_anchor = rows.select(
        F.explode(anchors_holding("batch_ts", ts_anchors, lookback)).alias("as_of"), F.col(term), F.col("total")
    )
    totals = per_anchor.groupBy("as_of", term).agg(F.sum("total").cast("long").alias("total"))
    w = Window.partitionBy("as_of").orderBy(F.desc("total"), F.asc(term))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("as_of", "rank", term, "total")
    )


def exact_top(occurrences: DataFrame, term: str, n: int = REPORT_SIZE) -> DataFrame:
    """Top n terms by exact occurrence count: ``term, total``."""
    totals = occurrences.where(F.col(term).isNotNull()).groupBy(term).agg(F.count(F.lit(1)).alias("total"))
    return top_terms(totals, term, n)


def ranked_top_per_group(totals: DataFrame, group: str, term: str, n: int = REPORT_SIZE) -> DataFrame:
    """Top n terms within each group with ``rank`` 1..n."""
    w = Window.partitionBy(group).orderBy(F.desc("total"), F.asc(term))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_k_per_group(
    df: DataFrame,
    group: str | list[str],
    order: list,
    k: int,
    salt_buckets: int = 64,
    salt_key: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, safe for one huge group.

    A one-level ``row_number() <= k`` lets each map task ship ``k`` rows per
    group, so a group spread over P map tasks lands ``k * P`` rows in one
    task.  Here rows are first spread over ``salt_buckets`` sub-groups (by a
    hash of ``salt_key``), each keeps its own first ``k``, and only those
    ``salt_buckets * k`` survivors of a group meet in the final ranking.
    The order must be total (end with a unique column) for a stable result.
    """
    groups = [group] if isinstance(group, str) else list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_key or groups)]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return first.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
