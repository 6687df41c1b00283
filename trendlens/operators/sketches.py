"""Approximate and sampled answers for feeds too large to count exactly.

* distinct authors: HyperLogLog sketches, mergeable across batches
* heavy hashtags and top keywords: frequent-items sketches (``approx_top_k``),
  which merge map-side partial sketches instead of shuffling every term
* delay quantiles: ``percentile_approx`` (a quantile summary with bounded
  rank error)
* samples: a seeded hash of the record key decides membership, so a task
  recomputed after an executor loss draws exactly the same sample
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.messages import RECORD_KEY

# 2^lgConfigK HLL buckets; 2^14 gives about 0.8% standard error.
HLL_LG_K = 14


def distinct_estimate(df: DataFrame, group: str, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """``group, <value>_est``: HLL estimate of distinct values per group."""
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double").alias("est")
    )


def heavy_hitters(
    df: DataFrame,
    group: str,
    item: str,
    min_share: float = 0.01,
    report_share: float = 0.0075,
    tracked: int = 100_000,
) -> DataFrame:
    """Items taking at least ``min_share`` of their group, with estimated counts.

    Each group keeps a frequent-items sketch tracking up to ``tracked`` items;
    an item is reported when its estimate reaches ``report_share`` of the
    group's exact size, a threshold between the must-report share and half
    of it, so sketch error cannot flip either side.
    """
    k = int(1.0 / report_share) + 1
    sketched = df.where(F.col(item).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(`{item}`, {k}, {tracked})").alias("top"),
    )
    return (
        sketched.select(group, "n", F.explode("top").alias("t"))
        .select(group, F.col("t.item").alias(item), F.col("t.count").cast("double").alias("est_total"), "n")
        .where(F.col("est_total") >= F.lit(report_share) * F.col("n"))
        .drop("n")
    )


def approx_top_verified(
    occurrences: DataFrame,
    term: str,
    n: int = 10,
    candidates: int = 100,
    tracked: int = 10_000,
    buckets: int = 32,
) -> DataFrame:
    """Top n terms: frequent-items sketches propose candidates, one filtered pass counts them.

    Terms are split into ``buckets`` by a hash of the term, and each bucket
    keeps its own sketch, so the sketches cover disjoint vocabularies and are
    merged in parallel rather than in one task.  Any term among the overall
    top ``candidates`` is among its bucket's top ``candidates``, so the union
    of the buckets' lists (at most ``buckets * candidates`` terms, a proven
    bound) is broadcast to the counting pass; only occurrences of candidates
    are aggregated.  Output: ``term, est_total``.
    """
    bucket = F.pmod(F.xxhash64(F.col(term)), F.lit(buckets)).alias("_bucket")
    sketch = occurrences.groupBy(bucket).agg(F.expr(f"approx_top_k(`{term}`, {candidates}, {tracked})").alias("top"))
    cand = sketch.select(F.explode("top").alias("t")).select(F.col("t.item").alias(term))
    counted = (
        occurrences.join(F.broadcast(cand), term, "left_semi")
        .groupBy(term)
        .agg(F.count(F.lit(1)).alias("total"))
    )
    return (
        counted.orderBy(F.desc("total"), F.asc(term))
        .limit(n)
        .select(term, F.col("total").cast("double").alias("est_total"))
    )


def lag_quantiles(df: DataFrame, group: str, lag: str, accuracy: int = 10_000) -> DataFrame:
    """``group, p50, p90, p99`` with rank error at most ``1 / accuracy`` of the group size."""
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return df.where(F.col(lag).isNotNull()).groupBy(group).agg(q.alias("q")).select(
        group,
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def new_seed() -> int:
    """A fresh random seed for one sampling run."""
    return random.SystemRandom().randrange(1, 2**31 - 1)


def record_hash(seed: int, key: tuple[str, ...] = RECORD_KEY) -> Column:
    """A seeded 64-bit hash of the record key: a reproducible random number per record."""
    return F.xxhash64(*[F.col(c) for c in key], F.lit(seed))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """Keep each record independently with probability ``fraction``."""
    buckets = 1 << 20
    return df.where(F.pmod(record_hash(seed, key), F.lit(buckets)) < F.lit(int(round(fraction * buckets))))


def uniform_sample_per_group(
    df: DataFrame, group: str, size: int, seed: int, key: tuple[str, ...] = RECORD_KEY
) -> DataFrame:
    """Exactly ``min(size, n)`` records of each group, every subset equally likely.

    Records are ranked by a seeded hash and the ``size`` smallest are kept;
    ``row_number() <= size`` becomes a ``WindowGroupLimit``, so each map task
    ships at most ``size`` rows per group even for a burst group.
    """
    w = Window.partitionBy(group).orderBy(record_hash(seed, key), *[F.col(c) for c in key])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= size).drop("_rn")


def audience_overlaps(audiences: DataFrame, log_size: int = 16) -> DataFrame:
    """``tag_a, tag_b, shared_est, either_est`` for every two hashtags of ``audiences`` (``hashtag, screen_name``).

    One theta sketch per hashtag keeps at most ``2**log_size`` hashed names, so audiences up to that size are exact and the
    error for larger ones is about ``1 / sqrt(2**log_size)`` of either audience (0.4 %).  Meant for some dozen hashtags:
    their sketches meet in one row.
    """
    sketches = audiences.groupBy("hashtag").agg(F.theta_sketch_agg("screen_name", log_size).alias("names"))
    row = sketches.agg(F.sort_array(F.collect_list(F.struct("hashtag", "names"))).alias("tags"))
    firsts = row.select("tags", F.posexplode("tags").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("b"))
    both, either = F.theta_intersection("a.names", "b.names"), F.theta_union("a.names", "b.names", log_size)
    estimates = [F.theta_sketch_estimate(s).cast("double").alias(name) for s, name in ((both, "shared_est"), (either, "either_est"))]
    return pairs.select(F.col("a.hashtag").alias("tag_a"), F.col("b.hashtag").alias("tag_b"), *estimates)
