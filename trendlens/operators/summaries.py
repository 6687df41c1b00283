"""Per-batch summaries: exact term counts and the per-batch top-k cut.

A batch is the aligned UTC five-minute interval ``[start, start + 5 min)``,
labelled by its end.  Counting is a partial + final hash aggregate, so hot
terms and hot authors are combined map-side before the shuffle.  The top-k
cut is ``row_number() <= k`` per batch, which Spark plans as a
``WindowGroupLimit``: each map task ships at most k rows per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_upper, is_watched, split_spaces
from ..functions.timegrid import batch_end, utc_date
from .terms import first_hashtags, authors, keyword_tokens, term_occurrences, watchlist_tokens

# Terms kept per batch by the hashtag, keyword and author summaries.
TOP_PER_BATCH = 5


def assign_batch(df: DataFrame, ts: str = "ts", minutes: int = 5) -> DataFrame:
    """Stamp rows with ``batch_ts``, the end of their aligned UTC interval."""
    return df.withColumn("batch_ts", batch_end(ts, minutes))


def count_terms(occurrences: DataFrame, term: str, ts: str = "ts") -> DataFrame:
    """``term, total, batch_ts``: occurrences per term and five-minute batch."""
    return (
        occurrences.select(F.col(term), batch_end(ts).alias("batch_ts"))
        .groupBy(term, "batch_ts")
        .agg(F.count(F.lit(1)).alias("total"))
        .select(term, "total", "batch_ts")
    )


def top_per_batch(counts: DataFrame, term: str, k: int = TOP_PER_BATCH, by: tuple[str, ...] = ("batch_ts",)) -> DataFrame:
    """Keep each batch's k largest totals; ties go to the smaller term (code point order)."""
    w = Window.partitionBy(*by).orderBy(F.desc("total"), F.asc(term))
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def hashtag_summary(posts: DataFrame, k: int = TOP_PER_BATCH) -> DataFrame:
    """Top first hashtags per batch: ``hashtag, total, batch_ts``."""
    return top_per_batch(count_terms(first_hashtags(posts), "hashtag"), "hashtag", k)


def keyword_summary(posts: DataFrame, k: int = TOP_PER_BATCH) -> DataFrame:
    """Top keywords per batch: ``word, total, batch_ts``."""
    return top_per_batch(count_terms(keyword_tokens(posts), "word"), "word", k)


def author_summary(posts: DataFrame, k: int = TOP_PER_BATCH) -> DataFrame:
    """Authors with the most extended posts per batch: ``screen_name, total, batch_ts``."""
    return top_per_batch(count_terms(authors(posts), "screen_name"), "screen_name", k)


def watchlist_summary(posts: DataFrame) -> DataFrame:
    """Every watched word seen in a batch, no cut: ``keyword, total, batch_ts``."""
    return count_terms(watchlist_tokens(posts), "keyword")


def term_counts(posts: DataFrame) -> DataFrame:
    """Exact ``kind, term, batch_ts, total`` for all four kinds, with no cut."""
    return (
        term_occurrences(posts)
        .groupBy("kind", "term", "batch_ts")
        .agg(F.count(F.lit(1)).alias("total"))
    )


def summaries_from_counts(counts: DataFrame, k: int = TOP_PER_BATCH) -> DataFrame:
    """The four summaries from exact counts: top k for ranked kinds, all watchlist rows.

    Output: ``kind, term, total, batch_ts, batch_date``.
    """
    ranked = top_per_batch(counts.where(F.col("kind") != "watchlist"), "term", k, by=("kind", "batch_ts"))
    watch = counts.where(F.col("kind") == "watchlist")
    return ranked.unionByName(watch).select(
        "kind", "term", "total", "batch_ts", utc_date("batch_ts").alias("batch_date")
    )


def all_summaries(posts: DataFrame, k: int = TOP_PER_BATCH) -> DataFrame:
    """The four summaries in one relation, from one tokenizing pass over the posts."""
    return summaries_from_counts(term_counts(posts), k)


def batch_volumes(posts: DataFrame) -> DataFrame:
    """Per batch: posts, extended posts, tagged extended posts and watchlist hits.

    One aggregate over the posts; watchlist hits are counted per post with a
    higher-order filter, so no explode or join is needed.
    """
    hits = F.size(F.filter(split_spaces(fold_upper("full_text")), lambda t: is_watched(t)))
    ext = F.col("is_extended")
    return (
        posts.select(
            batch_end("ts").alias("batch_ts"),
            ext.alias("ext"),
            (ext & (F.size("hashtags") > 0)).alias("tagged"),
            F.when(ext & F.col("full_text").isNotNull(), hits).otherwise(0).alias("hits"),
        )
        .groupBy("batch_ts")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("ext")).alias("extended_posts"),
            F.count_if(F.col("tagged")).alias("tagged_posts"),
            F.sum("hits").cast("long").alias("watch_hits"),
        )
    )
