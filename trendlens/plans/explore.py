"""Exploratory jobs over the landed topic: hashtag structure, timing and text variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir, prepare_session
from ..functions import text as TX
from ..functions.timegrid import batch_end, to_timestamp_literal, utc_date
from ..operators import graphs as G
from ..operators import hashtags as HT
from ..operators import reports as R
from ..operators import terms as TM
from ..operators.records import late_arrivals as _late_arrivals
from ..operators.sessions import overlaps, session_hashtags, sessions
from ..operators.sketches import audience_overlaps
from ..operators.summaries import count_terms, top_per_batch
from ..sources.messages import RECORD_KEY, extended_only
from ..sources.tables import read_topic
from .live import LIVE_AS_OF, in_live_hour, posts_of, records_of, trending_hashtags


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each hashtag first and last appeared, and in how many posts."""
    return HT.first_seen(posts_of(spark, tables_dir))


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags spelled with different letter case, with the posts using each spelling."""
    return HT.case_variants(posts_of(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of hashtags, the number of posts listing both."""
    return HT.cooccurrence(posts_of(spark, tables_dir))


def hashtag_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of hashtags linked by appearing in the same post."""
    posts = posts_of(spark, tables_dir)
    nodes = HT.tag_posts(posts).select(F.col("hashtag").alias("node")).distinct()
    edges = G.undirected(HT.cooccurrence(posts))
    comps = G.connected_components(nodes, edges)
    return comps.select(F.col("node").alias("hashtag"), "component")


def hashtag_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Centrality of hashtags in the weighted co-occurrence graph."""
    edges = G.undirected(HT.cooccurrence(posts_of(spark, tables_dir)), weight="posts")
    return G.pagerank(edges, damping=damping, symmetric=True).select(F.col("node").alias("hashtag"), "rank")


def hashtag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches where a hashtag's count jumps far above its level in the preceding hour."""
    return HT.bursts(HT.hashtag_batch_counts(posts_of(spark, tables_dir)))


def rising_hashtags(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Hashtags whose exact count grew most from the previous hour to the last hour."""
    return HT.rising(posts_of(spark, tables_dir), to_timestamp_literal(as_of))


def sliding_trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 first hashtags in one-hour windows sliding every five minutes."""
    return HT.sliding_top(HT.hashtag_batch_counts(posts_of(spark, tables_dir)))


def author_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Each author's posts split into sessions at more than ten minutes of silence."""
    return sessions(extended_only(posts_of(spark, tables_dir)), gap_minutes)


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Records arriving more than ten minutes behind the newest earlier record of their partition."""
    prepare_session(spark)
    records = read_topic(spark, tables_dir).select(*RECORD_KEY, "arrived_at").dropDuplicates(list(RECORD_KEY))
    return _late_arrivals(records, threshold_seconds)


def _equals(word: str):
    return lambda t: t == F.lit(word)


def zero_filled_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch holding an extended post, the count of each watched word, zeros included.

    Each post carries a seven-slot hit vector; one aggregate per batch sums
    the slots, and the sums are unpacked to seven rows.
    """
    posts = extended_only(posts_of(spark, tables_dir))
    words = list(TX.WATCHLIST)
    toks = TX.split_spaces(TX.fold_upper("full_text"))
    hits = [F.coalesce(F.size(F.filter(toks, _equals(w))), F.lit(0)).alias(f"h{i}") for i, w in enumerate(words)]
    per_batch = (
        posts.select(batch_end("ts").alias("batch_ts"), *hits)
        .groupBy("batch_ts")
        .agg(*[F.sum(f"h{i}").cast("long").alias(f"h{i}") for i in range(len(words))])
    )
    pairs = F.arrays_zip(F.array(*[F.lit(w) for w in words]).alias("keyword"), F.array(*[F.col(f"h{i}") for i in range(len(words))]).alias("total"))
    return per_batch.select("batch_ts", F.explode(pairs).alias("p")).select(
        F.col("p.keyword").alias("keyword"), "batch_ts", F.col("p.total").alias("total")
    )


def watchlist_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-day occurrences of each watched word on each day."""
    toks = TM.watchlist_tokens(posts_of(spark, tables_dir))
    return toks.groupBy(utc_date("ts").alias("day"), "keyword").agg(F.count(F.lit(1)).alias("total"))


def keywords_by_language(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 keywords of the trailing hour within each post language."""
    recs = extended_only(in_live_hour(records_of(spark, tables_dir), as_of))
    keywords = F.filter(TX.split_spaces(TX.fold_upper("full_text")), lambda t: TX.is_keyword(t))
    occ = recs.where(F.col("full_text").isNotNull()).select("lang", F.explode(keywords).alias("word"))
    totals = occ.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("total"))
    return R.ranked_top_per_group(totals, "lang", "word").select("lang", "word", "total", F.col("rank").cast("int"))


def loose_keyword_tokens(posts: DataFrame) -> DataFrame:
    """Tokens split on any white space, noise dropped, edge punctuation stripped."""
    toks = TX.split_white_space(TX.fold_upper("full_text"))
    kept = F.filter(toks, lambda t: ~TX.loose_noise(t))
    stripped = F.transform(kept, lambda t: TX.strip_edge_punctuation(t))
    words = F.filter(
        stripped, lambda t: (F.char_length(t) >= TX.MIN_KEYWORD_CHARS) & ~t.isin(list(TX.stop_words()))
    )
    return extended_only(posts).where(F.col("full_text").isNotNull()).select("ts", F.explode(words).alias("word"))


def punctuation_aware_keywords(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Top 10 keywords of the trailing hour with white-space splitting and edge punctuation removed."""
    return R.exact_top(loose_keyword_tokens(in_live_hour(posts_of(spark, tables_dir), as_of)), "word")


def watchlist_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each watched word, the keywords of the same posts and how much more often than chance they meet."""
    texts = extended_only(posts_of(spark, tables_dir)).where(F.col("full_text").isNotNull())
    tokens = F.array_distinct(TX.split_spaces(TX.fold_upper("full_text")))
    posts = texts.select(F.filter(tokens, lambda t: TX.is_watched(t)).alias("watched"), F.filter(tokens, lambda t: TX.is_keyword(t)).alias("words"))
    held = posts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    watched = posts.select(F.explode("watched").alias("keyword")).groupBy("keyword").agg(F.count("*").alias("with_keyword"))
    pairs = posts.select(F.explode("watched").alias("keyword"), "words").select("keyword", F.explode("words").alias("word"))
    pairs = pairs.where("keyword != word").groupBy("keyword", "word").agg(F.count("*").alias("posts"))
    n = posts.agg(F.count("*").cast("double")).scalar()
    return pairs.join(held, "word").join(watched, "keyword").select("keyword", "word", "posts", (F.col("posts") * n / (F.col("with_keyword").cast("double") * F.col("with_word"))).alias("lift"))


def account_influence(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """Accounts ranked by who mentions them; a mention by an influential account weighs more."""
    records = extended_only(records_of(spark, tables_dir))
    mentions = records.select(F.col("screen_name").alias("src"), F.explode(F.array_distinct("mentions")).alias("dst")).where("src != dst")
    ensure_checkpoint_dir(spark)
    links = mentions.groupBy("src", "dst").agg(F.count("*").cast("double").alias("w")).checkpoint()
    accounts = links.select("src").union(links.select("dst")).distinct()
    ranks = G.pagerank(links.union(accounts.select("src", F.col("src").alias("dst"), F.lit(0.0))), damping=damping)
    mentioned = links.groupBy(F.col("dst").alias("node")).agg(F.count("*").alias("mentioned_by"))
    return ranks.join(mentioned, "node", "left").select(
        F.col("node").alias("screen_name"), (F.col("rank") / ranks.agg(F.sum("rank")).scalar()).alias("rank"), F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by")
    )


def rank_when_posted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each post with a hashtag, the latest rank that the hashtag held in the five-minute summaries before it."""
    tagged = TM.first_hashtags(posts_of(spark, tables_dir))
    return HT.rank_when_posted(tagged, top_per_batch(count_terms(tagged, "hashtag"), "hashtag")).select(*RECORD_KEY, "hashtag", "ts", "ranked_at", "rank")


def overlapping_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Pairs of authors whose posting sessions overlap in time and share a hashtag, which may be a concerted push."""
    return overlaps(session_hashtags(extended_only(posts_of(spark, tables_dir)), gap_minutes))


def hashtag_audience_overlap(spark: SparkSession, tables_dir: str, as_of: str = LIVE_AS_OF) -> DataFrame:
    """Roughly how many authors every two trending hashtags share, and how many use either."""
    posts = extended_only(posts_of(spark, tables_dir)).select("screen_name", F.get("hashtags", 0).alias("hashtag"))
    trending = trending_hashtags(spark, tables_dir, as_of).select("hashtag")
    return audience_overlaps(posts.where("screen_name is not null").join(trending, "hashtag", "left_semi"))
