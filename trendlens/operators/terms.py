"""Term extraction: what each post contributes to the four summaries.

* ``hashtag``   -- the first entry of the post's hashtag list, case kept
* ``author``    -- the post's screen name
* ``keyword``   -- upper-cased space-split tokens that pass the keyword rule
* ``watchlist`` -- upper-cased space-split tokens equal to a watched word

Only extended posts count.  Every extractor keeps the record key and, for
tokens, the 0-based token position, so each occurrence has a unique key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import (
    MIN_KEYWORD_CHARS,
    NOISE_PREFIXES,
    NOISE_SUFFIXES,
    WATCHLIST,
    fold_upper,
    is_keyword,
    is_watched,
    split_spaces,
    stop_words as default_stop_words,
)
from ..functions.timegrid import batch_end
from ..sources.messages import extended_only

def first_hashtag(hashtags: Column | str = "hashtags") -> Column:
    """``hashtags[0]``, null for an empty list (no ANSI index error)."""
    c = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.get(c, 0)


def with_hashtags(posts: DataFrame) -> DataFrame:
    """Posts that list at least one hashtag."""
    return posts.where(F.size("hashtags") > 0)


def post_texts(posts: DataFrame) -> DataFrame:
    """``kafka_partition, msg_offset, full_text, ts`` of extended posts with a text."""
    return extended_only(posts).where(F.col("full_text").isNotNull()).select("kafka_partition", "msg_offset", "full_text", "ts")


def first_hashtags(posts: DataFrame) -> DataFrame:
    """``kafka_partition, msg_offset, hashtag, ts`` for extended posts with a first hashtag."""
    return (
        extended_only(posts)
        .select("kafka_partition", "msg_offset", first_hashtag("hashtags").alias("hashtag"), "ts")
        .where(F.col("hashtag").isNotNull())
    )


def authors(posts: DataFrame) -> DataFrame:
    """``kafka_partition, msg_offset, screen_name, ts`` for extended posts with an author."""
    return (
        extended_only(posts)
        .select("kafka_partition", "msg_offset", "screen_name", "ts")
        .where(F.col("screen_name").isNotNull())
    )


def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per space-split, upper-cased token of extended posts, empty tokens included."""
    return (
        extended_only(posts)
        .where(F.col("full_text").isNotNull())
        .select(
            "kafka_partition",
            "msg_offset",
            F.posexplode(split_spaces(fold_upper("full_text"))).alias("pos", "token"),
            "ts",
        )
    )


def drop_prefixed(tokens: DataFrame, prefixes: tuple[str, ...] = NOISE_PREFIXES, col: str = "token") -> DataFrame:
    """Drop mentions, tags, links, opening quotes and HTML entities."""
    cond = F.lit(True)
    for p in prefixes:
        cond = cond & ~F.col(col).startswith(p)
    return tokens.where(cond)


def drop_suffixed(tokens: DataFrame, suffixes: tuple[str, ...] = NOISE_SUFFIXES, col: str = "token") -> DataFrame:
    """Drop tokens ending in a closing quote."""
    cond = F.lit(True)
    for sfx in suffixes:
        cond = cond & ~F.col(col).endswith(sfx)
    return tokens.where(cond)


def drop_short(tokens: DataFrame, min_length: int = MIN_KEYWORD_CHARS, col: str = "token") -> DataFrame:
    """Drop tokens shorter than ``min_length`` code points (empty ones included)."""
    return tokens.where(F.char_length(col) >= min_length)


def drop_stop_words(tokens: DataFrame, words: tuple[str, ...] | None = None, col: str = "token") -> DataFrame:
    """Drop exact stop-list matches (a hash-set lookup)."""
    return tokens.where(~F.col(col).isin(list(default_stop_words() if words is None else words)))


def match_watchlist(tokens: DataFrame, words: tuple[str, ...] = WATCHLIST, col: str = "token") -> DataFrame:
    """Keep tokens exactly equal to a watched word."""
    return tokens.where(F.col(col).isin(list(words)))


def keyword_tokens(posts: DataFrame, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """Keyword occurrences: ``kafka_partition, msg_offset, pos, word, ts``.

    The four filters run cheapest first; Catalyst fuses them into one.
    """
    kept = drop_stop_words(drop_short(drop_suffixed(drop_prefixed(post_tokens(posts)))), stop_words)
    return kept.select("kafka_partition", "msg_offset", "pos", F.col("token").alias("word"), "ts")


def watchlist_tokens(posts: DataFrame) -> DataFrame:
    """Watched-word occurrences: ``kafka_partition, msg_offset, pos, keyword, ts``."""
    return match_watchlist(post_tokens(posts)).select(
        "kafka_partition", "msg_offset", "pos", F.col("token").alias("keyword"), "ts"
    )


def _kinds(i: Column, t: Column, stop_words: tuple[str, ...] | None) -> Column:
    """Which kinds the element at index ``i`` of ``[first hashtag, author, tokens...]`` counts as."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    kw, watched = is_keyword(t, stop_words), is_watched(t)
    token_kinds = (
        F.when(kw & watched, F.array(F.lit("keyword"), F.lit("watchlist")))
        .when(kw, F.array(F.lit("keyword")))
        .when(watched, F.array(F.lit("watchlist")))
        .otherwise(empty)
    )
    return (
        F.when(i == 0, F.when(t.isNotNull(), F.array(F.lit("hashtag"))).otherwise(empty))
        .when(i == 1, F.when(t.isNotNull(), F.array(F.lit("author"))).otherwise(empty))
        .otherwise(token_kinds)
    )


def occurrence_rows(posts: DataFrame, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """All counted occurrences with the post time: ``kind, term, kafka_partition, msg_offset, pos, ts``.

    Each extended post is laid out as ``[first hashtag, author, token_0, token_1, ...]``
    and exploded once; a second, tiny explode emits the kinds each element
    counts as (a token can be both a keyword and a watched word).  Both
    generators are code-generated, so the text is tokenized in one pass and
    no branch re-reads the posts.  ``ts`` passes through untouched, so a
    streaming watermark on it survives.
    """
    tokens = F.coalesce(split_spaces(fold_upper("full_text")), F.array().cast(T.ArrayType(T.StringType())))
    elements = F.concat(F.array(first_hashtag("hashtags")), F.array(F.col("screen_name")), tokens)
    laid_out = extended_only(posts).select(
        "kafka_partition", "msg_offset", "ts", F.posexplode(elements).alias("i", "t")
    )
    i, t = F.col("i"), F.col("t")
    return laid_out.select(
        F.explode(_kinds(i, t, stop_words)).alias("kind"),
        t.alias("term"),
        "kafka_partition",
        "msg_offset",
        F.when(i < 2, F.lit(0)).otherwise(i - 2).cast("int").alias("pos"),
        "ts",
    )


def term_occurrences(posts: DataFrame, stop_words: tuple[str, ...] | None = None) -> DataFrame:
    """All counted occurrences: ``kind, term, kafka_partition, msg_offset, pos, batch_ts``."""
    return occurrence_rows(posts, stop_words).select(
        "kind", "term", "kafka_partition", "msg_offset", "pos", batch_end("ts").alias("batch_ts")
    )


def register_term_views(spark: SparkSession, posts: DataFrame, prefix: str = "") -> dict[str, str]:
    """Expose the four term relations and their union to SQL as temporary views.

    Returns the view names by kind (plus ``all`` for the union).
    """
    occ = term_occurrences(posts)
    names = {}
    for kind in ("hashtag", "keyword", "author", "watchlist"):
        name = f"{prefix}{kind}_terms"
        occ.where(F.col("kind") == kind).createOrReplaceTempView(name)
        names[kind] = name
    names["all"] = f"{prefix}term_occurrences"
    occ.createOrReplaceTempView(names["all"])
    return names
