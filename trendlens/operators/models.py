"""Learned views of the trends: keyword themes, topics, volume forecasts and bot scores.

Models are fitted with Spark ML on per-post vectors of hashed keywords
or per-hashtag hourly series; only model parameters (centroids,
topic-word weights, regression coefficients) ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir
from ..functions.text import fold_upper, is_keyword, split_spaces
from ..functions.timegrid import interval_start, ts_lit, utc_date
from ..sources.messages import extended_only

HOUR = 3600


def keyword_docs(posts: DataFrame) -> DataFrame:
    """Extended posts as keyword lists: ``kafka_partition, msg_offset, ts, words``."""
    words = F.filter(split_spaces(fold_upper("full_text")), lambda t: is_keyword(t))
    return (
        extended_only(posts)
        .where(F.col("full_text").isNotNull())
        .select("kafka_partition", "msg_offset", "ts", words.alias("words"))
        .where(F.size("words") > 0)
    )


def with_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` with ``counts``, a vector of how many of its keywords fall on each of ``buckets`` hash buckets.

    Hashing keeps every keyword, however rare, while the models stay the same size for any vocabulary.
    """
    names = F.transform("words", lambda word: word_bucket(word, buckets).cast("string"))
    counter = CountVectorizerModel.from_vocabulary([str(i) for i in range(buckets)], inputCol="buckets", outputCol="counts")
    return counter.transform(docs.withColumn("buckets", names)).drop("buckets")


def word_bucket(word: F.Column, buckets: int) -> F.Column:
    """The hash bucket of a keyword."""
    return F.pmod(F.hash(word), F.lit(buckets))


def leading(words: DataFrame, group: str, top_words: int) -> DataFrame:
    """The ``top_words`` rows of each ``group`` with the highest ``weight``, numbered by ``word_rank``; ties go by word."""
    order = Window.partitionBy(group).orderBy(F.desc("weight"), "word")
    return words.withColumn("word_rank", F.row_number().over(order)).where(F.col("word_rank") <= top_words)


def keyword_themes(docs: DataFrame, k: int = 8, buckets: int = 1 << 13, top_words: int = 10, seed: int = 7) -> DataFrame:
    """K-means over TF-IDF keyword vectors of posts, with all keywords hashed to ``buckets`` features.

    Output per cluster and leading word: ``cluster, posts, share, word_rank, word, weight``.  The weight is the share of
    the cluster's posts that have the word, times the logarithm of how rare the word is in all posts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = with_counts(docs, buckets).select("words", "counts").persist()
    weighted = IDF(inputCol="counts", outputCol="tfidf").fit(counted).transform(counted)
    feats = Normalizer(inputCol="tfidf", outputCol="features").transform(weighted).select("words", "features").persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
        clustered = model.transform(feats).select("cluster", "words")
        sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("posts")).checkpoint(eager=True)
        total = sizes.agg(F.sum("posts")).first()[0] or 1
        found = clustered.select("cluster", F.explode(F.array_distinct("words")).alias("word")).groupBy("cluster", "word").agg(F.count(F.lit(1)).alias("n"))
        having = F.sum("n").over(Window.partitionBy("word"))
        found = found.withColumn("rarity", F.log((F.lit(total) + 1) / (having + 1))).join(F.broadcast(sizes), "cluster")
        words = leading(found.withColumn("weight", F.col("n") / F.col("posts") * F.col("rarity")), "cluster", top_words)
        return words.select("cluster", "posts", (F.col("posts") / F.lit(float(total))).alias("share"), "word_rank", "word", "weight").checkpoint(eager=True)
    finally:
        feats.unpersist()
        counted.unpersist()


def keyword_topics(docs: DataFrame, k: int = 6, buckets: int = 1 << 13, top_words: int = 10, max_iter: int = 20, seed: int = 7) -> DataFrame:
    """LDA topics over posts' keywords; per day, each topic's mean share and leading words.

    All keywords are hashed to ``buckets`` features.  A topic's weight for a bucket is divided among the bucket's words
    by how often they occur.  Output: ``day, topic, share, posts, leading_words``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counted = with_counts(docs, buckets).select(utc_date("ts").alias("day"), "words", "counts").persist()
    try:
        model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="counts").fit(counted)
        matrix = model.topicsMatrix().toArray()
        rows = [(i, row) for i, row in enumerate((matrix / matrix.sum(axis=0)).tolist())]
        topics = spark.createDataFrame(rows, "bucket int, weights array<double>")
        words = counted.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", word_bucket(F.col("word"), buckets))
        part = F.col("n") / F.sum("n").over(Window.partitionBy("bucket"))
        words = words.withColumn("part", part).join(F.broadcast(topics), "bucket").select("word", "part", F.posexplode("weights").alias("topic", "weight"))
        words = leading(words.withColumn("weight", F.col("weight") * F.col("part")), "topic", top_words)
        words = words.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("word_rank", "word")))["word"].alias("leading_words"))
        theta = model.transform(counted).select("day", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "p"))
        shares = theta.groupBy("day", "topic").agg(F.avg("p").alias("share"), F.count(F.lit(1)).alias("posts"))
        return shares.join(words, "topic").select("day", "topic", "share", "posts", "leading_words").checkpoint(eager=True)
    finally:
        counted.unpersist()


def hourly_series(live_tags: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``hashtag, hour_start, n``: first-hashtag posts per hour.

    Live counts are exact; stored summary totals (lower bounds kept per
    batch) fill hours the live records do not cover.
    """
    live = live_tags.groupBy("hashtag", interval_start("ts", 60).alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    if stored is None:
        return live
    old = (
        stored.where(F.col("hashtag").isNotNull())
        .dropDuplicates()
        .groupBy("hashtag", interval_start("batch_ts", 60).alias("hour_start"))
        .agg(F.sum("total").alias("n"))
        .join(live.select("hour_start").distinct(), "hour_start", "left_anti")
    )
    return live.unionByName(old.select("hashtag", "hour_start", "n"))


def _lag(col: str, hours: int) -> F.Column:
    w = Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour_start")).rangeBetween(-hours * HOUR, -hours * HOUR)
    return F.coalesce(F.sum(col).over(w), F.lit(0)).cast("double")


def _trailing(col: str, hours: int) -> F.Column:
    w = Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour_start")).rangeBetween(-hours * HOUR, -HOUR)
    return (F.coalesce(F.sum(col).over(w), F.lit(0)) / F.lit(float(hours))).cast("double")


FEATURES = ("lag1", "lag2", "lag3", "lag24", "mean6", "hour_sin", "hour_cos")


def with_features(series: DataFrame) -> DataFrame:
    """Lagged counts of the same hashtag (missing hours count 0) and the hour of day."""
    utc_hour = F.pmod(F.floor(F.unix_seconds("hour_start") / F.lit(HOUR)), F.lit(24))
    hod = utc_hour.cast("double") * F.lit(2.0 * 3.141592653589793 / 24.0)
    return series.select(
        "hashtag",
        "hour_start",
        F.col("n").cast("double").alias("label"),
        _lag("n", 1).alias("lag1"),
        _lag("n", 2).alias("lag2"),
        _lag("n", 3).alias("lag3"),
        _lag("n", 24).alias("lag24"),
        _trailing("n", 6).alias("mean6"),
        F.sin(hod).alias("hour_sin"),
        F.cos(hod).alias("hour_cos"),
    )


def forecast_next_hour(series: DataFrame, as_of: dt.datetime, hot: int = 20) -> DataFrame:
    """Forecast each hot hashtag's posts in ``[as_of, as_of + 1 h)``.

    A linear model on lagged hourly counts is fitted over all hashtags and
    hours before ``as_of``; the ``hot`` hashtags with most posts in the last
    24 hours get a forecast row.  Output:
    ``hashtag, hour_start, forecast, last_hour, last_day``.
    """
    ensure_checkpoint_dir(series.sparkSession)
    past = series.where(F.col("hour_start") < ts_lit(as_of))
    recent = past.where(F.col("hour_start") >= ts_lit(as_of - dt.timedelta(hours=24)))
    top = (
        recent.groupBy("hashtag")
        .agg(F.sum("n").alias("last_day"))
        .orderBy(F.desc("last_day"), F.asc("hashtag"))
        .limit(hot)
    )
    # Hours following an active hour are training rows too (most of them
    # with no posts); without them the model would only see hours with posts.
    one_hour = F.lit(dt.timedelta(hours=1))
    follow = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.col("hour_start") + one_hour * i)
    cand = past.select("hashtag", F.explode(follow).alias("hour_start")).where(F.col("hour_start") < ts_lit(as_of)).distinct()
    dense = cand.join(past, ["hashtag", "hour_start"], "left").select("hashtag", "hour_start", F.coalesce("n", F.lit(0)).alias("n"))
    target = top.select("hashtag", ts_lit(as_of).alias("hour_start"), F.lit(None).cast("long").alias("n"))
    # The feature rows (one per hashtag and hour) are small aggregates; they
    # are kept for the regression's passes instead of re-decoding the topic.
    feats = with_features(dense.unionByName(target)).persist()
    try:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        train = assembler.transform(feats.where(F.col("label").isNotNull()))
        model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(train)
        to_score = assembler.transform(feats.where(F.col("label").isNull()))
        scored = model.transform(to_score).select(
            "hashtag",
            "hour_start",
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
            F.col("lag1").cast("long").alias("last_hour"),
        )
        out = scored.join(top, "hashtag").select("hashtag", "hour_start", "forecast", "last_hour", F.col("last_day").cast("long"))
        return out.checkpoint(eager=True)
    finally:
        feats.unpersist()


def bot_scores(posts: DataFrame, block_minutes: int = 10) -> DataFrame:
    """Per author: volume, regularity and repeated text, combined into a 0..1 score.

    * ``active_share``: share of the author's ten-minute blocks, from first to
      last post, in which they posted (round-the-clock posting is bot-like),
    * ``block_cv``: coefficient of variation of posts per active block (low
      means metronome-like posting),
    * ``repeat_share``: share of posts whose exact text the author already posted,
    * ``score``: mean of a volume term (posts against the population's
      log-volume spread), ``active_share``, ``1 - min(block_cv, 1)`` and
      ``repeat_share`` (regularity counts only from three active blocks on).

    Everything is aggregation per author (map-side combined), so a
    hyperactive author costs no more than a quiet one.
    """
    ext = extended_only(posts).where(F.col("screen_name").isNotNull())
    block = F.floor(F.unix_seconds("ts") / F.lit(block_minutes * 60))
    per_block = ext.groupBy("screen_name", block.alias("block")).agg(F.count(F.lit(1)).alias("c"))
    blocks = per_block.groupBy("screen_name").agg(
        F.sum("c").alias("posts"),
        F.count(F.lit(1)).alias("active"),
        (F.max("block") - F.min("block") + 1).alias("span"),
        F.avg("c").alias("mean_c"),
        F.stddev_pop("c").alias("sd_c"),
    )
    texts = ext.groupBy("screen_name").agg(F.count_distinct(F.xxhash64(F.coalesce("full_text", F.lit("")))).alias("texts"))
    stats = blocks.join(texts, "screen_name").select(
        "screen_name",
        F.col("posts").cast("long").alias("posts"),
        F.col("active").alias("active_blocks"),
        (F.col("active") / F.col("span")).alias("active_share"),
        F.coalesce(F.col("sd_c") / F.col("mean_c"), F.lit(0.0)).alias("block_cv"),
        (F.lit(1.0) - F.col("texts") / F.col("posts")).alias("repeat_share"),
    )
    lp = F.log1p("posts")
    mu, sd = stats.agg(F.avg(lp), F.stddev_pop(lp)).first()
    mu, sd = float(mu or 0.0), float(sd or 0.0) or 1.0
    volume = F.lit(1.0) / (F.lit(1.0) + F.exp(-(lp - F.lit(mu)) / F.lit(sd)))
    # Regularity only means something once an author posted in a few blocks.
    regular = F.when(F.col("active_blocks") >= 3, F.lit(1.0) - F.least(F.col("block_cv"), F.lit(1.0))).otherwise(F.lit(0.0))
    score = (volume + F.col("active_share") + regular + F.col("repeat_share")) / F.lit(4.0)
    return stats.withColumn("score", score)
