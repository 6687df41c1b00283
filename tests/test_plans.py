"""Physical plans: built-in expressions only, pushed filters, per-batch limits, pruned partitions."""

from trendlens.plans import live, sql_functions, stored


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_no_python(spark, sf0001):
    for job in (live.hashtag_summary, live.keyword_summary, live.term_counts, live.trending_keywords, live.batch_volumes):
        plan = _plan(job(spark, sf0001))
        assert "Python" not in plan, job.__name__
        assert "ArrowEval" not in plan, job.__name__


def test_topic_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(live.hashtag_summary(spark, sf0001))
    assert "EqualTo(topic,feed.extended)" in plan.split("PushedFilters: ")[1].split("]")[0]
    assert "ReadSchema: struct<msg_offset:bigint,kafka_partition:int,topic:string,value:binary,arrived_at:timestamp>" in plan


def test_summaries_limit_each_batch_before_the_shuffle(spark, sf0001):
    plan = _plan(live.hashtag_summary(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_payload_is_parsed_before_the_shuffle_and_only_needed_fields_move(spark, sf0001):
    plan = _plan(live.hashtag_summary(spark, sf0001))
    below_first_exchange = plan.split("Exchange hashpartitioning(kafka_partition")[1]
    assert "from_json" in below_first_exchange
    assert "first(full_text" not in plan


def test_counts_are_partially_aggregated(spark, sf0001):
    plan = _plan(live.term_counts(spark, sf0001))
    assert plan.count("HashAggregate") >= 2


def test_stored_report_prunes_date_partitions(spark, sf0001):
    from trendlens.operators import reports as R
    from trendlens.sources.tables import read_history

    report = R.trending(read_history(spark, sf0001, "hashtag"), "hashtag", stored.STORED_AS_OF, R.ONE_HOUR, date_col="batch_date")
    plan = _plan(report)
    assert "batch_date" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(batch_date" in plan or "batch_date >=" in plan


def test_report_time_range_reaches_the_scan(spark, sf0001):
    jobs = (live.trending_hashtags, live.trending_keywords, live.top_authors, live.watchlist_report, live.exact_trending_hashtags, live.truncation_loss, live.watchlist_by_day)
    for job in jobs:
        pushed = _plan(job(spark, sf0001)).split("PushedFilters: ")[1].split(", ReadSchema")[0]
        assert "GreaterThanOrEqual(arrived_at,2025-11-04 " in pushed and "LessThan(arrived_at,2025-11-04 14:00:00.0)" in pushed, job.__name__


def test_sql_function_reads_only_its_range(spark, sf0001):
    sql_functions.register_trending(spark, sf0001)
    plan = _plan(spark.sql(f"SELECT * FROM trending(TIMESTAMP'{live.LIVE_AS_OF}', 1, 10)"))
    assert "GreaterThanOrEqual(arrived_at,2025-11-04 12:55:00.0)" in plan and "NestedLoop" not in plan
