"""Every job with reference SQL returns exactly the SQL's rows (DuckDB over the same tables)."""

import pytest

from oracle_compare import diff, duck_connection, duck_rows, spark_rows
from trendlens.plans import explore, feed, live, sql_functions, stored
from trendlens.plans import oracle_sql as O
from trendlens.streaming import relay, summarizer

CASES = [
    (live.decode_posts, O.DECODED_POSTS),
    (live.quarantine_corrupt_messages, O.QUARANTINED_RECORDS),
    (live.dedupe_posts, O.DEDUPED_POSTS),
    (live.post_tokens, O.POST_TOKENS),
    (live.keyword_tokens, O.KEYWORD_TOKENS),
    (live.watchlist_tokens, O.WATCHLIST_TOKENS),
    (live.term_occurrences, O.TERM_OCCURRENCES),
    (live.term_counts, O.TERM_COUNTS),
    (live.batch_volumes, O.BATCH_VOLUMES),
    (live.hashtag_summary, O.HASHTAG_SUMMARY),
    (live.keyword_summary, O.KEYWORD_SUMMARY),
    (live.author_summary, O.AUTHOR_SUMMARY),
    (live.watchlist_summary, O.WATCHLIST_SUMMARY),
    (live.trending_hashtags, O.TRENDING_HASHTAGS),
    (live.trending_keywords, O.TRENDING_KEYWORDS),
    (live.top_authors, O.TOP_AUTHORS),
    (live.watchlist_report, O.WATCHLIST_REPORT),
    (live.watchlist_by_day, O.WATCHLIST_BY_DAY),
    (live.hourly_trending_hashtags, O.HOURLY_TRENDING_HASHTAGS),
    (live.exact_trending_hashtags, O.EXACT_TRENDING_HASHTAGS),
    (live.exact_trending_keywords, O.EXACT_TRENDING_KEYWORDS),
    (live.exact_top_authors, O.EXACT_TOP_AUTHORS),
    (live.all_hashtags_trending, O.ALL_HASHTAGS_TRENDING),
    (live.truncation_loss, O.TRUNCATION_LOSS),
    (stored.hashtag_report_csv, O.STORED_HASHTAG_REPORT),
    (stored.keyword_report_csv, O.STORED_KEYWORD_REPORT),
    (stored.author_report_csv, O.STORED_AUTHOR_REPORT),
    (stored.watchlist_report_csv, O.STORED_WATCHLIST_REPORT),
    (stored.watchlist_by_day_csv, O.STORED_WATCHLIST_BY_DAY),
    (stored.trailing_totals, O.TRAILING_TOTALS),
    (stored.dedupe_history, O.DEDUPED_HISTORY),
    (stored.normalize_history, O.NORMALIZED_HISTORY),
    (stored.summary_gaps, O.SUMMARY_GAPS),
    (stored.summary_table_roundtrip, O.HISTORY_ROUNDTRIP),
    (stored.backfill_summaries, O.BACKFILLED_SUMMARIES),
    (stored.merge_summaries, O.MERGED_SUMMARIES),
    (explore.hashtag_first_seen, O.HASHTAG_FIRST_SEEN),
    (explore.hashtag_case_variants, O.HASHTAG_CASE_VARIANTS),
    (explore.hashtag_cooccurrence, O.HASHTAG_COOCCURRENCE),
    (explore.hashtag_bursts, O.HASHTAG_BURSTS),
    (explore.rising_hashtags, O.RISING_HASHTAGS),
    (explore.sliding_trending_hashtags, O.SLIDING_TRENDING_HASHTAGS),
    (explore.author_sessions, O.AUTHOR_SESSIONS),
    (explore.late_arrivals, O.LATE_ARRIVALS),
    (explore.zero_filled_watchlist, O.ZERO_FILLED_WATCHLIST),
    (explore.watchlist_daily_totals, O.WATCHLIST_DAILY_TOTALS),
    (explore.keywords_by_language, O.KEYWORDS_BY_LANGUAGE),
    (explore.punctuation_aware_keywords, O.PUNCTUATION_AWARE_KEYWORDS),
    (relay.relay_cycle_stats, O.RELAY_CYCLE_STATS),
    (relay.relay_extended_posts, O.RELAYED_POSTS),
    (summarizer.stream_summaries, O.STREAMED_SUMMARIES),
    (explore.rank_when_posted, O.RANK_WHEN_POSTED),
    (explore.overlapping_sessions, O.OVERLAPPING_SESSIONS),
    (feed.volume_cube, O.VOLUME_CUBE),
    (stored.summary_drift, O.SUMMARY_DRIFT),
    (sql_functions.trending_sql, O.TRENDING_SQL),
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql):
    problems = diff(spark_rows(job(spark, sf001)), duck_rows(duck_sf001, sql))
    assert not problems, problems


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    problems = diff(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))
    assert not problems, problems
