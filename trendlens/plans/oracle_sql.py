"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (``topic_messages``, ``feed_lines``, ``hashtag_history``
...).  The test suite runs them in DuckDB and compares the rows with the
Spark jobs, so the jobs are checked by an engine that shares none of their
code.  Timestamps are compared as naive UTC values.

DuckDB upper-cases a few characters differently from Spark (it maps ``ß`` to
``ẞ`` and keeps ligatures), so the SQL spells the full mapping out for them.
"""

from __future__ import annotations

from ..functions.text import stop_words

_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words()) + "]"

# DuckDB expression for the full Unicode upper-casing of ``full_text``.
UPPER_TEXT = (
    "upper(replace(replace(replace(replace(replace(replace(replace(full_text, "
    "'ß', 'SS'), 'ﬁ', 'FI'), 'ﬂ', 'FL'), 'ﬀ', 'FF'), 'ﬃ', 'FFI'), 'ﬄ', 'FFL'), 'ﬆ', 'ST'))"
)

# Distinct decodable records of the post topic, as typed posts with their extra fields.
POSTS_CTE = f"""
WITH records AS (
  SELECT DISTINCT kafka_partition, msg_offset, arrived_at, value
  FROM topic_messages WHERE topic = 'feed.extended'
), parsed AS (
  SELECT kafka_partition, msg_offset, timezone('UTC', arrived_at) AS ts,
         TRY_CAST(decode(value) AS JSON) AS j
  FROM records
), posts AS (
  SELECT kafka_partition, msg_offset, ts,
         CAST(json_extract(j, '$.id') AS BIGINT) AS post_id,
         json_extract_string(j, '$.user.screen_name') AS screen_name,
         coalesce(json_type(j, '$.extended_tweet'), 'NULL') <> 'NULL' AS is_extended,
         json_extract_string(j, '$.extended_tweet.full_text') AS full_text,
         coalesce(list_transform(CAST(json_extract(j, '$.extended_tweet.entities.hashtags') AS JSON[]),
                                 lambda h: json_extract_string(h, '$.text')), []) AS hashtags,
         json_extract_string(j, '$.lang') AS lang
  FROM parsed WHERE json_type(j) = 'OBJECT'
), ext AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS batch_ts FROM posts WHERE is_extended
), tokens AS (
  SELECT kafka_partition, msg_offset, ts, batch_ts, lang,
         CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
  FROM (SELECT *, string_split({UPPER_TEXT}, ' ') AS toks FROM ext WHERE full_text IS NOT NULL)
), keywords AS (
  SELECT kafka_partition, msg_offset, ts, batch_ts, lang, pos, token AS word FROM tokens
  WHERE NOT (starts_with(token, '@') OR starts_with(token, '#') OR starts_with(token, 'HTTP')
             OR starts_with(token, '"') OR starts_with(token, '&') OR ends_with(token, '"'))
    AND length(token) > 2 AND NOT list_contains({_STOP_LIST}, token)
), watched AS (
  SELECT kafka_partition, msg_offset, ts, batch_ts, pos, token AS keyword FROM tokens
  WHERE token IN ('TRUMP', 'FLU', 'ZIKA', 'DIARRHEA', 'EBOLA', 'HEADACHE', 'MEASLES')
), first_tags AS (
  SELECT kafka_partition, msg_offset, ts, batch_ts, hashtags[1] AS hashtag FROM ext WHERE hashtags[1] IS NOT NULL
), hashtag_counts AS (
  SELECT hashtag, batch_ts, count(*) AS total FROM first_tags GROUP BY ALL
), keyword_counts AS (
  SELECT word, batch_ts, count(*) AS total FROM keywords GROUP BY ALL
), author_counts AS (
  SELECT screen_name, batch_ts, count(*) AS total FROM ext WHERE screen_name IS NOT NULL GROUP BY ALL
), hashtag_summary AS (
  SELECT hashtag, total, batch_ts FROM hashtag_counts
  QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, hashtag) <= 5
), keyword_summary AS (
  SELECT word, total, batch_ts FROM keyword_counts
  QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, word) <= 5
), author_summary AS (
  SELECT screen_name, total, batch_ts FROM author_counts
  QUALIFY row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, screen_name) <= 5
), watchlist_summary AS (
  SELECT keyword, count(*) AS total, batch_ts FROM watched GROUP BY keyword, batch_ts
)
"""

DECODED_POSTS = POSTS_CTE + """
SELECT kafka_partition, msg_offset, post_id, ts, screen_name, is_extended, full_text, hashtags FROM posts
"""

DEDUPED_POSTS = POSTS_CTE + """
SELECT post_id, arg_min(kafka_partition, (ts, kafka_partition, msg_offset)) AS kafka_partition,
       arg_min(msg_offset, (ts, kafka_partition, msg_offset)) AS msg_offset, min(ts) AS ts, count(*) AS copies
FROM ext WHERE post_id IS NOT NULL GROUP BY post_id
"""

QUARANTINED_RECORDS = """
WITH records AS (
  SELECT DISTINCT kafka_partition, msg_offset, arrived_at, value
  FROM topic_messages WHERE topic = 'feed.extended'
)
SELECT kafka_partition, msg_offset, timezone('UTC', arrived_at) AS arrived_at,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_json' END AS reason
FROM records
WHERE value IS NULL OR coalesce(json_type(TRY_CAST(decode(value) AS JSON)), '') <> 'OBJECT'
"""

POST_TOKENS = POSTS_CTE + "SELECT kafka_partition, msg_offset, pos, token, ts FROM tokens"
KEYWORD_TOKENS = POSTS_CTE + "SELECT kafka_partition, msg_offset, pos, word, ts FROM keywords"
WATCHLIST_TOKENS = POSTS_CTE + "SELECT kafka_partition, msg_offset, pos, keyword, ts FROM watched"

TERM_OCCURRENCES = POSTS_CTE + """
SELECT 'hashtag' AS kind, hashtag AS term, kafka_partition, msg_offset, 0 AS pos, batch_ts FROM first_tags
UNION ALL SELECT 'author', screen_name, kafka_partition, msg_offset, 0, batch_ts FROM ext WHERE screen_name IS NOT NULL
UNION ALL SELECT 'keyword', word, kafka_partition, msg_offset, pos, batch_ts FROM keywords
UNION ALL SELECT 'watchlist', keyword, kafka_partition, msg_offset, pos, batch_ts FROM watched
"""

TERM_COUNTS = POSTS_CTE + """
SELECT 'hashtag' AS kind, hashtag AS term, batch_ts, total FROM hashtag_counts
UNION ALL SELECT 'keyword', word, batch_ts, total FROM keyword_counts
UNION ALL SELECT 'author', screen_name, batch_ts, total FROM author_counts
UNION ALL SELECT 'watchlist', keyword, batch_ts, total FROM watchlist_summary
"""

BATCH_VOLUMES = POSTS_CTE + """
, per_post AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, p.ts) + INTERVAL 5 MINUTE AS batch_ts, p.is_extended,
         p.is_extended AND len(p.hashtags) > 0 AS tagged,
         (SELECT count(*) FROM watched w WHERE w.kafka_partition = p.kafka_partition AND w.msg_offset = p.msg_offset) AS hits
  FROM posts p
)
SELECT batch_ts, count(*) AS posts, count_if(is_extended) AS extended_posts, count_if(tagged) AS tagged_posts,
       CAST(sum(hits) AS BIGINT) AS watch_hits
FROM per_post GROUP BY batch_ts
"""

HASHTAG_SUMMARY = POSTS_CTE + "SELECT hashtag, total, batch_ts FROM hashtag_summary"
KEYWORD_SUMMARY = POSTS_CTE + "SELECT word, total, batch_ts FROM keyword_summary"
AUTHOR_SUMMARY = POSTS_CTE + "SELECT screen_name, total, batch_ts FROM author_summary"
WATCHLIST_SUMMARY = POSTS_CTE + "SELECT keyword, total, batch_ts FROM watchlist_summary"


def _trailing(summary: str, term: str, hours: int, as_of: str = "2025-11-04 14:00:00") -> str:
    return POSTS_CTE + f"""
SELECT {term}, CAST(sum(total) AS BIGINT) AS total FROM {summary}
WHERE batch_ts BETWEEN TIMESTAMP '{as_of}' - INTERVAL {hours} HOUR AND TIMESTAMP '{as_of}'
GROUP BY {term} ORDER BY total DESC, {term} LIMIT 10
"""


TRENDING_HASHTAGS = _trailing("hashtag_summary", "hashtag", 1)
TRENDING_KEYWORDS = _trailing("keyword_summary", "word", 1)
TOP_AUTHORS = _trailing("author_summary", "screen_name", 12)
WATCHLIST_REPORT = _trailing("watchlist_summary", "keyword", 1)

WATCHLIST_BY_DAY = POSTS_CTE + """
, anchors AS (
  SELECT unnest([TIMESTAMP '2025-11-03 14:00:00', TIMESTAMP '2025-11-04 14:00:00', TIMESTAMP '2025-11-05 14:00:00']) AS as_of
), sums AS (
  SELECT a.as_of, s.keyword, CAST(sum(s.total) AS BIGINT) AS total
  FROM anchors a JOIN watchlist_summary s ON s.batch_ts BETWEEN a.as_of - INTERVAL 1 HOUR AND a.as_of
  GROUP BY ALL
)
SELECT as_of, keyword, total FROM sums
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY total DESC, keyword) <= 10
"""

HOURLY_TRENDING_HASHTAGS = POSTS_CTE + """
, anchors AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-11-03 01:00:00', TIMESTAMP '2025-11-06 00:00:00', INTERVAL 1 HOUR)) AS as_of
), sums AS (
  SELECT a.as_of, s.hashtag, CAST(sum(s.total) AS BIGINT) AS total
  FROM anchors a JOIN hashtag_summary s ON s.batch_ts BETWEEN a.as_of - INTERVAL 1 HOUR AND a.as_of
  GROUP BY ALL
)
SELECT as_of, CAST(row_number() OVER (PARTITION BY as_of ORDER BY total DESC, hashtag) AS INTEGER) AS rank, hashtag, total
FROM sums QUALIFY rank <= 10
"""

# Posts of the 13 batches ending at the live anchor: ts in [12:55, 14:00).
_LIVE_HOUR = "ts >= TIMESTAMP '2025-11-04 12:55:00' AND ts < TIMESTAMP '2025-11-04 14:00:00'"

EXACT_TRENDING_HASHTAGS = POSTS_CTE + f"""
SELECT hashtag, count(*) AS total FROM first_tags WHERE {_LIVE_HOUR}
GROUP BY hashtag ORDER BY total DESC, hashtag LIMIT 10
"""

EXACT_TRENDING_KEYWORDS = POSTS_CTE + f"""
SELECT word, count(*) AS total FROM keywords WHERE {_LIVE_HOUR}
GROUP BY word ORDER BY total DESC, word LIMIT 10
"""

EXACT_TOP_AUTHORS = POSTS_CTE + """
SELECT screen_name, count(*) AS total FROM ext
WHERE screen_name IS NOT NULL AND ts >= TIMESTAMP '2025-11-04 01:55:00' AND ts < TIMESTAMP '2025-11-04 14:00:00'
GROUP BY screen_name ORDER BY total DESC, screen_name LIMIT 10
"""

ALL_HASHTAGS_TRENDING = POSTS_CTE + f"""
SELECT hashtag, count(*) AS total FROM (SELECT unnest(hashtags) AS hashtag FROM ext WHERE {_LIVE_HOUR})
WHERE hashtag IS NOT NULL GROUP BY hashtag ORDER BY total DESC, hashtag LIMIT 10
"""

TRUNCATION_LOSS = POSTS_CTE + f"""
, exact AS (SELECT hashtag, count(*) AS exact_total FROM first_tags WHERE {_LIVE_HOUR} GROUP BY hashtag),
trunc AS (
  SELECT hashtag, CAST(sum(total) AS BIGINT) AS truncated_total FROM hashtag_summary
  WHERE batch_ts BETWEEN TIMESTAMP '2025-11-04 13:00:00' AND TIMESTAMP '2025-11-04 14:00:00' GROUP BY hashtag
), report AS (SELECT hashtag FROM trunc ORDER BY truncated_total DESC, hashtag LIMIT 10)
SELECT e.hashtag, e.exact_total, coalesce(t.truncated_total, 0) AS truncated_total,
       e.hashtag IN (SELECT hashtag FROM report) AS in_report
FROM exact e LEFT JOIN trunc t USING (hashtag)
"""

# Stored histories tagged with their kind, timestamps as naive UTC.
HISTORIES_CTE = """
WITH histories AS (
  SELECT 'hashtag' AS kind, hashtag AS term, total, timezone('UTC', batch_ts) AS batch_ts, batch_date, batch_id FROM hashtag_history
  UNION ALL SELECT 'keyword', word, total, timezone('UTC', batch_ts), batch_date, batch_id FROM keyword_history
  UNION ALL SELECT 'author', screen_name, total, timezone('UTC', batch_ts), batch_date, batch_id FROM author_history
  UNION ALL SELECT 'watchlist', keyword, total, timezone('UTC', batch_ts), batch_date, batch_id FROM watchlist_history
), slotted AS (
  SELECT *, make_timestamp(CAST(ceil(epoch_us(batch_ts) / 300000000.0) AS BIGINT) * 300000000) AS slot FROM histories
)
"""


def _stored_report(kind: str, term: str, hours: int, as_of: str = "2025-11-01 14:00:00") -> str:
    return HISTORIES_CTE + f"""
SELECT term AS {term}, CAST(sum(total) AS BIGINT) AS total FROM histories
WHERE kind = '{kind}' AND term IS NOT NULL
  AND batch_ts BETWEEN TIMESTAMP '{as_of}' - INTERVAL {hours} HOUR AND TIMESTAMP '{as_of}'
GROUP BY term ORDER BY total DESC, term LIMIT 10
"""


STORED_HASHTAG_REPORT = _stored_report("hashtag", "hashtag", 1)
STORED_KEYWORD_REPORT = _stored_report("keyword", "word", 1)
STORED_AUTHOR_REPORT = _stored_report("author", "screen_name", 12)
STORED_WATCHLIST_REPORT = _stored_report("watchlist", "keyword", 1)

STORED_WATCHLIST_BY_DAY = HISTORIES_CTE + """
, anchors AS (
  SELECT unnest([TIMESTAMP '2025-10-31 14:00:00', TIMESTAMP '2025-11-01 14:00:00', TIMESTAMP '2025-11-02 14:00:00']) AS as_of
), sums AS (
  SELECT a.as_of, h.term AS keyword, CAST(sum(h.total) AS BIGINT) AS total
  FROM anchors a JOIN histories h ON h.kind = 'watchlist' AND h.term IS NOT NULL
   AND h.batch_ts BETWEEN a.as_of - INTERVAL 1 HOUR AND a.as_of
  GROUP BY ALL
)
SELECT as_of, keyword, total FROM sums
QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY total DESC, keyword) <= 10
"""

TRAILING_TOTALS = HISTORIES_CTE + """
SELECT kind, term, CAST(sum(total) AS BIGINT) AS total FROM histories
WHERE term IS NOT NULL
  AND batch_ts BETWEEN TIMESTAMP '2025-11-01 13:00:00' AND TIMESTAMP '2025-11-01 14:00:00'
GROUP BY kind, term
"""

DEDUPED_HISTORY = HISTORIES_CTE + """
SELECT kind, term, total, batch_ts, batch_date, batch_id, count(*) AS copies FROM histories GROUP BY ALL
"""

NORMALIZED_HISTORY = HISTORIES_CTE + """
SELECT kind, term, slot, CAST(sum(total) AS BIGINT) AS total, count(*) AS rows
FROM (SELECT DISTINCT * FROM slotted) WHERE term IS NOT NULL GROUP BY kind, term, slot
"""

SUMMARY_GAPS = HISTORIES_CTE + """
, occupied AS (SELECT DISTINCT kind, slot, CAST(slot AS DATE) AS day FROM slotted),
spans AS (SELECT kind, day, min(slot) AS lo, max(slot) AS hi FROM occupied GROUP BY ALL HAVING count(*) >= 2),
grid AS (SELECT kind, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS slot, lo, hi FROM spans)
SELECT g.kind, g.slot FROM grid g
WHERE g.slot > g.lo AND g.slot < g.hi
  AND NOT EXISTS (SELECT 1 FROM occupied o WHERE o.kind = g.kind AND o.slot = g.slot)
"""

HISTORY_ROUNDTRIP = HISTORIES_CTE + """
SELECT kind, term, total, batch_ts, batch_date, batch_id FROM histories
"""

BACKFILLED_SUMMARIES = POSTS_CTE + """
, s AS (
  SELECT 'hashtag' AS kind, hashtag AS term, total, batch_ts FROM hashtag_summary
  UNION ALL SELECT 'keyword', word, total, batch_ts FROM keyword_summary
  UNION ALL SELECT 'author', screen_name, total, batch_ts FROM author_summary
  UNION ALL SELECT 'watchlist', keyword, total, batch_ts FROM watchlist_summary
)
SELECT kind, term, total, batch_ts, CAST(batch_ts AS DATE) AS batch_date FROM s
WHERE CAST(batch_ts AS DATE) BETWEEN DATE '2025-11-03' AND DATE '2025-11-05'
"""

MERGED_SUMMARIES = POSTS_CTE + """
, new_rows AS (
  SELECT 'hashtag' AS kind, hashtag AS term, total, batch_ts FROM hashtag_summary
  UNION ALL SELECT 'keyword', word, total, batch_ts FROM keyword_summary
  UNION ALL SELECT 'author', screen_name, total, batch_ts FROM author_summary
  UNION ALL SELECT 'watchlist', keyword, total, batch_ts FROM watchlist_summary
), stored AS (
  SELECT 'hashtag' AS kind, hashtag AS term, total, timezone('UTC', batch_ts) AS batch_ts, batch_date FROM hashtag_history
  UNION ALL SELECT 'keyword', word, total, timezone('UTC', batch_ts), batch_date FROM keyword_history
  UNION ALL SELECT 'author', screen_name, total, timezone('UTC', batch_ts), batch_date FROM author_history
  UNION ALL SELECT 'watchlist', keyword, total, timezone('UTC', batch_ts), batch_date FROM watchlist_history
)
SELECT kind, term, total, batch_ts, batch_date FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.kind = s.kind AND n.batch_ts = s.batch_ts)
UNION ALL
SELECT kind, term, total, batch_ts, CAST(batch_ts AS DATE) FROM new_rows
"""

HASHTAG_FIRST_SEEN = POSTS_CTE + """
, tags AS (SELECT DISTINCT kafka_partition, msg_offset, ts, unnest(hashtags) AS hashtag FROM ext)
SELECT hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS posts FROM tags
WHERE hashtag IS NOT NULL GROUP BY hashtag
"""

HASHTAG_CASE_VARIANTS = POSTS_CTE + """
, tags AS (SELECT DISTINCT kafka_partition, msg_offset, unnest(hashtags) AS hashtag FROM ext),
spellings AS (SELECT hashtag, lower(hashtag) AS folded, count(*) AS posts FROM tags WHERE hashtag IS NOT NULL GROUP BY hashtag)
SELECT folded, hashtag, posts FROM spellings
WHERE folded IN (SELECT folded FROM spellings GROUP BY folded HAVING count(*) >= 2)
"""

HASHTAG_COOCCURRENCE = POSTS_CTE + """
, tags AS (SELECT DISTINCT kafka_partition, msg_offset, unnest(hashtags) AS hashtag FROM ext)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM tags a JOIN tags b ON a.kafka_partition = b.kafka_partition AND a.msg_offset = b.msg_offset AND a.hashtag < b.hashtag
GROUP BY ALL
"""

RISING_HASHTAGS = POSTS_CTE + """
, c AS (
  SELECT hashtag,
         count_if(ts >= TIMESTAMP '2025-11-04 13:00:00' AND ts < TIMESTAMP '2025-11-04 14:00:00') AS current,
         count_if(ts >= TIMESTAMP '2025-11-04 12:00:00' AND ts < TIMESTAMP '2025-11-04 13:00:00') AS previous
  FROM first_tags GROUP BY hashtag
)
SELECT hashtag, current, previous, (current + 1) / (previous + 1) AS growth,
       CAST(row_number() OVER (ORDER BY (current + 1) / (previous + 1) DESC, current DESC, hashtag) AS INTEGER) AS rank
FROM c WHERE current >= 5 QUALIFY rank <= 10
"""

SLIDING_TRENDING_HASHTAGS = POSTS_CTE + """
, ends AS (
  SELECT DISTINCT batch_ts + INTERVAL (5 * i) MINUTE AS window_end
  FROM first_tags, range(0, 12) t(i)
), c AS (
  SELECT e.window_end, f.hashtag, count(*) AS total
  FROM ends e JOIN first_tags f ON f.ts >= e.window_end - INTERVAL 1 HOUR AND f.ts < e.window_end
  GROUP BY ALL
)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY total DESC, hashtag) AS INTEGER) AS rank,
       hashtag, total
FROM c QUALIFY rank <= 10
"""

HASHTAG_BURSTS = POSTS_CTE + """
, base AS (
  SELECT c.hashtag, c.batch_ts, c.total,
         coalesce(sum(p.total), 0) / 12.0 AS m, coalesce(sum(p.total * p.total), 0) / 12.0 AS m2
  FROM hashtag_counts c LEFT JOIN hashtag_counts p
    ON p.hashtag = c.hashtag AND p.batch_ts >= c.batch_ts - INTERVAL 60 MINUTE AND p.batch_ts <= c.batch_ts - INTERVAL 5 MINUTE
  GROUP BY c.hashtag, c.batch_ts, c.total
)
SELECT hashtag, batch_ts, total, m AS baseline_mean, sqrt(greatest(m2 - m * m, 0)) AS baseline_sd
FROM base WHERE total >= 5 AND total > m + 3 * sqrt(greatest(m2 - m * m, 0))
"""

AUTHOR_SESSIONS = POSTS_CTE + """
, a AS (
  SELECT screen_name, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY screen_name ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY screen_name ORDER BY ts) > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new
  FROM ext WHERE screen_name IS NOT NULL
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY screen_name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM a
)
SELECT screen_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS posts FROM s GROUP BY screen_name, sid
"""

LATE_ARRIVALS = """
WITH records AS (
  SELECT DISTINCT kafka_partition, msg_offset, timezone('UTC', arrived_at) AS arrived_at
  FROM topic_messages WHERE topic = 'feed.extended'
), m AS (
  SELECT *, max(arrived_at) OVER (PARTITION BY kafka_partition ORDER BY msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM records
)
SELECT kafka_partition, msg_offset, arrived_at, max_before,
       (epoch_us(max_before) - epoch_us(arrived_at)) / 1000000.0 AS lateness_seconds
FROM m WHERE (epoch_us(max_before) - epoch_us(arrived_at)) / 1000000.0 > 600
"""

ZERO_FILLED_WATCHLIST = POSTS_CTE + """
, words AS (SELECT unnest(['TRUMP', 'FLU', 'ZIKA', 'DIARRHEA', 'EBOLA', 'HEADACHE', 'MEASLES']) AS keyword),
batches AS (SELECT DISTINCT batch_ts FROM ext)
SELECT w.keyword, b.batch_ts, coalesce(s.total, 0) AS total
FROM batches b, words w LEFT JOIN watchlist_summary s ON s.keyword = w.keyword AND s.batch_ts = b.batch_ts
"""

WATCHLIST_DAILY_TOTALS = POSTS_CTE + """
SELECT CAST(ts AS DATE) AS day, keyword, count(*) AS total FROM watched GROUP BY ALL
"""

KEYWORDS_BY_LANGUAGE = POSTS_CTE + f"""
, c AS (SELECT lang, word, count(*) AS total FROM keywords WHERE {_LIVE_HOUR} GROUP BY ALL)
SELECT lang, word, total, CAST(row_number() OVER (PARTITION BY lang ORDER BY total DESC, word) AS INTEGER) AS rank
FROM c QUALIFY rank <= 10
"""

PUNCTUATION_AWARE_KEYWORDS = POSTS_CTE + f"""
, loose AS (
  SELECT unnest(regexp_split_to_array({UPPER_TEXT}, '[\\p{{Z}}\\t\\n\\x0B\\f\\r\\x{{85}}]+')) AS tok
  FROM ext WHERE full_text IS NOT NULL AND {_LIVE_HOUR}
), stripped AS (
  SELECT regexp_replace(tok, '^\\p{{P}}+|\\p{{P}}+$', '', 'g') AS word FROM loose
  WHERE tok <> '' AND NOT (starts_with(tok, '@') OR starts_with(tok, '#') OR starts_with(tok, 'HTTP') OR starts_with(tok, '&'))
)
SELECT word, count(*) AS total FROM stripped
WHERE length(word) > 2 AND NOT list_contains({_STOP_LIST}, word)
GROUP BY word ORDER BY total DESC, word LIMIT 10
"""

STREAMED_SUMMARIES = POSTS_CTE + """
, s AS (
  SELECT 'hashtag' AS kind, hashtag AS term, total, batch_ts FROM hashtag_summary
  UNION ALL SELECT 'keyword', word, total, batch_ts FROM keyword_summary
  UNION ALL SELECT 'author', screen_name, total, batch_ts FROM author_summary
  UNION ALL SELECT 'watchlist', keyword, total, batch_ts FROM watchlist_summary
)
SELECT kind, term, total, batch_ts, CAST(batch_ts AS DATE) AS batch_date FROM s
"""

# Feed lines with their ten-minute cycle and class.
FEED_CTE = """
WITH f AS (
  SELECT feed_seq, timezone('UTC', received_at) AS received_at, line, TRY_CAST(line AS JSON) AS j FROM feed_lines
), c AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, received_at) AS cycle_start,
         CASE WHEN line = '' THEN 'keepalive'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'invalid'
              WHEN list_contains(json_keys(j), 'delete') THEN 'deletion'
              WHEN list_contains(json_keys(j), 'limit') THEN 'limit_notices'
              WHEN coalesce(json_type(j, '$.extended_tweet'), 'NULL') <> 'NULL' THEN 'extended'
              ELSE 'other' END AS cls
  FROM f
)
"""

RELAY_CYCLE_STATS = FEED_CTE + """
SELECT cycle_start, count(*) AS lines, count_if(cls = 'keepalive') AS keepalive, count_if(cls = 'invalid') AS invalid,
       count_if(cls = 'deletion') AS deletion, count_if(cls = 'limit_notices') AS limit_notices,
       count_if(cls = 'extended') AS extended, count_if(cls = 'other') AS other,
       least(count_if(cls = 'extended'), 20000) AS forwarded
FROM c GROUP BY cycle_start
"""

RELAYED_POSTS = FEED_CTE + """
SELECT feed_seq, cycle_start, CAST(json_extract(j, '$.id') AS BIGINT) AS post_id, line AS value FROM c
WHERE cls = 'extended'
QUALIFY row_number() OVER (PARTITION BY cycle_start ORDER BY received_at, feed_seq) <= 20000
"""

FEED_TO_TOPIC_DELAY = POSTS_CTE + FEED_CTE.replace("WITH f", ", f", 1) + """
, lines AS (
  SELECT feed_seq, CAST(json_extract(j, '$.id') AS BIGINT) AS post_id, received_at FROM c WHERE cls = 'extended'
  QUALIFY row_number() OVER (PARTITION BY cycle_start ORDER BY received_at, feed_seq) <= 20000
)
SELECT l.feed_seq, l.post_id, l.received_at, min(p.ts) AS published_at,
       (epoch_us(min(p.ts)) - epoch_us(l.received_at)) / 1000000.0 AS delay_seconds
FROM lines l LEFT JOIN posts p ON p.post_id = l.post_id AND p.ts >= l.received_at
GROUP BY l.feed_seq, l.post_id, l.received_at
"""

# Authors and days with an alert; which five posts it names is open.
FLOODING_AUTHORS = POSTS_CTE + """
SELECT DISTINCT a.screen_name, CAST(a.ts AS DATE) AS day
FROM (SELECT DISTINCT screen_name, ts FROM ext WHERE post_id IS NOT NULL) a
JOIN ext b ON b.screen_name = a.screen_name AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 5 MINUTE
GROUP BY a.screen_name, a.ts HAVING count(DISTINCT b.post_id) >= 5
"""

RANK_WHEN_POSTED = POSTS_CTE + """
, ranked AS (
  SELECT hashtag, batch_ts, CAST(row_number() OVER (PARTITION BY batch_ts ORDER BY total DESC, hashtag) AS INTEGER) AS rank
  FROM hashtag_summary
)
SELECT p.kafka_partition, p.msg_offset, p.hashtag, p.ts, r.batch_ts AS ranked_at, r.rank
FROM first_tags p ASOF LEFT JOIN ranked r ON p.hashtag = r.hashtag AND p.ts >= r.batch_ts
"""

OVERLAPPING_SESSIONS = AUTHOR_SESSIONS.replace("SELECT screen_name, min(ts)", ", sessions AS (SELECT screen_name, min(ts)", 1) + """
), held AS (
  SELECT DISTINCT s.screen_name, s.session_start AS lo, s.session_end AS hi, e.hashtags[1] AS hashtag
  FROM sessions s JOIN ext e ON e.screen_name = s.screen_name AND e.ts BETWEEN s.session_start AND s.session_end
  WHERE e.hashtags[1] IS NOT NULL
)
SELECT x.screen_name AS author_a, y.screen_name AS author_b, x.hashtag, count(*) AS overlaps,
       sum(epoch_us(least(x.hi, y.hi)) - epoch_us(greatest(x.lo, y.lo))) / 1000000.0 AS shared_seconds
FROM held x JOIN held y ON x.hashtag = y.hashtag AND x.screen_name < y.screen_name AND x.lo <= y.hi AND y.lo <= x.hi
GROUP BY ALL
"""

# Exact sizes of what the job estimates.
AUDIENCE_OVERLAPS = POSTS_CTE + """
, audiences AS (
  SELECT DISTINCT hashtags[1] AS tag, screen_name FROM ext WHERE hashtags[1] IS NOT NULL AND screen_name IS NOT NULL
), sizes AS (
  SELECT tag, count(*) AS n FROM audiences GROUP BY tag
)
SELECT x.tag AS tag_a, y.tag AS tag_b, count(a.screen_name) AS shared, any_value(x.n) + any_value(y.n) - count(a.screen_name) AS either
FROM sizes x JOIN sizes y ON x.tag < y.tag
LEFT JOIN (SELECT p.tag AS tag_a, q.tag AS tag_b, p.screen_name FROM audiences p JOIN audiences q USING (screen_name)) a
  ON a.tag_a = x.tag AND a.tag_b = y.tag
GROUP BY x.tag, y.tag
"""

VOLUME_CUBE = FEED_CTE + """
, p AS (
  SELECT CAST(received_at AS DATE) AS day, CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
         coalesce(json_type(j, '$.extended_tweet'), 'NULL') <> 'NULL' AS is_extended
  FROM c WHERE cls IN ('extended', 'other')
)
SELECT day, lang, is_extended, grouping(day) = 1 AS all_days, grouping(lang) = 1 AS all_langs, grouping(is_extended) = 1 AS all_kinds,
       count(*) AS posts
FROM p GROUP BY CUBE (day, lang, is_extended)
"""

SUMMARY_DRIFT = STREAMED_SUMMARIES.replace("SELECT kind, term, total, batch_ts, CAST", ", recomputed AS (SELECT kind, term, total, batch_ts, CAST", 1) + """
), stored AS (
  SELECT 'hashtag' AS kind, hashtag AS term, total, timezone('UTC', batch_ts) AS batch_ts FROM hashtag_history
  UNION ALL SELECT 'keyword', word, total, timezone('UTC', batch_ts) FROM keyword_history
  UNION ALL SELECT 'author', screen_name, total, timezone('UTC', batch_ts) FROM author_history
  UNION ALL SELECT 'watchlist', keyword, total, timezone('UTC', batch_ts) FROM watchlist_history
), sides AS (
  SELECT *, 1 AS a, 0 AS b FROM stored UNION ALL SELECT kind, term, total, batch_ts, 0, 1 FROM recomputed
)
SELECT kind, term, total, batch_ts, CAST(sum(a) AS BIGINT) AS stored_rows, CAST(sum(b) AS BIGINT) AS recomputed_rows
FROM sides GROUP BY kind, term, total, batch_ts HAVING sum(a) <> sum(b)
"""

TRENDING_SQL = POSTS_CTE + """
, calls(as_of, hours, size) AS (
  VALUES (TIMESTAMP '2025-11-04 14:00:00', 1, 10), (TIMESTAMP '2025-11-05 14:00:00', 12, 10), (TIMESTAMP '2025-11-06 00:00:00', 72, 100)
), sums AS (
  SELECT c.*, s.hashtag, CAST(sum(s.total) AS BIGINT) AS total
  FROM calls c JOIN hashtag_summary s ON s.batch_ts BETWEEN c.as_of - to_hours(c.hours) AND c.as_of
  GROUP BY ALL
)
SELECT as_of, hours, size, hashtag, total FROM sums
QUALIFY row_number() OVER (PARTITION BY as_of, hours, size ORDER BY total DESC, hashtag) <= size
"""
