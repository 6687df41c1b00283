"""Per-batch top-k cut, ties, batch boundaries and trailing-range ends."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import at, posts
from trendlens.operators import reports as R
from trendlens.operators import summaries as S


def _tag_posts(counts: dict) -> list[dict]:
    """Posts whose first hashtag reproduces ``{batch_end: {tag: n}}``."""
    rows = []
    for end, tags in counts.items():
        ts = end - dt.timedelta(minutes=2)
        for tag, n in tags.items():
            rows.extend({"ts": ts, "hashtags": [tag]} for _ in range(n))
    return rows


def test_truncated_report_and_ties(spark):
    counts = {
        at(12, 55): {"a": 100},
        at(13, 0): {"a": 9, "b": 8, "c": 7, "d": 6, "e": 5, "z": 4},
        at(14, 0): {"f": 9, "g": 8, "h": 7, "i": 6, "j": 4, "z": 4},
        at(14, 5): {"a": 100},
    }
    df = posts(spark, _tag_posts(counts))
    summary = S.hashtag_summary(df)
    assert summary.groupBy("batch_ts").count().agg({"count": "max"}).first()[0] == 5
    report = [tuple(r) for r in R.trending(summary, "hashtag", at(14, 0)).collect()]
    assert report == [("a", 9), ("f", 9), ("b", 8), ("g", 8), ("c", 7), ("h", 7), ("d", 6), ("i", 6), ("e", 5), ("j", 4)]


def test_batch_boundaries_and_inclusive_range(spark):
    times = [at(12, 54, 59), at(12, 55), at(13, 59, 59), at(14, 0)]
    df = posts(spark, [{"ts": t, "full_text": "flu"} for t in times])
    summary = S.watchlist_summary(df)
    batches = sorted(r.batch_ts for r in summary.collect())
    assert batches == [at(12, 55), at(13, 0), at(14, 0), at(14, 5)]
    report = [tuple(r) for r in R.trending(summary, "keyword", at(14, 0)).collect()]
    assert report == [("FLU", 2)]


def test_empty_input_gives_empty_typed_output(spark):
    df = posts(spark, [{"full_text": "the and of", "hashtags": []}])
    out = S.keyword_summary(df)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == ["word", "total", "batch_ts"]


def test_batch_volumes(spark):
    df = posts(
        spark,
        [
            {"ts": at(13, 1), "full_text": "flu FLU zika", "hashtags": ["x"]},
            {"ts": at(13, 2), "is_extended": False, "full_text": "flu"},
            {"ts": at(13, 3), "full_text": None},
        ],
    )
    r = S.batch_volumes(df).collect()
    assert [tuple(x) for x in r] == [(at(13, 5), 3, 2, 1, 3)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 23), st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "A"])), min_size=1, max_size=60))
def test_truncated_totals_never_exceed_exact_ones(spark, items):
    df = posts(spark, [{"ts": at(13, 0) + dt.timedelta(minutes=2 * m), "hashtags": [t]} for m, t in items])
    trunc = {r.hashtag: r.total for r in R.sum_totals(S.hashtag_summary(df), "hashtag").collect()}
    exact = {r.hashtag: r.total for r in R.sum_totals(S.count_terms(df.selectExpr("hashtags[0] AS hashtag", "ts"), "hashtag"), "hashtag").collect()}
    assert all(trunc[k] <= exact[k] for k in trunc)
    shuffled = S.hashtag_summary(df.repartition(7).sortWithinPartitions("msg_offset", ascending=False))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, S.hashtag_summary(df).collect()))
