"""Keyword and watchlist token rules on hand-written texts."""

import hashlib

import pytest

from builders import posts
from trendlens.functions.text import WATCHLIST, stop_words
from trendlens.operators import terms as TM

CASES = [
    ("Flu flu FLU", ["FLU", "FLU", "FLU"], ["FLU", "FLU", "FLU"]),
    ("#flu @flu flu, flu.", ["FLU,", "FLU."], []),
    ("zika\nebola  measles", ["ZIKA\nEBOLA", "MEASLES"], ["MEASLES"]),
    ('https://example.com httpd &amp; "open close" mid"dle', ['MID"DLE'], []),
    ("the The, don't don’t que por", ["THE,", "DON’T", "POR"], []),
    ("ab ßa straße 😀😀 😀😀😀", ["SSA", "STRASSE", "😀😀😀"], []),
    ('end"\n', ['END"\n'], []),
    ("the and of", [], []),
    ("", [], []),
    ("ﬁne Trump's TRUMP", ["FINE", "TRUMP'S", "TRUMP"], ["TRUMP"]),
]


def test_stop_list_is_the_original_one():
    words = stop_words()
    assert len(words) == 569 == len(set(words))
    digest = hashlib.sha256(("\n".join(sorted(words, key=lambda w: w.encode())) + "\n").encode()).hexdigest()
    assert digest == "764f8ed71d2535eb9334e8c0b5f92ed368c43d0dbc0492ee8f5bc2d5ee6d59a5"


def test_watchlist_words():
    assert WATCHLIST == ("TRUMP", "FLU", "ZIKA", "DIARRHEA", "EBOLA", "HEADACHE", "MEASLES")


@pytest.mark.parametrize("text,keywords,watched", CASES)
def test_keyword_and_watchlist_tokens(spark, text, keywords, watched):
    df = posts(spark, [{"full_text": text}])
    got_kw = [r.word for r in TM.keyword_tokens(df).orderBy("pos").collect()]
    got_watch = [r.keyword for r in TM.watchlist_tokens(df).orderBy("pos").collect()]
    assert got_kw == keywords
    assert got_watch == watched


def test_tokens_join_back_to_the_upper_cased_text(spark):
    texts = ["a  b ", " lead", "x\ty z", "", "straße ﬁ"]
    df = posts(spark, [{"full_text": t} for t in texts])
    toks = TM.post_tokens(df).collect()
    by_post = {}
    for r in sorted(toks, key=lambda r: (r.msg_offset, r.pos)):
        by_post.setdefault(r.msg_offset, []).append(r.token)
    for i, t in enumerate(texts):
        assert " ".join(by_post[i]) == t.upper()


def test_non_extended_and_null_text_give_no_tokens(spark):
    df = posts(spark, [{"full_text": "flu", "is_extended": False}, {"full_text": None}])
    assert TM.post_tokens(df).count() == 0


def test_term_occurrences_have_unique_keys(spark):
    df = posts(spark, [{"full_text": "flu flu zika", "hashtags": ["Flu", "x"], "screen_name": "a"}, {"full_text": "trump", "hashtags": [None, "y"]}])
    occ = TM.term_occurrences(df)
    rows = occ.collect()
    keys = {(r.kind, r.kafka_partition, r.msg_offset, r.pos) for r in rows}
    assert len(keys) == len(rows)
    kinds = sorted((r.kind, r.term) for r in rows)
    assert ("hashtag", "Flu") in kinds and ("hashtag", None) not in kinds
    assert sum(1 for k in kinds if k == ("watchlist", "FLU")) == 2
