"""The Spark token rules equal a plain-Python statement of them on random texts."""

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import posts
from trendlens.functions.text import WATCHLIST, stop_words
from trendlens.operators import terms as TM

PIECES = ["flu", "Flu", "THE", "the,", "trump", "don’t", "don't", "straße", "ﬁne", "😀😀😀", "كسساص", "é", "ab", '"q', 'q"', "#tag", "@who", "http://x", "&amp;", "zika", " ", "  ", "\t", "\n", ","]


def python_keywords(text: str) -> list[str]:
    stops = set(stop_words())
    out = []
    for t in text.upper().split(" "):
        if t.startswith(("@", "#", "HTTP", '"', "&")) or t.endswith('"') or len(t) <= 2 or t in stops:
            continue
        out.append(t)
    return out


def python_watched(text: str) -> list[str]:
    return [t for t in text.upper().split(" ") if t in WATCHLIST]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=8))
def test_rules_match_python(spark, texts):
    df = posts(spark, [{"full_text": t} for t in texts])
    kw = {}
    for r in TM.keyword_tokens(df).collect():
        kw.setdefault(r.msg_offset, []).append((r.pos, r.word))
    watch = {}
    for r in TM.watchlist_tokens(df).collect():
        watch.setdefault(r.msg_offset, []).append((r.pos, r.keyword))
    for i, t in enumerate(texts):
        assert [w for _, w in sorted(kw.get(i, []))] == python_keywords(t)
        assert [w for _, w in sorted(watch.get(i, []))] == python_watched(t)
