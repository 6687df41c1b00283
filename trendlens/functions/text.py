"""Token rules for keyword and watchlist counting, as column expressions.

Keyword rules follow the original summarizer exactly:

* the full text is upper-cased with the full Unicode mapping (``ß`` -> ``SS``),
* it is split on the space character only, so tabs, newlines and punctuation
  stay inside tokens and ``THE,`` is not the stop word ``THE``,
* a keyword does not start with ``@``, ``#``, ``HTTP``, ``"`` or ``&``, does not
  end with ``"``, has more than two code points and is not a stop word,
* a watchlist hit is a token exactly equal to one of the seven watched words.
"""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven watched words, upper case, in the order the original job listed them.
WATCHLIST = ("TRUMP", "FLU", "ZIKA", "DIARRHEA", "EBOLA", "HEADACHE", "MEASLES")

# Prefixes that mark mentions, tags, links, opening quotes and HTML entities.
NOISE_PREFIXES = ("@", "#", "HTTP", '"', "&")
# Suffix that marks a closing quote.
NOISE_SUFFIXES = ('"',)
# A keyword must be longer than this many code points.
MIN_KEYWORD_CHARS = 3


@lru_cache(maxsize=1)
def stop_words() -> tuple[str, ...]:
    """The 569-word upper-case stop list of the keyword filter (``stop_words.txt``)."""
    text = resources.files(__package__).joinpath("stop_words.txt").read_text(encoding="utf-8")
    return tuple(w for w in text.split("\n") if w)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_upper(text: Column | str) -> Column:
    """Full Unicode upper-casing (``ß`` -> ``SS``, ``ﬁ`` -> ``FI``)."""
    return F.upper(_col(text))


def split_spaces(text: Column | str) -> Column:
    """Split on U+0020 only; empty pieces are kept, so n spaces give n + 1 tokens."""
    return F.split(_col(text), " ", -1)


def is_noise(token: Column | str) -> Column:
    """True for mentions, tags, links, quotes and entities."""
    t = _col(token)
    cond = F.lit(False)
    for p in NOISE_PREFIXES:
        cond = cond | t.startswith(p)
    for s in NOISE_SUFFIXES:
        cond = cond | t.endswith(s)
    return cond


def is_keyword(token: Column | str, words: tuple[str, ...] | None = None) -> Column:
    """The keyword rule on an upper-cased token.

    Cheap tests run first; the stop-list test becomes a hash-set lookup.
    """
    t = _col(token)
    words = stop_words() if words is None else words
    return ~is_noise(t) & (F.char_length(t) >= MIN_KEYWORD_CHARS) & ~t.isin(list(words))


def is_watched(token: Column | str, words: tuple[str, ...] = WATCHLIST) -> Column:
    """Whole-token equality with one of the watched words."""
    return _col(token).isin(list(words))


# Runs of Unicode white space (space, tab, newline, no-break space and the like).
UNICODE_SPACE_RUN = r"[\p{IsWhite_Space}]+"
# Leading or trailing characters of Unicode category punctuation (P*).
EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+$"
# Prefixes dropped before edge punctuation is stripped in the punctuation-aware rule.
LOOSE_NOISE_PREFIXES = ("@", "#", "HTTP", "&")


def split_white_space(text: Column | str) -> Column:
    """Split on runs of any Unicode white space; empty pieces are dropped."""
    parts = F.split(_col(text), UNICODE_SPACE_RUN, -1)
    return F.filter(parts, lambda p: p != F.lit(""))


def strip_edge_punctuation(token: Column | str) -> Column:
    """Remove leading and trailing Unicode punctuation (category P*)."""
    return F.regexp_replace(_col(token), EDGE_PUNCTUATION, "")


def loose_noise(token: Column | str) -> Column:
    """True for mentions, tags, links and entities in the punctuation-aware rule."""
    t = _col(token)
    cond = F.lit(False)
    for p in LOOSE_NOISE_PREFIXES:
        cond = cond | t.startswith(p)
    return cond
