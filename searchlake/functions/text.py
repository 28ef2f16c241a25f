"""Text rules on whole columns: name cleaning, query intent, page types and URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local-intent words: a query is local when one of its tokens is one of these.
LOCAL_WORDS = (
    "near", "hour", "hours", "location", "open", "mall", "today", "close", "closest", "closed",
    "area", "service", "my", "store", "atm", "branch",
)
# Question-intent words: a query is a question when one of its tokens is one of these.
QUESTION_WORDS = ("who", "what", "where", "when", "how", "why", "mean", "meaning", "represent", "chart", "guide")

# Standalone tokens whose first occurrence is dropped from a hotel name, in this order.
NAME_STOP_TOKENS = ("/", "\\", "-", "!", "hotel", "Hotel")

ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def query_tokens(query) -> Column:
    """Lower-cased runs of non-white-space characters (ASCII white space); punctuation stays attached."""
    return F.split(F.lower(_col(query)), ASCII_SPACE)


def has_any_token(tokens: Column, words) -> Column:
    return F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words])).cast("int")


def local_flag(query) -> Column:
    return has_any_token(query_tokens(query), LOCAL_WORDS)


def question_flag(query) -> Column:
    return has_any_token(query_tokens(query), QUESTION_WORDS)


def clean_name(name) -> Column:
    """Escape every '&' as '&amp;', split on Unicode white space and drop the first standalone
    '/', '\\', '-', '!', 'hotel' and 'Hotel' token; later equal tokens stay."""
    escaped = F.replace(_col(name), F.lit("&"), F.lit("&amp;"))
    tokens = F.regexp_extract_all(escaped, F.lit("(?U)\\S+"), 0)
    stops = F.array(*[F.lit(t) for t in NAME_STOP_TOKENS])
    kept = F.filter(
        tokens,
        lambda tok, i: ~(F.array_contains(stops, tok) & (F.array_position(tokens, tok) == i + 1)),
    )
    return F.array_join(kept, " ")


def ascii_only(text) -> Column:
    return F.regexp_replace(_col(text), "[^\\x00-\\x7F]", "")


def has_non_ascii(text) -> Column:
    return _col(text).rlike("[^\\x00-\\x7F]")


def percent_encode(text) -> Column:
    """UTF-8 percent-encoding that leaves only A-Z a-z 0-9 - _ . ~ as they are."""
    encoded = F.url_encode(_col(text))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def page_type(url) -> Column:
    """The text before the first '/' of a page URL; empty when it starts with '/'."""
    return F.substring_index(_col(url), "/", 1)


def strip_one_trailing_slash(url) -> Column:
    return F.regexp_replace(_col(url), "/$", "")


def brand_terms(name, extra_brand) -> Column:
    """The client's lower-cased name and its extra branded keyword, nulls removed."""
    return F.array_compact(F.array(F.lower(_col(name)), _col(extra_brand)))


def normalized_query(text) -> Column:
    """Lower-cased, every run of Unicode white space made one space, none left at the ends."""
    return F.trim(F.regexp_replace(F.lower(_col(text)), "(?U)\\s+", " "))


def url_host(url) -> Column:
    """The host of a URL, with or without its scheme; no port."""
    return F.regexp_extract(_col(url), "^([A-Za-z][A-Za-z0-9+.-]*://)?([^/?#:]*)", 2)


def url_path(url) -> Column:
    """What follows the host, up to the first '?' or '#'; '/' if that is empty. A bare path has no host."""
    path = F.regexp_extract(_col(url), "^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 2)
    return F.when(path == "", F.lit("/")).otherwise(path)
