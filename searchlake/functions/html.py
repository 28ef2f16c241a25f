"""Result-card extraction from stored HTML pages.

The card is the first element, in document order, whose ``class`` attribute has the token
``rs_media_content``; its inner HTML runs from after its start tag to before its matching
end tag (nested elements of the same name are counted). The card name is the inner HTML of
the card's first descendant whose class has both ``rs_hotel_name`` and ``rs_a_style``.
Comments and the bodies of ``script`` and ``style`` are skipped. Markup is returned exactly
as stored; entities are not decoded.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CARD_CLASS = ("rs_media_content",)
NAME_CLASSES = ("rs_hotel_name", "rs_a_style")

_TAG = re.compile(r"<!--.*?-->|<(/?)([A-Za-z][A-Za-z0-9:_-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW_TEXT = {"script", "style"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


def _classes(attrs: str) -> set[str]:
    """Tokens of the class attribute; attributes are read one by one, so text inside other values never counts."""
    for name, double, single, bare in _ATTRIBUTE.findall(attrs):
        if name.lower() == "class":
            return set((double or single or bare).split())
    return set()


def _tags(html: str, start: int = 0, end: int | None = None):
    """Yield (is_end, name, attrs, tag_start, tag_end), skipping comments and raw-text bodies."""
    end = len(html) if end is None else end
    pos = start
    while True:
        m = _TAG.search(html, pos, end)
        if not m:
            return
        pos = m.end()
        if m.group(2) is None:
            continue
        name = m.group(2).lower()
        is_end = m.group(1) == "/"
        yield is_end, name, m.group(3), m.start(), m.end()
        if not is_end and name in _RAW_TEXT:
            close = re.compile(r"</" + name + r"\s*>", re.I).search(html, pos, end)
            pos = close.start() if close else end


def _inner(html: str, name: str, open_end: int, limit: int) -> tuple[str, int]:
    """Inner HTML of an element whose start tag ends at open_end, and where its end tag ends."""
    if name in _VOID:
        return "", open_end
    depth = 1
    for is_end, tag, _attrs, t_start, t_end in _tags(html, open_end, limit):
        if tag != name:
            continue
        depth += -1 if is_end else 1
        if depth == 0:
            return html[open_end:t_start], t_end
    return html[open_end:limit], limit


def _first_with_classes(html: str, wanted, start: int = 0, end: int | None = None):
    for is_end, name, attrs, _t_start, t_end in _tags(html, start, end):
        if not is_end and set(wanted) <= _classes(attrs):
            return name, t_end
    return None


def first_card(html: str | None) -> tuple[str | None, str | None]:
    """(card inner HTML, card name inner HTML) of a page; None where absent."""
    if not html:
        return None, None
    found = _first_with_classes(html, CARD_CLASS)
    if found is None:
        return None, None
    name, open_end = found
    card, _ = _inner(html, name, open_end, len(html))
    return card, _card_name(card)


def _card_name(card: str) -> str | None:
    found = _first_with_classes(card, NAME_CLASSES)
    return _inner(card, *found, len(card))[0] if found else None


def all_cards(html: str | None) -> list[tuple[int, str, str | None]]:
    """(start, card inner HTML, card name inner HTML) of every card of a page, in document order; cards may lie inside others."""
    cards = []
    for is_end, name, attrs, start, open_end in _tags(html or ""):
        if not is_end and set(CARD_CLASS) <= _classes(attrs):
            card, _ = _inner(html, name, open_end, len(html))
            cards.append((start, card, _card_name(card)))
    return cards


CARD_TYPE = T.StructType([T.StructField("card_html", T.StringType()), T.StructField("card_name", T.StringType())])


@F.pandas_udf(CARD_TYPE)
def _cards_udf(html: pd.Series) -> pd.DataFrame:
    rows = [first_card(h if isinstance(h, str) else None) for h in html]
    return pd.DataFrame(rows, columns=["card_html", "card_name"], dtype=object)


def result_card(html) -> Column:
    """Struct (card_html, card_name) of the first result card of each page."""
    return _cards_udf(html)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), *CARD_TYPE.fields])))
def _all_cards_udf(html: pd.Series) -> pd.Series:
    names = ("start", *CARD_TYPE.names)
    return pd.Series([[dict(zip(names, c)) for c in all_cards(h if isinstance(h, str) else None)] for h in html], dtype=object)


def result_cards(html) -> Column:
    """Array of structs (start, card_html, card_name) of all result cards of each page."""
    return _all_cards_udf(html)
