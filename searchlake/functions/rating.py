"""Diamond award read from a result card's markup.

Red levels 5 down to 1 are tried first, then black 5 down to 1; the first icon text the
card contains wins, so any red beats any black. The test is plain containment, so an icon
suffix ``--45`` reads as 4 and ``--6`` or ``--0`` as nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_AWARD = "No Diamond Award Found"
# (icon colour, label) in the order they are tried.
AWARD_COLOURS = (("red", "Red Diamond Award"), ("black", "Black Diamond Award"))
AWARD_LEVELS = (5, 4, 3, 2, 1)


def award_rules():
    """Ordered (needle, rating) pairs."""
    return [
        (f"rs_icon rs_diamond_{colour} rs_diamond_{colour}--{level}", f"{label}: {level}")
        for colour, label in AWARD_COLOURS
        for level in AWARD_LEVELS
    ]


def diamond_rating(card_html) -> Column:
    """The award text of a card: the first rule whose icon text the card contains, else no award."""
    card = F.col(card_html) if isinstance(card_html, str) else card_html
    expr = None
    for needle, rating in award_rules():
        cond = F.coalesce(card.contains(needle), F.lit(False))
        expr = F.when(cond, F.lit(rating)) if expr is None else expr.when(cond, F.lit(rating))
    return expr.otherwise(F.lit(NO_AWARD))
