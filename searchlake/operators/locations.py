"""Location enrichment: clean roster names, read result cards, match and rate.

Pages cross into Python once, in Arrow batches, to cut out the first result card; only
each location's latest page is parsed. Matching, rating and reporting stay in the JVM,
except the similarity scores, which run on distinct (name, card name) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.html import result_card, result_cards
from searchlake.functions.rating import diamond_rating
from searchlake.functions.similarity import similarity_scores
from searchlake.operators.name_search import best_names, sorted_words
from searchlake.session import spread_for_python
from searchlake.functions.text import ascii_only, clean_name, has_non_ascii, percent_encode

MATCH_THRESHOLD = 80
SCORE_NAMES = ("ratio", "partial_ratio", "token_sort_ratio", "token_set_ratio")
# Display headers of the rating report, in column order.
REPORT_HEADERS = ("LocationID", "CustomerName", "City", "State", "Country", "Primary Category", "Diamond Rating")


def clean_names(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("hotel_name").isNotNull()).select(
        "location_id", "hotel_name", clean_name("hotel_name").alias("clean_name"))


def validate_roster(roster: DataFrame) -> DataFrame:
    """Each location's problems, in a fixed order; locations without problems are left out."""
    cleaned = clean_name("hotel_name")
    checks = [
        ("no_name", F.col("hotel_name").isNull()),
        ("empty_clean_name", F.col("hotel_name").isNotNull() & (cleaned == "")),
        ("no_city_id", F.col("city_id").isNull()),
        ("non_ascii_name", F.coalesce(has_non_ascii("hotel_name"), F.lit(False))),
    ]
    problems = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))
    return roster.select("location_id", problems.alias("problems")).where(F.size("problems") > 0)


def search_urls(roster: DataFrame, base: str) -> DataFrame:
    """Directory search URL per location with a non-empty clean name; '&amp;' goes back to '&'."""
    names = clean_names(roster.select("location_id", "hotel_name")).where(F.col("clean_name") != "")
    names = names.join(roster.select("location_id", "city_id"), "location_id")
    encoded = percent_encode(F.replace(F.col("clean_name"), F.lit("&amp;"), F.lit("&")))
    url = F.concat(F.lit(base), F.lit("&hotel_name="), encoded, F.lit("&city_id="),
                   F.coalesce(F.col("city_id").cast("string"), F.lit("")))
    return names.select("location_id", url.alias("url"))


def extract_cards(pages: DataFrame) -> DataFrame:
    """First result card's markup, its ASCII-only copy and the card's hotel-name markup, per page."""
    cards = pages.select("page_id", "location_id", result_card("html").alias("c"))
    return cards.select("page_id", "location_id", F.col("c.card_html").alias("card_html"),
                        ascii_only("c.card_html").alias("ascii_html"), F.col("c.card_name").alias("card_name"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each location's latest stored page (greatest fetched_at, then greatest page_id).

    The winner is picked on (location_id, fetched_at, page_id) only; the HTML is then kept
    by a semi-join on the unique page_id, so pages are never sorted.
    """
    newest = Window.partitionBy("location_id").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    winners = (
        pages.select("location_id", "fetched_at", "page_id")
        .withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).select("page_id")
    )
    return pages.join(winners, "page_id", "left_semi").select("page_id", "location_id", "html")


def latest_cards(pages: DataFrame) -> DataFrame:
    return extract_cards(latest_pages(pages))


def ratings(cards: DataFrame) -> DataFrame:
    return cards.select("location_id", "page_id", diamond_rating("card_html").alias("rating"))


def named_cards(pages: DataFrame) -> DataFrame:
    """Every named card of every page, with its award and the sorted words of its name; the markup is left behind."""
    cards = pages.select("page_id", "location_id", "fetched_at", F.inline(result_cards("html"))).where(F.col("card_name").isNotNull())
    return cards.select("page_id", "location_id", "fetched_at", "start", "card_name", diamond_rating("card_html").alias("rating"),
                        sorted_words("card_name").alias("key"))


def best_cards(roster: DataFrame, cards: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Each location's most similar card among :func:`named_cards`, if it scores above the threshold.

    The score is the higher token_sort_ratio of the raw and the clean hotel name. Ties go to cards on the location's own pages, then
    to the latest page, the greatest page_id and the card that starts first. Cards of one name are first reduced to the best one
    per location and the best of all, so a name on very many pages is joined as one row.
    """
    forms = F.array(sorted_words("hotel_name"), sorted_words(clean_name("hotel_name")))
    names = roster.select(F.col("location_id").alias("id"), F.explode(forms).alias("key")).where("key <> ''")
    matches = best_names(names, cards.select("key"), threshold + 1)
    card = F.struct("fetched_at", "page_id", (-F.col("start")).alias("place"), "card_name", "rating")
    own = cards.groupBy(F.col("key").alias("other"), F.col("location_id").alias("id")).agg(F.max(card).alias("own"))
    latest = own.groupBy("other").agg(F.max("own").alias("latest"))
    best = F.max(F.struct(F.col("own").isNotNull().alias("is_own"), F.coalesce("own", "latest").alias("card")))
    return (
        matches.join(latest, "other").join(own, ["other", "id"], "left")
        .groupBy(F.col("id").alias("location_id"), "score").agg(best.alias("best"))
        .select("location_id", "best.card.page_id", "best.card.card_name", "score", "best.card.rating")
    )


def name_pairs(roster: DataFrame, cards: DataFrame) -> DataFrame:
    """(location_id, name_form, name, card_name) for both name forms of every carded location."""
    names = roster.select("location_id", "hotel_name", clean_name("hotel_name").alias("clean_name"))
    joined = names.join(cards.where(F.col("card_name").isNotNull()).select("location_id", "card_name"),
                        "location_id")
    forms = F.array(
        F.struct(F.lit("hotel_name").alias("name_form"), F.col("hotel_name").alias("name")),
        F.struct(F.lit("clean_name").alias("name_form"), F.col("clean_name").alias("name")),
    )
    return joined.select("location_id", "card_name", F.inline(forms))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Four similarity scores per pair; each distinct (name, card_name) is scored once."""
    distinct = spread_for_python(pairs.select("name", "card_name").distinct(), "name", "card_name")
    scored = distinct.select("name", "card_name", similarity_scores("name", "card_name").alias("s"))
    return pairs.join(scored, [pairs["name"].eqNullSafe(scored["name"]), pairs["card_name"] == scored["card_name"]]) \
        .select(pairs["location_id"], pairs["name_form"], *[F.col("s." + n).alias(n) for n in SCORE_NAMES])


def name_similarity(roster: DataFrame, cards: DataFrame) -> DataFrame:
    return score_pairs(name_pairs(roster, cards))


def best_scores(similarity: DataFrame) -> DataFrame:
    return similarity.groupBy("location_id").agg(
        F.max(F.greatest(*[F.col(n) for n in SCORE_NAMES])).alias("best_score"))


def exact_matches(roster: DataFrame, cards: DataFrame) -> DataFrame:
    """Locations whose raw or clean name is a case-sensitive substring of the ASCII-only card.

    An empty clean name never matches.
    """
    names = roster.where(F.col("hotel_name").isNotNull()).select(
        "location_id", "hotel_name", clean_name("hotel_name").alias("clean_name"))
    j = names.join(cards.where(F.col("ascii_html").isNotNull()).select("location_id", "ascii_html"), "location_id")
    hit = (F.col("ascii_html").contains(F.col("hotel_name")) & (F.col("hotel_name") != "")) | (
        F.col("ascii_html").contains(F.col("clean_name")) & (F.col("clean_name") != ""))
    return j.where(hit & (F.col("clean_name") != "")).select("location_id")


def fuzzy_matches(similarity: DataFrame, roster: DataFrame, threshold: int = MATCH_THRESHOLD) -> DataFrame:
    """Locations where any of the eight scores is strictly above the threshold."""
    usable = clean_names(roster).where(F.col("clean_name") != "").select("location_id")
    return best_scores(similarity).where(F.col("best_score") > threshold).join(usable, "location_id", "left_semi") \
        .select("location_id")


def rating_report(roster: DataFrame, matched: DataFrame, rated: DataFrame) -> DataFrame:
    """Six roster columns and the rating, for matched locations only."""
    return (
        roster.join(matched, "location_id", "left_semi")
        .join(rated.select("location_id", "rating"), "location_id")
        .select("location_id", "hotel_name", "city", "state", "country", "primary_category", "rating")
    )


def match_audit(roster: DataFrame, cards: DataFrame, exact: DataFrame, fuzzy: DataFrame,
                best: DataFrame) -> DataFrame:
    """Why each roster location did or did not reach the rating report, with its best score."""
    base = roster.select("location_id", "hotel_name", clean_name("hotel_name").alias("clean_name"))
    j = (
        base.join(cards.select("location_id", F.lit(True).alias("has_page"), "card_html"), "location_id", "left")
        .join(exact.select("location_id", F.lit(True).alias("is_exact")), "location_id", "left")
        .join(fuzzy.select("location_id", F.lit(True).alias("is_fuzzy")), "location_id", "left")
        .join(best, "location_id", "left")
    )
    status = (
        F.when(F.col("hotel_name").isNull() | (F.col("clean_name") == ""), F.lit("no_name"))
        .when(F.col("has_page").isNull(), F.lit("no_page"))
        .when(F.col("card_html").isNull(), F.lit("no_card"))
        .when(F.col("is_exact").isNotNull(), F.lit("exact"))
        .when(F.col("is_fuzzy").isNotNull(), F.lit("fuzzy_only"))
        .otherwise(F.lit("no_match"))
    )
    early = F.col("hotel_name").isNull() | (F.col("clean_name") == "") | F.col("card_html").isNull()
    return j.select("location_id", status.alias("status"),
                    F.when(~early, F.col("best_score")).cast("int").alias("best_score"))


def rating_summary(roster: DataFrame, rated: DataFrame) -> DataFrame:
    return (
        roster.select("location_id", "state", "primary_category")
        .join(rated.select("location_id", "rating"), "location_id")
        .groupBy("state", "primary_category", "rating").agg(F.count(F.lit(1)).alias("locations"))
    )
