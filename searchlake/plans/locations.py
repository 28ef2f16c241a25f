"""Location enrichment jobs over the hotel roster and stored result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlake.operators import locations as loc
from searchlake.operators.publishing import export_report
from searchlake.plans.common import DIRECTORY_SEARCH_BASE
from searchlake.session import materialize
from searchlake.tables import LOCATION_ROSTER, RESULT_PAGES, read_table


def _roster(spark, root):
    return read_table(spark, root, LOCATION_ROSTER)


def _latest_cards(spark, root):
    return loc.latest_cards(read_table(spark, root, RESULT_PAGES))


def clean_location_names(spark: SparkSession, root: str) -> DataFrame:
    """Each named hotel's clean search name."""
    return loc.clean_names(_roster(spark, root))


def validate_location_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster locations with problems that stop or hinder enrichment."""
    return loc.validate_roster(_roster(spark, root))


def location_search_urls(spark: SparkSession, root: str, base: str = DIRECTORY_SEARCH_BASE) -> DataFrame:
    """The directory search URL of every hotel with a non-empty clean name."""
    return loc.search_urls(_roster(spark, root), base)


def extract_result_cards(spark: SparkSession, root: str) -> DataFrame:
    """First result card, its ASCII-only copy and its hotel-name markup, for every stored page."""
    return loc.extract_cards(read_table(spark, root, RESULT_PAGES))


def location_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The diamond award on the first card of each location's latest stored page."""
    return loc.ratings(_latest_cards(spark, root))


def location_name_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Four similarity scores of both name forms against each location's latest card name."""
    return loc.name_similarity(_roster(spark, root), _latest_cards(spark, root))


def enrich_locations_exact(spark: SparkSession, root: str) -> DataFrame:
    """Rating report of locations whose raw or clean name appears in their latest card."""
    roster, cards = _roster(spark, root), materialize(_latest_cards(spark, root))
    return loc.rating_report(roster, loc.exact_matches(roster, cards), loc.ratings(cards))


def enrich_locations_fuzzy(spark: SparkSession, root: str) -> DataFrame:
    """Rating report of locations with a similarity score above 80 against their latest card name."""
    roster, cards = _roster(spark, root), materialize(_latest_cards(spark, root))
    matched = loc.fuzzy_matches(loc.name_similarity(roster, cards), roster)
    return loc.rating_report(roster, matched, loc.ratings(cards))


def location_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Why every roster location did or did not reach the rating report, with its best score."""
    roster, cards = _roster(spark, root), materialize(_latest_cards(spark, root))
    similarity = materialize(loc.name_similarity(roster, cards))
    return loc.match_audit(roster, cards, loc.exact_matches(roster, cards), loc.fuzzy_matches(similarity, roster),
                           loc.best_scores(similarity))


def find_hotel_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Each roster hotel's most similar result card on any stored page, with its diamond award."""
    return loc.best_cards(_roster(spark, root), materialize(loc.named_cards(read_table(spark, root, RESULT_PAGES))))


def rating_summary_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Number of rated roster locations per state, category and award."""
    return loc.rating_summary(_roster(spark, root), location_ratings(spark, root))


def write_rating_report(spark: SparkSession, root: str, path: str, mode: str = "exact") -> None:
    """Write the matched locations' rating report as CSV under its display headers."""
    report = enrich_locations_exact(spark, root) if mode == "exact" else enrich_locations_fuzzy(spark, root)
    export_report(report, path, loc.REPORT_HEADERS)
