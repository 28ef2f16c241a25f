"""Every named job, for the command-line runner."""

from __future__ import annotations

from searchlake.plans import crossings, keywords, landing, loads, locations, nightly, registry, responses, search, traffic
from searchlake.streaming import jobs as streams

JOBS = {
    # search performance
    "search_page_report": search.search_page_report,
    "search_query_report": search.search_query_report,
    "search_device_report": search.search_device_report,
    "intent_search_report": search.intent_search_report,
    "branded_search_share": search.branded_search_share,
    "top_queries_per_page": search.top_queries_per_page,
    "weekly_search_trend": search.weekly_search_trend,
    "late_arrival_report": search.late_arrival_report,
    "query_intent_flags": search.query_intent_flags,
    "classify_search_queries": search.classify_search_queries,
    "paginate_search_report": search.paginate_search_report,
    "dedupe_search_impressions": search.dedupe_search_impressions,
    "approx_distinct_queries": search.approx_distinct_queries,
    "approx_position_quantiles": search.approx_position_quantiles,
    "approx_heavy_queries": search.approx_heavy_queries,
    "missing_search_days": search.missing_search_days,
    "dedupe_published_search_pages": search.dedupe_published_search_pages,
    "publish_staged_search_pages": search.publish_staged_search_pages,
    "advance_search_cursors": search.advance_search_cursors,
    "client_data_freshness": search.client_data_freshness,
    # traffic
    "traffic_daily_report": traffic.traffic_daily_report,
    "daily_session_totals": traffic.daily_session_totals,
    # keyword ranks
    "monthly_keyword_ranks": keywords.monthly_keyword_ranks,
    "keyword_group_report": keywords.keyword_group_report,
    "keyword_rank_changes": keywords.keyword_rank_changes,
    "keyword_share_of_voice": keywords.keyword_share_of_voice,
    "local_pack_opportunities": keywords.local_pack_opportunities,
    "rank_period_calendar": keywords.rank_period_calendar,
    "latest_keyword_ranks": keywords.latest_keyword_ranks,
    # registry and pending windows
    "normalize_client_registry": registry.normalize_client_registry,
    "validate_client_registry": registry.validate_client_registry,
    "attach_traffic_specs": registry.attach_traffic_specs,
    "resolve_traffic_views": registry.resolve_traffic_views,
    "crawl_error_requests": registry.crawl_error_requests,
    "pending_search_days": registry.pending_search_days,
    "pending_traffic_days": registry.pending_traffic_days,
    "pending_rank_periods": registry.pending_rank_periods,
    # landed responses
    "latest_response_pages": responses.latest_response_pages,
    "quarantine_bad_responses": responses.quarantine_bad_responses,
    "load_search_responses": responses.load_search_responses,
    "load_traffic_responses": responses.load_traffic_responses,
    "load_keyword_responses": responses.load_keyword_responses,
    "load_keyword_group_responses": responses.load_keyword_group_responses,
    "segment_listing": responses.segment_listing,
    "flatten_account_catalog": responses.flatten_account_catalog,
    "search_load_log": responses.search_load_log,
    "search_response_offsets": responses.search_response_offsets,
    "keyword_request_pages": responses.keyword_request_pages,
    "crawl_error_report": responses.crawl_error_report,
    "crawl_errors_by_page_type": responses.crawl_errors_by_page_type,
    # incremental loads (rows to publish)
    "sync_search_pages": loads.sync_search_pages,
    "sync_traffic_reports": loads.sync_traffic_reports,
    "sync_keyword_ranks": loads.sync_keyword_ranks,
    "sync_keyword_groups": loads.sync_keyword_groups,
    "nightly_response_loads": landing.nightly_response_loads,
    # locations
    "clean_location_names": locations.clean_location_names,
    "validate_location_roster": locations.validate_location_roster,
    "location_search_urls": locations.location_search_urls,
    "extract_result_cards": locations.extract_result_cards,
    "location_ratings": locations.location_ratings,
    "location_name_similarity": locations.location_name_similarity,
    "enrich_locations_exact": locations.enrich_locations_exact,
    "enrich_locations_fuzzy": locations.enrich_locations_fuzzy,
    "location_match_audit": locations.location_match_audit,
    "find_hotel_ratings": locations.find_hotel_ratings,
    "rating_summary_by_state": locations.rating_summary_by_state,
    # across sources
    "competing_search_pages": crossings.competing_search_pages,
    "untracked_search_queries": crossings.untracked_search_queries,
    "landing_page_outcomes": crossings.landing_page_outcomes,
    "monthly_client_scorecard": crossings.monthly_client_scorecard,
    "keyword_rank_history": keywords.keyword_rank_history,
    "session_purchase_paths": traffic.session_purchase_paths,
    "credit_revenue_to_channels": traffic.credit_revenue_to_channels,
    "search_days_with_ranks": crossings.search_days_with_ranks,
    "suspicious_load_days": nightly.suspicious_load_days,
    "own_click_curve": search.own_click_curve,
    "trailing_visitors": traffic.trailing_visitors,
    "broken_pages_with_traffic": crossings.broken_pages_with_traffic,
    "misspelled_brand_queries": crossings.misspelled_brand_queries,
    # nightly run, its logs and repairs
    "incomplete_report_pulls": responses.incomplete_report_pulls,
    "traffic_load_log": nightly.traffic_load_log,
    "keyword_load_log": nightly.keyword_load_log,
    "advance_rank_cursors": nightly.advance_rank_cursors,
    "restate_late_search_days": nightly.restate_late_search_days,
    "nightly_client_loads": nightly.nightly_client_loads,
    # streams (run to completion over what is available, then read back)
    "stream_landed_search_responses": streams.stream_landed_search_responses,
    "stream_daily_search_totals": streams.stream_daily_search_totals,
    "stream_daily_sessions": streams.stream_daily_sessions,
    "stream_latest_keyword_ranks": streams.stream_latest_keyword_ranks,
}
