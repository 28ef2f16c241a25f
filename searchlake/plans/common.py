"""Defaults shared by the jobs."""

from __future__ import annotations

import datetime as dt

# Load date of the incremental jobs: days up to the day before are loaded.
AS_OF = dt.date(2024, 4, 1)
SEARCH_TABLE = "search_pages"
DIRECTORY_SEARCH_BASE = "https://directory.example/search?sort=rel"
# Crawl-error categories requested for every site, on the web platform.
CRAWL_ERROR_CATEGORIES = ("authPermissions", "notFollowed", "notFound", "other", "serverError", "soft404")
