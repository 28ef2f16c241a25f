"""Checks on landed response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body) -> Column:
    """True when the body is a JSON object, of any length; repeated keys are allowed."""
    return F.json_object_keys(_col(body)).isNotNull()


def has_top_level_key(body, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(_col(body)), F.lit(key)), F.lit(False))


def is_good_page(status, body) -> Column:
    """Status 200 with a body that parses as a JSON object."""
    return (_col(status) == 200) & is_json_object(body)


def bad_page_reason(status, body) -> Column:
    """First reason a landed page is bad, or null for a good one."""
    status, body = _col(status), _col(body)
    return (
        F.when(status != 200, F.lit("http_error"))
        .when(body.isNull() | (F.trim(body) == ""), F.lit("no_body"))
        .when(~is_json_object(body), F.lit("malformed"))
        .when(has_top_level_key(body, "error"), F.lit("error_object"))
    )
