"""Client registry: normalisation, validation, report-spec lookup and view resolution.

The registry is a control table; report specs are a small fixed catalog and are broadcast
explicitly. Joins against the registry are left to adaptive execution, which broadcasts it
when its measured size is under the threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.functions.text import brand_terms, strip_one_trailing_slash

VIEW_REF_PATTERN = "^UA-[0-9]+-[0-9]+=[0-9]+$"
NO_VALUE = "0"


def effective_frequency(raw="rank_frequency") -> Column:
    """'weekly' only for exactly 'weekly'; anything else, null included, means monthly."""
    return F.when(F.coalesce(F.col(raw) == "weekly", F.lit(False)), F.lit("weekly")).otherwise(F.lit("monthly"))


def valid_view_ref(col="view_ref") -> Column:
    return F.coalesce(F.trim(F.col(col)).rlike(VIEW_REF_PATTERN), F.lit(False))


def current_specs(specs: DataFrame) -> DataFrame:
    """The highest version of each spec name (a name may appear with several versions)."""
    cols = [c for c in specs.columns if c != "spec_name"]
    return (
        specs.groupBy("spec_name")
        .agg(F.max_by(F.struct(*cols), F.col("version")).alias("s"))
        .select("spec_name", "s.*")
    )


def normalize_clients(registry: DataFrame) -> DataFrame:
    """Registry rows usable by the traffic loader, with parsed view reference and brand terms."""
    ref = F.trim(F.col("view_ref"))
    prop = F.substring_index(ref, "=", 1)
    return (
        registry.where(F.col("view_ref").isNotNull() & F.col("traffic_table").isNotNull() & valid_view_ref())
        .select(
            "client_id",
            strip_one_trailing_slash("site_url").alias("site_url"),
            prop.alias("property_id"),
            F.split(prop, "-").getItem(1).try_cast("long").alias("ga_account_id"),
            F.substring_index(ref, "=", -1).try_cast("long").alias("view_id"),
            "traffic_table",
            brand_terms("name", "extra_brand").alias("brands"),
        )
    )


def attach_specs(registry: DataFrame, specs: DataFrame, spec_col: str = "traffic_table") -> DataFrame:
    """Left-join each client to the current spec its ``spec_col`` names; '0' filters become null."""
    cur = current_specs(specs)
    spec_cols = cur.select(
        F.col("spec_name").alias("_spec"), "version", "dimensions", "metrics",
        *[F.nullif(F.col(c), F.lit(NO_VALUE)).alias(c) for c in ("filter_dim", "filter_value", "segment_dim",
                                                                   "segment_value")],
    )
    return (
        registry.where(F.col(spec_col).isNotNull())
        .join(F.broadcast(spec_cols), F.col(spec_col) == F.col("_spec"), "left")
        .select("client_id", spec_col, "version", "dimensions", "metrics", "filter_dim", "filter_value",
                "segment_dim", "segment_value")
    )


def traffic_clients(registry: DataFrame, specs: DataFrame) -> DataFrame:
    """Clients that qualify for the traffic loader: a valid view reference and an existing spec.

    Carries the cursor and the current spec's definition (raw '0' markers kept).
    """
    cur = current_specs(specs)
    normalized = normalize_clients(registry).join(
        registry.select("client_id", "traffic_last_pull"), "client_id")
    return normalized.join(
        F.broadcast(cur.withColumnRenamed("spec_name", "traffic_table")), "traffic_table", "inner")


def validate_registry(registry: DataFrame, specs: DataFrame) -> DataFrame:
    """Each client's configuration problems, in a fixed order; clients without problems are left out."""
    cur = current_specs(specs)
    names = F.broadcast(cur.select(F.col("spec_name").alias("_t"), F.lit(True).alias("_t_known")))
    kw = F.broadcast(cur.select(F.col("spec_name").alias("_k"), F.col("time_grain").alias("_k_grain")))
    joined = (
        registry.join(names, F.col("traffic_table") == F.col("_t"), "left")
        .join(kw, F.col("keyword_spec") == F.col("_k"), "left")
    )
    ranked = F.col("account_id").isNotNull()
    checks = [
        ("no_site_url", F.col("site_url").isNull()),
        ("bad_view_ref", ~valid_view_ref()),
        ("unknown_traffic_spec", F.col("_t_known").isNull()),
        ("no_search_cursor", F.col("search_last_pull").isNull()),
        ("no_traffic_cursor", F.col("traffic_last_pull").isNull()),
        ("bad_rank_frequency", ranked & ~F.coalesce(F.col("rank_frequency").isin("weekly", "monthly"), F.lit(False))),
        ("unknown_keyword_spec", ranked & F.col("_k").isNull()),
        ("grain_mismatch", ranked & F.col("_k").isNotNull()
         & (effective_frequency() != F.coalesce(F.col("_k_grain"), F.lit("")))),
    ]
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return joined.select("client_id", problems.alias("problems")).where(F.size("problems") > 0)


def resolve_views(clients: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match each normalised client to the analytics view with its account, property and view id."""
    views = profiles.select(
        F.col("accountId").alias("_acc"), F.col("webPropertyId").alias("_prop"), F.col("id").alias("_view"), "name")
    cond = (
        (F.col("ga_account_id").cast("string") == F.col("_acc"))
        & (F.col("property_id") == F.col("_prop"))
        & (F.col("view_id").cast("string") == F.col("_view"))
    )
    return (
        clients.select("client_id", "ga_account_id", "property_id", "view_id")
        .join(views, cond, "left")
        .groupBy("client_id", "ga_account_id", "property_id", "view_id")
        .agg(F.min("name").alias("profile_name"))
    )


def crawl_error_requests(registry: DataFrame, categories) -> DataFrame:
    """One crawl-error request per client site and error category, on the web platform."""
    return (
        registry.where(F.col("site_url").isNotNull())
        .select("client_id", "site_url", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
        .withColumn("platform", F.lit("web"))
    )
