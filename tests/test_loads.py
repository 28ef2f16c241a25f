"""Load jobs: publishing is idempotent and a stopped run repeated gives one full run's result."""

import os


from searchlake.operators import publishing
from searchlake.plans import search
from searchlake.tables import PUBLISHED_SEARCH_PAGES, read_table

KEY = ["client_id", "report_date", "page_path"]


def _seed_published(spark, root, path):
    search.dedupe_published(read_table(spark, root, PUBLISHED_SEARCH_PAGES)).write.partitionBy("report_date") \
        .parquet(path)


def _table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(
        "client_id", "report_date", "page_path", "load_date", "clicks", "impressions").collect())


def test_publish_keeps_other_clients_in_touched_days(spark, scratch_dir):
    schema = "client_id bigint, report_date date, page_path string, load_date date, clicks bigint, impressions bigint"
    import datetime as dt
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    existing = spark.createDataFrame([(1, d1, "/a", d1, 1, 5), (2, d1, "/b", d1, 2, 5), (3, d2, "/c", d1, 3, 5)], schema)
    existing.write.partitionBy("report_date").parquet(f"{scratch_dir}/t")
    staged = spark.createDataFrame([(1, d1, "/a", d2, 4, 9), (1, d1, "/z", d2, 1, 1)], schema)
    for i in range(2):
        publishing.publish(spark, staged, f"{scratch_dir}/t", KEY, ["load_date", "impressions", "clicks"],
                           "report_date", f"{scratch_dir}/s{i}")
        got = sorted((r["client_id"], r["page_path"], r["clicks"]) for r in spark.read.parquet(f"{scratch_dir}/t").collect())
        assert got == [(1, "/a", 4), (1, "/z", 1), (2, "/b", 2), (3, "/c", 3)]
