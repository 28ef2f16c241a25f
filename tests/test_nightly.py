import os

from pyspark.sql import functions as F

from searchlake.plans import nightly
from searchlake.tables import PUBLISHED_SEARCH_PAGES, SEARCH_IMPRESSIONS, read_table


def test_restatement_replaces_stale_client_days_only(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    published = read_table(spark, root, PUBLISHED_SEARCH_PAGES)
    published.write.partitionBy("report_date").parquet(f"{scratch_dir}/published")
    fresh = nightly.restate_late_search_days(spark, root)
    days = fresh.select("client_id", "report_date").distinct()
    columns = fresh.columns
    expected = published.join(days, ["client_id", "report_date"], "left_anti").select(columns).unionByName(fresh)
    nightly.run_restatement(spark, read_table(spark, root, SEARCH_IMPRESSIONS), f"{scratch_dir}/published", f"{scratch_dir}/staging")
    got = spark.read.parquet(f"{scratch_dir}/published").select(columns)
    assert fresh.count() > 0
    key = [F.round(c, 9).alias(c) if c in ("ctr", "position") else c for c in columns]
    assert sorted(map(str, got.select(key).collect())) == sorted(map(str, expected.select(key).collect()))
