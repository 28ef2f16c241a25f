"""Reading the project's tables from a folder of Parquet files (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlake.session import is_folder

CLIENT_REGISTRY = "client_registry"
REPORT_SPECS = "report_specs"
CLICK_CURVE = "click_curve"
SEARCH_IMPRESSIONS = "search_impressions"
WEB_HITS = "web_hits"
RANK_OBSERVATIONS = "rank_observations"
API_RESPONSES = "api_responses"
LOCATION_ROSTER = "location_roster"
RESULT_PAGES = "result_pages"
PUBLISHED_SEARCH_PAGES = "published_search_pages"

ALL_TABLES = (
    CLIENT_REGISTRY, REPORT_SPECS, CLICK_CURVE, SEARCH_IMPRESSIONS, WEB_HITS, RANK_OBSERVATIONS,
    API_RESPONSES, LOCATION_ROSTER, RESULT_PAGES, PUBLISHED_SEARCH_PAGES,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = 8 * 2**30) -> DataFrame:
    """Read one table of the folder as a file stream: a single file, or a folder to which files are added.

    A micro-batch takes as many new files as fit in ``max_bytes_per_trigger``, at least one.
    """
    path = table_path(root, name)
    stream = spark.readStream.schema(read_table(spark, root, name).schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
