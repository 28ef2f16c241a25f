"""Control tables and rosters read with explicit schemas.

The client registry may live in Parquet or in a database reached over JDBC; the hotel
roster arrives as a CSV export with a header row or as Parquet. Credentials never appear
in these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROSTER_SCHEMA = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("hotel_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("primary_category", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

REGISTRY_COLUMNS = (
    "client_id", "name", "extra_brand", "site_url", "view_ref", "traffic_table", "search_last_pull",
    "traffic_last_pull", "traffic_stop_pull", "traffic_recurrence", "account_id", "rank_last_pull",
    "rank_frequency", "keyword_spec", "updated_at",
)


def read_registry(spark: SparkSession, source: str, kind: str = "parquet", options: dict | None = None) -> DataFrame:
    """The client registry from a Parquet path, or from a JDBC table (``source`` is the table name)."""
    if kind == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=source, **(options or {})).load()
    else:
        df = spark.read.parquet(source)
    return df.select(*[c for c in REGISTRY_COLUMNS if c in df.columns])


def read_locations(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The hotel roster: seven columns by position; CSV files carry a header row that is skipped.

    Quoted fields may hold commas, doubled quotes and line breaks. Empty fields are null.
    """
    if fmt == "csv":
        rows = spark.read.schema(ROSTER_SCHEMA).option("header", True).option("encoding", "UTF-8") \
            .option("escape", '"').option("multiLine", True).csv(path)
        return rows.select(*[F.nullif(c, F.lit("")).alias(c) if kind == "string" else c for c, kind in rows.dtypes])
    return spark.read.parquet(path).select(*ROSTER_SCHEMA.fieldNames())
