"""Publishing steps: audit stamping, report column layout, merge into published tables,
load logs and cursors.

Parquet tables have no UPDATE, so a merge reads the touched partitions of the target,
combines them with the new rows, keeps the preferred row per key, writes the result to a
staging folder and then replaces only those partitions (dynamic partition overwrite).
Rerunning a merge gives the same table; the cursor is written last, so a run stopped
midway is repeated from the old cursor without duplicating rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.session import has_data
from searchlake.sources.responses import KEYWORD_DIMENSION_COLUMNS
from searchlake.streaming.sinks import finish_merge, in_partitions, swap_in

AUTO = "auto"
COMPLETE = "Complete"
ERROR = "Error"


def _date(d):
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def stamp_audit(df: DataFrame, as_of, client_col: str = "client_id", with_account: bool = False) -> DataFrame:
    """Put clientID, input_type 'auto' and timeStamp (the load date) first; keyword facts add account_id."""
    audit = [F.col(client_col).alias("clientID"), F.lit(AUTO).alias("input_type"), _date(as_of).alias("timeStamp")]
    if with_account:
        audit.append(F.col("account_id"))
    skip = {client_col, "account_id"} if with_account else {client_col}
    rest = [c for c in df.columns if c not in skip]
    return df.select(*audit, *rest)


def report_columns(dimensions, measures) -> list[str]:
    """Published column names: sorted dimensions, then sorted measures, vendor names renamed."""
    renames = dict(KEYWORD_DIMENSION_COLUMNS)
    return [renames.get(d, d) for d in sorted(dimensions)] + sorted(measures)


def keep_latest(rows: DataFrame, keys, preference) -> DataFrame:
    """One row per key: the greatest by the ``preference`` columns (all columns from that row)."""
    cols = rows.columns
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.struct(*preference)).alias("_r"))
        .select("_r.*")
    )


def merge_rows(existing: DataFrame, staged: DataFrame, keys, preference, null_keys: bool = False) -> DataFrame:
    """Union existing and staged rows, keep the preferred row per key; rows with a null key are dropped unless ``null_keys``.

    Staged rows win ties on the preference columns through the ``_staged`` flag. A column that only one side has is null on the other.
    """
    both = existing.withColumn("_staged", F.lit(0)).unionByName(staged.withColumn("_staged", F.lit(1)), allowMissingColumns=True)
    for k in () if null_keys else keys:
        both = both.where(F.col(k).isNotNull())
    pref = list(preference)
    pref.insert(1, "_staged")
    return keep_latest(both, keys, pref).drop("_staged")


def read_grown(spark: SparkSession, path: str) -> DataFrame:
    """A published table that gained columns over time: rows written before a column existed read as null there."""
    return spark.read.option("mergeSchema", True).parquet(path)


def publish(spark: SparkSession, staged: DataFrame, target: str, keys, preference, partition_by: str | list[str],
            staging: str, grows: bool = False) -> None:
    """Merge ``staged`` into the Parquet table at ``target``, replacing only touched partitions.

    Use the same ``staging`` in every run: a merge that was stopped while it replaced partitions is finished first.
    With ``grows``, ``staged`` may have other columns than the table: new ones are added, and missing ones stay
    null in the new rows. Read such a table with :func:`read_grown`.
    """
    partition_cols = [partition_by] if isinstance(partition_by, str) else partition_by
    finish_merge(spark, target, partition_cols, staging)
    if staged.isEmpty():
        return
    if has_data(spark, target):
        stored = read_grown(spark, target) if grows else spark.read.parquet(target).select(*staged.columns)
        existing = in_partitions(stored, staged, partition_cols)
    else:
        existing = spark.createDataFrame([], staged.schema)
    swap_in(merge_rows(existing, staged, keys, preference, null_keys=grows), target, partition_cols, staging)


def append_facts(df: DataFrame, target: str, partition_cols=(), fmt: str = "parquet",
                 options: dict | None = None) -> None:
    """Append rows to a fact table: partitioned Parquet, or a JDBC table with batched inserts."""
    if fmt == "jdbc":
        df.write.format("jdbc").options(**{"batchsize": "10000", **(options or {}), "dbtable": target}) \
            .mode("append").save()
        return
    df.write.mode("append").partitionBy(*partition_cols).parquet(target)


def append_log(rows: DataFrame, path: str) -> None:
    """Append the log rows that the log does not have yet, so a repeated run logs nothing twice."""
    if has_data(rows.sparkSession, path):
        logged = rows.sparkSession.read.parquet(path)
        rows = rows.join(logged, [rows[c].eqNullSafe(logged[c]) for c in rows.columns], "left_anti")
    append_facts(rows, path)


def load_log(rows_per_day: DataFrame, table_name: str, client_col: str = "client_id",
             date_col: str = "date") -> DataFrame:
    """Per client and day: rows loaded, the table, and Complete (or Error with 0 rows when failed)."""
    failed = F.coalesce(F.col("failed"), F.lit(False))
    return rows_per_day.select(
        F.col(client_col).alias("client_id"), F.col(date_col).alias("date"),
        F.when(failed, F.lit(0)).otherwise(F.col("row_count")).cast("long").alias("row_count"),
        F.lit(table_name).alias("table_name"),
        F.when(failed, F.lit(ERROR)).otherwise(F.lit(COMPLETE)).alias("status"))


def error_log(clients: DataFrame, as_of, table_col) -> DataFrame:
    """An Error row with 0 rows, dated as_of, for each client that could not be loaded."""
    return clients.select("client_id", _date(as_of).alias("date"), F.lit(0).cast("long").alias("row_count"),
                          F.col(table_col).cast("string").alias("table_name"), F.lit(ERROR).alias("status"))


def latest_loaded(facts: DataFrame, keys, time_col: str) -> DataFrame:
    """Latest loaded period per key (a partial aggregation)."""
    return facts.groupBy(*keys).agg(F.max(time_col).alias("latest_loaded"))


def advance_cursor(registry: DataFrame, latest: DataFrame, cursor_col: str) -> DataFrame:
    """previous_cursor, latest_loaded and new_cursor = the greater of the two (nulls ignored)."""
    return (
        registry.select("client_id", F.col(cursor_col).alias("previous_cursor"))
        .join(latest.select("client_id", "latest_loaded"), "client_id", "left")
        .withColumn("new_cursor", F.greatest("previous_cursor", "latest_loaded"))
    )


def export_report(df: DataFrame, path: str, headers) -> None:
    """Write a report as CSV with display headers."""
    df.toDF(*headers).write.mode("overwrite").option("header", True).csv(path)
