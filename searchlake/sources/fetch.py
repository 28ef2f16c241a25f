"""Fan-out of report requests to a vendor service, with bounded retries.

Each row of a request table is one page to fetch. The caller supplies
``fetch(request: dict, attempt: int) -> (http_status, body)``, which holds its own
credentials and client. Rows are hash-spread over two tasks per core (unless ``partitions`` is
given) and each task calls ``fetch``
for its rows, retrying statuses worth retrying (429 and 5xx, or an exception) up to
``max_attempts`` times; the last answer is kept with the number of attempts made. Answers leave the
task a few at a time, so its memory does not grow with the number of requests.

Fetching has side effects, and Spark may recompute a partition after a lost executor, so
:func:`land_pages` writes the responses once to a folder and returns that table; later
steps read the landed copy and never call the service again.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ship this module's code with the tasks so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUESTS_AT_ONCE = 64
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
RETRYABLE = frozenset({429, 500, 502, 503, 504})
RESPONSE_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
]


def should_retry(status: int | None) -> bool:
    return status is None or status in RETRYABLE


def call_with_retries(fetch: Callable, request: dict, max_attempts: int, backoff_seconds: float):
    """(status, body, attempts) after at most ``max_attempts`` calls."""
    status, body, attempt = None, None, 0
    while attempt < max_attempts:
        try:
            status, body = fetch(request, attempt)
        except Exception as exc:  # a failed call counts as an attempt and is retried
            status, body = None, str(exc)
        attempt += 1
        if not should_retry(status):
            break
        if backoff_seconds and attempt < max_attempts:
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
    return status, body, attempt


def fetch_pages(requests: DataFrame, fetch: Callable, key_cols, max_attempts: int = 3,
                backoff_seconds: float = 0.0, partitions: int | None = None) -> DataFrame:
    """One response row per request row: the request's columns plus status, body, attempts, landed_at."""
    n = partitions or 2 * requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.repartition(n, *key_cols)
    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int32(), pa.string(), pa.int32(), pa.timestamp("us", "UTC"))
        for batch in (whole.slice(at, REQUESTS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, REQUESTS_AT_ONCE)):
            answers = [(*call_with_retries(fetch, request, max_attempts, backoff_seconds), dt.datetime.now(dt.timezone.utc))
                       for request in batch.to_pylist(maps_as_pydicts="lossy")]
            columns = [pa.array([answer[i] for answer in answers], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.fieldNames())

    return spread.mapInArrow(run, schema)


def land_pages(spark: SparkSession, requests: DataFrame, fetch: Callable, key_cols, path: str,
               **options) -> DataFrame:
    """Fetch every request once, write the responses to ``path`` and return the landed table."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(REQUESTS_AT_ONCE))  # requests and bodies may be large
    try:
        fetch_pages(requests, fetch, key_cols, **options).write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.parquet(path)
