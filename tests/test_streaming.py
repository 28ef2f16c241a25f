"""Streams end equal to their batch jobs, and a restart neither loses nor repeats input."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from searchlake.plans import responses
from searchlake.operators.traffic import daily_sessions
from searchlake.streaming import jobs
from searchlake.tables import (
    SEARCH_IMPRESSIONS, WEB_HITS, read_table, stream_table, table_path,
)
from tests.compare import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _copy_table(root, name, dest, index):
    os.makedirs(dest, exist_ok=True)
    shutil.copy(table_path(root, name), os.path.join(dest, f"{name}.parquet"))


def test_daily_sessions_of_hits_in_any_order_across_restarts(spark, data_dir, scratch_dir):
    """Hits dealt at random over the files of a folder table, half of them after a restart, lose nothing."""
    hits = read_table(spark, f"{data_dir}/sf0.001", WEB_HITS)
    path, target, checkpoint = table_path(scratch_dir, WEB_HITS), f"{scratch_dir}/hits", f"{scratch_dir}/checkpoint"
    parts = hits.randomSplit([0.5, 0.5], seed=5)
    for part in parts:
        part.repartition(3, F.rand(1)).write.mode("append").parquet(path)
        jobs.run_landed_hits(stream_table(spark, scratch_dir, WEB_HITS, max_bytes_per_trigger=1), target, checkpoint)
    assert _rows(daily_sessions(spark.read.parquet(target))) == _rows(daily_sessions(hits))


def test_landed_search_responses_stream_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = jobs.stream_landed_search_responses(spark, root)
    assert _rows(got) == _rows(responses.load_search_responses(spark, root))


def test_daily_search_totals_drop_late_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    from pyspark.sql import functions as F
    from searchlake.functions.dates import MICROS_PER_DAY, day_start_micros, utc_day
    from searchlake.operators.search import search_report
    from searchlake.tables import SEARCH_IMPRESSIONS
    imp = read_table(spark, root, SEARCH_IMPRESSIONS)
    on_time = imp.where(F.unix_micros("logged_at") < day_start_micros(utc_day("event_ts")) + F.lit(3 * MICROS_PER_DAY))
    batch = search_report(on_time.withColumn("page", F.lit("")), ["page"]).drop("page").select(
        "client_id", "day", "impressions", "clicks", "ctr", "position")
    assert _rows(jobs.stream_daily_search_totals(spark, root)) == _rows(batch)


def test_daily_search_totals_of_impressions_in_any_order(spark, data_dir, scratch_dir):
    """Files with recent days come first, one per micro-batch, and the older impressions still count."""
    root = os.path.join(data_dir, "sf0.001")
    path, target = table_path(scratch_dir, SEARCH_IMPRESSIONS), f"{scratch_dir}/impressions"
    imp = read_table(spark, root, SEARCH_IMPRESSIONS)
    middle = imp.agg(F.timestamp_micros(F.median(F.unix_micros("event_ts")).cast("long"))).first()[0]
    for part in (imp.where(F.col("event_ts") >= middle), imp.where(F.col("event_ts") < middle)):
        part.repartition(2, F.rand(1)).write.mode("append").parquet(path)
    jobs.run_landed_impressions(stream_table(spark, scratch_dir, SEARCH_IMPRESSIONS, max_bytes_per_trigger=1), target, f"{scratch_dir}/checkpoint")
    expected = _rows(jobs.stream_daily_search_totals(spark, root))
    assert _rows(jobs.daily_search_totals(spark.read.parquet(target))) == expected
    assert _rows(jobs.stream_daily_search_totals(spark, scratch_dir)) == expected


def test_days_are_emitted_once_when_they_close(spark, data_dir, scratch_dir):
    """Impressions come in three deliveries by the time they were logged; a run in between finds nothing new."""
    root = os.path.join(data_dir, "sf0.001")
    imp = read_table(spark, root, SEARCH_IMPRESSIONS)
    cuts = imp.agg(*[F.timestamp_micros(F.percentile(F.unix_micros("logged_at"), p).cast("long")) for p in (0.4, 0.8)]).first()
    parts = [imp.where(F.col("logged_at") < cuts[0]), imp.where((F.col("logged_at") >= cuts[0]) & (F.col("logged_at") < cuts[1])),
             imp.where(F.col("logged_at") >= cuts[1])]
    base, seen, emitted = f"{scratch_dir}/totals", {}, []
    for i, part in enumerate(parts):
        part.repartition(2, F.rand(1)).write.mode("append").parquet(table_path(scratch_dir, SEARCH_IMPRESSIONS))
        for _ in range(2):
            stream = stream_table(spark, scratch_dir, SEARCH_IMPRESSIONS, max_bytes_per_trigger=1)
            rows = {(r.client_id, r.day): tuple(r) for r in jobs.run_daily_search_totals(stream, base, at_end=i == 2).collect()}
            assert all(rows[key] == row for key, row in seen.items())
            seen = rows
        emitted.append(len(rows))
    assert 0 < emitted[0] < emitted[1] < emitted[2]
    assert _rows(spark.createDataFrame(list(seen.values()), jobs.stream_daily_search_totals(spark, root).schema)) == _rows(jobs.stream_daily_search_totals(spark, root))
    last = imp.agg(F.max("event_ts")).first()[0].date()
    assert max(day for _, day in seen) == last
    assert spark.read.parquet(f"{base}/open").where(F.col("closing") == F.lit(spark.read.parquet(f"{base}/closings").count() - 1)).count() == 0


def test_a_too_late_impression_closes_its_day(spark, scratch_dir):
    ts = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    rows = [(1, 7, ts("2024-01-01T10:00:00"), ts("2024-01-01T11:00:00"), True, 3), (2, 7, ts("2024-01-01T10:00:00"), ts("2024-01-09T00:00:00"), True, 9)]
    spark.createDataFrame(rows, "impression_id long, client_id long, event_ts timestamp, logged_at timestamp, clicked boolean, position int") \
        .coalesce(1).write.parquet(table_path(scratch_dir, SEARCH_IMPRESSIONS))
    totals = jobs.run_daily_search_totals(stream_table(spark, scratch_dir, SEARCH_IMPRESSIONS), f"{scratch_dir}/totals")
    assert [tuple(r) for r in totals.collect()] == [(7, dt.date(2024, 1, 1), 1, 1, 1.0, 3.0)]


def test_stopped_closing_is_repeated(spark, data_dir, scratch_dir):
    """A run that wrote totals but not its closing line: the next run emits the same days once."""
    root = os.path.join(data_dir, "sf0.001")
    stream, base = stream_table(spark, root, SEARCH_IMPRESSIONS), f"{scratch_dir}/totals"
    jobs.run_landed_impressions(stream, f"{base}/impressions", f"{base}/checkpoint")
    jobs.daily_search_totals(spark.read.parquet(f"{base}/impressions")).limit(5).write.parquet(f"{base}/totals/closing=0")
    assert _rows(jobs.run_daily_search_totals(stream, base, at_end=True)) == _rows(jobs.stream_daily_search_totals(spark, root))


def test_landed_pages_without_a_date_are_loaded(spark, scratch_dir):
    body = '{"rows":[{"keys":["/a"],"clicks":1,"impressions":2,"ctr":0.5,"position":3.0}]}'
    schema = ("response_id long, kind string, client_id long, account_id long, request_date date, page_index int, request_params map<string,string>, "
              "landed_at timestamp, http_status int, body string")
    landed = dt.datetime(2024, 1, 3)
    rows = [(i, "search", 7, None, day, 0, {"startRow": "0"}, landed, 200, body) for i, day in enumerate([dt.date(2024, 1, 1), None])]
    spark.createDataFrame(rows, schema).write.parquet(table_path(scratch_dir, "api_responses"))
    got = jobs.stream_landed_search_responses(spark, scratch_dir)
    assert _rows(got) == _rows(responses.load_search_responses(spark, scratch_dir)) and got.count() == 2


def _split_files(root, name, dest, order_col, parts):
    import pyarrow.parquet as pq
    table = pq.read_table(table_path(root, name))
    frame = table.to_pandas().sort_values(order_col, kind="stable").reset_index(drop=True)
    os.makedirs(dest, exist_ok=True)
    step = -(-len(frame) // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:02d}.parquet")
        pq.write_table(type(table).from_pandas(frame.iloc[i * step:(i + 1) * step], schema=table.schema,
                                               preserve_index=False), path)
        files.append(path)
    return files


def _file_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_landed_responses_across_batches_and_restart(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    schema = read_table(spark, root, "api_responses").schema
    files = _split_files(root, "api_responses", f"{scratch_dir}/all", "landed_at", 4)
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    base = f"{scratch_dir}/out"
    args = [f"{base}/landings", f"{base}/published", f"{base}/quarantine", f"{base}/log", f"{base}/ckpt",
            f"{base}/staging"]
    for f in files[:2]:
        shutil.copy(f, live)
    jobs.run_landed_search_responses(_file_stream(spark, live, schema), *args)
    for f in files[2:]:
        shutil.copy(f, live)
    jobs.run_landed_search_responses(_file_stream(spark, live, schema), *args)
    cols = ("clientID", "input_type", "timeStamp", "date", "pagepath", "clicks", "impressions", "ctr", "position")
    got = spark.read.parquet(f"{base}/published").select(*cols)
    assert _rows(got) == _rows(responses.load_search_responses(spark, root))
