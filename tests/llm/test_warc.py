import hashlib
import random

from pyspark.sql import functions as F

from searchlake.llm.queries import archived_pages
from searchlake.llm.warc import NEXT_RECORD, chunked, http_payload, mark_revisits, parse_record, read_archive, segments, unchunked, write_archive

SCHEMA = "page_id long, url string, html string"


def test_chunked_framing_round_trip():
    for payload in (b"", b"a", b"x\r\n0\r\n\r\n" * 5000):
        assert unchunked(chunked(payload, 100)) == payload
    assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nabc", False) == (None, None)


def test_segments_never_hold_a_record_border():
    block = (NEXT_RECORD * 3 + "x" * 50).encode()
    parts = segments(block, 40)
    assert b"".join(parts) == block and not any(NEXT_RECORD.encode() in p for p in parts)


def pages():
    rng = random.Random(3)
    long = "".join(rng.choice("abcé<>\r\n ") for _ in range(90_000))
    tricky = "a" * 90 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "z\r\n\r\n"
    return [(1, "u", long), (2, None, "same " * 30), (3, "v", "same " * 30), (4, "v\r\nX: y", "short"), (5, "v", "short"), (6, "v", None), (7, "v", ""),
            (8, "v", tricky), (9, "v", tricky), (10, "v", long)]


def test_pages_survive_the_archive(spark, scratch_dir):
    table = spark.createDataFrame(pages(), SCHEMA)
    write_archive(mark_revisits(table), f"{scratch_dir}/a", segment_bytes=1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = {r.name: r for r in read_archive(spark, f"{scratch_dir}/a").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(pages())
    for i, _, html in pages():
        payload, r = (html or "").encode(), got[str(i)]
        assert r.payload_bytes == len(payload) and r.digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        assert (r.type, r.refers_to) == {3: ("revisit", "2"), 9: ("revisit", "8"), 10: ("revisit", "1")}.get(i, ("response", None))
        assert r.payload == (None if r.type == "revisit" else payload)


def test_missing_and_short_segments_are_reported(spark, scratch_dir):
    write_archive(mark_revisits(spark.createDataFrame([(1, "u", "x" * 5000), (2, "u", "y" * 5000)], SCHEMA)), f"{scratch_dir}/a", segment_bytes=1000)
    lines = spark.read.option("lineSep", "\r\n\r\nWARC/1.").text(f"{scratch_dir}/a").where(~F.col("value").contains("<urn:page:1/3>"))
    lines.select(F.concat(F.lit("WARC/1."), F.regexp_replace("value", r"^WARC/1\.", ""))).coalesce(1).write.option("lineSep", "\r\n\r\n").text(f"{scratch_dir}/b")
    got = {r.name: (r.payload_bytes, r.payload) for r in read_archive(spark, f"{scratch_dir}/b").collect()}
    assert got == {"1": (None, None), "2": (5000, b"y" * 5000)}
    assert parse_record(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")[-1] is None


def test_archive_job_on_a_table(spark, scratch_dir):
    spark.createDataFrame(pages(), SCHEMA).write.parquet(f"{scratch_dir}/pages.parquet")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, scratch_dir).collect()}
    assert got[9] == (len(pages()[8][2]), "revisit", 8) and got[6] == (0, "response", None) and len(got) == 10


def test_no_pages(spark, scratch_dir):
    write_archive(mark_revisits(spark.createDataFrame([], SCHEMA)), f"{scratch_dir}/a")
    assert read_archive(spark, f"{scratch_dir}/a").count() == 0


def test_records_have_the_required_fields(spark, scratch_dir):
    write_archive(mark_revisits(spark.createDataFrame(pages(), SCHEMA)), f"{scratch_dir}/a", segment_bytes=1000)
    raw = [("WARC/1." + r.value.removeprefix("WARC/1.")) for r in spark.read.option("lineSep", NEXT_RECORD).text(f"{scratch_dir}/a").collect() if r.value.strip()]
    kinds = set()
    for text in raw:
        fields = dict(line.split(": ", 1) for line in text.split("\r\n\r\n")[0].split("\r\n")[1:])
        kinds.add(fields["WARC-Type"])
        assert fields["WARC-Record-ID"].startswith("<urn:") and fields["WARC-Date"].endswith("Z") and int(fields["Content-Length"]) > 0
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
        assert ("Content-Type" in fields) == (fields["WARC-Type"] != "continuation")
    assert kinds == {"response", "revisit", "continuation"}


def test_repeated_and_null_ids_and_clashing_columns(spark, scratch_dir):
    rows = [(1, "u", "x" * 5000, "a"), (1, "u", "y" * 4000, "b"), (1, "u", "x" * 5000, "c"), (None, "u", "z" * 3000, "d"), (2, None, "y" * 4000, "e")]
    table = spark.createDataFrame(rows, SCHEMA + ", name string").withColumns({c: F.lit(1) for c in ("id", "payload", "digest", "first", "n", "refers_to")})
    write_archive(mark_revisits(table), f"{scratch_dir}/a", segment_bytes=1000)
    got = sorted((r.name, r.type, r.payload_bytes, r.refers_to or "", bytes(r.payload or b"")[:1]) for r in read_archive(spark, f"{scratch_dir}/a").collect())
    assert got == [("1", "response", 4000, "", b"y"), ("1", "response", 5000, "", b"x"), ("1", "response", 5000, "", b"x"),
                   ("2", "revisit", 4000, "1", b""), ("null", "response", 3000, "", b"z")]
