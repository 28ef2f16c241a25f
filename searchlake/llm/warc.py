"""Writing and reading web archives (WARC), with segmented records and chunked transfer framing."""

from __future__ import annotations

import datetime as dt
import sys

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Two line ends close a record, and the next one opens with its version.
RECORD_END = "\r\n\r\n"
NEXT_RECORD = RECORD_END + "WARC/1."
LINE, BLANK = b"\r\n", b"\r\n\r\n"
CHUNK_BYTES = 8 << 10
SEGMENT_BYTES = 32 << 10
HTTP_RESPONSE = "application/http; msgtype=response"
#: Record ids are URIs: this and the name of the row.
ID_PREFIX = "urn:page:"
#: What a revisit record promises: the payload's digest equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "name string, part_of string, type string, refers_to string, digest string, segment int, origin string, total long, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """Chunked transfer framing: each chunk after its length in hex, and an empty chunk at the end."""
    parts = (payload[i:i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload inside chunked framing; raises ValueError if the framing is broken or cut short."""
    parts, at = [], 0
    while True:
        end = body.index(LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) < size or body[end + 2 + size:end + 4 + size] != LINE:
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def segments(block: bytes, size: int) -> list[bytes]:
    """Cut a block into segments, also inside anything that reads like the start of a record."""
    cuts, mark, at = set(range(size, len(block), size)), NEXT_RECORD.encode(), -1
    while (at := block.find(mark, at + 1)) >= 0:
        cuts.add(at + len(mark) // 2)
    places = [0, *sorted(cuts), len(block)]
    return [block[a:b] for a, b in zip(places, places[1:])]


def record(kind: str, name: str, date: str, block: bytes, **fields: object) -> bytes:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<{ID_PREFIX}{name}>", "WARC-Date": date, **{k.replace("_", "-"): v for k, v in fields.items() if v is not None},
             "Content-Length": len(block)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in named.items()), "\r\n"]).encode() + block


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one response or revisit record per row of name, url, payload (binary), digest and refers_to.

    A row with ``refers_to`` becomes a revisit without payload. Long records continue in further segments.
    Spark's text writer stores the records, so the archive can be in any store that Spark writes to. Each file is one gzip stream.
    Rows may share a name: the segments of each row carry a field of their own (``Segment-Set``) that keeps them apart.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches):
        task, n = TaskContext.get().partitionId(), 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                payload, digest = row["payload"] or b"", f"sha256:{row['digest']}"
                url = "".join(c for c in row["url"] or "" if c.isprintable())
                n += 1
                if row["refers_to"] is not None:
                    head += b"Content-Length: %d\r\n\r\n" % len(payload)
                    out.append(record("revisit", row["name"], date, head, WARC_Target_URI=url, WARC_Refers_To=f"<{ID_PREFIX}{row['refers_to']}>",
                                      WARC_Profile=SAME_PAYLOAD, WARC_Payload_Digest=digest, Content_Type=HTTP_RESPONSE))
                    continue
                block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                parts = segments(block, segment_bytes)
                together = f"{task}-{n}" if len(parts) > 1 else None
                out.append(record("response", row["name"], date, parts[0], WARC_Target_URI=url, WARC_Payload_Digest=digest, Content_Type=HTTP_RESPONSE,
                                  WARC_Segment_Number=1 if together else None, Segment_Set=together))
                for i, part in enumerate(parts[1:], 2):
                    out.append(record("continuation", f"{row['name']}/{i}", date, part, WARC_Segment_Number=i, WARC_Segment_Origin_ID=f"<{ID_PREFIX}{row['name']}>",
                                      Segment_Set=together,
                                      WARC_Segment_Total_Length=len(block) if i == len(parts) else None))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    pages.select("name", "url", "payload", "digest", "refers_to").mapInArrow(build, "record binary") \
        .select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_record(raw: bytes) -> tuple:
    """Header fields and block of one record, as in ``RECORDS``; the block ends where its length says."""
    head, _, rest = raw.partition(BLANK)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}

    def bare(key: str) -> str | None:
        return fields[key].strip("<>").removeprefix(ID_PREFIX) if key in fields else None

    def number(key: str) -> int | None:
        return int(fields[key]) if key in fields else None

    length = number("content-length") or 0
    return (bare("warc-record-id"), fields.get("segment-set"), fields.get("warc-type"), bare("warc-refers-to"), fields.get("warc-payload-digest"), number("warc-segment-number"),
            bare("warc-segment-origin-id"), number("warc-segment-total-length"), rest[:length] if len(rest) >= length else None)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of an archive: name, type, refers_to, digest, payload_bytes, payload (null for revisits).

    Uncompressed files are split at record borders, so a large one is read by many tasks; a gzip file is read by one. Continuation records are
    grouped by their origin, ordered by segment number, and put together if none is missing and the total
    length agrees; chunked framing is then removed. A record that is cut short, or lacks a
    segment, has a null payload and length.
    """
    def parse(batches):
        for batch in batches:
            rows = [parse_record(raw) for raw in batch.column(0).to_pylist() if raw.strip()]
            types = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 9, types)],
                                             names=[f.split()[0] for f in RECORDS.split(", ")])

    lines = spark.read.option("lineSep", NEXT_RECORD).text(path).select(F.col("value").cast("binary"))
    records = lines.mapInArrow(parse, RECORDS).where("type IN ('response', 'revisit', 'continuation')")
    # Short records pass through; only the parts of segmented ones, each of bounded size, are shuffled together.
    whole = records.where("segment IS NULL")
    part = F.struct("segment", "block", "type", "refers_to", "digest", "total")
    joined = (
        records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "name").alias("name"), "part_of")
        .agg(F.array_sort(F.collect_list(part)).alias("parts"))
        .withColumn("block", F.when(
            (F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))),
            F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["block"]))))
        .withColumn("block", F.when(F.octet_length("block") == F.element_at("parts", -1)["total"], F.col("block")))
        .select("name", *[F.get("parts", F.lit(0))[c].alias(c) for c in ("type", "refers_to", "digest")], "block")
    )

    def decode(batches):
        for batch in batches:
            payloads, sizes = [], []
            for kind, block in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist()):
                payload, size = http_payload(block, kind == "revisit")
                payloads.append(payload)
                sizes.append(size)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary())],
                                             names=["name", "type", "refers_to", "digest", "payload_bytes", "payload"])

    both = whole.select("name", "type", "refers_to", "digest", "block").unionByName(joined)
    return both.mapInArrow(decode, "name string, type string, refers_to string, digest string, payload_bytes long, payload binary")


def http_payload(block: bytes | None, revisit: bool) -> tuple[bytes | None, int | None]:
    """Payload and its length; a revisit has the length of the payload that it refers to in its header."""
    if block is None:
        return None, None
    head, _, body = block.partition(BLANK)
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(LINE)[1:])}
    if revisit:
        return None, int(fields[b"content-length"]) if b"content-length" in fields else None
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        try:
            body = unchunked(body)
        except ValueError:
            return None, None
    return body, len(body)


def mark_revisits(pages: DataFrame, least_bytes: int = 100, id_col: str = "page_id", text_col: str = "html", url_col: str = "url") -> DataFrame:
    """Rows for :func:`write_archive`: of equal payloads the smallest id is kept, the others refer to it.

    Payloads below ``least_bytes`` are always kept; a null payload is empty. Rows that repeat an id each get a record; a null id
    gives a record named ``null`` and is referred to by none.
    """
    rows = pages.select(F.coalesce(F.col(id_col).cast("string"), F.lit("null")).alias("name"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8").alias("payload")).withColumn("digest", F.sha2("payload", 256))
    copies = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest") \
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    refers: Column = F.when(F.col("id") != F.col("first"), F.col("first").cast("string"))
    return rows.join(copies, "digest", "left").withColumn("refers_to", refers)
