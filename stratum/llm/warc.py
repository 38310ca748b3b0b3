"""WARC archives of web pages: written with revisit records for repeated payloads, read back whole.

Writing: a page is a `response` record that holds an HTTP message, unless another page with a
larger id has the same payload of at least REVISIT_BYTES; then it is a `revisit` record that names
that page's record and has no payload. Bodies longer than CHUNK_BYTES use chunked transfer
framing, and a record block longer than SEGMENT_BYTES is split into segments.

Reading: continuation records are grouped by the identifier of the record they continue, put in
order by segment number and checked against the stated total length; then the transfer framing is
taken off. A record with a missing or short segment has complete = false and no payload.

Null pages have an empty payload. Every task attempt writes files of its own name, and only files
named in the results of finished tasks are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import spans
from stratum.session import new_work_dir

REVISIT_BYTES = 1000
CHUNK_BYTES = 16 << 10
SEGMENT_BYTES = 64 << 10
FILE_BYTES = 256 << 20
DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    """One compressed WARC record. Line ends in a value become spaces."""
    lines = {"WARC-Type": kind, "WARC-Date": DATE, **fields, "Content-Length": len(block)}
    head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in lines.items())
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def http_message(payload: bytes, chunk: int = CHUNK_BYTES) -> bytes:
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk:
        return head + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    parts = (payload[i:i + chunk] for i in range(0, len(payload), chunk))
    return head + b"Transfer-Encoding: chunked\r\n\r\n" + b"".join(
        b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    own = record_id(page_id)
    fields = {"WARC-Record-ID": own, "WARC-Target-URI": url or "urn:unknown", "X-Page-ID": page_id,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield record("revisit", fields | {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": PROFILE},
                     b"HTTP/1.1 200 OK\r\n\r\n")
        return
    block = http_message(payload)
    if len(block) <= segment:
        yield record("response", fields, block)
        return
    count = -(-len(block) // segment)
    for k in range(count):
        more = {"WARC-Segment-Number": k + 1}
        if k:
            more |= {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{own}:{k}')}>",
                     "WARC-Segment-Origin-ID": own}
        if k == count - 1:
            more["WARC-Segment-Total-Length"] = len(block)
        yield record("continuation" if k else "response", (fields if k == 0 else {}) | more,
                     block[k * segment:(k + 1) * segment])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html as archives in a folder that all executors share; one row per file."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    same = rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    refers_to = F.when(F.col("page_id") != F.col("kept"), F.col("kept"))
    rows = rows.join(same, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{path}/archives", recursive=True)
        sink, name, held = None, "", 0
        for block in spans.blocks(batches, "payload"):
            for page in zip(*(block[x].to_pylist() for x in ("page_id", "url", "payload", "refers_to")), strict=True):
                if sink is None:
                    name, held = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    sink = store.open_output_stream(f"{path}/{name}", compression=None)
                for data in page_records(*page):
                    held += sink.write(data)
                if held >= FILE_BYTES:
                    sink.close()
                    sink = None
                    yield pa.RecordBatch.from_pydict({"file": [name]})
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [name]})

    rows.mapInArrow(write, "file string").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def parse(source: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an open archive."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, source.read(int(fields["content-length"]))


def body(message: bytes) -> bytes | None:
    """Body of an HTTP message without its transfer framing; None if the framing is broken."""
    head, _, rest = message.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return rest
    out, at = [], 0
    while True:
        end = rest.find(b"\r\n", at)
        try:
            size = int(rest[at:end].partition(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size == 0:
            return b"".join(out)
        if size < 0 or rest[end + 2 + size:end + 4 + size] != b"\r\n":
            return None
        out.append(rest[end + 2:end + 2 + size])
        at = end + 4 + size


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per archived record: record_id, record_type, fields, complete and payload."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        kind = pa.map_(pa.string(), pa.string())

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([list(x.items()) for x, _ in rows], kind),
                                               pa.array([x for _, x in rows], pa.binary())], ["fields", "block"])

        for name in (name for given in batches for name in given["file"].to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, \
                    (gzip.open(raw) if name.endswith(".gz") else raw) as source:
                for fields, block in parse(io.BufferedReader(source) if not name.endswith(".gz") else source):
                    rows.append((fields, block))
                    held += len(block) + 500
                    if held >= spans.BLOCK_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
            yield batch(rows)

    def unframe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.blocks(batches, "block"):
            bodies = [None if x is None else body(x) for x in part["block"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["record_id"], part["fields"], pa.array(bodies, pa.binary())],
                                             ["record_id", "fields", "payload"])

    def field(name: str):
        return F.col("fields")[name]

    n_files = max(files.count(), 1)
    records = files.repartition(n_files).mapInArrow(read, "fields map<string,string>, block binary")
    whole = records.where(field("warc-segment-number").isNull()).select(
        field("warc-record-id").alias("record_id"), "fields", "block")
    number = field("warc-segment-number").cast("int")
    total = field("warc-segment-total-length").cast("long")
    # one group holds the segments of one record
    parts = F.array_sort(F.collect_list(F.struct(number.alias("number"), "block")))
    joined = records.where(number.isNotNull()).groupBy(
        F.coalesce(field("warc-segment-origin-id"), field("warc-record-id")).alias("record_id")).agg(
        F.max_by("fields", -number).alias("fields"), F.max(total).alias("total"), F.max(number).alias("last"),
        parts.alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda x, part: F.concat(x, part["block"]))
    joined = joined.select("record_id", "fields", "total", "last", F.size("parts").alias("n"), block.alias("block"))
    right = (F.col("n") == F.col("last")) & (F.octet_length("block") == F.col("total"))
    joined = joined.select("record_id", "fields", F.when(right, F.col("block")).alias("block"))
    out = whole.unionByName(joined).mapInArrow(unframe, "record_id string, fields map<string,string>, payload binary")
    return out.select("record_id", field("warc-type").alias("record_type"), "fields",
                      F.col("payload").isNotNull().alias("complete"), "payload")


def archived_pages(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's payload from its record or, for a
    revisit, from the record it refers to."""
    folder = folder or new_work_dir(spark, "archives")
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    records = read_archives(write_archives(pages, folder), folder)
    records.select("record_id", "record_type", F.col("fields")["x-page-id"].cast("long").alias("page_id"),
                   F.col("fields")["warc-refers-to"].alias("target"),
                   F.octet_length("payload").cast("long").alias("payload_bytes"),
                   F.sha1("payload").alias("payload_digest")).write.parquet(f"{folder}/records")
    found = spark.read.parquet(f"{folder}/records")
    own = found.where("record_type = 'response'")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = found.where("record_type = 'revisit'").select("page_id", "record_type", F.col("target").alias("record_id"))
    targets = own.select("record_id", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    return own.withColumn("refers_to", F.lit(None).cast("long")).select(columns).unionByName(
        revisits.join(targets, "record_id", "left").select(columns))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages),
grouped AS (SELECT *, octet_length(payload) AS payload_bytes, max(page_id) OVER (PARTITION BY payload) AS kept FROM payloads)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id <> kept THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 1000 AND page_id <> kept THEN kept END AS refers_to
FROM grouped
"""
