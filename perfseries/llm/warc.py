"""Web archives: write captures as WARC/1.1 records, read them back, join them up.

A capture is three records. The request and the metadata record name the
response (or revisit) in WARC-Concurrent-To, which is how they find each other
again after reading.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perfseries.llm.storage import without_repeats, written
from perfseries.session import new_work_dir
from perfseries.sources.tables import read_table

CRLF = "\r\n"
#: Smaller payloads are always stored whole.
SMALLEST_REVISIT = 100
RECORD_SCHEMA = ("type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string, "
                 "declared_digest string, payload_digest string, payload_bytes bigint, block binary")


def _record_id(kind: str, key: Column) -> Column:
    h = F.md5(F.concat(F.lit(kind), key))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    lines = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 12_000) -> None:
    """Write each row of `page_id, url, html` as a request, a response or revisit, and a metadata record.

    Null html is an empty payload. Of equal payloads of at least 100 bytes the
    smallest page_id is a response and the others refer to it. Rows equal in all
    three columns are one capture. `records_per_file` bounds the files, since a
    reader takes each one whole.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    rows = without_repeats(rows, ["page_id", "url", "digest"])
    firsts = (rows.where(F.octet_length("payload") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("first.page_id").alias("first_id"), F.col("first.url").alias("first_url")))

    def key(page_id: str, url: str) -> Column:
        return F.to_json(F.array(F.col(page_id).cast("string"), F.col(url), F.col("digest")))

    joined = rows.join(firsts, "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    this, date = _record_id("response", key("page_id", "url")), ("WARC-Date", F.lit(captured_at))
    uri = ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                    F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    path_part = F.regexp_replace(F.coalesce(uri[1], F.lit("/")), r"^\w+://[^/?#]*", "")
    host_part = F.regexp_extract(F.coalesce(uri[1], F.lit("")), r"^\w+://([^/?#]*)", 1)
    records = [
        _record(F.when(revisit, "revisit").otherwise("response"), [
            ("WARC-Record-ID", this), date, uri, ("Content-Type", F.lit("application/http; msgtype=response")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", key("first_id", "first_url")))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))], http),
        _record(F.lit("request"), [
            ("WARC-Record-ID", _record_id("request", key("page_id", "url"))), date, uri,
            ("Content-Type", F.lit("application/http; msgtype=request")), ("WARC-Concurrent-To", this)],
            F.concat(F.lit("GET "), path_part, F.lit(" HTTP/1.1\r\nHost: "), host_part, F.lit(CRLF * 2))),
        _record(F.lit("metadata"), [
            ("WARC-Record-ID", _record_id("metadata", key("page_id", "url"))), date, uri,
            ("Content-Type", F.lit("application/json")), ("WARC-Concurrent-To", this)],
            F.to_json(F.struct("page_id", "url"))),
    ]
    (joined.select(F.explode(F.array(*records)).alias("value")).write.option("lineSep", CRLF * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped, each cut by its Content-Length."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        fields, concurrent = {}, []
        for line in data[at:end].decode("utf-8", "replace").split(CRLF)[1:]:
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":  # the one field that may be repeated
                concurrent.append(value.strip())
        start = end + 4
        stop = start + int(fields.get("content-length") or 0)
        block = data[start:stop]
        http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if http else block
        yield {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
               "concurrent_to": concurrent, "refers_to": fields.get("warc-refers-to"),
               "target_uri": fields.get("warc-target-uri"), "declared_digest": fields.get("warc-payload-digest"),
               "payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload), "block": block}
        at = data.find(b"WARC/", stop)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder (see `RECORD_SCHEMA`)."""
    names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "block": pa.binary(), "concurrent_to": pa.list_(pa.string())}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: `capture_id, response, requests, metadata`, the last two being arrays.

    A request or metadata record belongs to the response or revisit that it names
    in WARC-Concurrent-To, or that names it there; some writers do one, some the
    other. Of several, the smallest id counts. Parts that are missing are null, so
    requests without a response are still a row, shared with the metadata records
    that name the same missing one. Records without any id go by their payload's digest.
    `records` is read several times and best a written table.
    """
    main = F.col("type").isin("response", "revisit")
    responses, parts = records.where(main), records.where(F.col("type").isin("request", "metadata"))
    ids = responses.select(F.col("record_id").alias("capture_id")).distinct()
    named = parts.select("record_id", F.explode("concurrent_to").alias("capture_id")).join(ids, "capture_id", "left_semi")
    naming = responses.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture_id"))
    links = named.unionByName(naming).groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    row = F.struct(*records.columns)

    def of(kind: str) -> Column:
        found = F.array_sort(F.collect_list(F.when(F.col("type") == kind, row)))
        return F.when(F.size(found) > 0, found)

    home = F.coalesce("capture_id", F.array_min("concurrent_to"), "record_id", "payload_digest")
    others = (parts.join(links, "record_id", "left").withColumn("capture_id", home).groupBy("capture_id")
              .agg(of("request").alias("requests"), of("metadata").alias("metadata")))
    return responses.select(F.col("record_id").alias("capture_id"), row.alias("response")).join(others, "capture_id", "full")


def archived_pages(spark, root: str) -> DataFrame:
    """Every page after a trip through archives: `page_id, payload_bytes, payload_digest, record_type, refers_to`.

    Length and digest are taken from the payload that was read back; a revisit
    takes them from the response that it refers to.
    """
    path = new_work_dir(spark, "archives") + "/warc"
    write_archives(read_table(spark, root, "pages"), path)
    # Written once without the payloads, of which only length and digest are needed.
    records = written(read_archives(spark, path).withColumn("block", F.when(F.col("type") == "metadata", F.col("block"))), "records")
    captures = written(assemble_captures(records).select(
        "capture_id", F.get_json_object(F.get("metadata", 0)["block"].cast("string"), "$.page_id").cast("long").alias("page_id"),
        *[F.col(f"response.{c}").alias(c) for c in ("type", "refers_to", "payload_digest", "payload_bytes")]), "captures")
    firsts = captures.where("type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("first_id"),
        F.col("payload_digest").alias("first_digest"), F.col("payload_bytes").alias("first_bytes"))
    return captures.join(firsts, "refers_to", "left").select(
        "page_id", F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("first_digest", "payload_digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("first_id").alias("refers_to"))


#: `archived_pages` over a view `pages`, stated in SQL.
ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS t FROM pages),
     q AS (SELECT page_id, strlen(t) AS payload_bytes, sha256(t) AS payload_digest, min(page_id) OVER (PARTITION BY t) AS f FROM p)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> f THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> f THEN f END AS refers_to
FROM q
"""
