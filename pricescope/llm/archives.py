"""Web archives (WARC): writing captures and assembling them again.

A capture is three records: the request, the response (or a revisit, if an
earlier page had the same payload) and metadata.  The request and the metadata
name the response they belong to in WARC-Concurrent-To, and reading joins the
records through it into one nested row per capture.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.session import ship_package

#: Shorter payloads are written again each time.
LEAST_REVISIT_BYTES = 100
#: Captures per archive file; a file is read as a whole.
CAPTURES_PER_FILE = 2000
READ_BYTES = 4 << 20
#: The end of a record, and of its header.
GAP = "\r\n\r\n"

RECORD = ("record_id string, record_type string, concurrent_to string, target_uri string, date string, content_type string, "
          "payload binary, payload_bytes long, payload_digest string, fields map<string,string>")


def _record(kind: Column | str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the gap that ends it; headers whose value is null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *lines, length), F.lit(GAP), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes ``pages`` (page_id, url, html) to gzipped WARC files in the new folder ``folder``.

    Of the pages with equal payloads of at least LEAST_REVISIT_BYTES, the one
    with the smallest page_id is a response and those with larger ones are
    revisits of it.  Null html is an empty payload.  Pages without a page_id
    are responses.  Every row is a capture of its own, repeated rows too.
    """
    html = F.coalesce("html", F.lit(""))
    given = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), html.alias("html"),
                         F.sha2(html.cast("binary"), 256).alias("digest"))
    first = (given.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"))
    captures = (given.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
                .withColumn("ids", F.array(F.uuid(), F.uuid(), F.uuid())))
    request_id, response_id, metadata_id = (F.concat(F.lit("<urn:uuid:"), F.col("ids")[i], F.lit(">")) for i in range(3))
    common = [("WARC-Target-URI", F.when(F.col("url") != "", F.col("url"))),
              ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    again = F.col("refers_to").isNotNull()
    # What follows the host, without a fragment; spaces would end it.
    path = F.regexp_replace(F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^#]*)", 1), " ", "%20")
    path = F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    request = _record("request", [("WARC-Record-ID", request_id), ("WARC-Concurrent-To", response_id), *common,
                                  ("Content-Type", F.lit("application/http; msgtype=request"))], F.concat(F.lit("GET "), path, F.lit(f" HTTP/1.1{GAP}")))
    head = F.lit(f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{GAP}")
    response = _record(
        F.when(again, "revisit").otherwise("response"),
        [("WARC-Record-ID", response_id), *common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
         ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         ("Content-Type", F.lit("application/http; msgtype=response"))], F.concat(head, F.when(again, "").otherwise(F.col("html"))))
    fields = F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), F.col(value).cast("string")) for name, value in
                                   (("page-id", "page_id"), ("refers-to-page", "refers_to"), ("payload-bytes", "size"))])
    metadata = _record("metadata", [("WARC-Record-ID", metadata_id), ("WARC-Concurrent-To", response_id), *common,
                                    ("Content-Type", F.lit("application/warc-fields"))], fields)
    records = captures.withColumn("size", F.octet_length("html")).select(F.concat_ws(GAP, request, response, metadata).alias("value"))
    (records.write.option("lineSep", GAP).option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(folder))


def parse_records(content: bytes) -> Iterator[dict]:
    """The records of an archive, one after the other by their stated lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        headers = {name.lower(): value for name, _, value in
                   (line.partition(": ") for line in content[at:end].decode("utf-8", "replace").split("\r\n")[1:])}
        block = content[end + 4:end + 4 + int(headers["content-length"])]
        at = end + 4 + len(block) + 4
        kind, payload = headers.get("content-type", ""), block
        if kind.startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        fields = [line.partition(": ")[::2] for line in block.decode("utf-8", "replace").split("\r\n")] if kind == "application/warc-fields" else []
        digest = hashlib.sha256(payload).hexdigest()
        if headers["warc-type"] == "revisit":
            digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
        yield {"record_id": headers["warc-record-id"], "record_type": headers["warc-type"], "concurrent_to": headers.get("warc-concurrent-to"),
               "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"), "content_type": kind, "payload": payload,
               "payload_bytes": len(payload), "payload_digest": digest, "fields": [f for f in fields if f[0]]}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``, plain or gzipped: one row each, as in RECORD."""
    ship_package(spark)
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string())}
    names = [c.split()[0] for c in RECORD.split(", ")]
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    rows.append(record)
                    held += record["payload_bytes"]
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.text(folder, wholetext=True).select(F.col("value").cast("binary").alias("content"))
    return files.mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per response or revisit: (capture_id, target_uri, date, response, request, metadata).

    ``request`` and ``metadata`` are the records that name the response in
    WARC-Concurrent-To, or null if there is none.
    """
    def other(kind: str) -> DataFrame:
        return records.where(F.col("record_type") == kind).select(
            F.col("concurrent_to").alias("capture_id"), F.struct("record_id", "content_type", "payload", "fields").alias(kind))

    response = F.struct("record_type", "content_type", "payload", "payload_bytes", "payload_digest").alias("response")
    captured = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("record_id").alias("capture_id"), "target_uri", "date", response)
    return captured.join(other("request"), "capture_id", "left").join(other("metadata"), "capture_id", "left")
