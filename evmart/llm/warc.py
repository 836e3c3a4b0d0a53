"""Write web pages as WARC archives, and read archives back.

Payloads are sent in chunked transfer framing. Records longer than a segment
go on in continuation records. Reading groups the continuations by the record
they belong to, puts them in order, verifies the total length and takes the
framing off.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmart.llm.common import text_slices
from evmart.session import stored

END = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 8192
SEGMENT = "id string, type string, page_id string, uri string, refers_to string, digest string, number int, total long, block binary"


def record_id(row: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, row)}>"


def chunked(payload: bytes) -> bytes:
    parts = (payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK))
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0" + END


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked transfer; chunk extensions and trailers are passed over."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2 : end + 2 + size])
        if framed[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is longer or shorter than it says")
        at = end + 4 + size


def records(row: str, page_id: object, url: str | None, payload: bytes, digest: str, first: str | None, segment: int) -> Iterator[bytes]:
    """The WARC records of a page, without the two line ends after each.

    ``row`` names the page's record, and ``first`` that of the page with the same payload, if it isn't this one.
    """
    own, block = record_id(row), HTTP if first is not None else HTTP + chunked(payload)
    fields = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}"}
    if page_id is not None:
        fields["WARC-Page-ID"] = page_id
    if url:
        fields["WARC-Target-URI"] = re.sub(r"\s", "%20", url)
    if first is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(first)}
    pieces = [block[i : i + segment] for i in range(0, len(block), segment)]
    for number, piece in enumerate(pieces, 1):
        head = {"WARC-Type": "revisit" if first is not None else "response", "WARC-Record-ID": own} | fields
        if number > 1:
            head = {"WARC-Type": "continuation", "WARC-Record-ID": record_id(f"{row}/{number}"), "WARC-Segment-Origin-ID": own}
        if len(pieces) > 1:
            head["WARC-Segment-Number"] = number
        if number == len(pieces) > 1:
            head["WARC-Segment-Total-Length"] = len(block)
        head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(piece)}
        yield "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items())]).encode() + END + piece


def write_archives(pages: DataFrame, path: str, least_revisit: int = 100, segment: int = 32_768, per_file: int = 2000) -> None:
    """Write every page to gzipped WARC files of at most ``per_file`` records under the new folder ``path``.

    ``pages`` needs page_id, url and html; other columns are not read. A null
    html is an empty payload. Of equal payloads of at least ``least_revisit``
    bytes the one with the smallest page_id (null last) is written; the others
    become revisit records that refer to it. Repeated rows are pages of their
    own, each with its record. An empty table gives no archive.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    # Rows are told apart by their place among those with the same id and payload.
    same = pages.groupBy("page_id", "digest").count()
    repeated = stored(same.where("count > 1").select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest")))
    again = pages["page_id"].eqNullSafe(repeated["_id"]) & (pages["digest"] == repeated["_digest"])
    copies = pages.join(repeated, again, "left_semi").select("*", F.monotonically_increasing_id().alias("copy"))
    pages = pages.join(repeated, again, "left_anti").withColumn("copy", F.lit(-1).cast("long"))
    if not repeated.isEmpty():
        pages = pages.unionByName(stored(copies))
    row = F.concat_ws("/", F.coalesce(F.col("page_id").cast("string"), F.lit("null")), F.when(F.col("page_id").isNull() | (F.col("copy") >= 0), F.concat("digest", F.lit("/"), "copy")))
    pages = pages.withColumn("row", row)
    long = pages.where(F.octet_length("payload") >= least_revisit).select("page_id", "row", "digest")
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "row"))["row"]
    groups = stored(long.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = stored(long.join(groups, "digest").where("row != first").select("row", "first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "payload"):
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            made = [record for row in rows for record in records(*row, segment)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    made = pages.join(revisits, "row", "left").select("row", "page_id", "url", "payload", "digest", "first").mapInArrow(write, "record binary")
    lines = made.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def parse(archive: bytes) -> Iterator[tuple]:
    """The records of an archive, as ``SEGMENT`` says."""
    at = 0
    while at < len(archive):
        end = archive.index(END, at)
        lines = archive[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {k.lower(): v.strip() for k, v in (line.split(":", 1) for line in lines[1:])}
        size = int(head["content-length"])
        block, at = archive[end + 4 : end + 4 + size], end + 8 + size
        total = head.get("warc-segment-total-length")
        yield (
            head.get("warc-segment-origin-id", head["warc-record-id"]), head["warc-type"], head.get("warc-page-id"), head.get("warc-target-uri"),
            head.get("warc-refers-to"), head.get("warc-payload-digest"), int(head.get("warc-segment-number", 0)), int(total) if total else None, block,
        )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records under ``path``: id, type, page_id (text), uri, refers_to, digest and payload.

    Segmented records are put together from their continuations, wherever
    these lie. One whose segments don't add up to the stated length stops the
    job. Revisit records have an empty payload.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [*[pa.string()] * 6, pa.int32(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in SEGMENT.split(", ")]
        for batch in batches:
            for content in batch.column("content"):
                found = list(parse(gzip.decompress(content.as_py())))
                for i in range(0, len(found), 500):
                    columns = zip(*found[i : i + 500], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "block"):
            bodies = [block.split(END, 1)[1] for block in batch.column("block").to_pylist()]
            payloads = [unchunked(body) if body else b"" for body in bodies]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(payloads, pa.binary())], [*batch.schema.names[:-1], "payload"])

    segments = stored(spark.read.format("binaryFile").load(path).select("content").mapInArrow(split, SEGMENT))
    head = ["type", "page_id", "uri", "refers_to", "digest"]
    whole = segments.where("number = 0").select("id", *head, "block")
    parts = segments.where("number > 0").groupBy("id").agg(
        *[F.max(F.when(F.col("number") == 1, F.col(name))).alias(name) for name in head],
        F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["block"]))
    complete = (F.col("total") == F.octet_length("block")) & (F.element_at("parts", -1)["number"] == F.size("parts"))
    parts = parts.withColumn("block", block).withColumn(
        "block", F.when(complete, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "id")).cast("binary"))
    )
    joined = whole.unionByName(parts.select("id", *head, "block"))
    schema = ", ".join(f"{name} string" for name in ["id", *head])
    return joined.mapInArrow(decode, f"{schema}, payload binary")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of all archived pages, ids as text.

    A revisit has the payload of the page that it refers to.
    """
    found = read_archives(spark, path).select(
        "id", "page_id", "type", F.col("refers_to").alias("original"), F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")
    )
    found = stored(found)
    payload = ["payload_bytes", "payload_digest"]
    responses = found.where("type = 'response'")
    originals = responses.select(F.col("id").alias("original"), F.col("page_id").alias("refers_to"), *payload)
    revisits = found.where("type = 'revisit'").drop(*payload).join(originals, "original", "left")
    columns = ["page_id", *payload, F.col("type").alias("record_type"), "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("string")).select(columns).unionByName(revisits.select(columns))
