"""Web archives written and read by Spark, with payloads streamed in chunks.

A page becomes a ``response`` record of a gzipped WARC file, or a ``revisit`` that points
to the record already holding the same payload.  A payload larger than a chunk continues
in further records (WARC segmentation), so neither side holds a large record as one piece.
Reading yields a table with a row for each record and chunk number, each with the length
and SHA-256 of the payload so far: the last chunk's are those of the whole payload.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidal.session import run_dir

CHUNK_CHARS = 1 << 20
REVISIT_BYTES = 100
# Between a header and its block, and after each record.
BREAK = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_originals(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``digest``, ``length`` and ``original`` to pages with an ``id`` and a ``payload``.

    ``original`` is the smallest id with an equal payload; it is null for that id itself,
    for payloads shorter than ``least_bytes`` and for null ids.  The payloads are joined by
    id, not by digest, so one that a third of all pages share is spread like any other.
    """
    sized = pages.withColumns({"digest": F.sha2(F.col("payload").cast("binary"), 256),
                               "length": F.octet_length("payload").cast("long")})
    keys = sized.where(F.col("length") >= least_bytes).select("id", "digest")
    firsts = (keys.groupBy("digest").agg(F.min("id").alias("original"), F.max("id").alias("last"))
              .where("original < last").drop("last"))
    copies = keys.join(firsts, "digest").where("id > original").distinct()
    return sized.join(copies, ["id", "digest"], "left")


def urn(record_id: Column) -> Column:
    """``<urn:record:ID>``; records without an id get ``none``."""
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">"))


def lines(*parts: Column) -> Column:
    """Header lines; null ones are left out."""
    return F.concat_ws("\r\n", *parts)


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url",
                   payload: str = "html", chunk_chars: int = CHUNK_CHARS) -> None:
    """Write each row of ``pages`` as a WARC record to gzipped files below ``path``.

    A null payload is an empty one.  Repeated rows become records that share an id.  Spark's text writer puts the blank line that ends a
    WARC header, and every record, after each piece.
    """
    named = pages.select(F.col(record_id).alias("id"), F.col(url).alias("url"),
                         F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    # Cut once, so that a chunk's row carries its own part and not the whole payload.
    parts = F.when(F.col("original").isNotNull(), F.array(F.lit(""))).when(
        F.length("payload") <= chunk_chars, F.array("payload")).otherwise(
        F.regexp_extract_all("payload", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
    rows = with_originals(named).withColumn("parts", parts).select(
        urn(F.col("id")).alias("id"), "url", "digest", "length", "original", F.size("parts").alias("chunks"),
        F.posexplode("parts").alias("number", "part"))

    http = lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                 F.concat(F.lit("Content-Length: "), F.col("length")))
    revisit = F.col("original").isNotNull()

    def pieces(number: Column, part: Column) -> Column:
        """The pieces of one chunk's record: its header, for the first the HTTP header, and content."""
        first = number == 1
        block = F.octet_length(part) + F.when(first, F.octet_length(http) + len(BREAK)).otherwise(0)
        segmented = F.col("chunks") > 1
        header = lines(
            F.lit("WARC/1.1"),
            F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
            F.concat(F.lit("WARC-Record-ID: "), F.when(first, F.col("id")).otherwise(
                F.concat(F.expr("substring(id, 1, length(id) - 1)"), F.lit(":"), number, F.lit(">")))),
            F.when(first, F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20"))),
            F.when(first, F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"))),
            F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn(F.col("original")))),
            F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
            F.when(segmented, F.concat(F.lit("WARC-Segment-Number: "), number)),
            F.when(segmented & ~first, F.concat(F.lit("WARC-Segment-Origin-ID: "), F.col("id"))),
            F.lit("Content-Type: application/http; msgtype=response"),
            F.concat(F.lit("Content-Length: "), block))
        return F.when(first, F.array(header, http, part)).otherwise(F.array(header, part))

    (rows.select(F.explode(pieces(F.col("number") + 1, F.col("part"))).alias("value"))
     .write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(path))


def parse_header(header: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class RecordReader:
    """Turns the pieces between blank lines back into chunk rows, in one pass.

    A payload may hold blank lines itself: the header's ``Content-Length`` tells where
    its block ends.  Only the running hash is kept between pieces.
    """

    def __init__(self) -> None:
        self.left = 0
        self.in_http = False
        self.record: dict = {}

    def feed(self, piece: bytes) -> Iterator[dict]:
        if self.left <= 0:
            if piece.strip():
                self.start(parse_header(piece.lstrip()))
            return
        if self.in_http:
            self.in_http = False
            self.left -= len(piece) + len(BREAK)
            if self.record["record_type"] == "revisit":
                self.record["payload_bytes"] = int(parse_header(piece).get("content-length", 0))
            if self.left <= 0:
                yield self.chunk(b"")
            return
        data = (piece + BREAK)[:self.left]
        self.left -= len(data)
        yield self.chunk(data)

    def finish(self) -> None:
        """Raise an error if the record before has another digest than its header promises."""
        if self.record and self.record["record_type"] != "revisit" and self.hash.hexdigest() != self.record["digest"]:
            raise ValueError(f"damaged record {self.record['record_id']}: its payload does not match its digest")

    def start(self, fields: dict[str, str]) -> None:
        self.left = int(fields["content-length"])
        if fields["warc-type"] == "continuation":
            return
        self.finish()
        self.in_http = True
        self.hash = hashlib.sha256()
        self.record = {
            "record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "chunk": -1, "payload_bytes": 0}

    def chunk(self, data: bytes) -> dict:
        self.record["chunk"] += 1
        if self.record["record_type"] != "revisit":
            self.hash.update(data)
            self.record["payload_bytes"] += len(data)
        own = self.record["digest"] if self.record["record_type"] == "revisit" else self.hash.hexdigest()
        return self.record | {"data": data, "payload_digest": own, "whole": own == self.record["digest"]}


CHUNK_SCHEMA = ("record_id string, chunk int, record_type string, url string, refers_to string, data binary, "
                "payload_bytes long, payload_digest string, whole boolean")
CHUNK_COLUMNS = [field.split()[0] for field in CHUNK_SCHEMA.split(", ")]


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives below ``path``, as :func:`write_archives` wrote them.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to this chunk; ``whole``
    says that the digest is the one the record's header promises; a record that ends with
    another one raises an error.  A revisit has one empty
    chunk with the figures of the payload it refers to.  Gzipped files are read by one task
    from start to end, which keeps the pieces in order.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = RecordReader()
        for batch in batches:
            found = [row for piece in batch["value"] for row in reader.feed(piece)]
            yield pd.DataFrame(found, columns=CHUNK_COLUMNS)
        reader.finish()

    pieces = spark.read.option("lineSep", BREAK.decode()).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInPandas(parse, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all crawled pages, read the archives back, and report each page's record.

    The figures come from the last chunk of each record, so they confirm that payloads
    survived the round trip.
    """
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    number = lambda urn_column: F.regexp_extract(urn_column, r"<urn:record:(-?\d+)>", 1).try_cast("long")
    return read_chunks(spark, path).where("whole").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
