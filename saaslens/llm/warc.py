"""WARC archives: write pages as records, and read archives record by record.

Every record is one gzip member. Pages whose payload equals that of an earlier page become revisit
records, which keep the HTTP headers and point to the first page instead of repeating the payload.
Spark's own writer commits the archives, so a lost executor never leaves half a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm.common import settle
from saaslens.session import new_work_path
from saaslens.sources.tables import read_table

REVISIT_MIN_BYTES = 100
RECORDS_PER_FILE = 5_000
_CHUNK = 1 << 16
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# An empty gzip member; its last byte is zero.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)

RECORD = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary, verified boolean")


def _sha256_label(data: bytes) -> str:
    return "sha256:" + hashlib.sha256(data).hexdigest()


def encode_record(page_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record as a gzip member; a page it refers to makes it a revisit without payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        # A target may hold any character, line ends included; the header keeps it in base64 then.
        "WARC-Target-URI": url if url and url.isascii() and url.isprintable() else None,
        "X-Target-URI-Base64": base64.b64encode(url.encode()).decode()
        if url is not None and not (url and url.isascii() and url.isprintable()) else None,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _REVISIT_PROFILE,
        "WARC-Payload-Digest": _sha256_label(payload),
        "WARC-Block-Digest": _sha256_label(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _members(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, decompressed one gzip member at a time in small steps."""
    at, view = 0, memoryview(archive)
    while at < len(view):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            chunk = view[at:at + _CHUNK]
            if not len(chunk):
                raise ValueError("archive ends inside a record")
            parts.append(inflate.decompress(chunk))
            at += len(chunk) - len(inflate.unused_data)
        if record := b"".join(parts):
            yield record


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.decode().strip().lower(): value.decode().strip() for name, _, value in pairs}


def _page(reference: str | None) -> str | None:
    return reference.removeprefix("<urn:page:").removesuffix(">") if reference else None


def decode_record(record: bytes) -> dict:
    """Parse one record; its content length frames the block, and its digests are recomputed."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its content length")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    verified = fields["warc-block-digest"] == _sha256_label(block) and \
        (revisit or fields["warc-payload-digest"] == _sha256_label(payload))
    url = fields.get("warc-target-uri")
    if "x-target-uri-base64" in fields:
        url = base64.b64decode(fields["x-target-uri-base64"]).decode()
    return {"page_id": _page(fields["warc-record-id"]), "url": url, "record_type": fields["warc-type"],
            "refers_to": _page(fields.get("warc-refers-to")), "payload_bytes": int(_headers(http)["content-length"]),
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
            "payload": None if revisit else payload, "verified": verified}


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        members = []
        for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
            member = encode_record(page_id, url, (html or "").encode(), refers_to)
            # The text writer ends every row with the zero byte that is cut off here. A member ends
            # with the high byte of its length; from 16 MiB on that is not zero, and an empty
            # member follows.
            members.append((member if not member[-1] else member + _EMPTY_MEMBER)[:-1])
        yield pd.DataFrame({"member": members})


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = REVISIT_MIN_BYTES) -> None:
    """Write (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    stored and the others revisit it. A null html is an empty payload. Rows without a page id are
    stored as full responses. Rows that repeat an id count each with its own payload; a revisit holds
    the digest of the payload it means. An empty table writes no record.
    """
    keyed = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = keyed.withColumn("digest", F.when(F.octet_length("html") >= min_revisit_bytes, F.sha2("html", 256)))
    digests = settle(keyed.where("page_id is not null and digest is not null").select("page_id", "digest"), "page-digests")
    firsts = (digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
              .where("refers_to < last").drop("last"))
    revisits = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    (keyed.join(revisits, ["page_id", "digest"], "left")
          .select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html",
                  F.col("refers_to").cast("string").alias("refers_to"))
          .mapInPandas(_encode, "member binary").select(F.col("member").cast("string").alias("value"))
          .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive in batch["content"]:
            rows, held = [], 0
            for record in _members(archive):
                rows.append(decode_record(record))
                held += len(record)
                if held > 16_000_000:
                    yield pd.DataFrame(rows)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives of a folder: one row per record, with its payload (null for revisits) and
    whether its digests hold. Damaged framing or compression fails the read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content").mapInPandas(_decode, RECORD))


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and report every record as read back."""
    pages = read_table(spark, data_dir, "pages")
    path = new_work_path(spark, "warc")
    write_warc(pages, path)
    id_type = pages.schema["page_id"].dataType
    return read_warc(spark, path).select(
        F.when(F.col("page_id") != "", F.col("page_id")).cast(id_type).alias("page_id"), "payload_bytes",
        "payload_digest", "record_type", F.col("refers_to").cast(id_type).alias("refers_to"), "verified")
