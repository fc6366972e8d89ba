"""Web archives: writing pages as WARC records and reading them in splits.

Every record is a gzip member of its own, so a reader can start anywhere: a
task scans its byte range for the gzip magic, takes a candidate for a record
only if it decodes to a WARC header, and owns the records that start inside
its range. Pages whose payload repeats another page's are stored as revisits
that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import work_root
from ledgerlens.llm.common import if_small, ship_by_value

ship_by_value(__name__)

MAGIC = b"\x1f\x8b\x08"
#: A gzip member of nothing. It stands between records, where Spark's text
#: writer wants a separator; gzip readers skip it.
EMPTY_MEMBER = MAGIC + bytes(6) + b"\xff\x03" + bytes(9)
READ_BYTES = 1 << 18
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def record(page_id, url, refers_to, digest: str, payload: bytes, date: str) -> bytes:
    """One WARC record. A revisit (``refers_to`` given) keeps the HTTP header,
    which states the length of the payload, and leaves out the payload."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}"]
    lines.append(f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>")
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: quote(m[0]), url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    revisit_bytes: int = 1000, date: str = "2000-01-01T00:00:00Z", level: int = 6,
) -> None:
    """Write one record per row of ``pages`` to archives in the new ``folder``.

    The payload is the html in UTF-8; null is an empty payload. Of the pages
    with one payload of at least ``revisit_bytes`` bytes the one with the
    largest id is a response and the others are revisits of it (rows that
    repeat that id are responses too, and a payload only seen without an id is
    never revisited). Spark commits the files, so a lost task leaves none.
    """
    work_root(pages.sparkSession)
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    stored = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (
        stored.where(F.length("payload") >= revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("digest", "response_id").checkpoint()
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    planned = stored.join(if_small(repeated), "digest", "left").select("page_id", "url", refers.alias("refers_to"), "digest", "payload")

    @F.pandas_udf("binary")
    def member(ids: pd.Series, urls: pd.Series, refers_to: pd.Series, digests: pd.Series, payloads: pd.Series) -> pd.Series:
        def packed(i, u, r, d, p):
            z = zlib.compressobj(level, zlib.DEFLATED, 31)
            return z.compress(record(i or None, u, r or None, d, p, date)) + z.flush()

        return pd.Series([packed(*row) for row in zip(ids, urls, refers_to, digests, payloads)], dtype=object)

    # Ids travel as text, which keeps nulls apart from numbers in pandas.
    ids = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("page_id", "refers_to")]
    members = planned.select(member(ids[0], "url", ids[1], "digest", "payload").cast("string").alias("value"))
    members.write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder)


def parse(content: bytes) -> dict:
    """The fields of one record, its digest taken from the payload itself."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"page:(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": url and re.sub("%([0-9A-F]{2})", lambda m: chr(c) if (c := int(m[1], 16)) < 128 else m[0], url),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


class Window:
    """A file read forwards in pieces, with what lies behind dropped."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        piece = self.file.read(READ_BYTES)
        self.data += piece
        return bool(piece)

    def skip(self, count: int) -> None:
        self.data, self.at = self.data[count:], self.at + count


def member_at(window: Window) -> tuple[bytes, int] | None:
    """Content and packed length of the gzip member where ``window`` stands;
    None if it is not an empty member or a whole WARC record."""
    unpack, content, used = zlib.decompressobj(31), b"", 0
    pieces = []
    while not unpack.eof:
        if used == len(window.data) and not window.more():
            return None
        piece, used = window.data[used:], len(window.data)
        try:
            pieces.append(unpack.decompress(piece))
        except zlib.error:
            return None
        if len(content) < 5:
            content += pieces[-1][:5]
            if not b"WARC/".startswith(content[:5]):
                return None
    return b"".join(pieces), used - len(unpack.unused_data)


def records_from(file, start: int, end: int) -> Iterator[bytes]:
    """The records of ``file`` that start at ``start`` or later and before ``end``."""
    window = Window(file, start)
    while window.at < end:
        found = window.data.find(MAGIC)
        if found < 0:
            window.skip(max(0, len(window.data) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        window.skip(found)
        if window.at >= end:
            return
        member = member_at(window)
        if member and member[0]:
            yield member[0]
        window.skip(member[1] if member else 1)


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 32 << 20, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``: ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and
    ``payload`` (null for revisits, and for all without ``payloads``). Length
    and digest are those of the full payload for revisits too. Executors open
    the files themselves, at any address Arrow's file systems know.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")))
    splits = files.select("path", starts.alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow.fs import FileSystem

        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                store, name = FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for content in records_from(file, start, start + split_bytes):
                        rows.append(parse(content) | ({} if payloads else {"payload": None}))
                        held += len(content) if payloads else 500
                        if held > 16 << 20:
                            yield frame(rows)
                            rows, held = [], 0
                    yield frame(rows)

    def frame(rows: list[dict]) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(", ")], dtype=object)
        return made.astype({"page_id": "Int64", "refers_to": "Int64"})

    wide = splits.repartition(spark.sparkContext.defaultParallelism * 2, F.xxhash64("path", "start"))
    return wide.mapInPandas(read, RECORD_SCHEMA)
