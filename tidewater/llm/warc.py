"""Web pages written to WARC archives and read back as a chunked record table.

``write`` makes one WARC/1.1 record per page.  Of the pages with the same
payload (of ``min_revisit_bytes`` or more) the one with the largest id is
stored as a ``response``; the others become ``revisit`` records that refer to
it and carry no payload.  A payload longer than ``chunk_chars`` is stored as
the standard's segments: a first record and ``continuation`` records, each a
row of its own, so that neither side ever builds the whole record.  The
archives are gzip files written by Spark's text writer (every record ends in a
line break), so they can go to any storage that Spark writes to.

``read`` streams the archives that ``write`` made, record by record, into a table
of chunks: record id, chunk number, data, and the bytes and SHA-1 of the payload
up to there.  Only one segment, one chunk and the running digest are held in
memory.

A null payload counts as empty.  A null id makes a record of its own that
nothing refers to.  Rows that repeat an id are records of their own.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import small_batches
from tidewater.operators.joins import measured_size

CHUNK_CHARS = 1 << 20
MARK = b"WARC/1.1\r\n"  # begins every record
BROADCAST_BYTES = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"


def assign_types(pages: DataFrame, page_id: str, url: str, payload: str, min_revisit_bytes: int) -> DataFrame:
    """Columns id, url, payload, bytes, digest and refers_to (null for a
    ``response``)."""
    rows = pages.select(
        F.col(page_id).cast("long").alias("id"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload")
    ).withColumns({"bytes": F.octet_length("payload").cast("long"), "digest": F.sha1(F.col("payload").cast("binary"))})
    repeated = (
        rows.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest", "bytes")
        .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and original is not null")
        .drop("n")
    )
    if measured_size(repeated)[1] <= BROADCAST_BYTES:
        repeated = F.broadcast(repeated)
    refers_to = F.when(F.col("original") != F.col("id"), F.col("original"))
    return rows.join(repeated, ["digest", "bytes"], "left").withColumn("refers_to", refers_to).drop("original")


def _record(kind: str, fields: dict[str, object], block: str) -> str:
    """A record without its last line break, which the text writer adds."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r"


def records(row: dict, date: str, chunk_chars: int) -> Iterator[str]:
    """The WARC records of one page: one, or its segments."""
    own = f"<{_ID}{'' if row['id'] is None else row['id']}>"
    payload, size = row["payload"], row["bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    common = {
        "WARC-Record-ID": own,
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or f"{_ID}{row['id']}", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
    }
    if row["refers_to"] is not None:
        refers = {"WARC-Refers-To": f"<{_ID}{row['refers_to']}>", "WARC-Profile": _PROFILE}
        yield _record("revisit", {**common, **refers, "Content-Type": "application/http; msgtype=response"}, http)
        return
    several = len(payload) > chunk_chars
    first = {**common, "WARC-Segment-Number": 1 if several else None, "Content-Type": "application/http; msgtype=response"}
    yield _record("response", first, http + payload[:chunk_chars])
    for number, at in enumerate(range(chunk_chars, len(payload), chunk_chars), start=2):
        last = at + chunk_chars >= len(payload)
        fields = {"WARC-Record-ID": f"<{_ID}{row['id']}:{number}>", "WARC-Date": date, "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number}
        yield _record("continuation", {**fields, "WARC-Segment-Total-Length": size + len(http) if last else None}, payload[at : at + chunk_chars])


def write(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 1000,
    chunk_chars: int = CHUNK_CHARS,
) -> None:
    """Write ``pages`` as gzipped WARC files to the new folder ``path``."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    typed = assign_types(pages, page_id, url, payload, min_revisit_bytes)
    names = typed.columns

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, names.index("payload")):
            held, chars = [], 0
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}
                for record in records(row, date, chunk_chars):
                    held.append(record)
                    chars += len(record)
                    if chars >= 4 * chunk_chars:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])
                        held, chars = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], names=["value"])

    typed.mapInArrow(render, "value string").write.option("lineSep", "\n").option("compression", "gzip").text(path)


CHUNK_FIELDS = {
    "record_id": pa.int64(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "chunk": pa.int32(),
    "is_last": pa.bool_(),
    "data": pa.binary(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "intact": pa.bool_(),
}
CHUNK_SCHEMA = (
    "record_id bigint, record_type string, refers_to bigint, chunk int, is_last boolean, data binary, "
    "payload_bytes bigint, payload_digest string, intact boolean"
)


def _page(value: str | None) -> int | None:
    digits = (value or "").strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode().split("\r\n"))
    return {name.lower(): value for name, _, value in pairs}


class ArchiveReader:
    """Turns WARC files into chunk rows.  It takes them in the parts between two
    ``MARK``s, in order; a part is a record unless a block has a mark inside."""

    def __init__(self, chunk_bytes: int, payloads: bool):
        self.chunk_bytes, self.payloads = chunk_bytes, payloads
        self.left = 0  # bytes of the block still to come
        self.page: dict[str, str] = {}
        self.rows: list[tuple] = []

    def part(self, part: bytes) -> None:
        if self.left > 0:
            self._block((part + MARK)[: self.left])
        elif part.startswith(b"WARC-"):
            head, _, rest = part.partition(b"\r\n\r\n")
            self._begin(_fields(head))
            self._block((rest + MARK)[: self.left])

    def _begin(self, fields: dict[str, str]) -> None:
        self.left = int(fields["content-length"])
        if fields["warc-type"] != "continuation":
            self.page, self.http, self.http_head = fields, None, b""
            self.bytes, self.digest, self.chunk, self.held, self.size = 0, hashlib.sha1(), 0, [], 0
        self.more = "warc-segment-number" in fields and "warc-segment-total-length" not in fields

    def _block(self, data: bytes) -> None:
        self.left -= len(data)
        if self.http is None:
            head, end, data = (self.http_head + data).partition(b"\r\n\r\n")
            self.http_head = head
            if end:
                self.http = _fields(head.partition(b"\r\n")[2])
        self.bytes += len(data)
        self.digest.update(data)
        if self.payloads:
            self.held.append(data)
            self.size += len(data)
        done = self.left == 0 and not self.more
        if done or self.size >= self.chunk_bytes:
            self._emit(done)

    def _emit(self, last: bool) -> None:
        kind, claimed = self.page["warc-type"], base64.b32decode(self.page["warc-payload-digest"].removeprefix("sha1:")).hex()
        size, digest = self.bytes, self.digest.hexdigest()
        if kind == "revisit":
            size, digest = int(self.http["content-length"]), claimed
        data = b"".join(self.held) if self.payloads and kind != "revisit" else None
        intact = (digest == claimed and size == int(self.http["content-length"])) if last else None
        self.rows.append((_page(self.page["warc-record-id"]), kind, _page(self.page.get("warc-refers-to")), self.chunk, last, data, size, digest, intact))
        self.chunk, self.held, self.size = self.chunk + 1, [], 0

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[] for _ in CHUNK_FIELDS]
        arrays = [pa.array(list(c), kind) for c, kind in zip(columns, CHUNK_FIELDS.values())]
        self.rows = []
        return pa.RecordBatch.from_arrays(arrays, names=list(CHUNK_FIELDS))


def read(spark: SparkSession, path: str, payloads: bool = True, chunk_bytes: int = CHUNK_CHARS) -> DataFrame:
    """The chunk table of the archives in ``path`` (see ``CHUNK_SCHEMA``).

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with
    the chunk; on a record's last chunk they are those of the full payload and
    ``intact`` tells whether they are what its head says.  A revisit has one
    chunk without data and the full payload's figures.  ``payloads=False``
    leaves ``data`` null and gives one row per record."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader(chunk_bytes, payloads)
        for batch in batches:
            for part in batch.column(0).cast(pa.binary()):
                reader.part(part.as_py())
                if len(reader.rows) >= 1000 or reader.rows and payloads and len(reader.rows[-1][5] or b"") >= chunk_bytes:
                    yield reader.take()
        yield reader.take()

    return spark.read.option("lineSep", MARK.decode()).text(path).mapInArrow(parse, CHUNK_SCHEMA)
