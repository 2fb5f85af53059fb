"""WARC archives of web pages, and a reader that survives damage.

Every record is compressed by itself (``.warc.zst``), so a reader can start at any of them.
The reader checks each record's structure, length and digest. Where a check fails, it looks
for the next compressed member (gzip or Zstandard) or plain version line that holds a valid
record, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table, stored
from registrar.session import new_folder

#: Smaller payloads are always stored, as a reference would take as much room.
LEAST_SHARED_BYTES = 100
#: An archive is closed once it has so many bytes, since it is read back in one piece.
ARCHIVE_BYTES = 32 << 20
#: A Zstandard frame that readers skip; its one byte of content is the line feed that follows.
SKIPPED_LINE_FEED = b"\x50\x2a\x4d\x18\x01\x00\x00\x00"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
START = re.compile(rb"\x1f\x8b\x08|\x28\xb5\x2f\xfd|WARC/1\.[01]\r\n")
FOUND = "path string, offset long, bytes long, problem string, headers map<string,string>, payload binary"


def record_bytes(key: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One WARC record; ``first`` is the key of the record that holds an equal payload, if any."""
    line = lambda name, value: f"{name}: {value}\r\n".encode()
    block = HTTP_HEAD + (payload if first is None else b"")
    head = [b"WARC/1.1\r\n", line("WARC-Type", "response" if first is None else "revisit"), line("WARC-Record-ID", f"<urn:page:{'' if key is None else key}>")]
    if url:
        head.append(line("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)))
    if first is not None:
        head += [line("WARC-Refers-To", f"<urn:page:{first}>"), line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [line("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"), line("X-Payload-Length", len(payload)),
             line("Content-Type", "application/http; msgtype=response"), line("Content-Length", len(block)), b"\r\n"]
    return b"".join([*head, block, b"\r\n\r\n"])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per row of ``pages`` to ``.warc.zst`` archives under ``path``, a new folder.

    Of rows with equal payloads of at least LEAST_SHARED_BYTES, the one with the smallest key
    is a response and the others are revisits that refer to it; of repeated rows with that
    key, each is a response. A null payload counts as empty, and a null url is left out.
    An archive has at most ARCHIVE_BYTES and one more record; without rows there is none.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha2("payload", 256))
    # Only payloads that recur, so pages aren't shuffled where few do.
    shared = stored(
        rows.select("key", digest.alias("digest")).where("digest is not null").groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared_payloads")
    linked = rows.withColumn("digest", digest).join(shared, "digest", "left")
    linked = linked.select("key", "url", "payload", F.when(F.col("first") != F.col("key"), F.col("first")).alias("first"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        archive = io.BytesIO()

        def closed() -> pa.RecordBatch:
            archive.write(SKIPPED_LINE_FEED)
            return pa.RecordBatch.from_arrays([pa.array([archive.getvalue()], pa.binary())], ["archive"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                archive.write(squeeze.compress(record_bytes(*(value.as_py() for value in row))))
                if archive.tell() >= ARCHIVE_BYTES:
                    yield closed()
                    archive = io.BytesIO()
        if archive.tell():
            yield closed()

    # The text writer puts each value's bytes and a line feed into a file of its own, unchanged.
    (linked.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the compressed member or skippable frame at ``at``, and where it ends."""
    if data.startswith(b"\x1f\x8b", at):
        unzip = zlib.decompressobj(31)
    else:
        unzip = zstandard.ZstdDecompressor().decompressobj()
    content, step = [], 1 << 16
    while not unzip.eof and at < len(data):
        content.append(unzip.decompress(data[at : at + step]))
        at += step
    if not unzip.eof:
        raise ValueError("member cut off")
    return b"".join(content), min(at, len(data)) - len(unzip.unused_data)


def _has_digest(payload: bytes, named: str) -> bool:
    """Whether ``named``, such as ``sha1:`` and base 32 or hexadecimal digits, fits; other kinds always do."""
    kind, _, digest = named.partition(":")
    kind = kind.strip().lower().replace("-", "")
    if kind not in ("sha1", "sha256"):
        return True
    own, digest = hashlib.new(kind, payload), digest.strip()
    return digest.lower() == own.hexdigest() or digest.upper().rstrip("=") == base64.b32encode(own.digest()).decode().rstrip("=")


def _record(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the plain record at ``at``; raises ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0 or not re.match(rb"WARC/1\.[01]\r\n", data[at : at + 10]):
        raise ValueError("no record header")
    lines = data[at:head_end].decode("utf-8").split("\r\n")[1:]
    headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    length = int(headers.get("content-length", "missing"))
    end = head_end + 4 + length
    if length < 0 or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = data[head_end + 4 : end]
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    if headers.get("warc-type") != "revisit" and not _has_digest(payload, headers.get("warc-payload-digest", "")):
        raise ValueError("wrong payload digest")
    return headers, payload, end + 4


def salvage(data: bytes, unpacked: bool = False) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, bytes | None]]:
    """(offset, bytes, problem, headers, payload) of every valid record, and of every gap with
    its problem and neither headers nor payload. Together they cover all of ``data`` but
    for frames meant to be skipped. What lies in one compressed member has the member's offset,
    and its bytes count for the first. ``unpacked`` content holds plain records only."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if not unpacked and re.match(rb"[\x50-\x5f]\x2a\x4d\x18", data[at : at + 4]):
                end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
                if end > len(data):
                    raise ValueError("skippable frame cut off")
                found = ()
            elif unpacked or data.startswith(b"WARC/", at):
                headers, payload, end = _record(data, at)
                found = ((at, end - at, None, headers, payload),)
            else:
                content, end = _member(data, at)
                inside = salvage(content, unpacked=True)
                first = list(islice(inside, 2))  # a gap is followed by a record or the end
                if all(headers is None for *_, headers, _ in first):
                    raise ValueError(first[0][2] if first else "empty member")
                found = chain(first, inside)
        except (ValueError, zlib.error, zstandard.ZstdError) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, problem, None, None
            gap = None
        for i, (_, _, trouble, headers, payload) in enumerate(found):
            yield at, 0 if i else end - at, trouble, headers, payload
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives under ``path``: plain, gzip or Zstandard, by record or as a whole.

    A gap has a ``problem`` and null headers and payload. An archive is read in one piece, so
    it must fit a task's memory; an empty one has no rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "offset", "bytes", "problem", "headers", "payload"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
        for batch in batches:
            for at in range(batch.num_rows):
                file, rows = batch.column(0)[at].as_py(), []
                for offset, size, problem, headers, payload in salvage(batch.column(1)[at].as_py()):
                    rows.append((file, offset, size, problem, None if headers is None else list(headers.items()), payload))
                    if len(rows) == 1000:
                        yield table(rows)
                        rows = []
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(read, FOUND)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after writing all pages and reading them back."""
    path = new_folder(spark, "archives", "pages")
    write_archives(corpus_table(spark, tables_dir, "pages"), path)
    of = lambda name: F.col("headers").getItem(name)
    page = lambda name: F.regexp_extract(of(name), "<urn:page:(.*)>", 1).try_cast("long")
    return read_archives(spark, path).where("problem is null").select(
        page("warc-record-id").alias("page_id"), F.when(of("warc-type") == "response", F.octet_length("payload"))
        .otherwise(of("x-payload-length")).cast("long").alias("payload_bytes"),
        F.substring_index(of("warc-payload-digest"), ":", -1).alias("payload_digest"), of("warc-type").alias("record_type"),
        F.when(of("warc-refers-to").isNotNull(), page("warc-refers-to")).alias("refers_to"))
