"""Web archives of crawled pages, compressed record by record with a shared dictionary.

An archive is a file of WARC 1.1 records. Each is a Zstandard frame of its own, so
that it can be read alone, and a dictionary made from drawn pieces of the pages
keeps such small frames small. It stands in a skippable frame at the beginning of
every file. Pages with equal payloads are stored once: the others are short
``revisit`` records that name the first one.
"""

from __future__ import annotations

import io
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.frames import CHUNK_CHARS, new_folder, saved, text_chunks

#: The dictionary is made from so many bytes of all payloads, about, drawn in pieces of so many characters.
SAMPLE_BYTES = 4 << 20
PIECE_CHARS = 4096
DICTIONARY_BYTES = 64 << 10
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
#: An empty skippable frame. Spark's text writer sets it after each record in place of a line break.
EMPTY_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
HOT_PAYLOADS = 1000
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
PAGE_URN = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, without its payload if ``refers_to`` names a page that has the same."""
    name = uuid4().urn if page_id is None else f"{PAGE_URN}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = b32encode(sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or name, safe=PRINTABLE)}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
        payload = b""
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "\r\n"]
    return "\r\n".join(head).encode() + http + payload + b"\r\n\r\n"


def read_record(archive: io.BufferedReader) -> dict | None:
    """The next record of an archive, or None at its end. A payload that does not match its digest is an error."""
    if not archive.readline():
        return None
    head = read_fields(archive)
    block = io.BytesIO(archive.read(int(head["content-length"])))
    archive.read(4)
    block.readline()
    size = int(read_fields(block)["content-length"])
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    payload = block.read() if head["warc-type"] == "response" else None
    if payload is not None and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {head['warc-record-id']}")
    return {"page_id": page_of(head["warc-record-id"]), "url": head["warc-target-uri"], "record_type": head["warc-type"],
            "refers_to": page_of(head.get("warc-refers-to", "")), "payload_digest": digest, "payload_bytes": size,
            "payload": payload}


def read_fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := lines.readline().decode().rstrip("\r\n"):
        name, value = line.split(":", 1)
        fields[name.lower()] = value.strip()
    return fields


def page_of(name: str) -> int | None:
    name = name.strip("<>")
    return int(name.removeprefix(PAGE_URN)) if name.startswith(PAGE_URN) else None


def revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, key, refers_to`` of the pages whose payload an earlier page has too."""
    known = payloads.where(F.col("page_id").isNotNull() & (F.col("bytes") >= min_bytes)).select("page_id", "key")
    first = saved(known.groupBy("key").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("rows"))
                  .where("rows > 1"), "repeated-payloads")
    # At most HOT_PAYLOADS payloads can have more than that share of all pages. They are sent to
    # every task, so that no task gathers the pages of a very common one.
    hot = F.col("rows") * HOT_PAYLOADS > payloads.count()
    common = F.broadcast(first.where(hot).drop("rows"))
    rare = known.join(common, "key", "left_anti").join(first.where(~hot).drop("rows"), "key")
    return known.join(common, "key").unionByName(rare).where("page_id > refers_to").distinct()


def make_dictionary(pages: DataFrame, total_bytes: int, date: str) -> bytes:
    """A Zstandard dictionary for records of these pages, empty if there is too little to learn from.

    Each piece of each page is drawn with the same chance, which leaves about
    ``SAMPLE_BYTES`` of them at any size of the crawl.
    """
    share = min(1.0, SAMPLE_BYTES / max(1, total_bytes))
    pieces = F.sequence(F.lit(0), F.floor(F.length("html") / PIECE_CHARS).cast("int"))
    drawn = F.filter(pieces, lambda i: F.pmod(F.xxhash64("page_id", "url", i), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = pages.where("html <> ''").select("page_id", "url", "html", F.explode(drawn).alias("piece")).select(
        "page_id", "url", F.substr("html", F.col("piece") * PIECE_CHARS + 1, F.lit(PIECE_CHARS)).alias("html"))
    records = [warc_record(r.page_id, r.url, r.html.encode(), None, date) for r in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str | None = None) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest ``page_id`` is stored as ``response`` and the others as ``revisit``;
    shorter payloads are always stored. The payload is ``html`` in UTF-8 (null:
    empty). A page without a ``url`` is filed under its own id. A page without a
    ``page_id`` is stored under a random id, and none refers to it. Rows with
    equal ids and payloads are all written alike. Other columns are ignored, and no
    pages give no archives. ``date`` is the time of the crawl, now if not given.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("key", F.unhex(F.sha2(F.col("html").cast("binary"), 256)))
    payloads = saved(keyed.select("page_id", "key", F.octet_length("html").alias("bytes")), "payloads")
    total = payloads.agg(F.sum("bytes")).first()[0] or 0
    dictionary = make_dictionary(pages, total, date)
    # The join deals out the pages, once; each of its partitions becomes an archive.
    marked = keyed.join(revisits(payloads, min_bytes), ["page_id", "key"], "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        frames = [DICTIONARY_FRAME + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        for batch, texts in text_chunks(batches, "html"):
            page_ids, urls, earlier = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for page_id, url, text, refers_to in zip(page_ids, urls, texts, earlier, strict=True):
                frames.append(compressor.compress(warc_record(page_id, url, text.encode(), refers_to, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
            frames = []

    frames = marked.select("page_id", "url", "html", "refers_to").mapInArrow(pack, "frame binary")
    # The text writer passes bytes through unchanged, and its committer leaves whole files only.
    (frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME)
     .option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``, see ``RECORDS``; a revisit has the size and digest of its payload only."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                archive = open_archive(content.as_buffer())
                records, held = [], 0
                while record := read_record(archive):
                    records.append(record)
                    held += record["payload_bytes"]
                    if held >= CHUNK_CHARS:
                        yield pa.RecordBatch.from_pylist(records, schema=RECORDS)
                        records, held = [], 0
                yield pa.RecordBatch.from_pylist(records, schema=RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(unpack, from_arrow_schema(RECORDS))


def open_archive(data: pa.Buffer) -> io.BufferedReader:
    """The archive's records as one stream, decompressed with the dictionary at its beginning, if there is one."""
    view = memoryview(data)
    known = None
    if view[:4] == DICTIONARY_FRAME:
        known = zstandard.ZstdCompressionDict(bytes(view[8:8 + int.from_bytes(view[4:8], "little")]))
    return io.BufferedReader(zstandard.ZstdDecompressor(dict_data=known).stream_reader(view, read_across_frames=True))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records as the archives hold them."""
    path = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
