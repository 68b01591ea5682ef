"""Archives written and read back, and read by plain decompression."""

import glob
from base64 import b32encode
from hashlib import sha1

import zstandard
from pyspark.sql import functions as F

from fleetlens.llm.warc import read_archives, write_archives
from tests.llm.conftest import prose

PAGES = "page_id long, url string, html string"


def made_up_pages():
    same = "<p>" + prose(3, 40)
    pages = [(i, f"http://example.org/{i}", f"<html><body>{prose(i, 30 + i % 50)}</body></html>") for i in range(300)]
    return pages + [
        (500, "http://example.org/ü b\r\nX: y", same), (400, "http://example.org/first", same), (600, None, same),
        (601, "", ""), (602, "u", None), (603, "u", "P*M\x18\0\0\0\0\r\n\r\nWARC/1.1\r\n"), (604, "u", "long " * 100_000),
        (605, "u", "short"), (606, "u", "short"), (607, "u", "twice"), (607, "u", "twice"), (None, "u", same), (None, None, None)]


def plain_records(pages, min_bytes):
    payload = lambda p: (p[2] or "").encode()
    first = {}
    for p in pages:
        if p[0] is not None:
            first[payload(p)] = min(p[0], first.get(payload(p), p[0]))
    rows = []
    for p in pages:
        data = payload(p)
        again = p[0] is not None and first[data] < p[0] and len(data) >= min_bytes
        rows.append((p[0], len(data), b32encode(sha1(data).digest()).decode(), "revisit" if again else "response",
                     first[data] if again else None, None if again else data))
    return sorted(rows, key=repr)


def records(df):
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in df.collect()), key=repr)


def test_pages_come_back(spark, tmp_path):
    pages = made_up_pages()
    df = spark.createDataFrame(pages, PAGES).withColumn("key", F.lit("of the input")).repartition(4)
    for min_bytes in (0, 6):
        path = str(tmp_path / f"archives-{min_bytes}")
        write_archives(df, path, min_bytes)
        found = read_archives(spark, path)
        assert records(found) == plain_records(pages, min_bytes)
    urls = {r.page_id: r.url for r in found.collect()}
    assert urls[7] == "http://example.org/7" and urls[500] == "http://example.org/%C3%BC%20b%0D%0AX:%20y"
    assert urls[600] == "urn:x-page:600"


def test_archives_are_plain_frames_with_a_dictionary(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(made_up_pages()[:300], PAGES), path, date="2024-05-06T07:08:09Z")
    texts, sizes = [], []
    for name in glob.glob(f"{path}/part-*"):
        data = open(name, "rb").read()
        assert data[:4] == bytes.fromhex("5d2a4d18")
        size = int.from_bytes(data[4:8], "little")
        frames = [f for f in data[8 + size:].split(bytes.fromhex("502a4d1800000000")) if f]
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
        texts += map(reader.decompress, frames)
        sizes += map(len, frames)
    assert len(texts) == 300
    assert all(t.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Date: 2024-05-06T07:08:09Z\r\n" in t for t in texts)
    assert sum(sizes) < sum(len(zstandard.compress(t)) for t in texts)


def test_no_pages_and_too_few_for_a_dictionary(spark, tmp_path):
    few = [(1, "u", "one"), (2, "u", None)]
    for name, pages in (("none", []), ("few", few)):
        write_archives(spark.createDataFrame(pages, PAGES), str(tmp_path / name))
        assert records(read_archives(spark, str(tmp_path / name))) == plain_records(pages, 0)
