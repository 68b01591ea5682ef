"""Removal of lines that repeat across documents, with two Bloom filters.

A first pass sets the hashed key of every line in a filter of keys seen once,
and of every key met again in a filter of keys seen twice. The filters are
merged over all tasks. Only lines that the second filter suspects are shuffled,
as hashes, for an exact count and the choice of the document that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents, saved, text_chunks

SPACE = " \t\n\v\f\r"
MIN_KEY_CHARS = 10
FILTER_BITS = 1 << 25
SEGMENT_BITS = 1 << 20
HOT_KEYS = 1000


def line_key(line: str) -> bytes | None:
    """128-bit hash of the stripped, lower-cased line; None for keys too short to judge."""
    key = line.strip(SPACE)
    # The lower() of bytes changes A-Z and nothing else.
    return xxhash.xxh3_128_digest(key.encode().lower()) if len(key) >= MIN_KEY_CHARS else None


def bit_positions(keys: np.ndarray) -> np.ndarray:
    """Two filter positions of each key, a row per key; ``keys`` has the hashes' two halves."""
    return (keys % np.uint64(FILTER_BITS)).astype(np.int64)


def seen_twice(docs: DataFrame) -> list[tuple[int, bytes]]:
    """Segments of the filter of keys that occur in two rows or more.

    A task sends only the positions it set, so its output follows its lines. The
    merged filter never exceeds ``FILTER_BITS`` bits (4 MB) at any corpus size: a
    fuller filter suspects more lines, which are then counted exactly all the same.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(FILTER_BITS, dtype=bool)
        twice = np.zeros(FILTER_BITS, dtype=bool)
        for _, texts in text_chunks(batches):
            found = [set(map(line_key, t.split("\n"))) - {None} for t in texts]
            keys = np.frombuffer(b"".join(k for s in found for k in s), dtype=np.uint64).reshape(-1, 2)
            keys, counts = np.unique(keys, axis=0, return_counts=True)
            bits = bit_positions(keys)
            again = (counts > 1) | once[bits].all(axis=1)
            twice[bits[again]] = True
            once[bits] = True
        for segment in range(FILTER_BITS // SEGMENT_BITS):
            span = slice(segment * SEGMENT_BITS, (segment + 1) * SEGMENT_BITS)
            packed = [np.flatnonzero(f[span]).astype(np.uint32).tobytes() for f in (once, twice)]
            if packed[0]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment]), *(pa.array([p], pa.binary()) for p in packed)],
                    names=["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = np.zeros(SEGMENT_BITS, dtype=bool)
        twice = np.zeros(SEGMENT_BITS, dtype=bool)
        segment = None
        for batch in batches:
            for row in batch.to_pylist():
                segment = row["segment"]
                bits = np.frombuffer(row["once"], dtype=np.uint32)
                twice[bits[once[bits]]] = True
                once[bits] = True
                twice[np.frombuffer(row["twice"], dtype=np.uint32)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array([segment]), pa.array([np.packbits(twice).tobytes()], pa.binary())],
            names=["segment", "twice"])

    parts = docs.select("text").mapInArrow(collect, "segment long, once binary, twice binary")
    merged = parts.groupBy("segment").applyInArrow(merge, "segment long, twice binary")
    return [(r.segment, bytes(r.twice)) for r in merged.collect()]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, dropped``: per document the packed keys of the lines it loses.

    A key found in two documents or more stays only in the one with the
    smallest ``doc_id``. Rows without an id neither lose lines nor count.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(docs))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(FILTER_BITS, dtype=bool)
        for segment, packed in twice.value:
            known[segment * SEGMENT_BITS:(segment + 1) * SEGMENT_BITS] = np.unpackbits(
                np.frombuffer(packed, dtype=np.uint8))
        for batch, texts in text_chunks(batches):
            found = [list(set(map(line_key, t.split("\n"))) - {None}) for t in texts]
            flat = [k for s in found for k in s]
            keys = np.frombuffer(b"".join(flat), dtype=np.uint64).reshape(-1, 2)
            hit = np.flatnonzero(known[bit_positions(keys)].all(axis=1))
            owner = np.repeat(np.arange(len(found)), [len(s) for s in found])[hit]
            yield pa.RecordBatch.from_arrays(
                [pa.array([flat[i] for i in hit], pa.binary()), batch.column(0).take(pa.array(owner))],
                names=["key", "doc_id"])

    found = saved(docs.mapInArrow(suspects, f"key binary, doc_id {docs.schema['doc_id'].dataType.simpleString()}"),
                  "suspected-lines")
    keepers = saved(found.groupBy("key").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"),
                                             F.count("*").alias("rows")).where("keeper < last"), "repeated-lines")
    # At most HOT_KEYS keys can have more than that share of all rows. They are sent to every
    # task, so that no task gathers the rows of a very common line.
    common = F.broadcast(keepers.where(F.col("rows") * HOT_KEYS > found.count()).select("key", "keeper"))
    rare = found.join(common, "key", "left_anti").join(keepers.select("key", "keeper"), "key")
    return (found.join(common, "key").unionByName(rare).where("doc_id > keeper")
            .groupBy("doc_id").agg(F.array_join(F.collect_set(F.hex("key")), "").alias("dropped")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop repeated lines from every ``text``; all columns stay, and ``n_lines, n_dropped`` are added.

    Lines are split at ``\\n``; a null text counts as one empty line and becomes
    an empty text. A line's key is the line stripped of ASCII white space with A-Z
    lower-cased; keys under 10 characters always stay. Of several rows with one
    ``doc_id`` all keep a line if that id is the keeper. Columns of ``docs`` named
    like an added one are replaced.
    """
    schema = docs.drop("n_lines", "n_dropped").schema.add("n_lines", "long").add("n_dropped", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            dropped = batch.column(batch.num_columns - 1).to_pylist()
            lines = [t.split("\n") for t in texts]
            kept = [without(own, keys) for own, keys in zip(lines, dropped, strict=True)]
            columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names[:-1])}
            columns["text"] = pa.array(["\n".join(k) for k in kept], pa.string())
            columns["n_lines"] = pa.array(map(len, lines), pa.int64())
            columns["n_dropped"] = pc.subtract(columns["n_lines"], pa.array(map(len, kept), pa.int64()))
            yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], names=schema.names)

    plain = docs.drop("n_lines", "n_dropped")
    # Names drawn anew cannot be those of columns that the documents have.
    owner, dropped = uuid4().hex, uuid4().hex
    lost = repeated_lines(docs).withColumnsRenamed({"doc_id": owner, "dropped": dropped})
    joined = plain.join(lost, F.col("doc_id") == F.col(owner), "left").drop(owner)
    return joined.mapInArrow(cut, schema)


def without(lines: list[str], dropped: str | None) -> list[str]:
    """The lines whose key is not among the packed hexadecimal keys."""
    if not dropped:
        return lines
    raw = bytes.fromhex(dropped)
    gone = {raw[i:i + 16] for i in range(0, len(raw), 16)}
    return [line for line in lines if line_key(line) not in gone]


def line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the lines before dropping, the dropped ones, and a digest of the text that stays."""
    return drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
