"""Removal of long byte strings that occur more than once in a corpus.

Equal strings are found by grouping hashes. This replaces the prefix doubling of
a suffix array: no position gets a rank, and no order of suffixes is built. An
anchor is the smallest hashed place at the beginning of a string, so equal
strings have theirs at the same place. Anchors whose next bytes are unique drop
out. The others are grouped by all that their strings cover, and single strings
are compared only where that leaves a doubt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents, saved, text_chunks
from fleetlens.llm.shingles import drawn, mixed

#: Length in bytes of the strings that may occur only once.
LENGTH = 400
#: A string's anchor lies in so many first bytes; the rest of its length always follows the anchor.
SPREAD = 128
ANCHOR_BYTES = 16
BYTE_CODES = drawn(256, 21)
FACTOR = int(drawn(1, 22)[0])
INVERSE = pow(FACTOR, -1, 1 << 64)


class Strings:
    """Hashes of any substring of some texts, from sums of byte codes weighted by place."""

    def __init__(self, texts: list[str]):
        raw = [t.encode("utf-8", "replace") for t in texts]
        self.size = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        self.first = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        places = len(self.data) + 1
        self.power = np.cumprod(np.append(np.uint64(1), np.full(places - 1, FACTOR, dtype=np.uint64)))
        inverse = np.cumprod(np.append(np.uint64(1), np.full(places - 1, INVERSE, dtype=np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[self.data] * inverse[:-1]))

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.power[start] + (stop - start).astype(np.uint64))

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, anchor, first and last start of each run of strings that share an anchor."""
        place = np.arange(max(0, len(self.data) - LENGTH + SPREAD), dtype=np.int64)
        key = (self.hashes(place, place + ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
        span = 1
        while span * 2 <= SPREAD:
            key = np.minimum(key[:-span], key[span:])
            span *= 2
        if span < SPREAD:
            key = np.minimum(key[:span - SPREAD], key[SPREAD - span:])
        anchor = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.arange(len(anchor))
        text = np.repeat(np.arange(len(self.size)), self.size)[:len(anchor)]
        whole = starts + LENGTH <= (self.first + self.size)[text]
        starts, text, anchor = starts[whole], text[whole], anchor[whole]
        change = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0))) if len(anchor) else starts
        last = np.append(change[1:], len(anchor)) - 1 if len(anchor) else starts
        return text[change], anchor[change], starts[change], starts[last]


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def together(core: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings runs with equal hashes together, and where each group of them starts."""
    order = np.lexsort((whole, core))
    changed = (np.diff(core[order]) != 0) | (np.diff(whole[order]) != 0)
    return order, np.flatnonzero(np.append(True, changed)) if len(order) else order


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop, sure, asked``: runs of string starts whose anchors are not unique.

    ``sure`` runs are repeated as a whole. ``asked`` marks the runs whose strings
    must be compared one by one: all that are not sure, and one of each kind that is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            strings = Strings(texts)
            text, anchor, start, last = strings.anchors()
            core, whole = strings.hashes(anchor, anchor + LENGTH - SPREAD), strings.hashes(start, last + LENGTH)
            order, groups = together(core, whole)
            at = pa.StructArray.from_arrays(
                [batch.column(0).take(pa.array(text[order])),
                 pa.array((start - strings.first[text])[order].astype(np.int32))], names=["doc_id", "start"])
            places = pa.ListArray.from_arrays(np.append(groups, len(order)).astype(np.int32), at)
            one = order[groups]
            yield pa.RecordBatch.from_arrays(
                [places, pa.array((last - start + 1)[one].astype(np.int16)), signed(core[one]), signed(whole[one])],
                names=["places", "strings", "core", "whole"])

    # Equal runs of one task travel as one row, so text that repeats itself all over stays small.
    runs = docs.select("doc_id", "text").mapInArrow(
        run, "places array<struct<doc_id: long, start: int>>, strings short, core long, whole long")
    core, whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
    # Rows dealt out by core serve the finer windows too, so they are shuffled once.
    ranked = (runs.withColumn("near", F.sum(F.size("places")).over(core)).where("near > 1")
              .withColumn("alike", F.sum(F.size("places")).over(whole))
              .withColumn("number", F.row_number().over(whole.orderBy(F.col("places")[0]))))
    asked = (F.col("near") > F.col("alike")) & (F.col("number") == 1)
    return (ranked.select("strings", (F.col("alike") > 1).alias("sure"), asked.alias("asked"), F.posexplode("places").alias("k", "at"))
            .select("at.doc_id", "at.start", (F.col("at.start") + F.col("strings")).alias("stop"), "sure",
                    (F.col("asked") & (F.col("k") == 0)).alias("asked")))


def repeated_strings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` of the single strings in the runs asked about that occur twice."""
    asked = runs.where("asked").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            strings = Strings(texts)
            runs = batch.column(2).to_pylist()
            for i, own in enumerate(runs):
                start = np.concatenate([np.arange(r["start"], r["stop"]) for r in own])
                at = start + strings.first[i]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(start), i))), pa.array(start.astype(np.int32)),
                     signed(strings.hashes(at, at + LENGTH))], names=["doc_id", "start", "string"])

    found = docs.select("doc_id", "text").join(asked, "doc_id").mapInArrow(run, "doc_id long, start int, string long")
    same = F.count("*").over(Window.partitionBy("string"))
    return found.withColumn("same", same).where("same > 1").select("doc_id", "start", (F.col("start") + 1).alias("stop"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each row's text in UTF-8 (null: empty).

    A byte goes if a string of ``LENGTH`` bytes over it starts anywhere else too,
    in the same text or another, whatever else goes. ``kept`` has the other bytes.
    ``doc_id`` must be a unique integer; rows without one keep their text and
    repeat nothing. Other columns are ignored.
    """
    named = docs.where("doc_id IS NOT NULL")
    runs = saved(repeated_runs(named), "repeated-runs")
    spans = (runs.where("sure").select("doc_id", "start", "stop").unionByName(repeated_strings(named, runs))
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            spans = batch.column(2)
            rows = []
            for i, text in enumerate(texts):
                data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
                step = np.zeros(len(data) + 1, dtype=np.int64)
                if spans[i].is_valid:
                    own = spans[i].values
                    np.add.at(step, own.field("start").to_numpy(), 1)
                    np.add.at(step, own.field("stop").to_numpy() + LENGTH - 1, -1)
                gone = np.cumsum(step)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                             data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how many bytes and runs of them are repeats, and a digest of what stays."""
    return without_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
