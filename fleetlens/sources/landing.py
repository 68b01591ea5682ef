"""Tables that load each landed file once, and notice files that were replaced.

Every load stores the files that are new since the last one as a batch, with a
note of their names beside it. A file is known by its path, size, time and
checksum, so a corrected file that takes the place of an old one is loaded, and
the rows of the old one are withdrawn. Files that have left the landing folder
keep their rows. When many batches have piled up, a load folds them into one.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.current import latest_per_key
from fleetlens.operators.frames import join_null_safe
from fleetlens.streaming.batches import _hadoop, is_finished

FOLD_AT = 30


def landed_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files under ``path`` (a file or a folder), each with a hash of its size, time and checksum.

    The checksum is the file system's own. Where it keeps none, as on a local
    disk, Spark tasks hash the files.
    """
    root, fs = _hadoop(spark, path)
    states, unknown = {}, {}
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().toString()
        if status.getPath().getName().startswith(("_", ".")):
            continue
        checksum = fs.getFileChecksum(status.getPath())
        states[name] = [status.getLen(), status.getModificationTime(), checksum and checksum.toString()]
        if checksum is None:
            unknown[_uri(spark, name)] = name
    if unknown:
        hashed = (spark.read.format("binaryFile").load(list(unknown.values()))
                  .select(source_file().alias("file"), F.sha2("content", 256).alias("digest")))
        for row in hashed.collect():
            states[unknown[row.file]][2] = row.digest
    return {name: hashlib.sha1(json.dumps([name, *state]).encode()).hexdigest() for name, state in states.items()}


def source_file() -> Column:
    """The file that a row was read from, with the slashes of local paths as Hadoop writes them."""
    return F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")


def _uri(spark: SparkSession, name: str) -> str:
    return _hadoop(spark, name)[0].toUri().toString()


@dataclass
class Batch:
    """``files`` are those it added, or after a fold all that count; ``first`` is the oldest batch still needed with it."""

    number: int
    first: int
    files: dict[str, str]


class LandedTable:
    """The landed rows of one kind, in a folder of their own.

    ``prepare`` adds columns to the landed rows before they are stored, and
    ``columns`` names those to store (all if not given). Of the versions of a ``key``,
    the one with the greatest ``order`` is current. A load that stopped half way
    is not seen by readers, and the next one does it again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, order: str,
                 prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows, columns: list[str] | None = None,
                 partition_by: str | None = None):
        self.spark, self.path, self.landed_schema = spark, path, schema
        self.key, self.order, self.prepare, self.partition_by = key, order, prepare, partition_by
        stored = prepare(spark.createDataFrame([], schema))
        self.schema = stored.select(*columns).schema if columns else stored.schema

    def batches(self, until: int | None = None) -> list[Batch]:
        """The finished batches up to number ``until``, oldest first."""
        notes, fs = _hadoop(self.spark, f"{self.path}/_files")
        if not fs.exists(notes):
            return []
        numbers = sorted(int(status.getPath().getName()) for status in fs.listStatus(notes))
        return [Batch(**json.loads(self._read_note(n))) for n in numbers
                if (until is None or n <= until) and is_finished(self.spark, self.folder(n))]

    def _read_note(self, number: int) -> str:
        note, fs = _hadoop(self.spark, f"{self.path}/_files/{number}")
        stream = fs.open(note)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_note(self, batch: Batch) -> None:
        note, fs = _hadoop(self.spark, f"{self.path}/_files/{batch.number}")
        stream = fs.create(note, True)
        stream.write(bytearray(json.dumps(vars(batch)).encode()))
        stream.close()

    def folder(self, number: int) -> str:
        return f"{self.path}/batch={number}"

    def load(self, landed: str, fold_at: int = FOLD_AT) -> int:
        """Store what is new or changed under ``landed`` and return the number of the newest batch (-1: none)."""
        batches = self.batches()
        known = counting_files(batches)
        new = {name: state for name, state in landed_files(self.spark, landed).items() if known.get(name) != state}
        last = batches[-1] if batches else Batch(-1, 0, {})
        if new:
            last = Batch(last.number + 1, last.first, new)
            states = self.spark.createDataFrame([(_uri(self.spark, n), s) for n, s in new.items()], "landed_file string, landed_as string")
            rows = self.spark.read.schema(self.landed_schema).parquet(*new).withColumn("landed_file", source_file())
            self._store(self.prepare(rows.join(F.broadcast(states), "landed_file")), last)
        if last.number - last.first + 1 >= fold_at:
            last = Batch(last.number + 1, last.number + 1, counting_files(self.batches()))
            self._store(self.versions(), last)
        return last.number

    def _store(self, rows: DataFrame, batch: Batch) -> None:
        """Write the note first: it counts once the batch beside it is finished."""
        self._write_note(batch)
        # One version per key and file, so that a file can be withdrawn without those of the others.
        rows = rows.select(*self.schema.names, "landed_as").withColumn("version", F.struct(self.key, "landed_as"))
        newest = latest_per_key(rows, "version", self.order).drop("version")
        if self.partition_by:
            # One writer per partition value, more where a value is large.
            writer = newest.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by)
        else:
            writer = newest.write
        writer.mode("overwrite").parquet(self.folder(batch.number))

    def versions(self, until: int | None = None) -> DataFrame:
        """All stored versions that count after batch ``until`` (None: the newest), and ``landed_as`` for their files."""
        schema = T.StructType([*self.schema.fields, T.StructField("landed_as", T.StringType())])
        batches = self.batches(until)
        if not batches:
            return self.spark.createDataFrame([], schema)
        needed = [b for b in batches if b.number >= batches[-1].first]
        rows = (self.spark.read.schema(schema).option("basePath", self.path)
                .parquet(*[self.folder(b.number) for b in needed]).select(*schema.names))
        withdrawn = {s for b in needed for s in b.files.values()} - set(counting_files(batches).values())
        return rows.where(~F.col("landed_as").isin(*withdrawn)) if withdrawn else rows

    def current(self, until: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The newest version of each key, or of those in ``keys`` only."""
        versions = self.versions(until).drop("landed_as")
        return latest_per_key(versions.join(keys, self.key, "left_semi") if keys else versions, self.key, self.order)

    def current_where(self, condition: Column) -> DataFrame:
        """The rows of ``current()`` that meet a condition which few rows meet.

        Only versions that meet it are shuffled whole; of all others, just the key and the order.
        """
        versions = self.versions().drop("landed_as")
        newest = versions.groupBy(self.key).agg(F.max(self.order).alias("_newest"))
        found = latest_per_key(versions.where(condition), self.key, self.order)
        return join_null_safe(found, newest, [self.key]).where(F.col(self.order).eqNullSafe(F.col("_newest"))).drop("_newest")

    def changed_keys(self, since: int) -> DataFrame:
        """Keys with a version that came or was withdrawn after batch ``since``."""
        before, now = (set(counting_files(self.batches(n)).values()) for n in (since, None))
        changed = self.spark.createDataFrame([(s,) for s in before ^ now], "landed_as string")
        rows = self.versions(since).unionByName(self.versions()).select(self.key, "landed_as")
        return rows.join(changed, "landed_as", "left_semi").select(self.key).distinct()


def counting_files(batches: list[Batch]) -> dict[str, str]:
    """The version of each file whose rows count after these batches."""
    return {name: state for b in batches for name, state in b.files.items()}
