"""SimHash fingerprints of documents, and search for all fingerprints within a Hamming radius.

A text's terms are its words with the word after each. Every term votes with its
length for or against each of 128 bits, so long and rare wording weighs more
than common short words. Similar texts differ in few bits. Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents

BITS = 128
#: Adds bit i of a hash to the lower half of a long and bit i + 32 to the upper half.
LANES = (1 << 32) + 1
#: The search cuts fingerprints into this many blocks and leaves out as many as the radius.
BLOCKS = 8


def terms(text: Column) -> Column:
    """Each word with the next one, lower-cased; the last word stands alone."""
    words = F.split(F.trim(F.lower(text)), r"\s+")
    return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("next"))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the two halves ``high, low`` of the fingerprint of each row's ``text``.

    ``keys`` must tell the rows apart. Equal texts have equal fingerprints; a null
    or blank text has all bits 0. If ``texts`` is partitioned by one of the keys,
    nothing is shuffled: a row's terms are summed where they arise.
    """
    term = texts.select(*keys, F.inline(terms(F.coalesce("text", F.lit("")))))
    weight = (F.length("word") + F.coalesce(F.length("next"), F.lit(0))).cast("long")
    hashed = term.select(*keys, weight.alias("weight"), F.xxhash64("word", "next").alias("high"),
                         F.xxhash64("next", "word", F.lit(1)).alias("low"))
    sums = [F.sum(F.shiftright(half, i).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"{half}{i}")
            for half in ("high", "low") for i in range(32)]
    voted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *sums)

    def half(name: str) -> Column:
        bits = F.lit(0).cast("long")
        for i in range(32):
            lanes = F.col(f"{name}{i}")
            for votes, bit in ((lanes.bitwiseAND(F.lit((1 << 32) - 1)), i), (F.shiftrightunsigned(lanes, 32), i + 32)):
                value = (1 << bit) - (1 << 64 if bit == 63 else 0)
                bits = bits.bitwiseOR(F.when(votes * 2 > F.col("total"), F.lit(value)).otherwise(F.lit(0)))
        return bits.alias(name)

    return voted.select(*keys, half("high"), half("low"))


def text_form(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0"))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def block_keys(high: Column, low: Column, radius: int) -> Column:
    """A key for each table: which blocks are left out, and the bits of those that remain."""
    width = 64 * 2 // BLOCKS
    blocks = [F.shiftrightunsigned(half, shift).bitwiseAND(F.lit((1 << width) - 1))
              for half in (high, low) for shift in range(0, 64, width)]
    tables = combinations(range(BLOCKS), BLOCKS - radius)
    return F.array(*(F.xxhash64(F.lit(n), *(blocks[b] for b in kept)) for n, kept in enumerate(tables)))


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs ``query_high, query_low, high, low, distance`` of fingerprints at most ``radius`` bits apart.

    Both inputs have ``high`` and ``low``; equal fingerprints count once. Bits that
    differ spoil at most ``radius`` of the ``BLOCKS`` blocks, so such a pair agrees
    wholly in at least one table that leaves that many blocks out.
    """
    tables = lambda df: df.select("high", "low").dropna().distinct().withColumn("key", F.explode(block_keys(F.col("high"), F.col("low"), radius)))
    asked = tables(queries).withColumnsRenamed({"high": "query_high", "low": "query_low"})
    apart = distance(F.col("query_high"), F.col("query_low"), F.col("high"), F.col("low"))
    return (asked.join(tables(prints), "key").select("query_high", "query_low", "high", "low", apart.alias("distance"))
            .where(F.col("distance") <= radius).distinct())


def beside_next(docs: DataFrame) -> DataFrame:
    """Each document with the text of the next one by ``doc_id``; after the last comes the first.

    Adds ``bucket, place, guest, next_text``. Ids are cut into ranges of equal
    count. A range also receives the first document of the next one as a guest, so
    texts are shuffled once. Rows without an id come first, and equal ids follow
    each other by text length and hash.
    """
    docs = docs.withColumn("position", F.coalesce("doc_id", F.lit(-(1 << 63))))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx("position", [i / ranges for i in range(1, ranges)], 100 * ranges).alias("cuts"),
                     F.min("position").alias("first")).first()
    cuts = sorted(set(found.cuts or []))
    known = F.lit(cuts) if cuts else F.array().cast("array<long>")
    bucket = F.size(F.filter(known, lambda c: c <= F.col("position")))
    at = lambda place, guest: F.array(F.struct(place.alias("bucket"), F.lit(guest).alias("guest")))
    none = F.array().cast("array<struct<bucket: int, guest: int>>")
    places = F.concat(at(bucket, 0), F.when(F.array_contains(known, F.col("position")), at(bucket - 1, 1)).otherwise(none),
                      F.when(F.col("position") == F.lit(found.first), at(F.lit(len(cuts)), 2)).otherwise(none))
    order = Window.partitionBy("bucket").orderBy("guest", "position", F.length("text"), F.xxhash64("text"))
    return (docs.select("doc_id", "text", "position", F.inline(places))
            .select("doc_id", "text", "bucket", "guest", F.row_number().over(order).alias("place"),
                    F.lead("text").over(order).alias("next_text")))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a fingerprint moves when half the text is replaced, against that of an unrelated text.

    The last half of each document gives way to the beginning of the next one.
    """
    paired = beside_next(documents(spark, data_dir).select("doc_id", "text"))
    text, size = F.coalesce("text", F.lit("")), F.length(F.coalesce("text", F.lit("")))
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    versions = (paired.select("doc_id", "bucket", "place", "guest", size.cast("long").alias("n_chars"), text.alias("text"), edited.alias("edited"))
                .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
                .select("doc_id", "bucket", "place", "guest", "n_chars", "edited_sha256", F.posexplode(F.array("text", "edited")).alias("version", "text")))
    fixed = ["bucket", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprints(versions, [*fixed, "version"])
    of = lambda name, version: F.max(F.when(F.col("version") == version, F.col(name)))
    both = prints.groupBy(*fixed).agg(of("high", 0).alias("high"), of("low", 0).alias("low"),
                                      of("high", 1).alias("edited_high"), of("low", 1).alias("edited_low"))
    order = Window.partitionBy("bucket").orderBy("place")
    both = both.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("high", "low")}).where("guest = 0")
    likeness = lambda other: 1 - distance(F.col("high"), F.col("low"), F.col(f"{other}_high"), F.col(f"{other}_low")) / BITS
    return both.select("doc_id", "n_chars", "edited_sha256", text_form(F.col("high"), F.col("low")).alias("fingerprint"),
                       text_form(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
                       likeness("edited").alias("near_edited"), likeness("next").alias("near_next"))
