"""Cleaning a document corpus for language-model training, from raw texts to tokens.

Every stage works on the documents that the one before it kept and is written
before the next begins, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bpe import decode, encode, read_vocabulary
from fleetlens.llm.decontaminate import without_leaks
from fleetlens.llm.frames import documents, saved
from fleetlens.llm.lines import drop_repeated_lines
from fleetlens.llm.near_duplicates import one_of_each
from fleetlens.llm.quality import good_documents, train


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, does not reject."""
    return good_documents(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has too; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, how many there are, and the text they decode to."""
    vocabulary = read_vocabulary()
    return decode(encode(docs, vocabulary), vocabulary).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of ``documents`` after all stages."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
