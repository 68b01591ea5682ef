"""Helpers shared by the text operators: reading tables, saving intermediate ones, batching texts."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir

CHUNK_CHARS = 2_000_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder in the shared checkpoint folder, which goes when the application ends."""
    path = f"{checkpoint_dir(spark)}/fleetlens-llm/{name}-{uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return f"{path}/data"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later stages start from the files, so a lost executor repeats none of the
    work before them. The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id) -> F.Column:
    """True for the third of all documents that no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                chars: int = CHUNK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into slices of about ``chars`` characters, texts as strings (null: empty).

    A text longer than that is a slice of its own, so what a task holds follows
    its longest text and not the number of rows in a batch.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        start, held, texts = 0, 0, []
        for i in range(len(values)):
            text = values[i].as_py() or ""
            texts.append(text)
            held += len(text)
            if held >= chars:
                yield batch.slice(start, i + 1 - start), texts
                start, held, texts = i + 1, 0, []
        if texts:
            yield batch.slice(start), texts
