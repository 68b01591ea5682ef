"""Headed CSV and JSON files: read with a declared (or inferred) schema, overwrite on write.

Writers never add an index column; each output is a folder of part files, as
any distributed writer produces, so large tables are written in parallel.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Quotes are doubled inside quotes, as spreadsheets do, and line breaks may stand between quotes.
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """Read a headed CSV file or folder, such as ``write_csv`` leaves.

    Pass ``schema`` for production reads (stable types, no extra pass over the
    data); ``infer=True`` samples the file to guess types, as a notebook would.
    Nothing between two commas is null, and two quotes are an empty text.
    """
    # The mark that stands for null while reading must not occur as a text, so it is drawn anew.
    reader = spark.read.options(**CSV_TEXT, mode="PERMISSIVE", multiLine=True, nullValue=uuid4().hex, emptyValue="")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV part files; a table without rows leaves its header.

    Every value can be read back as it was: null, empty text and NaN stay apart, and
    text keeps its spaces, quotes and line breaks.
    """
    df.write.mode("overwrite").options(**CSV_TEXT, nullValue="", emptyValue='""').csv(path)


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as JSON lines, one object per row.

    ``single_file`` is for one-row documents (reports, catalogs) only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)
