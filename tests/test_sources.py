"""Synthetic twins and file sources: measured statistics, determinism and round trips."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from fleetlens.sources import files


def test_json_round_trip_keeps_nesting(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="fleetlens-json-"), "doc")
    doc = spark.createDataFrame([("drivers", 3, {"driven_km": 1.5})],
                                "table_name string, row_count long, stats map<string,double>")
    files.write_json(doc, path, single_file=True)
    back = spark.read.schema(doc.schema).json(path).first()
    assert back.table_name == "drivers" and back.row_count == 3 and math.isclose(back.stats["driven_km"], 1.5)
