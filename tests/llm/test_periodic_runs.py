"""Periodic runs against a plain search through all periods."""

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words):
    codes = np.unique(words, return_inverse=True)[1]
    found = {}
    for q in range(1, len(words) // 4 + 1):
        edges = np.flatnonzero(np.diff(codes[q:] == codes[:-q], prepend=False, append=False))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if stop + q - start >= max(6, 4 * q):
                found.setdefault((start, stop + q - start), q)
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=5), st.integers(1, 7)), min_size=1, max_size=6))
def test_runs_of_short_alphabets(blocks):
    symbols = [s for root, times in blocks for s in root * times]
    assert [tuple(r) for r in find_runs(symbols).tolist()] == plain_runs(symbols)


def test_runs_in_texts(spark, odd_documents, odd_texts, no_documents):
    draw = random.Random(5)
    texts = dict(odd_texts)
    for i in range(100, 160):
        words = [draw.choice("abcdefgh") * draw.randint(1, 3) for _ in range(draw.randint(0, 60))]
        root = [draw.choice("abcd") for _ in range(draw.randint(1, 12))]
        texts[i] = " ".join(words + root * draw.randint(2, 7) + words[:draw.randint(0, 9)] + root[:2] * 4)
    texts[200] = "go on go on\tgo on\ngo on  go on go on \x1c \x1c \x1c"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("runs", F.lit("of the input"))
    rows = {r.doc_id: r for r in periodic_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    runs = {i: plain_runs(w) for i, w in words.items()}
    assert {i: [tuple(x) for x in r.runs] for i, r in rows.items()} == runs
    assert {i: r.collapsed for i, r in rows.items()} == {i: collapsed(w, runs[i]) for i, w in words.items()}
    assert runs[14] == [(0, 3000, 1)] and runs[200] == [(0, 6, 1)]
    assert periodic_runs(no_documents).collect() == []
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    for i, own in runs.items():
        r = digests[i]
        best = min(own, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(own), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if own else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in own).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(words[i], own).encode()).hexdigest()
