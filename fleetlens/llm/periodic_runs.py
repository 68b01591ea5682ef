"""Stretches of a text in which the same words come again and again.

A run is a longest possible stretch of words with one period. Every run repeats a
Lyndon word, which is the longest one at some place for one of the two orders of
the alphabet. So each place gives at most two candidates, and each is extended to
both sides by longest common extensions: the depth of the lowest common ancestor
of two leaves in the suffix tree of the words or of their reversal. Trees are only
grown over passages that a filter of repeated word triples cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.frames import text_chunks
from fleetlens.llm.shingles import drawn

MIN_WORDS = 6
MIN_REPEATS = 4
TRIPLE_CODES = drawn(3, 31)


class SuffixTree:
    """Suffix tree of a list of positive integers, built by Ukkonen's method, with its leaves in sorted order."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size = len(symbols)
        first, stop, link, suffix = [0], [0], [0], [-1]
        width = max(text) + 1
        child: dict[int, int] = {}
        node = edge = length = waiting = 0
        for i, symbol in enumerate(text):
            waiting += 1
            inner = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                down = child.get(key)
                if down is None:
                    child[key] = len(first)
                    first.append(i)
                    stop.append(len(text))
                    link.append(0)
                    suffix.append(i - waiting + 1)
                    link[inner] = node
                    inner = 0
                else:
                    span = stop[down] - first[down]
                    if length >= span:
                        node, edge, length = down, edge + span, length - span
                        continue
                    middle = first[down] + length
                    if text[middle] == symbol:
                        length += 1
                        link[inner] = node
                        break
                    split = len(first)
                    first += [first[down], i]
                    stop += [middle, len(text)]
                    link += [0, 0]
                    suffix += [-1, i - waiting + 1]
                    first[down] = middle
                    child[key] = split
                    child[split * width + text[middle]] = down
                    child[split * width + symbol] = split + 1
                    link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._tour(child, width, np.array(stop) - np.array(first), suffix)

    def _tour(self, child: dict[int, int], width: int, span: np.ndarray, suffix: list[int]) -> None:
        """Euler tour: the order of the leaves, and between neighbours the depth of the highest node passed."""
        keys = np.fromiter(child, dtype=np.int64, count=len(child))
        order = np.argsort(-keys)
        parent = keys[order] // width
        below = np.fromiter(child.values(), dtype=np.int64, count=len(child))[order].tolist()
        nodes = np.arange(len(span))
        begin = len(keys) - np.searchsorted(parent[::-1], nodes, "right")
        end = len(keys) - np.searchsorted(parent[::-1], nodes, "left")
        begin, end, span = begin.tolist(), end.tolist(), span.tolist()
        depth = [0] * len(span)
        leaves, passed = [], []
        stack, low = below[begin[0]:end[0]], 0
        while stack:
            node = stack.pop()
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                passed.append(low)
                low = self.size + 1
            else:
                stack += below[begin[node]:end[node]]
                for down in below[begin[node]:end[node]]:
                    depth[down] = depth[node] + span[node]
            if stack:
                low = min(low, depth[stack[-1]])
        self.rank = np.empty(self.size + 1, dtype=np.int64)
        self.rank[leaves] = np.arange(self.size + 1)
        self.lowest = [np.array(passed, dtype=np.int32)]
        while 1 << len(self.lowest) <= self.size:
            last, half = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` (never equal) have in common."""
        left, right = self.rank[a], self.rank[b]
        left, right = np.minimum(left, right) + 1, np.maximum(left, right) + 1
        level = np.frexp((right - left).astype(float))[1] - 1
        shared = np.empty(len(left), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            shared[own] = np.minimum(self.lowest[k][left[own]], self.lowest[k][right[own] - (1 << k)])
        return shared


def next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value, or the length."""
    found, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def find_runs(symbols: list[int]) -> np.ndarray:
    """``start, length, period`` of every run of at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` symbols."""
    size = len(symbols)
    forward, backward = SuffixTree(symbols), SuffixTree(symbols[::-1])
    rank = forward.rank[:-1]
    # A run at the very end has its root under the given order, so the opposite one can skip the end.
    roots = [np.array(next_smaller(r.tolist()), dtype=np.int64) for r in (rank, -rank)]
    start = np.concatenate([np.arange(size), np.flatnonzero(roots[1] < size)])
    stop = np.concatenate([roots[0], roots[1][roots[1] < size]])
    period = stop - start
    right = stop + forward.common(start, stop)
    # The suffix of the reversal from size - i reads the symbols before i backwards.
    left = start - backward.common(size - start, size - stop)
    length = right - left
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    return np.unique(np.stack([left, length, period], axis=1)[long], axis=0)


def passages(words: np.ndarray, first: np.ndarray, size: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, begin and end of the passages that hold all runs, from hashed words of many texts.

    Inside a run, every triple of words came a period before, and these places
    are at least three periods (less two) in a row. So a row of ``t`` repeated
    triples allows periods up to ``(t + 2) / 3``, and triples that came no later
    than that; what is left is shortened until nothing changes.
    """
    if len(words) < MIN_WORDS:
        return
    triples = words[:-2] * TRIPLE_CODES[0] + words[1:-1] * TRIPLE_CODES[1] + words[2:] * TRIPLE_CODES[2]
    text = np.repeat(np.arange(len(size)), size)
    order = np.argsort(triples, kind="stable")
    same = (triples[order[1:]] == triples[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    back = np.full(len(triples), len(words))
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    back[text[:-2] != text[2:]] = len(words)
    again = back < len(words)
    while True:
        edges = np.flatnonzero(np.diff(again, prepend=False, append=False))
        begin, end = edges[::2], edges[1::2]
        longest = (end - begin + 2) // (MIN_REPEATS - 1)
        fits = again.copy()
        fits[again] = back[again] <= np.repeat(longest, end - begin)
        if fits.sum() == again.sum():
            break
        again = fits
    # One word more on each side shows where a run ends.
    owner = text[begin]
    begin, end = np.maximum(begin - longest - 1, first[owner]), np.minimum(end + 3, (first + size)[owner])
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    apart = np.append(begin[1:] >= end[:-1], True)[:len(end)]
    begin, end = begin[np.roll(apart, 1)], end[apart]
    yield from zip(text[begin].tolist(), begin.tolist(), end.tolist(), strict=True)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row of ``docs``; other columns stay.

    Words are separated by ASCII white space. ``runs`` lists ``start, length,
    period`` in words, by start and then period, of every run with ``MIN_WORDS``
    words and ``MIN_REPEATS`` periods or more. ``collapsed`` keeps one period of each
    run: its words joined by single spaces, less those that lie in any run after
    its first period. A null or blank text has no runs and an empty
    ``collapsed``. Columns of ``docs`` with the added names are replaced.
    """
    plain = docs.drop("runs", "collapsed")
    run = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
    schema = T.StructType([*plain.schema.fields, T.StructField("runs", T.ArrayType(run)),
                           T.StructField("collapsed", T.StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            # The split of bytes knows ASCII white space only.
            words = [t.encode("utf-8", "replace").split() for t in texts]
            size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            first = np.cumsum(size) - size
            hashed = np.fromiter((hash(w) for own in words for w in own), dtype=np.int64, count=size.sum())
            runs: list[list[np.ndarray]] = [[] for _ in words]
            for t, begin, end in passages(hashed.view(np.uint64), first, size):
                own = words[t][begin - first[t]:end - first[t]]
                codes = {w: i for i, w in enumerate(dict.fromkeys(own), 1)}
                runs[t].append(find_runs([codes[w] for w in own]) + [begin - first[t], 0, 0])
            found, kept = [], []
            for own, parts in zip(words, runs, strict=True):
                own_runs = np.concatenate(parts) if parts else np.empty((0, 3), dtype=np.int64)
                if len(own_runs):
                    start, length, period = own_runs.T
                    own_runs = own_runs[np.lexsort((period, start))]
                    step = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(step, start + period, 1)
                    np.add.at(step, start + length, -1)
                    own = [own[i] for i in np.flatnonzero(np.cumsum(step)[:-1] == 0)]
                found.append(own_runs)
                kept.append(b" ".join(own).decode())
            flat = np.concatenate(found)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, structs), pa.array(kept, pa.string())],
                names=schema.names)

    return plain.mapInArrow(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its runs, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the
    shortest period. Without a run its four columns are null.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    # Products compare the ratios exactly; on a tie the list's own order decides.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
