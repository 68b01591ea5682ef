"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own make-up and that of the lines
beside it. A document's score is the length-weighted mean of its lines'
probabilities of being good, set to the scale of a probability on the documents
that the model learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents, held_out, text_chunks

SAMPLE_DOCUMENTS = 4000
SAMPLE_CHARS = 20_000
EPOCHS = 150
STEP = 0.2
PENALTY = 1e-3
#: Kinds of byte that a line's features count.
LOWER, UPPER, DIGIT, SPACE, STOP, MARK, WIDE = range(7)


def byte_kinds() -> np.ndarray:
    """Kind of each byte; bytes beyond ASCII are letters of some script and count apart."""
    kinds = np.full(256, MARK, dtype=np.uint8)
    for text, kind in (("abcdefghijklmnopqrstuvwxyz", LOWER), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER),
                       ("0123456789", DIGIT), (" \t\r\v\f\n", SPACE), (".,;:'\"-?()", STOP)):
        kinds[list(text.encode())] = kind
    kinds[128:] = WIDE
    return kinds


KINDS = byte_kinds()
BYTE_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 40, 256)


def line_table(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the number of lines of each text."""
    raw = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(raw), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    size = ends - starts
    lines = np.fromiter((r.count(b"\n") for r in raw), dtype=np.int64, count=len(raw))
    kind = KINDS[data]
    share = np.stack([np.add.reduceat(kind == k, starts, dtype=np.int64) for k in range(7)], axis=1).astype(float)
    share[:, SPACE] -= 1  # the line end
    space = kind == SPACE
    words = np.flatnonzero(~space & np.append(True, space[:-1]))
    # A word is told apart by the sum of its bytes' random weights; a repeat follows its equal.
    weight = np.where(space, 0, BYTE_WEIGHTS[data])
    code = np.add.reduceat(weight, words) if len(words) else weight[:0]
    owner = np.searchsorted(starts, words, side="right") - 1
    repeat = np.append(False, (code[1:] == code[:-1]) & (owner[1:] == owner[:-1])) if len(words) else words > 0
    count = np.bincount(owner, minlength=len(starts))
    repeats = np.bincount(owner, weights=repeat, minlength=len(starts))
    length = np.maximum(size, 1)
    marks = np.minimum(share[:, MARK] / np.maximum(count, 1), 2)
    own = np.column_stack([share / length[:, None], marks, np.log1p(size) / 8, repeats / np.maximum(count, 1),
                           np.minimum(length / np.maximum(count, 1), 30) / 10, size == 0])
    return beside(own, lines), size, lines


def beside(own: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it in its text, and a constant."""
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    ends = np.cumsum(lines)
    before[ends - lines] = 0
    after[ends - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def marginals(emission: np.ndarray, transition: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each kind of transition.

    ``emission`` is a line's log-odds of being good; ``transition`` has the log
    weights from bad and good to bad and good. All texts advance together, one
    line a step, so a step handles as many lines as there are texts that long.
    """
    order = np.argsort(-lines, kind="stable")
    first = (np.cumsum(lines) - lines)[order]
    active = np.searchsorted(-lines[order], -np.arange(lines.max()), side="left")
    local = np.column_stack([np.zeros(len(emission)), emission])
    forward, backward = local.copy(), np.zeros_like(local)
    for t in range(1, len(active)):
        now = first[:active[t]] + t
        reach = forward[now - 1][:, :, None] + transition
        forward[now] += np.logaddexp(reach[:, 0], reach[:, 1])
    for t in range(len(active) - 1, 0, -1):
        now = first[:active[t]] + t
        reach = transition + (local[now] + backward[now])[:, None, :]
        backward[now - 1] = np.logaddexp(reach[:, :, 0], reach[:, :, 1])
    joint = forward + backward
    total = np.logaddexp(joint[:, 0], joint[:, 1])
    later = np.ones(len(emission), dtype=bool)
    later[np.cumsum(lines) - lines] = False
    at = np.flatnonzero(later)
    pairs = (forward[at - 1][:, :, None] + transition + (local[at] + backward[at])[:, None, :]
             - total[at][:, None, None])
    return np.exp(joint[:, 1] - total), np.exp(pairs).sum(axis=0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class QualityModel:
    """Line weights and transitions of the field, and the scale from mean line to document score."""

    weights: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    middle: float = 0.5

    def good_share(self, texts: list[str]) -> np.ndarray:
        table, size, lines = line_table(texts)
        good, _ = marginals(table @ self.weights, self.transition, lines)
        starts = np.cumsum(lines) - lines
        weight = np.maximum(size, 1)
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * (self.good_share(texts) - self.middle))


def fit(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Learn from whole-document labels: every line of a text carries the text's label."""
    table, _, lines = line_table(texts)
    target = np.repeat(labels, lines).astype(float)
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = (lines - 1)[labels == label].sum()
    parameters = np.zeros(table.shape[1] + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for epoch in range(1, EPOCHS + 1):
        weights, transition = parameters[:-4], parameters[-4:].reshape(2, 2)
        good, expected = marginals(table @ weights, transition, lines)
        gradient = np.append(table.T @ (target - good), (seen - expected).ravel()) / len(table) - PENALTY * parameters
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        parameters = parameters + STEP * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.99 ** epoch)) + 1e-8)
    model = QualityModel(parameters[:-4], parameters[-4:].reshape(2, 2))
    share = model.good_share(texts)
    cuts = np.linspace(0.02, 0.98, 97)
    right = np.array([((share >= c) == labels).sum() for c in cuts])
    best = np.flatnonzero(right == right.max())
    model.slope, model.middle = 10.0, float(cuts[best].mean())
    return model


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on labelled documents outside the held-out third.

    At most ``SAMPLE_DOCUMENTS`` documents are used, the first by a hash of their
    ids, and up to ``SAMPLE_CHARS`` characters of each. Rows without an id or a
    label of 0 or 1 teach nothing.
    """
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL")
            .join(F.broadcast(sample), "doc_id")
            .select("doc_id", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), "quality").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    if not rows:
        return QualityModel(np.zeros(line_table([""])[0].shape[1]), np.zeros((2, 2)))
    return fit([r.text for r in rows], np.array([r.quality for r in rows]))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``, over its whole text (null: empty).

    Scores run from 0 to 1, higher for better text. Rows are independent and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(texts))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, all columns, that score 0.5 or more; a null text is judged as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            yield batch.filter(pa.array(shared.value.score(texts) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model of the labelled ones outside the held-out third."""
    docs = documents(spark, data_dir)
    scores = quality_scores(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
