"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a fixed-length window of bytes, each
filter's largest response is kept, and a softmax names the language. Texts are
cut into such windows, all of them are judged, and a text's language is the one
with the highest mean probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents, held_out, text_chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
DEPTH = 6
SAMPLE_DOCUMENTS = 1200
SAMPLE_CHARS = 3000
STEPS = 1500
BATCH = 64
STEP = 0.01
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Byte vectors, filters (a byte more than their width has no weight) and the output layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Response of each filter to every pair of bytes, in its first and in its second half."""
        single = np.einsum("bd,fkd->kbf", self.vectors, self.filters)
        first = single[0][None, :, :] + single[1][:, None, :] + self.bias
        second = single[2][None, :, :] + single[3][:, None, :]
        return tuple(t.reshape(-1, t.shape[-1]).astype(np.float32) for t in (first, second))

    def judge(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Language probabilities of windows of bytes, one row each."""
        pairs = windows[:, :-1].astype(np.intp) | windows[:, 1:].astype(np.intp) << 8
        response = tables[0].take(pairs[:, :-2], axis=0)
        response += tables[1].take(pairs[:, 2:], axis=0)
        return softmax(np.maximum(response.max(axis=1), 0) @ self.output + self.offset)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in rows of ``WINDOW``, zero-filled at a text's end, and the rows of each text."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    rows = np.fromiter((max(1, -(-len(r) // WINDOW)) for r in raw), dtype=np.int64, count=len(raw))
    data = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, rows, strict=True))
    return np.frombuffer(data, dtype=np.uint8).reshape(-1, WINDOW), rows


def fit(texts: list[str], labels: list[str]) -> LanguageModel:
    """Train on all windows of labelled texts, every language drawn equally often."""
    languages = sorted(set(labels))
    windows, rows = windows_of(texts)
    target = np.repeat([languages.index(x) for x in labels], rows)
    members = [np.flatnonzero(target == k) for k in range(len(languages))]
    random = np.random.default_rng(11)
    count = FILTERS * len(WIDTHS)
    span = np.arange(max(WIDTHS))
    used = (span[None, :] < np.repeat(WIDTHS, FILTERS)[:, None])[:, :, None]
    model = LanguageModel(languages, random.normal(0, 0.5, (256, DEPTH)),
                          random.normal(0, 0.4, (count, len(span), DEPTH)) * used, np.zeros(count),
                          random.normal(0, 0.3, (count, len(languages))), np.zeros(len(languages)))
    names = ("vectors", "filters", "bias", "output", "offset")
    mean = {n: np.zeros_like(getattr(model, n)) for n in names}
    square = {n: np.zeros_like(getattr(model, n)) for n in names}
    for step in range(1, STEPS + 1):
        own = random.integers(0, len(languages), BATCH)
        batch = windows[[random.choice(members[k]) for k in own]]
        single = np.einsum("bd,fkd->kbf", model.vectors, model.filters)
        places = WINDOW - len(span) + 1
        response = sum(single[k][batch[:, k:k + places]] for k in span) + model.bias
        peak = response.argmax(axis=1)
        top = np.take_along_axis(response, peak[:, None, :], axis=1)[:, 0]
        pooled = np.maximum(top, 0)
        error = softmax(pooled @ model.output + model.offset)
        error[np.arange(BATCH), own] -= 1
        error /= BATCH
        # Only the bytes under a filter's strongest response take part in its gradient.
        back = error @ model.output.T * (top > 0)
        seen = batch[np.arange(BATCH)[:, None, None], peak[:, :, None] + span]
        vectors = np.zeros_like(model.vectors)
        np.add.at(vectors, seen, back[:, :, None, None] * model.filters[None])
        gradient = {"vectors": vectors, "filters": np.einsum("nf,nfkd->fkd", back, model.vectors[seen]) * used,
                    "bias": back.sum(axis=0), "output": pooled.T @ error, "offset": error.sum(axis=0)}
        for n in names:
            mean[n] = 0.9 * mean[n] + 0.1 * gradient[n]
            square[n] = 0.99 * square[n] + 0.01 * gradient[n] ** 2
            change = mean[n] / (1 - 0.9 ** step) / (np.sqrt(square[n] / (1 - 0.99 ** step)) + 1e-8)
            setattr(model, n, getattr(model, n) - STEP * (1 - step / STEPS) * change)
    return model


def train(docs: DataFrame) -> LanguageModel | None:
    """Fit on labelled documents outside the held-out third; None if there are none.

    Up to ``SAMPLE_DOCUMENTS`` documents of each language are used, the first by
    a hash of their ids, with up to ``SAMPLE_CHARS`` characters from a hashed
    place in each. Rows without an id, text or language teach nothing.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, SAMPLE_DOCUMENTS / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    start = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int")
    rows = (known.where(draw < share[F.col("lang")])
            .select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of each row's whole text.

    ``lang_pred`` is a language the model has learned, or ``und`` with a score of
    0 for a null text or one without letters, and for every text if there is no
    model. Rows are independent and other columns are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        tables = model.pair_tables()
        for batch, texts in text_chunks(batches):
            windows, rows = windows_of(texts)
            judged = np.concatenate([model.judge(windows[i:i + 64], tables) for i in range(0, len(windows), 64)])
            mean = np.add.reduceat(judged, np.cumsum(rows) - rows) / rows[:, None]
            lettered = [any(map(str.isalpha, t)) for t in texts]
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(mean.argmax(axis=1), lettered, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names), pa.array(np.where(lettered, mean.max(axis=1), 0.0))],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model of the labelled ones outside the held-out third."""
    docs = documents(spark, data_dir)
    return languages(docs, train(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                               "lang_pred", "score")
