"""Finding benchmark items that leaked into documents, by BM25 search with block-max pruning.

The benchmark is indexed, and every passage of every document is a query. Items
are grouped in blocks of similar length; a block whose best possible score for a
passage stays below its threshold is skipped, so only the few remaining blocks
are scored. Hits then need most of the item's question and answer in the passage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.frames import documents, text_chunks

MARKS = re.compile(r"\W+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
K1, B = 1.2, 0.75
BLOCK_ITEMS = 16
INDEX_ITEMS = 512
SEARCH_ITEMS = 16_384
MIN_SCORE_SHARE = 0.5
MIN_QUESTION_OVERLAP = 0.5
MIN_ANSWER_OVERLAP = 0.8
SHINGLE_WORDS = 5
CACHED_PIECES = 600_000


def words(text: str) -> list[str]:
    """Pieces between white space, lower-cased and without marks; pieces of marks only are left out."""
    return [w for w in (MARKS.sub("", p).lower() for p in text.split()) if w]


class Terms(dict):
    """Number of each term by the piece of text that holds it: -1 if no item has it, -2 for marks only."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.numbers = {t: k for k, t in enumerate(terms)}

    def __missing__(self, piece: str) -> int:
        word = MARKS.sub("", piece).lower()
        number = self.numbers.get(word, -1) if word else -2
        if len(self) < CACHED_PIECES:
            self[piece] = number
        return number

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers of all texts in one array, and how many each text has."""
        found = [np.fromiter(map(self.__getitem__, t.split()), dtype=np.int64) for t in texts]
        found = [f[f > -2] for f in found]
        return np.concatenate(found), np.fromiter(map(len, found), dtype=np.int64, count=len(found))


def shingles(terms: list, size: int) -> set[tuple]:
    return {tuple(terms[i:i + size]) for i in range(len(terms) - size + 1)}


@dataclass
class Collection:
    """What BM25 weights need to know of all items: how many, their mean length, and how many have each term."""

    items: int
    mean_length: float
    having: Counter[str]


def collection(texts: Iterator[str]) -> Collection:
    count, length, having = 0, 0, Counter()
    for text in texts:
        if own := words(text):
            count, length = count + 1, length + len(own)
            having.update(set(own))
    return Collection(count, length / max(count, 1), having)


class ItemIndex:
    """BM25 weights of up to ``INDEX_ITEMS`` items, with each term's largest weight per block."""

    def __init__(self, items: list[tuple[int, str]], every: Collection):
        parts = [question_and_answer(text) for _, text in items]
        order = sorted(range(len(items)), key=lambda i: len(parts[i][0]) + len(parts[i][1]))
        self.items = [items[i][0] for i in order]
        parts = [parts[i] for i in order]
        tokens = [q + a for q, a in parts]
        self.terms = Terms(sorted(set().union(*tokens)))
        number = self.terms.numbers
        self.run = [min(SHINGLE_WORDS, len(q)) for q, _ in parts]
        self.questions = [shingles([number[t] for t in q], n) for (q, _), n in zip(parts, self.run, strict=True)]
        self.answers = [{number[t] for t in a} for _, a in parts]
        length = np.array([len(t) for t in tokens])
        self.half_passage = int(length.max())
        counts = np.zeros((len(number), len(items)), dtype=np.float32)
        for i, own in enumerate(tokens):
            np.add.at(counts[:, i], [number[t] for t in own], 1)
        found = np.array([every.having[t] for t in number]).reshape(-1, 1)
        idf = np.log(1 + (every.items - found + 0.5) / (found + 0.5))
        norm = K1 * (1 - B + B * length / every.mean_length)
        self.weights = (idf * counts * (K1 + 1) / (counts + norm)).astype(np.float32)
        self.least = MIN_SCORE_SHARE * self.weights.sum(axis=0)
        starts = np.arange(0, len(items), BLOCK_ITEMS)
        self.block_best = np.maximum.reduceat(self.weights, starts, axis=1)
        self.block_least = np.minimum.reduceat(self.least, starts) * (1 - 1e-4)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, float, float, float]]:
        """Verified hits: text number, item, score, question overlap, answer overlap."""
        half = self.half_passage
        terms, length = self.terms.read(texts)
        width = len(self.block_best)
        first = np.cumsum(length) - length
        passages = np.maximum(1, -(-length // half) - 1)
        first_passage = np.cumsum(passages) - passages
        known = np.flatnonzero(terms >= 0)
        owner = np.repeat(np.arange(len(texts)), length)[known]
        # Passages are two half passages long and overlap by one, so every item lies in one whole.
        within = (known - first[owner]) // half
        later = within < passages[owner]
        earlier = within > 0
        passage = np.concatenate([(first_passage[owner] + within)[later], (first_passage[owner] + within - 1)[earlier]])
        pair = np.unique(passage * width + np.concatenate([terms[known][later], terms[known][earlier]]))
        if not len(pair):
            return
        passage, term = np.divmod(pair, width)
        starts = np.flatnonzero(np.append(True, np.diff(passage) > 0))
        queries = passage[starts]
        possible = np.add.reduceat(self.block_best[term], starts, axis=0) >= self.block_least
        size = np.diff(np.append(starts, len(passage)))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for block in np.flatnonzero(possible.any(axis=0)):
            span = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
            left = possible[:, block]
            own = self.weights[term[np.repeat(left, size)], span]
            scores = np.add.reduceat(own, np.cumsum(size[left]) - size[left], axis=0)
            for row, column in np.argwhere(scores >= self.least[span]):
                query, i = queries[left][row], span.start + column
                text = int(np.searchsorted(first_passage, query, side="right")) - 1
                begin = first[text] + (query - first_passage[text]) * half
                overlap = self.overlap(i, terms[begin:min(begin + 2 * half, first[text] + length[text])].tolist())
                if overlap[0] >= MIN_QUESTION_OVERLAP and overlap[1] >= MIN_ANSWER_OVERLAP:
                    found = float(scores[row, column]), *overlap
                    best[text, i] = max(found, best.get((text, i), found))
        for (text, i), found in sorted(best.items()):
            yield text, self.items[i], *found

    def overlap(self, item: int, passage: list[int]) -> tuple[float, float]:
        """Share of the question's five-word runs and of the answer's words that the passage has."""
        question, answer = self.questions[item], self.answers[item]
        return (len(question & shingles(passage, self.run[item])) / len(question),
                len(answer & set(passage)) / len(answer) if answer else 1.0)


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words before the last sentence and in it; all are question if fewer than five come before it."""
    sentences = [w for w in map(words, SENTENCE_END.split(text.strip())) if w]
    question = sum(sentences[:-1], [])
    if len(question) < SHINGLE_WORDS:
        return sum(sentences, []), []
    return question, sentences[-1]


def item_indexes(benchmark: DataFrame) -> Iterator[list[ItemIndex]]:
    """Indexes of up to ``SEARCH_ITEMS`` items at a time, so a large benchmark takes several searches.

    Weights come from all items, so scores do not depend on how items are grouped.
    """
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    every = collection(r.text for r in rows.toLocalIterator())
    items = ((r.item_id, r.text) for r in rows.toLocalIterator() if words(r.text))
    while group := list(islice(items, SEARCH_ITEMS)):
        yield [ItemIndex(group[i:i + INDEX_ITEMS], every) for i in range(0, len(group), INDEX_ITEMS)]


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaked items per document: ``doc_id, item_id, score, question_overlap, answer_overlap``.

    One row for each row of ``docs`` and item found in it, with the best passage.
    Null or empty texts and items hold nothing; repeated rows are each reported.
    Other columns of either table are ignored.
    """
    spark = docs.sparkSession
    kind, item_kind = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = (f"doc_id {kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double")

    def searched(indexes: list[ItemIndex]) -> DataFrame:
        shared = spark.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_chunks(batches):
                hits = [hit for index in shared.value for hit in index.search(texts)]
                if hits:
                    rows, *rest = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), *map(pa.array, rest)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    found = [searched(indexes) for indexes in item_indexes(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark item is found; null and empty texts hold none and stay."""
    for indexes in item_indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch, texts in text_chunks(batches):
                leaked = {hit[0] for index in shared.value for hit in index.search(texts)}
                yield batch.filter(pa.array([i not in leaked for i in range(len(texts))]))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with how well they match."""
    return leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
