"""Byte-pair encoding of whole texts, and decoding back, with a given word-level vocabulary.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: text is
composed (NFC), lower-cased and split into words, each word's UTF-8 bytes are
the first symbols, and the last symbol of a word carries a suffix. Words are
merged together: the symbols of many words lie in one flat array, and each
round finds every word's lowest-rank pair by binary search over sorted pair keys.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import documents, text_chunks

VOCABULARY_FILE = "word_bpe_49k.json"
NO_MERGE = np.iinfo(np.int64).max
CACHED_PIECES = 600_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Tokens, special tokens and merges of one vocabulary file, as sorted arrays."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max(*ids.values(), *self.special.values()) + 1
        self.tokens = [""] * self.size
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], dtype=np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        suffix = spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols], dtype=np.int64)
        self.last = np.array([ids[s + suffix] for s in symbols], dtype=np.int64)
        self.words = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if "pattern" in p))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def split(self, piece: str) -> list[str]:
        """The words of a text or piece of one; a special token written out in it is one word."""
        if "<|" not in piece:
            return self.words.findall(normalised(piece))
        words: list[str] = []
        for part in self.specials.split(piece):
            words += [part] if part in self.special else self.words.findall(normalised(part))
        return words

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed token ids of each piece; every distinct word is merged once."""
        words = [self.split(p) for p in pieces]
        distinct = list(set().union(*words) - self.special.keys())
        ids = dict(zip(distinct, self.encode_words(distinct), strict=True))
        ids |= {t: np.array([i], dtype="<u4").tobytes() for t, i in self.special.items()}
        return [b"".join(map(ids.__getitem__, w)) for w in words]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        length = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        flat = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(length) - 1
        symbols[ends] = self.last[flat[ends]]
        owner = np.repeat(np.arange(len(raw), dtype=np.int32), length)
        rank = np.append(self.ranks(symbols, owner, np.arange(len(symbols) - 1)), NO_MERGE)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            symbols, owner, rank, finished = self.merge_round(symbols, owner, rank)
            done.append(finished)
        owner = np.concatenate([o for o, _ in done])
        ids = np.concatenate([s for _, s in done])[np.argsort(owner, kind="stable")].astype("<u4")
        stops = np.cumsum(np.bincount(owner, minlength=len(raw))) * 4
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *stops[:-1]], stops, strict=True)]

    def ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge rank of the pairs that start at the positions ``at``."""
        keys = symbols[at] * self.size + symbols[at + 1]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (owner[at] == owner[at + 1]), self.order[found], NO_MERGE)

    def merge_round(self, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray):
        """Merge every word's lowest-rank pair wherever it stands; set aside words without one."""
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
        kept = lowest < NO_MERGE
        finished = owner[~kept], symbols[~kept]
        hit = np.flatnonzero((rank == lowest) & kept)
        if not len(hit):
            return symbols[:0], owner[:0], rank[:0], finished
        # In a run like "aaa" neighbouring pairs overlap: every second one merges, from the left.
        order = np.arange(len(hit))
        run_start = np.maximum.accumulate(np.where(np.append(True, np.diff(hit) > 1), order, 0))
        hit = hit[(order - run_start) % 2 == 0]
        symbols[hit] = self.merged[rank[hit]]
        kept[hit + 1] = False
        moved = (np.cumsum(kept) - 1)[hit]
        symbols, owner, rank = symbols[kept], owner[kept], rank[kept]
        # Only pairs beside a merged symbol have changed.
        rank[-1] = NO_MERGE
        changed = np.concatenate([moved, moved[moved > 0] - 1])
        changed = changed[changed < len(symbols) - 1]
        rank[changed] = self.ranks(symbols, owner, changed)
        return symbols, owner, rank, finished

    def decode(self, ids: bytes) -> str:
        """Tokens of packed ids joined by spaces, as the vocabulary defines no other decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def normalised(text: str) -> str:
    """Composed, then lower-cased letter by letter (a final capital sigma is no special case)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def read_vocabulary(folder: str | None = None) -> str:
    """Text of the vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode each row's whole ``text``: ``doc_id``, ``token_ids``.

    ``token_ids`` is binary, the ids as little-endian unsigned 32-bit integers,
    the form in which training jobs store token files. Rows are independent:
    repeated ids or texts stay, other columns are ignored, and a null or empty
    text has no tokens. ``vocabulary`` is the vocabulary file's text, a few
    megabytes whatever the corpus.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(shared.value)
        known: dict[str, bytes] = {}
        for batch, texts in text_chunks(batches):
            # No word crosses a space, so texts are looked up piece by piece.
            pieces = [t.split(" ") for t in texts]
            if len(known) > CACHED_PIECES:
                known = {}
            new = list(set().union(*pieces) - known.keys())
            known.update(zip(new, vocab.encode_pieces(new), strict=True))
            ids = [b"".join(map(known.__getitem__, p)) for p in pieces]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             names=["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type(docs)}, token_ids binary")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``token_ids`` (null: empty), to ``doc_id, token_ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = Vocabulary(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [vocab.decode(ids.as_py() or b"") for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(
        run, f"doc_id {id_type(encoded)}, token_ids binary, decoded string")


def id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    vocabulary = read_vocabulary()
    coded = decode(encode(documents(spark, data_dir), vocabulary), vocabulary)
    return coded.select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
