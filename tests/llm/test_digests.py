"""Digests that stand for whole results, recomputed in plain Python from odd texts."""

import os
from hashlib import sha256

import numpy as np
import pytest
import tokenizers

from fleetlens.llm import bpe, fingerprints, lines, personal_data, repeats


@pytest.fixture(scope="module")
def folder(odd_documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd"))
    odd_documents.write.parquet(f"{path}/documents.parquet")
    return path


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_digests(spark, folder, odd_texts):
    tokenizer = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {}
    for i, text in odd_texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), digest(np.array(ids, dtype="<u4").tobytes()), digest(tokenizer.decode(ids, skip_special_tokens=False)))
    rows = bpe.token_digests(spark, folder).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows} == expected


def test_line_and_string_digests(spark, folder, odd_documents, odd_texts):
    kept = {r.doc_id: digest(r.text) for r in lines.drop_repeated_lines(odd_documents).collect()}
    assert {r.doc_id: r.kept_sha256 for r in lines.line_digests(spark, folder).collect()} == kept
    kept = {r.doc_id: digest(bytes(r.kept)) for r in repeats.without_repeats(odd_documents).collect()}
    found = repeats.repeat_digests(spark, folder).collect()
    assert {r.doc_id: r.kept_sha256 for r in found} == kept
    assert {r.doc_id: r.n_bytes for r in found} == {i: len((t or "").encode()) for i, t in odd_texts.items()}


def test_edited_texts(spark, folder, odd_texts):
    ids = sorted(odd_texts)
    expected = {}
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, guest = odd_texts[i] or "", odd_texts[after] or ""
        half = len(text) // 2
        expected[i] = len(text), digest(text[:len(text) - half] + guest[:half])
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, folder).collect()}
    assert {i: (r.n_chars, r.edited_sha256) for i, r in rows.items()} == expected
    assert rows[1].fingerprint == rows[2].fingerprint and rows[1].near_next == 1
