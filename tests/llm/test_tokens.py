"""Encoding and decoding against the tokenizers library."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlens.llm.bpe import VOCABULARY_FILE, Vocabulary, decode, encode, read_vocabulary

VOCABULARY = Vocabulary(read_vocabulary())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def expected(text):
    ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
    return ids, LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aabbcdeS'tT .,!?\n\t12²éÉ́ßİΣσ漢😀\x1c |<>", max_size=60))
def test_pieces_match_the_library(text):
    ids = b"".join(VOCABULARY.encode_pieces(text.split(" ")))
    assert (np.frombuffer(ids, "<u4").tolist(), VOCABULARY.decode(ids)) == expected(text)


def test_round_trip_of_odd_texts(odd_documents, odd_texts, no_documents):
    vocabulary = read_vocabulary()
    rows = decode(encode(odd_documents, vocabulary), vocabulary).collect()
    assert {r.doc_id: (np.frombuffer(r.token_ids, "<u4").tolist(), r.decoded) for r in rows} == {
        i: expected(t) for i, t in odd_texts.items()}
    assert decode(encode(no_documents, vocabulary), vocabulary).collect() == []
