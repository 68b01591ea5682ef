"""Line, passage and document repeats against plain searches through all pairs."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleetlens.llm.lines import drop_repeated_lines
from fleetlens.llm.repeats import LENGTH, without_repeats


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_lines_stay_in_their_first_document(odd_documents, odd_texts, no_documents):
    key = lambda line: lowered(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in odd_texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    keep = lambda i, line: len(key(line)) < 10 or min(holders[key(line)]) == i
    expected = {i: "\n".join(x for x in (t or "").split("\n") if keep(i, x)) for i, t in odd_texts.items()}
    clashing = odd_documents.withColumns({c: F.lit("of the input") for c in ("n_dropped", "_dropped", "dropped", "_doc_id", "key")})
    rows = drop_repeated_lines(clashing).collect()
    assert {(r._dropped, r.dropped, r._doc_id, r.key) for r in rows} == {("of the input",) * 4}
    assert {r.doc_id: r.text for r in rows} == expected
    assert {r.doc_id: r.n_dropped for r in rows}[12] == 1
    assert drop_repeated_lines(no_documents).collect() == []


def test_every_repeated_string_goes(odd_documents, odd_texts, no_documents):
    raw = {i: (t or "").encode() for i, t in odd_texts.items()}
    found = defaultdict(list)
    for i, data in raw.items():
        for start in range(len(data) - LENGTH + 1):
            found[data[start:start + LENGTH]].append((i, start))
    gone = {i: bytearray(len(data)) for i, data in raw.items()}
    for places in found.values():
        for i, start in places if len(places) > 1 else []:
            gone[i][start:start + LENGTH] = b"\1" * LENGTH
    rows = without_repeats(odd_documents).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {
        i: bytes(b for b, g in zip(data, gone[i], strict=True) if not g) for i, data in raw.items()}
    assert {r.doc_id: r.n_removed for r in rows} == {i: sum(g) for i, g in gone.items()}
    assert without_repeats(no_documents).collect() == []


def shingles(text):
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    words = [w for w in lowered(text).split(" ") if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def groups(odd_texts):
    sets = {i: shingles(t or "") for i, t in odd_texts.items()}
    name = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {i: new if n == old else n for i, n in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}
