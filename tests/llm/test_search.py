"""Fingerprints, personal data, benchmark leaks and reply links on small made-up rows."""

import re
import time

from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, fingerprints, personal_data, replies


def test_fingerprints_follow_the_text(odd_documents, odd_texts, no_documents):
    rows = fingerprints.fingerprints(odd_documents.select("doc_id", "text"), ["doc_id"]).collect()
    found = {r.doc_id: (r.high, r.low) for r in rows}
    apart = lambda a, b: sum(bin((x ^ y) & (1 << 64) - 1).count("1") for x, y in zip(found[a], found[b], strict=True))
    assert found.keys() == odd_texts.keys() and found[4] == found[5] == found[6] == (0, 0)
    assert apart(1, 2) == apart(7, 8) == 0 and apart(1, 3) < 20 < apart(1, 9)
    assert fingerprints.fingerprints(no_documents.select("doc_id", "text"), ["doc_id"]).collect() == []


def test_radius_search_finds_all_pairs(spark):
    base = 0x123456789ABCDEF
    prints = [(base, 77), (base ^ 1, 77), (base ^ (1 << 40) ^ (1 << 20), 77 ^ (1 << 63) - (1 << 64)), (base ^ 0b1111, 77), (-5, 9), (None, 1)]
    table = spark.createDataFrame(prints, "high long, low long")
    rows = fingerprints.within_radius(table, table.limit(1), 3).collect()
    assert {(r.high, r.low): r.distance for r in rows} == {prints[0]: 0, prints[1]: 1, prints[2]: 3}


def test_next_document_in_order_of_id(odd_documents, odd_texts):
    rows = fingerprints.beside_next(odd_documents.select("doc_id", "text")).where("guest = 0").collect()
    ids = sorted(odd_texts)
    assert {r.doc_id: r.next_text for r in rows} == {i: odd_texts[j] for i, j in zip(ids, ids[1:] + ids[:1], strict=True)}


# Made-up personal data for the test; the addresses and numbers belong to nobody.
PERSONAL = [
    "write to ana.b+c@mail.example.com_x@d.example now", "😀 10.0.0.255 and 10.0.0.256 or 1.2.3.4.5.6.7.8", "a@b @c.d x@y.z",
    "card 4539 1488 0343 6467, not 4539148803436468", "call +1 (132) 555-1352 or +12 3", "token = \"" + "0a1b2c3d" * 5 + "\"",
    "", None, "9" * 3000, "a" * 50_000, "+1" * 500,
]


def test_spans_found_by_rule(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def fits(kind, value):
        number = re.sub("[^0-9]", "", value)
        luhn = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(number)))) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 12 <= len(number) <= 19 and luhn, "phone": 9 <= len(number) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string").withColumn("base", F.lit(1))
    found = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    for i, text in enumerate(PERSONAL):
        expected = {(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "") if len(text) < 40_000 and fits(k, m[0])}
        assert {(s.kind, s.start, s.end) for s in found[i].base} == expected, text
    assert personal_data.personal_data(docs.limit(0)).collect() == []


def test_many_spans_in_one_text_take_linear_time(spark):
    address = lambda i: f"a{i}@mail.example"

    def seconds(count):
        docs = spark.createDataFrame([(1, " ".join(map(address, range(count))))], "doc_id long, text string")
        start = time.monotonic()
        spans = personal_data.candidates(docs).first().base
        assert len(spans) == count and (spans[-1].start, spans[-1].value) == (spans[-2].end + 1, address(count - 1))
        return time.monotonic() - start

    seconds(129)
    assert seconds(40_000) < 3 * seconds(20_000) + 2


def test_keys_of_any_length_are_candidates(spark):
    text = f"secret {'0a' * 50} and {'1' * 90} or {'b' * 90}"
    other = personal_data.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().other
    assert [(s.kind, s.start, s.end) for s in other] == [("key", 7, 107)]


def test_label_model_trusts_labelers_that_agree_with_the_rules():
    counts = {(1, 1, 1, 0): 300, (0, 1, 1, 0): 40, (0, -1, -1, 0): 200, (0, 1, -1, 0): 20}
    belief = personal_data.label_model(counts)
    assert belief[0, 1, 1, 0] > 0.9 > 0.5 > belief[0, -1, -1, 0]


def test_leaked_items_are_found(spark, odd_texts, odd_documents, no_documents):
    inside = " ".join(odd_texts[15].split(" ")[7000:7060])
    benchmark = spark.createDataFrame([(1, inside), (2, "What colour is the sky above Lisbon today? It is blue."), (3, None), (4, ""), (5, "...")],
                                      "item_id long, text string")
    asked = spark.createDataFrame([(50, "He asked: what COLOUR is the sky above lisbon today? It is blue. Then he left."),
                                   (51, "What colour is the sea?")], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").unionByName(asked)
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()} == {(15, 1), (50, 2)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {*odd_texts, 51} - {15}
    assert decontaminate.leaks(no_documents, benchmark).collect() == decontaminate.leaks(docs, benchmark.limit(0)).collect() == []


def test_scores_do_not_depend_on_how_items_are_grouped(spark, sf01, monkeypatch):
    docs, benchmark = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = lambda: sorted((r.doc_id, r.item_id, round(r.score, 3)) for r in decontaminate.leaks(docs, benchmark).collect())
    whole = rows()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 32)
    monkeypatch.setattr(decontaminate, "SEARCH_ITEMS", 96)
    assert rows() == whole != []


def test_replies_are_linked_through_their_quotes(spark):
    # Made-up mails for the test.
    mails = [("m", "a", 1, "user", "Shall we meet?"), ("m", "b", 2, None, "Yes.\n> shall  we\n> meet?"),
             ("m", "c", 3, "user", "Fine\n> Yes.\n>> Shall we meet?"), ("m", "d", 4, "user", "Late\n> Shall we meet?"),
             ("n", "e", 5, "user", "> Shall we meet?\nNo quote of this mailbox"), (None, "f", None, None, None)]
    messages = spark.createDataFrame(mails, "mailbox string, message_id string, sent long, role string, text string")
    rows = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in replies.conversations(messages).collect()}
    assert rows == {"a": ("a", 0, None, "Shall we meet?"), "b": ("a", 1, "a", "Yes."), "c": ("a", 2, "b", "Fine"),
                    "d": ("a", 1, "a", "Late"), "e": ("e", 0, None, "No quote of this mailbox"), "f": ("f", 0, None, "")}
    assert replies.conversations(messages.limit(0)).collect() == []


def test_replies_may_quote_a_part_or_answer_between_the_lines(spark):
    # Made-up mails for the test.
    plan = "Hi Ann,\n\nThe van leaves the depot at six. Can you\ndrive it to Porto?\n\nThe invoice for May is still open.\n\nThanks, Bo"
    mails = [("a", 1, plan), ("b", 2, "Hi Ann,\n\nLunch is at noon in the small room.\n\nThanks, Bo"),
             ("paragraph", 3, "> The invoice for May is still open.\n\nPaid today."),
             ("inline", 4, "> The van leaves the depot at six. Can you\nToo early.\n> drive it to Porto?\nGladly.\n> [...]"),
             ("rewrapped", 5, "> Can you drive it\n> to Porto?\nI can too."),
             ("answer", 6, "> Too early.\n> Gladly.\nThen leave at seven."),
             ("missing", 7, "> Hi Ann,\n>\n> This mail is not in the mailbox.\n>\n> Thanks, Bo\nI see."),
             ("greeting", 8, "> Thanks, Bo\nYou are welcome.")]
    messages = spark.createDataFrame([("m", i, sent, "user", text) for i, sent, text in mails],
                                     "mailbox string, message_id string, sent long, role string, text string")
    parents = {r.message_id: r.parent_id for r in replies.conversations(messages).collect()}
    assert parents == {"a": None, "b": None, "paragraph": "a", "inline": "a", "rewrapped": "a", "answer": "inline",
                       "missing": None, "greeting": "a"}
