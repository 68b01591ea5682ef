"""Conversations rebuilt from messages that quote what they answer.

Mail and forum exports often lack reply headers but quote earlier messages in
lines that start with ``>``, one mark per level. Quoted passages and their
paragraphs, lines and sentences are hashed and joined to the messages that first
said them, as a reply may quote only a part or answer between the lines. The
links order each mailbox's messages into conversations, whose turns are given
without the quotes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.frames import saved

QUOTE_MARKS = re.compile(r"(?:>[ \t]?)+")
SPACES = re.compile(r"\s+")
BLANK_LINES = re.compile(r"\n\s*\n")
SENTENCE_ENDS = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])")
#: Shorter pieces, in UTF-8 bytes, are often greetings or thanks, which any message may contain.
TELLING_BYTES = 20


def passages(text: str) -> list[tuple[int, str]]:
    """``(quote level, text)`` of each run of lines of one level; level 0 is the sender's own."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = QUOTE_MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line[marks.end():] if marks else line)
    return [(level, body) for level, lines in found if (body := "\n".join(lines).strip())]


def folded(text: str) -> bytes:
    """``text`` without what mail programs' re-wrapping and letter case change."""
    return SPACES.sub(" ", text.strip()).lower().encode("utf-8", "replace")


def passage_key(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


def pieces(passage: str) -> list[dict]:
    """``key, sentence, telling`` of a passage and each of its paragraphs, lines and sentences.

    The sentences together make up the passage. A telling piece is long enough to show its origin alone.
    """
    paragraphs = BLANK_LINES.split(passage)
    found = dict.fromkeys(map(folded, [passage, *paragraphs, *passage.split("\n")]), False)
    found |= dict.fromkeys((folded(s) for p in paragraphs for s in SENTENCE_ENDS.split(p)), True)
    return [{"key": passage_key(text), "sentence": sentence, "telling": len(text) >= TELLING_BYTES}
            for text, sentence in found.items() if text]


def parsed(messages: DataFrame) -> DataFrame:
    """Messages with their own words as ``text`` and ``passages``, the level, hash and pieces of each."""
    fields = ("mailbox", "message_id", "sent", "role")
    kinds = [f"{c} {messages.schema[c].dataType.simpleString()}" for c in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.struct([("key", pa.binary()), ("sentence", pa.bool_()), ("telling", pa.bool_())])
        passages_type = pa.list_(pa.struct([("level", pa.int32()), ("key", pa.binary()), ("pieces", pa.list_(piece))]))
        for batch in batches:
            found = [passages(t or "") for t in batch.column(4).to_pylist()]
            own = ["\n\n".join(body for level, body in f if not level) for f in found]
            keys = [[{"level": level, "key": passage_key(folded(body)), "pieces": pieces(body)} for level, body in f]
                    for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(own), pa.array(keys, passages_type)],
                                             names=[*fields, "text", "passages"])

    return messages.where("message_id IS NOT NULL").select(*fields, "text").mapInArrow(
        run, ", ".join([*kinds, "text string", "passages array<struct<level: int, key: binary, "
                        "pieces: array<struct<key: binary, sentence: boolean, telling: boolean>>>>"]))


def reply_links(messages: DataFrame) -> DataFrame:
    """``message_id, parent_id`` for the parsed messages that quote an earlier one of their mailbox.

    The least nested level with a known quote decides, then the latest message
    quoted. A piece that several messages contain belongs to the first of them,
    or to the first that said nothing else in that passage. Such pieces and short
    ones (greetings, signatures) count only if all that the level quotes is known:
    they may also stand in a message that is missing from the mailbox.
    """
    said = (messages.where("sent IS NOT NULL")
            .select("mailbox", "message_id", "sent", F.explode("passages").alias("p"))
            .select("mailbox", "message_id", "sent", "p.level", F.col("p.key").alias("passage"), F.explode("p.pieces").alias("k"))
            .select("mailbox", "message_id", "sent", "level", "passage", "k.*"))
    source = F.struct("sent", "message_id")
    first = said.where("level = 0").groupBy("mailbox", "key").agg(
        F.min(source).alias("within"), F.min(F.when(F.col("passage") == F.col("key"), source)).alias("alone"),
        (F.min("passage") != F.max("passage")).alias("shared"))
    earlier = [F.when(F.col(f"{c}.sent") < F.col("sent"), F.col(c)) for c in ("alone", "within")]
    quoted = said.where("level > 0").drop("passage").join(first, ["mailbox", "key"], "left").withColumn(
        "source", F.coalesce(*earlier))
    levels = quoted.groupBy("message_id", "level").agg(
        F.max(F.when(F.col("telling") & ~F.col("shared"), F.col("source"))).alias("sure"),
        F.max("source").alias("likely"), F.bool_and(F.col("source").isNotNull() | ~F.col("sentence")).alias("known"))
    return (levels.withColumn("source", F.coalesce("sure", F.when(F.col("known"), F.col("likely"))))
            .where("source IS NOT NULL").groupBy("message_id")
            .agg(F.max(F.struct(-F.col("level"), F.col("source"))).alias("best"))
            .select("message_id", F.col("best.source.message_id").alias("parent_id")))


def conversation_roots(links: DataFrame) -> DataFrame:
    """``message_id, root_id, depth`` of every linked message.

    Each pass doubles the number of links followed, and only messages that have
    not come to the beginning of their conversation take part in the next.
    """
    open_ = links.select("message_id", F.col("parent_id").alias("root_id"), F.lit(1).cast("long").alias("depth"))
    done = open_.limit(0)
    while True:
        onward = done.unionByName(open_).select(F.col("message_id").alias("root_id"), F.col("root_id").alias("_next"),
                                                F.col("depth").alias("_more"))
        longer = saved(open_.join(onward, "root_id", "left").select(
            "message_id", F.coalesce("_next", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
            F.col("_next").isNotNull().alias("moved")), "reply-roots")
        done = done.unionByName(longer.where("NOT moved").drop("moved"))
        open_ = longer.where("moved").drop("moved")
        if open_.isEmpty():
            return done


def conversations(messages: DataFrame) -> DataFrame:
    """Turns of the conversations in ``mailbox, message_id, sent, role, text``, one row per message.

    Returns ``conversation_id`` (the message that began it), ``depth`` (replies
    above this one), ``message_id, parent_id, role, text`` (own words only) and
    ``chat``, the turn as ``<|role|>`` and text. Sort by ``conversation_id, depth,
    message_id`` to read them. ``message_id`` must be unique; rows without one are
    left out. A message that quotes nothing known, or has no mailbox or time,
    begins a conversation; a null text is empty and a null role is ``user``.
    Other columns are ignored.
    """
    parts = saved(parsed(messages), "parsed-messages")
    links = saved(reply_links(parts), "reply-links")
    role = F.coalesce("role", F.lit("user"))
    return (parts.drop("passages").join(links, "message_id", "left").join(conversation_roots(links), "message_id", "left")
            .select(F.coalesce("root_id", "message_id").alias("conversation_id"),
                    F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "message_id", "parent_id",
                    role.alias("role"), "text", F.concat(F.lit("<|"), role, F.lit("|>\n"), "text").alias("chat")))
