"""Hash trees and proofs against trees built level by level in plain Python."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.merkle import folded, leaf_digest, proof_digest, with_proofs

DOCUMENTS = "doc_id long, lang string, text string, root string"


def sha(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and for each leaf the digests of its siblings upwards."""
    level, siblings, places = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for own, place in zip(siblings, places):
            own += level[place ^ 1:(place ^ 1) + 1]
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
        places = [p // 2 for p in places]
    return level[0], siblings


def plain_manifest(rows):
    groups = defaultdict(list)
    for doc_id, lang, text, _ in rows:
        groups[lang].append((doc_id is not None, doc_id or 0, sha(written(doc_id), written(lang), written(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, upper = plain_tree([trees[g][0] for g in names])
    return sorted((leaf, trees[g][0], root, sha(*own, *above))
                  for g, above in zip(names, upper) for (*_, leaf), own in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("count", [0, 1, 5, 700])
def test_proofs_match_plain_trees(spark, count):
    langs = ["en", "de", "é", None, "Z", "en", "en"]
    rows = [(i, langs[i % 7], f"text {i} ü" if i % 5 else None, "of the input") for i in range(count)]
    if count > 5:
        # Repeated rows, a missing id, a group of one and one that ends right after a full block.
        rows += rows[:3] + [(None, None, "no id", None), (9000, "alone", "", "")]
        rows += [(10_000 + i, "block", "same text", "") for i in range(257)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5).withColumn(
        "leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    proven = with_proofs(docs, by="lang", order="doc_id").withColumn("folded", folded(F.col("leaf"), F.col("proof")))
    found = proven.select("leaf", "subroot", "root", proof_digest(F.col("proof")), "folded", "doc_id", "text").collect()
    assert sorted(tuple(r)[:4] for r in found) == (plain_manifest(rows) if rows else [])
    assert all(r.folded == r.root for r in found)
    assert sorted(map(repr, ((r.doc_id, r.text) for r in found))) == sorted(repr((r[0], r[2])) for r in rows)


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), leaf_digest(F.col("id")).alias("leaf"))
    changed = folded(leaf_digest(F.when(F.col("doc_id") == 7, 70).otherwise(F.col("doc_id"))), F.col("proof"))
    rows = with_proofs(docs, by="lang", order="doc_id").select("doc_id", (changed == F.col("root")).alias("sound")).collect()
    assert {r.doc_id for r in rows if not r.sound} == {7}
