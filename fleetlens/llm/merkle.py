"""Hash trees over a table's rows, with a proof for every row that it belongs to the whole.

The trees are computed by time-forward processing. Nodes are labelled by the last
leaf below them and then by height, so children come before parents, and every
node sends its digest ahead to its parent. A priority queue ordered by label
holds what is under way. Within a block of ``2 ** HEIGHT`` leaves it is a heap in
memory, with one entry a level at most; between blocks it is external: Spark sorts
the digests by label on disk and hands them to the next sweep. The reversed sweeps
send the proofs down, from each root by way of its blocks to the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.llm.frames import saved
from fleetlens.operators.frames import attach_one_row, join_null_safe, number_rows

HEIGHT = 8
NODES = "tree long, place long, size long, digest string"
#: What a node hears from above: its proof and the roots over it. A proof has one step a level,
#: which is the digest of the other child after a mark for its side, or empty for an only child.
MESSAGE = [T.StructField("proof", T.ArrayType(T.StringType())), T.StructField("subroot", T.StringType()),
           T.StructField("root", T.StringType())]
LEFT, RIGHT = "<", ">"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values, each written after its length in bytes (null: ``-``), so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def parent_levels(leaves: list[str], height: int) -> list[list[str]]:
    """Digests of a block's nodes, level by level from its leaves on, found by sending each one ahead to its parent."""
    levels = [leaves, *([] for _ in range(height))]
    queue: list[tuple[int, int, int, str]] = []

    def send(level: int, place: int, digest: str) -> None:
        if level < height:
            last_leaf = ((place >> 1) + 1 << level + 1) - 1
            heapq.heappush(queue, (last_leaf, level + 1, place, digest))

    def receive(until: int) -> None:
        while queue and queue[0][0] < until:
            last_leaf, level, place, children = heapq.heappop(queue)
            if queue and queue[0][:2] == (last_leaf, level):
                children += heapq.heappop(queue)[3]
            levels[level].append(sha256(children.encode()).hexdigest())
            send(level, place >> 1, levels[level][-1])

    for place, digest in enumerate(leaves):
        receive(place)
        send(0, place, digest)
    receive(1 << height)
    return levels


def leaf_proofs(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """The proof of each leaf of a block; every node passes its own on to its children, with one step before it."""
    proofs = [above]
    for level in reversed(levels[:-1]):
        steps = [(LEFT if i & 1 else RIGHT) + level[i ^ 1] if i ^ 1 < len(level) else "" for i in range(len(level))]
        proofs = [[step, *proofs[i >> 1]] for i, step in enumerate(steps)]
    return proofs


def block_levels(leaves: list[dict]) -> list[list[str]]:
    return parent_levels([r["digest"] for r in leaves], min(HEIGHT, (leaves[0]["size"] - 1).bit_length()))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, key=lambda r: (r["tree"], r["place"] >> HEIGHT)):
        yield list(block)


def by_block(nodes: DataFrame, *first: Column) -> DataFrame:
    """All rows of a block of leaves one after the other, in order of ``first`` and then of their places."""
    return nodes.repartition("tree", F.shiftright("place", HEIGHT)).sortWithinPartitions(
        "tree", F.shiftright("place", HEIGHT), *first, "place")


def climb(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the tables of nodes ``HEIGHT`` levels apart above them; the last has the root of each tree.

    ``tree, place, size, digest``: ``place`` counts a tree's nodes of that table
    from 0 to ``size - 1``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            node = block[0] | {"place": block[0]["place"] >> HEIGHT, "size": -(-block[0]["size"] >> HEIGHT),
                               "digest": block_levels(block)[-1][0]}
            yield pa.RecordBatch.from_pylist([node])

    tables = [leaves]
    while len(tables) == 1 or not tables[-1].where("size > 1").isEmpty():
        nodes = tables[-1].select("tree", "place", "size", "digest")
        tables.append(saved(by_block(nodes).mapInArrow(run, NODES), "tree-nodes"))
    return tables


def descend(tables: list[DataFrame], messages: DataFrame) -> DataFrame:
    """The leaves with what ``messages`` (``tree`` and the fields of ``MESSAGE``) tell the root of each tree, proofs extended."""
    names = [f.name for f in MESSAGE]
    messages = messages.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(tables[:-1]):
        schema = T.StructType([*nodes.schema.fields, *MESSAGE])

        def run(batches: Iterator[pa.RecordBatch], schema=schema) -> Iterator[pa.RecordBatch]:
            for message, *leaves in blocks(batches):
                proofs = leaf_proofs(block_levels(leaves), message["proof"])
                told = {n: message[n] for n in names}
                yield pa.RecordBatch.from_pylist([r | told | {"proof": p} for r, p in zip(leaves, proofs, strict=True)],
                                                 schema=to_arrow_schema(schema))

        sent = messages.select("tree", F.shiftleft("place", HEIGHT).alias("place"), *names)
        both = nodes.unionByName(sent, allowMissingColumns=True).select(*schema.names)
        messages = by_block(both, F.col("proof").isNull()).mapInArrow(run, schema)
    return messages


def with_proofs(rows: DataFrame, by: str, order: str) -> DataFrame:
    """Add ``subroot, root, proof`` to rows with a digest ``leaf``: one tree for each value of ``by``, and one over them.

    A tree's leaves stand in the order of ``order`` (nulls first, ties by
    ``leaf``), the trees in the order of ``by`` (null is a value too and comes
    first). Two neighbours have the digest of their joined digests as parent; a
    last node without a neighbour has that of its own. A single leaf is its own
    root. ``proof`` leads from the leaf to ``root``, see ``folded``. Other columns
    stay, except that ones named like an added one are replaced; no rows give no rows.
    """
    kept = rows.drop(*[f.name for f in MESSAGE])
    row = F.struct(*kept.columns).alias("row")
    numbered = number_rows(saved(kept.select(F.col(by).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("digest"), row),
                                 "tree-leaves"), ["group", "order", "digest"])
    # The place of its first leaf names a tree, so that trees sort like their groups.
    trees = numbered.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    leaves = join_null_safe(numbered, trees, ["group"]).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest", "row")
    forest = climb(saved(leaves, "tree-leaves"))
    subroots = number_rows(forest[-1].select(F.col("tree").alias("below"), "digest"), ["below"])
    top = climb(saved(attach_one_row(subroots, subroots.agg(F.count("*").alias("size"))).select(
        F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"), "size", "digest", "below"), "tree-nodes"))
    start = top[-1].select("tree", F.array().cast("array<string>").alias("proof"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    told = descend(top, start).select(F.col("below").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return descend(forest, told).select("row.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by way of a proof; it is the true root only if the leaf is unchanged."""
    def step(node: Column, other: Column) -> Column:
        sibling = F.substring(other, 2, 64)
        return F.sha2(F.when(F.startswith(other, F.lit(LEFT)), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)
    return F.reduce(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """Digest of the siblings' digests from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
