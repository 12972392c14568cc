"""The tree of shared conversation beginnings, with totals for every subtree.

Each distinct sequence of first turns is a node. A prefix is named by two 64-bit hashes, each the
exclusive or of its turns' hashes with their positions, so a parent's name follows from the
child's without a join, and running hashes of a very long conversation can be computed in parts.

Subtree totals come from parallel tree contraction. Rounds alternate two steps on the table of
nodes that remain: rake adds all leaves to their parents, and compress takes nodes with a single
child out of their chains, every second one at a time, leaving their own sums on the link to the
child. Both shrink deep and wide trees alike in a logarithmic number of rounds. The contracted
nodes are then put back in reverse order, each with the total of the child that took its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.common import saved
from sextant.plans.ranges import cut_long_groups, with_running

#: Conversation ids are joined to text in blocks of so many consecutive ids.
ID_BLOCK = 1 << 16
#: Parents with more than a thousandth of all nodes as children; there are fewer than a thousand.
BUSY_PARENTS = 1000


def numbered_turns(turns: DataFrame, parts: int | None = None) -> DataFrame:
    """``conv_id, position, role, text``: turns numbered from 1 by ``turn``, nulls first.

    Null roles and texts become empty. Turns of equal number are ordered by role, then text. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                             for c in ("role", "text")])
    cut = cut_long_groups(rows, ["conv_id"], "turn", parts).withColumn("one", F.lit(1))
    return with_running(cut, ["conv_id"], ["turn", "role", "text"], "position", F.sum, "one",
                        lambda a, b: a + b).select("conv_id", "position", "role", "text")


def prefixes(turns: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per conversation and depth: ``conv_id, depth, a, b, parent_a, parent_b, chars``."""
    numbered = saved(numbered_turns(turns, parts).select(
        "conv_id", "position", F.char_length("text").alias("chars"),
        *[F.xxhash64(F.lit(salt), "position", "role", "text").alias(f"turn_{name}")
          for salt, name in enumerate("ab")]), "prefix-turns")
    cut = cut_long_groups(numbered, ["conv_id"], "position", parts)
    for name in "ab":
        cut = with_running(cut, ["conv_id"], ["position"], name, F.bit_xor, f"turn_{name}",
                           lambda x, y: x.bitwiseXOR(y))
    return cut.select("conv_id", F.col("position").alias("depth"), "a", "b",
                      *[F.col(n).bitwiseXOR(F.col(f"turn_{n}")).alias(f"parent_{n}") for n in "ab"],
                      "chars")


def tree_nodes(members: DataFrame) -> DataFrame:
    """Nodes of ``members``, one row per prefix with its parent's smallest member and its children.

    The few parents with very many children are sent to all tasks; their children would otherwise
    all meet in one.
    """
    nodes = saved(members.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
        F.max("chars").cast("long").alias("chars")), "prefix-nodes")
    children = nodes.where("depth > 0").groupBy(
        F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    parents = saved(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children"]), "prefix-parents")
    is_busy = F.col("n_children") * BUSY_PARENTS > nodes.count()
    named = parents.where("n_children > 0").select(
        F.col("a").alias("key_a"), F.col("b").alias("key_b"), F.col("conv_id").alias("found"), is_busy.alias("busy"))
    busy = F.broadcast(named.where("busy")).withColumnRenamed("found", "found_busy").drop("busy")
    with_busy = parents.join(busy, (F.col("parent_a") == F.col("key_a")) & (F.col("parent_b") == F.col("key_b")),
                             "left").drop("key_a", "key_b")
    key_a, key_b = (F.when(F.col("found_busy").isNull(), F.col(f"parent_{n}")).otherwise(F.col(n)) for n in "ab")
    joined = with_busy.join(named.drop("busy"), (key_a == F.col("key_a")) & (key_b == F.col("key_b")), "left")
    return joined.select(
        "a", "b", "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("found_busy", "found"))
        .alias("parent_conv_id"), "n_convs", "n_children", "chars")


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """``id`` and the totals of the columns ``sums`` over the subtree of each node of ``tree``.

    ``tree`` has ``id``, ``parent`` (null for the one root), ``depth``, ``kids`` (its number of
    children) and ``sums``.
    """
    up = [f"up_{s}" for s in sums]
    left = saved(tree.select("id", "parent", "depth", "kids", *sums, *[F.lit(0).cast("long").alias(u) for u in up]),
                 "tree-round")
    rounds: list[tuple[DataFrame, DataFrame]] = []
    for turn in count():
        if not left.where("parent is not null").head(1):
            break
        leaf = F.col("parent").isNotNull() & (F.col("kids") == 0)
        leaves = left.where(leaf).select("id", *sums)
        gains = left.where(leaf).groupBy(F.col("parent").alias("id")).agg(
            F.count("*").alias("lost"), *[F.sum(F.col(s) + F.col(u)).alias(f"gain_{s}") for s, u in zip(sums, up)])
        raked = saved(left.where(~leaf).join(gains, "id", "left").select(
            "id", "parent", "depth", (F.col("kids") - F.coalesce("lost", F.lit(0))).alias("kids"),
            *[(F.col(s) + F.coalesce(f"gain_{s}", F.lit(0))).alias(s) for s in sums], *up), "tree-raked")

        free = (F.col("parent").isNotNull() & (F.col("kids") == 1)
                & (F.shiftright("depth", turn % 31) % 2 == 1))
        heirs = raked.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.max(F.struct("id", free.alias("free"), *up)).alias("heir"))
        taken = saved(raked.where(free).join(heirs, "id").where("not heir.free").select(
            "id", "parent", "heir", *sums, *up), "tree-compressed")
        changes = taken.select("id", F.lit(True).alias("gone")).unionByName(taken.select(
            F.col("heir.id").alias("id"), F.lit(False).alias("gone"), F.col("parent").alias("new_parent"),
            *[(F.col(s) + F.col(u)).alias(f"more_{s}") for s, u in zip(sums, up)]), allowMissingColumns=True)
        left = saved(raked.join(changes, "id", "left").where("gone is null or not gone").select(
            "id", F.coalesce("new_parent", "parent").alias("parent"), "depth", "kids", *sums,
            *[(F.col(u) + F.coalesce(f"more_{s}", F.lit(0))).alias(u) for s, u in zip(sums, up)]), "tree-round")
        rounds.append((leaves, taken))

    known = left.select("id", *sums)
    for leaves, taken in reversed(rounds):
        total = [(F.col(f"t.{s}") + F.col(f"t.heir.{u}") + F.col(f"k.{s}")).alias(s) for s, u in zip(sums, up)]
        back = taken.alias("t").join(known.alias("k"), F.col("t.heir.id") == F.col("k.id")).select("t.id", *total)
        known = known.unionByName(saved(back, "tree-expanded")).unionByName(leaves)
    return known


def joined_id_hashes(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the hash of each node's ``conv_id``s, ascending and comma-joined.

    Blocks of ids are sorted and joined in parallel. What remains per node is to feed the blocks
    to the hash one after another, which holds one block at a time.
    """
    blocks = ends.groupBy("a", "b", F.expr(f"conv_id div {ID_BLOCK}").alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, hashlib.sha256(), []
        for batch in batches:
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == (a, b):
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(done)
            done = []
        yield _rows([(*node, digest.hexdigest())] if node else [])

    return blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select(
        "a", "b", "ids").mapInArrow(hashed, "a long, b long, ends_sha256 string")


def _rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"a": a, "b": b, "ends_sha256": h} for a, b, h in rows],
        pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_tree(turns: DataFrame, conversations: DataFrame, parts: int | None = None) -> DataFrame:
    """All nodes of the prefix tree of ``turns(conv_id, turn, role, text)``.

    ``conversations`` lists every ``conv_id``, also those without turns, which end at the root.
    Per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` over its subtree, and ``ends_sha256`` of the
    conversations that end there. ``saved_tokens`` adds up the text lengths that members after the
    first share. See :func:`numbered_turns` for nulls and ties; no conversations, no nodes.
    """
    ids = conversations.where("conv_id is not null").select("conv_id").distinct()
    nothing = [F.lit(0).cast("long").alias(name) for name in ("a", "b", "parent_a", "parent_b")]
    members = saved(prefixes(turns, parts).unionByName(ids.select(
        "conv_id", F.lit(0).alias("depth"), *nothing, F.lit(0).alias("chars"))), "prefix-members")
    nodes = saved(tree_nodes(members), "prefix-tree")
    parent = F.when(F.col("depth") > 0, F.struct(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    totals = subtree_totals(nodes.select(
        F.struct("conv_id", "depth").alias("id"), parent.alias("parent"), "depth",
        F.col("n_children").alias("kids"), (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    hashes = joined_id_hashes(last.select("conv_id", "last.a", "last.b"))
    return (nodes.join(hashes, ["a", "b"], "left").withColumn("id", F.struct("conv_id", "depth"))
            .join(totals, "id").select(
                "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
