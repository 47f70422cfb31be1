"""The prefix trie of conversations, and what sharing its prefixes would save.

A node stands for all conversations that begin with the same turns. What lies
below each node is summed up along an Euler tour: the tour enters and leaves
every node once, so a node's subtree is one stretch of it. The tour is a linked
list spread over the tasks; ranking the list gives every step its place, and
running totals over the places give each subtree's, however deep or wide the
trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairsketch.llm.tables import saved

#: Numbers in a row whose holders one task goes through in order.
BLOCK_BITS = 16
#: Steps of the tour that one task ranks by itself once the others are taken out.
LAST = 1 << 14
#: Conversation ids that are written into one string are alike but for so many bits.
CHUNK_BITS = 12


def _with_running(rows: DataFrame, name: str, kind: str, value: Column, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with ``name``: the sum, or the exclusive or, of ``value`` over a group's rows up to each row.

    ``rows`` have a column ``part``, and rows of a smaller part are earlier. A
    task goes through one part of a group at a time; parts are added up apart.
    """
    total, add = (F.sum, lambda x, y: x + y) if kind == "sum" else (F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = rows.groupBy(*group, "part").agg(total(value).alias("ahead"))
    parts = parts.select(*group, "part", total("ahead").over(earlier).alias("ahead")).where("ahead is not null")
    rows = rows.withColumn(name, total(value).over(so_far)).join(parts, [*group, "part"], "left")
    return rows.withColumn(name, add(F.col(name), F.coalesce("ahead", F.lit(0)))).drop("ahead")


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, p, q, own_p, own_q, chars`` of every turn, the root's included.

    ``p`` and ``q`` tell the conversation up to the turn: each is the exclusive
    or of a hash of every turn and its depth, and ``own_p`` and ``own_q`` are
    what the last turn adds.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", F.xxhash64(role, text).alias("p"), F.xxhash64(text, role, F.lit(1)).alias("q"),
        F.length(text).cast("long").alias("chars"),
    )
    order = ["turn", "p", "q"]
    parts = rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id())
    rows = _with_running(saved(parts, "turns_in_order"), "depth", "sum", F.lit(1).cast("long"), ["conv_id"], order)
    rows = rows.withColumns({"own_p": F.xxhash64("depth", "p"), "own_q": F.xxhash64("depth", "q")})
    rows = saved(rows.drop("p", "q"), "turn_depths")
    for name in ("p", "q"):
        rows = _with_running(rows, name, "xor", F.col(f"own_{name}"), ["conv_id"], ["depth"])
    return rows.select("conv_id", "depth", "p", "q", "own_p", "own_q", "chars")


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Point every link of a batch at the first step outside the batch that follows it.

    ``first`` is set for links that no other of the batch leads to.
    """
    for batch in batches:
        conv, step, to_conv, to_step, length = (
            batch.column(c).fill_null(-1).to_numpy(zero_copy_only=False) for c in ("conv_id", "step", "to_conv", "to_step", "length")
        )
        convs = np.unique(conv)
        width = int(max(step.max(), to_step.max())) + 2
        codes = np.searchsorted(convs, conv) * width + step
        order = np.argsort(codes)
        at = np.minimum(np.searchsorted(convs, to_conv), len(convs) - 1)
        found = order[np.minimum(np.searchsorted(codes, at * width + to_step, sorter=order), len(codes) - 1)]
        inside = (to_step >= 0) & (conv[found] == to_conv) & (step[found] == to_step)
        first = np.ones(len(conv), bool)
        first[found[inside]] = False
        end, ahead = np.where(inside, found, np.arange(len(conv))), np.where(inside, length, 0)
        while (end[end] != end).any():
            ahead, end = ahead + ahead[end], end[end]
        end = pa.array(end)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("step"), batch.column("to_conv").take(end), batch.column("to_step").take(end),
             pa.array(ahead + length[end.to_numpy()]), pa.array(first)],
            names=["conv_id", "step", "to_conv", "to_step", "length", "first"],
        )


def _shorten_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if rows is not None and rows.num_rows:
        yield from _shorten(iter(rows.to_batches()))


def rank_list(links: DataFrame) -> DataFrame:
    """``conv_id, step, left`` for every step of a linked list: how many steps there are from it to the end, itself included.

    ``links`` has ``conv_id, step`` and the step that follows, ``to_conv,
    to_step``, null for the last. Steps are taken out of the list until few are
    left: first all that follow another one in a task's batch, then in each
    round a quarter of them, by the toss of a coin, no two in a row. They are
    put back in the opposite order, each behind the step that followed it.
    """
    columns = "conv_id long, step long, to_conv long, to_step long, length long, first boolean"
    key, to = ["conv_id", "step"], ["to_conv", "to_step"]
    near = links.withColumn("length", F.lit(1).cast("long")).repartitionByRange(*key).sortWithinPartitions(*key)
    rows = saved(near.mapInArrow(_shorten, columns), "tour_links")
    taken_out, rows = [rows.where(~F.col("first"))], rows.where("first").drop("first")
    while rows.count() > LAST:
        coins = [F.xxhash64(F.lit(len(taken_out)), *cols) % 2 == 0 for cols in (key, to)]
        out = F.col("to_step").isNotNull() & coins[0] & ~coins[1]
        taken_out.append(rows.where(out))
        gone = taken_out[-1].select(
            F.col("conv_id").alias("to_conv"), F.col("step").alias("to_step"),
            F.struct("to_conv", "to_step", "length").alias("gone"),
        )
        kept = rows.where(~out).join(gone, to, "left")
        passed = [F.when(F.col("gone").isNull(), F.col(c)).otherwise(F.col(f"gone.{c}")).alias(c) for c in to]
        length = (F.col("length") + F.coalesce("gone.length", F.lit(0))).alias("length")
        rows = saved(kept.select(*key, *passed, length), "tour_links")
    last = rows.coalesce(1).mapInArrow(_shorten_all, columns)
    ranked = saved(last.select(*key, F.col("length").alias("left")), "tour_ranks")
    for rows in reversed(taken_out):
        behind = ranked.select(F.col("conv_id").alias("to_conv"), F.col("step").alias("to_step"), "left")
        left = (F.col("length") + F.coalesce("left", F.lit(0))).alias("left")
        ranked = ranked.union(saved(rows.join(behind, to, "left").select(*key, left), "tour_ranks"))
    return ranked


def _tour(nodes: DataFrame) -> DataFrame:
    """The links of the Euler tour: step ``2 * depth`` enters a node, the next number leaves it."""
    # Siblings follow each other by id; a node with very many children is gone through in blocks.
    parent = ["parent_conv_id", "depth"]
    nodes = nodes.withColumn("part", F.shiftright("conv_id", BLOCK_BITS))
    blocks = nodes.groupBy(*parent, "part").agg(F.min("conv_id").alias("conv_id"))
    beyond = blocks.select(*parent, "part", F.lead("conv_id").over(Window.partitionBy(*parent).orderBy("part")).alias("beyond"))
    in_block = F.lead("conv_id").over(Window.partitionBy(*parent, "part").orderBy("conv_id"))
    nodes = nodes.withColumn("sibling", in_block).join(beyond, [*parent, "part"], "left")
    sibling, depth = F.coalesce("sibling", "beyond"), F.col("depth")
    enter = F.struct(
        (2 * depth).alias("step"), F.coalesce("first_child", "conv_id").alias("to_conv"),
        F.when(F.col("first_child").isNull(), 2 * depth + 1).otherwise(2 * depth + 2).alias("to_step"),
    )
    leave = F.struct(
        (2 * depth + 1).alias("step"), F.coalesce(sibling, "parent_conv_id").alias("to_conv"),
        F.when(depth == 0, None).when(sibling.isNull(), 2 * depth - 1).otherwise(2 * depth).alias("to_step"),
    )
    return nodes.select("conv_id", F.inline(F.array(enter, leave)))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where every conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` has the
    ``conv_id`` of every conversation where some have no turns. Turns are taken
    in the order of ``turn``, null first; rows that share it stand in an order
    that depends on what they say alone. A null role or text is an empty one,
    and rows without a ``conv_id`` are left out. Other columns are ignored.

    A node is told by its ``depth``, the number of turns, and its ``conv_id``,
    the smallest of its conversations. It has ``parent_conv_id`` (null at the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, itself
    included, without children), and ``saved_chars``: what its subtree would
    spare if every turn were kept once for all conversations that share it.
    The second table has every ``conv_id`` with ``depth, p, q`` of its last
    node. Without conversations both are empty.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    everyone = turns if conversations is None else conversations.where("conv_id is not null")
    root = everyone.select(F.col("conv_id").cast("long")).distinct()
    if conversations is not None:
        root = root.union(turns.select("conv_id")).distinct()
    zero = F.lit(0).cast("long")
    root = root.select("conv_id", *[zero.alias(c) for c in ("depth", "p", "q", "own_p", "own_q", "chars")])
    rows = saved(_prefixes(turns).union(root), "conversation_prefixes")

    found = rows.groupBy("depth", "p", "q").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("own_p", "own_q", "chars")],
    )
    found = saved(found, "trie_nodes")
    parents = found.select(
        (F.col("depth") + 1).alias("depth"), F.col("p").alias("parent_p"), F.col("q").alias("parent_q"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    children = found.withColumns({"parent_p": F.expr("p ^ own_p"), "parent_q": F.expr("q ^ own_q")})
    nodes = saved(children.join(parents, ["depth", "parent_p", "parent_q"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "chars", "p", "q"), "trie_nodes")
    below = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.min("conv_id").alias("first_child")
    )
    nodes = saved(nodes.join(below, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie_nodes")

    steps = rank_list(_tour(nodes)).withColumn("depth", F.expr("step div 2"))
    entered = F.col("step") % 2 == 0
    worth = {
        "n_leaves": F.when(entered & (F.col("n_children") == 0), 1).otherwise(0).cast("long"),
        "saved_chars": F.when(entered, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0),
    }
    steps = steps.join(nodes.select("conv_id", "depth", "n_convs", "chars", "n_children"), ["conv_id", "depth"])
    steps = saved(steps.select("conv_id", "depth", "left", entered.alias("entered"), F.shiftright("left", BLOCK_BITS).alias("part"),
                               *[v.alias(c) for c, v in worth.items()]), "tour_steps")
    # Totals from the tour's end on: what lies between entering and leaving a node is its subtree.
    for c in worth:
        steps = _with_running(steps, f"{c}_on", "sum", F.col(c), [], ["left"])
    within = steps.groupBy("conv_id", "depth").agg(
        *[F.sum(F.when(F.col("entered"), F.col(f"{c}_on")).otherwise(-F.col(f"{c}_on"))).alias(c) for c in worth]
    )
    nodes = nodes.join(within, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *worth, "p", "q"
    )
    ends = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "p", "q")).alias("last")).select("conv_id", "last.*")
    return nodes, ends


def joined_digests(rows: DataFrame, group: Sequence[str], number: str) -> DataFrame:
    """For each group, ``sha256`` of its different whole numbers in ascending order, in decimal with commas between.

    Numbers are first joined in chunks, so a group's own task reads long strings
    one after another and holds none but the last.
    """
    chunks = rows.groupBy(*group, F.shiftright(number, CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_set(number)).cast("array<string>"), ",").alias("numbers")
    )
    names = list(group)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha, schema = None, None, None
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(c) for c in names), ("sha256", pa.string())])
            done = []
            for *key, numbers in zip(*(batch.column(c).to_pylist() for c in (*names, "numbers"))):
                if key != now:
                    if sha:
                        done.append((*now, sha.hexdigest()))
                    now, sha = key, hashlib.sha256(numbers.encode())
                else:
                    sha.update(f",{numbers}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*now, sha.hexdigest()), schema.types)], schema=schema)

    fields = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)
    return chunks.repartition(*names).sortWithinPartitions(*names, "chunk").mapInArrow(digest, f"{fields}, sha256 string")
