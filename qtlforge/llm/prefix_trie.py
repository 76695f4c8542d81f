"""The trie of conversations: which of them begin alike, and for how many turns.

Conversations that share their first turns need those turns only once, in a prompt
cache or a packed training batch.  Each distinct beginning is a node, and the
conversations that begin so are its members.

Sorted turn by turn, the members of a node are neighbours, and neighbours share at
least as many turns as the node has.  So each candidate beginning finds its
members alone: a sparse table of the least number of shared turns over every
power-of-two stretch lets it search for the first and the last member by halving.

A row to sort holds a block of up to ``BLOCK`` turns, so a very long conversation is many rows; those of later
blocks are sorted within their common beginning.  Tasks look at one batch of sorted
rows at a time.  A node that goes on in another batch comes in parts, which are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qtlforge.llm.storage import Workspace
from qtlforge.operators.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64
SALTS = 8  # Tasks over which the children of one node are spread.
NODE = ["depth", "key1", "key2"]  # A node's turns, as their number and a hash of 128 bits.
PARTS = "depth long, key1 long, key2 long, parent1 long, parent2 long, n_convs long, conv_id long, since long, n_leaves long, saved_tokens long"


def turn_order(turn: str = "turn", role: str = "role", text: str = "text") -> list[Column]:
    """The order of a conversation's turns: by number, null first; equal ones by role and text.

    Of long texts the beginning decides, then a hash.
    """
    return [F.col(turn).asc_nulls_first(), F.col(role), F.substring(text, 1, 40), F.xxhash64(text)]


def _least(values: np.ndarray) -> list[np.ndarray]:
    """A sparse table: entry ``i`` of level ``k`` is the least of ``2 ** k`` values from ``i`` on."""
    table = [values]
    while len(table[-1]) > (step := 1 << (len(table) - 1)):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
    return table


def _extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last row that share ``depth`` turns with row ``at``, for many at once."""
    first, last, ends = at.copy(), at.copy(), len(table[0])
    for k in range(len(table) - 1, -1, -1):
        if not len(table[k]):
            continue
        step = 1 << k
        more = (last + step <= ends) & (table[k][np.minimum(last, len(table[k]) - 1)] >= depth)
        last[more] += step
        more = (first >= step) & (table[k][np.maximum(first - step, 0)] >= depth)
        first[more] -= step
    return first, last


def _nodes(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """The nodes of some sorted rows, with what these rows add to each."""
    flat = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("conv_id", "block", "before1", "before2", "since", "alone", "beyond", "leaf")}
    lengths = batch.column("one").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows, column = len(lengths), np.arange(lengths.max())
    held = column < lengths[:, None]

    def table(name: str) -> np.ndarray:
        out = np.zeros(held.shape, np.int64)
        out[held] = batch.column(name).flatten().to_numpy(zero_copy_only=False)
        return out

    one, two, words = map(table, ("one", "two", "words"))
    same = np.logical_and.reduce([flat[c][1:] == flat[c][:-1] for c in ("block", "before1", "before2")])
    alike = held[1:] & held[:-1] & (one[1:] == one[:-1]) & (two[1:] == two[:-1])
    shared = np.where(same, np.logical_and.accumulate(alike, axis=1).sum(axis=1), -1)

    # A beginning with its own members ends where a row ends or where neighbours part.
    parting = np.flatnonzero(shared > 0)
    at, depth = np.concatenate([np.arange(rows), parting]), np.concatenate([lengths, shared[parting]])
    first, last = _extents(_least(shared), at, depth)
    _, once = np.unique(first * rows + last, return_index=True)
    first, last, depth = first[once], last[once], depth[once]
    # Shorter beginnings have the same members, down to what a row outside shares.
    edge = np.concatenate([[0], np.maximum(shared, 0), [0]])
    above = np.maximum(edge[first], edge[last + 1])
    count = depth - above
    node = np.repeat(np.arange(len(depth)), count)
    first, last = first[node], last[node]
    place = above[node] + np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)

    keys = [np.bitwise_xor.accumulate(np.column_stack([flat[b], z]), axis=1) for b, z in (("before1", one), ("before2", two))]
    order = np.argsort(flat["conv_id"], kind="stable")
    rank = np.empty(rows, np.int64)
    rank[order] = np.arange(rows)
    ranks, level = _least(rank), np.frexp(last - first + 1)[1] - 1
    owner = np.zeros(len(node), np.int64)
    for k in np.unique(level):
        here = level == k
        owner[here] = np.minimum(ranks[k][first[here]], ranks[k][last[here] + 1 - (1 << k)])
    owner = order[owner]

    later = np.where(column < flat["alone"][:, None], words, 0)[:, ::-1].cumsum(axis=1)[:, ::-1] + flat["beyond"][:, None]
    upto = lambda values: np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), values.cumsum(axis=0)])
    leaves, saved = upto(flat["leaf"]), upto(later)
    found = {
        "depth": flat["block"][first] * size + place + 1,
        "key1": keys[0][first, place + 1],
        "key2": keys[1][first, place + 1],
        "parent1": keys[0][first, place],
        "parent2": keys[1][first, place],
        "n_convs": last - first + 1,
        "conv_id": flat["conv_id"][owner],
        "since": flat["since"][owner],
        "n_leaves": leaves[last + 1] - leaves[first],
        "saved_tokens": saved[last + 1, place] - saved[first, place],
    }
    return pa.record_batch({name: pa.array(values, pa.int64()) for name, values in found.items()})


def _parts(blocks: DataFrame, size: int) -> DataFrame:
    """Nodes in parts, from rows sorted so that those of a node are neighbours."""
    order = ["block", "before1", "before2", "one", "conv_id"]
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = blocks.repartitionByRange(tasks, *order).sortWithinPartitions(*order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_nodes(batch, size) for batch in batches if len(batch))

    return rows.mapInArrow(run, PARTS)


def _ends_digests(ends: DataFrame) -> DataFrame:
    """Per node the digest of the conversations that end there, read in order and never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((tuple(r), i) for b in batches for *r, i in zip(*(c.to_pylist() for c in b.columns)))
        for node, members in groupby(rows, lambda r: r[0]):
            digest, comma = hashlib.sha256(), b""
            for _, i in members:
                digest.update(b"%s%d" % (comma, i))
                comma = b","
            yield pa.record_batch([pa.array([x], pa.int64()) for x in node] + [pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])

    sorted_ends = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return sorted_ends.mapInArrow(run, "depth long, key1 long, key2 long, ends_sha256 string")


def prefix_trie(
    conversations: DataFrame, ids: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block_turns: int = BLOCK
) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` has a row for each turn.  ``ids`` may name further
    conversations, those without a turn.  Returns ``conv_id`` (the smallest member), ``depth`` (turns),
    ``parent_conv_id`` (that of the beginning without the last turn), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (nodes without children from here on),
    ``saved_tokens`` (words that need not be repeated if every node from here on is stored once) and
    ``ends_sha256`` (digest of the ids of members that end here, ascending, with commas).

    Turns are taken in ``turn_order``, repeated ones as often as they come.  A null role
    or text is an empty one.  Turns without an id belong to no conversation.  Ids are whole
    numbers.  An empty table has no nodes; other columns are not read.
    """
    spark = conversations.sparkSession
    work = Workspace(spark, "trie")
    said = conversations.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    said = said.dropna(subset=["conv_id"])
    hashes = [F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b")]
    order = [c.alias(f"order{i}") for i, c in enumerate([F.col("turn"), *turn_order()[1:]])]
    narrow = said.select("conv_id", *order, *hashes, F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    placed = number_rows(narrow, [F.col("order0").asc_nulls_first(), "order1", "order2", "order3"], ["conv_id"], "depth")
    # A node's key is the exclusive or of its turns' hashes, each mixed with the turn's place.
    turns = work.save(placed.select("conv_id", "depth", F.xxhash64("depth", "a", "b").alias("one"), F.xxhash64("b", "depth", "a").alias("two"), "words"))

    xors = [F.bit_xor("one").alias("key1"), F.bit_xor("two").alias("key2")]
    ends = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"), *xors)
    every = turns.select("conv_id") if ids is None else turns.select("conv_id").union(ids.select(F.col(key).cast("long")).dropna())
    ends = work.save(every.distinct().join(ends, "conv_id", "left").fillna(0, NODE))

    block = F.floor((F.col("depth") - 1) / block_turns).alias("block")
    listed = F.array_sort(F.collect_list(F.struct("depth", "one", "two", "words"))).alias("turns")
    blocks = turns.groupBy("conv_id", block).agg(listed, *xors)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.bit_xor(f"key{i}").over(earlier), F.lit(0)).alias(f"before{i}") for i in (1, 2)]
    blocks = work.save(blocks.select("conv_id", "block", *before, *(F.col(f"turns.{c}").alias(c) for c in ("one", "two", "words"))))

    # The smallest member of a node owns it, and then every longer beginning of its own.
    nothing = [F.lit(0).cast("long").alias(c) for c in ("since", "alone", "beyond", "leaf")]
    members = _parts(blocks.select("*", *nothing), block_turns).groupBy(*NODE).agg(F.sum("n_convs").alias("n"), F.min("conv_id").alias("conv_id"))
    final = ends.groupBy(*NODE).agg(F.count("*").alias("n_ends"))
    leaf = F.max((F.col("n") == F.coalesce("n_ends", F.lit(0))).cast("long")).alias("leaf")
    owners = members.join(final, NODE, "left").groupBy("conv_id").agg(F.min("depth").alias("since"), leaf)

    # Turns before a conversation's own nodes are stored with another's: their words are saved.
    owned = blocks.join(owners, "conv_id", "left")
    alone = F.coalesce(F.greatest(F.lit(0), F.least(F.lit(block_turns), F.col("since") - 1 - F.col("block") * block_turns)), F.lit(block_turns)).cast("int")
    owned = owned.withColumn("alone", alone).withColumn("saved", F.aggregate(F.slice("words", 1, F.col("alone")), F.lit(0).cast("long"), lambda a, x: a + x))
    after = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    owned = owned.withColumn("beyond", F.coalesce(F.sum("saved").over(after), F.lit(0))).fillna(0, ["since", "leaf"])
    owned = work.save(owned.withColumn("alone", F.col("alone").cast("long")))

    zero = F.lit(0).cast("long")
    top = {"depth": zero, "key1": zero, "key2": zero, "parent1": zero, "parent2": zero, "since": zero}
    counted = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).withColumns(top | {"n_leaves": zero, "saved_tokens": zero})
    summed = owned.agg(*(F.coalesce(F.sum(c), zero).alias(n) for c, n in ((F.when(F.col("block") == 0, F.col("leaf")), "n_leaves"), (F.col("saved"), "saved_tokens"))))
    summed = summed.withColumns(top | {"n_convs": zero, "conv_id": F.lit(None).cast("long")})
    parts = _parts(owned.drop("saved"), block_turns).unionByName(counted).unionByName(summed)
    owner = F.min(F.when(F.col("conv_id").isNotNull(), F.struct("conv_id", "since"))).alias("owner")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy(*NODE).agg(owner, F.min("parent1").alias("parent1"), F.min("parent2").alias("parent2"), *sums)
    nodes = work.save(nodes.where("n_convs > 0").select("*", "owner.*").drop("owner"))

    above = [(F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    # A node's owner also owns the parent, unless this is the first node that it owns.
    borders = nodes.where("depth > 0 and depth = since").withColumn("salt", F.pmod("conv_id", F.lit(SALTS)))
    parents = nodes.where("depth = 0 or n_convs > 1").select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    inner = nodes.where("depth = 0 or depth > since").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    linked = inner.unionByName(borders.join(parents, ["depth", "parent1", "parent2", "salt"]).select(inner.columns))
    out = linked.join(children, NODE, "left").join(_ends_digests(ends), NODE, "left")
    n_children = F.coalesce("n_children", zero)
    return out.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        n_children.alias("n_children"),
        F.when(n_children == 0, F.lit(1)).otherwise(F.col("n_leaves")).alias("n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
