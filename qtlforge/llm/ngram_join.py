"""Near-duplicate texts by a blocked sparse product of texts and word n-grams.

Row i of the incidence matrix holds the n-grams of text i, so its product with
its own transpose holds the overlap of every two texts.  Only the entries that
can reach the asked Jaccard similarity are computed:

* Texts with equal n-gram sets are one row of the matrix.
* Two sets of sizes m and n that are alike enough overlap in a number of n-grams that
  follows from m and n.  They therefore share one of the first few columns of
  each, in any fixed order of columns.  Columns that many texts have come last.
* These columns are cut into blocks.  Each block finds the columns that several
  rows share; overlap counts add up over the blocks, and pairs whose count is
  below the bound that their sizes set are dropped.
* Columns that only one row has add to no overlap.  They limit how large a row's partners
  can be, so rows meet in classes of size, and only where both limits allow it.
* The pairs left are compared exactly, on their texts.

Rows already known to be connected are not paired again.  Where columns have very
many rows (large groups of near copies), some rounds first link each row with a few
rows of the largest group that it meets, which leaves few pairs to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qtlforge.llm.graph import components
from qtlforge.llm.storage import Workspace
from qtlforge.llm.words import mix, shingle_hashes, words_by_text

# The columns that most texts have are put last, and so many of them are looked up.  This
# bounds what every task is sent and changes the order of columns only, never a result.
COMMON_COLUMNS = 1 << 18
COMMON_TEXTS = 8
# n-grams counted at a time, and entries of the matrix in a block on average.
UNIT = 1 << 21
# Rounds of linking go on while columns hold more than this many pairs for each entry.
PAIRS_PER_ENTRY = 2
# Each class of sizes begins at this many times the one before.
CLASS_STEP = 1.15
# Bits that tell how far two sets differ at least.
SKETCH_BITS = 2048


def _set_of(words: np.ndarray, width: int) -> np.ndarray:
    found = np.sort(shingle_hashes(words, width))
    return found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def _common(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """Hashes of the n-grams that many texts have, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(sets), return_counts=True)
            keep = times > 1  # a common n-gram comes twice in some part of the texts
            return pa.record_batch({"gram": found[keep].view(np.int64), "texts": times[keep]})

        held = 0
        for batch in batches:
            for words in words_by_text(batch.column(0), lower=True):
                sets.append(_set_of(words, width))
                held += len(sets[-1])
                if held >= 2 * UNIT:
                    yield flush()
                    sets.clear()
                    held = 0
        if sets:
            yield flush()

    counts = docs.select(text).mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    rows = counts.where(F.col("texts") >= COMMON_TEXTS).orderBy(F.desc("texts"), "gram").limit(COMMON_COLUMNS).select("gram").toArrow()
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def _rows(docs: DataFrame, key: str, text: str, width: int, like: int, common: np.ndarray) -> DataFrame:
    """Per text: the key of its set, the set's size, its first columns and a sketch.

    ``rare`` counts the first columns that are not common; the last bit of a column tells which it is.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for words in words_by_text(batch.column(2), lower=True):
                grams = _set_of(words, width)
                n = len(grams)
                if n == 0:
                    out.append((None, 0, 0, None, None))
                    continue
                last = np.zeros(n, bool)
                if len(common):
                    last = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
                ordered = np.concatenate([grams[~last] & ~np.uint64(1), grams[last] | np.uint64(1)])
                first = ordered[: n - -(-like * n // 100) + 1]
                bits = np.bincount((grams % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                whole = int(mix(grams).sum() + np.uint64(n))
                out.append((whole - (1 << 64) if whole >= 1 << 63 else whole, n, min(len(first), n - int(last.sum())), first.tobytes(), np.packbits(bits.astype(bool)).tobytes()))
            columns = list(zip(*out)) if out else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc", "text_key", "row", "size", "rare", "first", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    return texts.mapInArrow(build, f"doc {kind}, text_key long, row long, size long, rare long, first binary, sketch binary")


def _shared_columns(rows: DataFrame, blocks: int) -> DataFrame:
    """(gram, row, place) for every column that two or more rows have among their first ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = {r: f for r, f in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())}
            if not own:
                continue
            grams = np.frombuffer(b"".join(own.values()), np.uint64)
            counts = np.array([len(f) // 8 for f in own.values()])
            of = np.repeat(np.fromiter(own, np.int64, len(own)), counts)
            place = (np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
            block = (grams >> np.uint64(32)) % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            grams, of, place, block = grams[order], of[order], place[order], block[order]
            cuts = np.flatnonzero(np.r_[True, block[1:] != block[:-1], True])
            yield pa.record_batch(
                {
                    "block": block[cuts[:-1]].astype(np.int64),
                    "grams": pa.array([grams[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    "rows": pa.array([of[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    "places": pa.array([place[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                }
            )

    def shared(table: pa.Table) -> pa.Table:
        grams = np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint64)
        of = np.frombuffer(b"".join(table["rows"].to_pylist()), np.int64)
        place = np.frombuffer(b"".join(table["places"].to_pylist()), np.int32)
        order = np.lexsort((of, grams))
        grams, of, place = grams[order], of[order], place[order]
        new = np.r_[True, (grams[1:] != grams[:-1]) | (of[1:] != of[:-1])]
        grams, of, place = grams[new], of[new], place[new]
        same = grams[1:] == grams[:-1]
        keep = np.r_[False, same] | np.r_[same, False]
        return pa.table({"gram": grams[keep].view(np.int64), "row": of[keep], "place": place[keep]})

    parts = rows.where("size > 0").select("row", "first").mapInArrow(cut, "block long, grams binary, rows binary, places binary")
    return parts.groupBy("block").applyInArrow(shared, "gram long, row long, place int")


def _compared(pairs: DataFrame, texts: DataFrame, width: int, like: int) -> DataFrame:
    """Those of the pairs (a, b) of rows whose texts are alike enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            seen, known = None, None
            for i, (x, y) in enumerate(zip(words_by_text(batch.column(2), lower=True), words_by_text(batch.column(3), lower=True))):
                if seen is None or len(seen) != len(x) or (seen != x).any():
                    seen, known = x, _set_of(x, width)
                other = _set_of(y, width)
                both = np.sort(np.concatenate([known, other]))
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= like * (len(both) - shared)
            yield pa.record_batch({"a": batch.column(0).filter(pa.array(keep)), "b": batch.column(1).filter(pa.array(keep))})

    one = texts.select(F.col("row").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("row").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _alike_in_size(like: int) -> F.Column:
    return 100 * F.least("size_a", "size_b") >= like * F.greatest("size_a", "size_b")


def _need(like: int) -> F.Column:
    """The overlap that two sets need for the similarity."""
    return F.ceil(F.lit(like) * (F.col("size_a") + F.col("size_b")) / F.lit(100 + like))


def _most_apart(like: int) -> F.Column:
    """In how many n-grams two sets of the similarity can differ."""
    return F.col("size_a") + F.col("size_b") - 2 * _need(like)


def _is_common() -> F.Column:
    return F.col("gram").bitwiseAND(1) == 1


def _with_limits(nodes: DataFrame, shared: DataFrame, like: int) -> DataFrame:
    """Adds ``worth``, the part of a row's columns that others may have, and ``widest``.

    A row with a common column among its first ones has all its rare columns there.  So what
    two such rows have in common leaves out the rare columns that only one row has, and a
    partner larger than ``widest`` would need more.
    """
    met = shared.where(~_is_common()).groupBy("row").agg(F.count("*").alias("met"))
    most = F.col("size") - F.col("rare") + F.coalesce("met", F.lit(0))
    widest = F.floor(most * (100 + like) / like) - F.col("size")
    return nodes.join(met, "row", "left").withColumns({"worth": most / F.col("size"), "widest": widest}).drop("met", "rare")


def _meetings(shared: DataFrame, known: DataFrame, like: int) -> DataFrame:
    """(gram, class, row, place, larger): where rows can meet as the larger or smaller one of a pair.

    Rare columns have one class, since few rows share them.  The nearer two sizes are, the
    more the sets must overlap, and the fewer first columns hold one that they share.
    """

    def class_of(size: F.Column) -> F.Column:
        return F.floor(F.log(size.cast("double")) / F.log(F.lit(CLASS_STEP))).cast("int")

    size, least = F.col("size"), F.ceil(F.col("size") * like / 100)
    most = F.least("size", "widest")
    below = F.when(most >= least, F.sequence(class_of(least), class_of(F.greatest(most, least)))).otherwise(F.array().cast("array<int>"))
    entries = shared.join(known, "row")

    def among_first(other: F.Column) -> F.Column:
        """Whether the column is needed to meet partners of at least the other size."""
        return F.col("place") <= size - F.ceil((size + other) * like / (100 + like))

    larger = entries.withColumn("class", F.explode(F.when(_is_common(), below).otherwise(F.array(F.lit(0)))))
    larger = larger.where(among_first(F.greatest(least, F.when(_is_common(), F.floor(F.pow(F.lit(CLASS_STEP), "class"))).otherwise(0))))
    smaller = entries.where((~_is_common() | (F.col("widest") >= size)) & among_first(size))
    smaller = smaller.withColumn("class", F.when(_is_common(), class_of(size)).otherwise(0))
    larger, smaller = (x.select("gram", "class", "row", "place", F.lit(x is larger).alias("larger")) for x in (larger, smaller))
    return larger.unionByName(smaller)


def _alike_in_sketch(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches don't show that they differ in more than ``most`` n-grams."""
    pairs = pairs.select("a", "b", "most")
    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("row").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    apart = F.expr("aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)")
    return pairs.where(apart <= F.col("most")).select("a", "b")


def ngram_join(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, like: int = 75) -> DataFrame:
    """Link texts whose sets of ``width``-word n-grams have a Jaccard similarity of ``like`` %.

    Words are runs of non-space characters, A-Z in lower case; a text with fewer
    words has their whole sequence as its one n-gram.  Returns one row for each row of
    ``docs``: its key, ``n_shingles`` (size of its set) and ``component_id``, the
    smallest key that it reaches over links, itself included.  Texts that are null
    or without words have size 0 and reach only themselves.  Rows that repeat a key
    are handled as texts of their own; a null key is no component's smallest key
    unless the component has no other.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "ngram-join")
    common = _common(docs, text, width)
    rows = work.save(_rows(docs, key, text, width, like, common))
    entries = rows.agg(F.sum(F.length("first"))).first()[0] or 0
    shared = work.save(_shared_columns(rows, max(64, entries // 8 // UNIT)))

    words = SKETCH_BITS // 64
    sketch = F.array(*(F.conv(F.hex(F.substring("sketch", 8 * k + 1, 8)), 16, -10).cast("long") for k in range(words)))
    nodes = rows.where("size > 0").groupBy("row").agg(F.min("text_key").alias("text_key"), F.first("size").alias("size"), F.first("rare").alias("rare"), F.first("sketch").alias("sketch"))
    nodes = nodes.join(shared.select("row").distinct(), "row", "left_semi")
    nodes = nodes.withColumn("sketch", sketch)
    nodes = work.save(_with_limits(nodes, shared, like))
    slim = work.save(rows.select("doc", "row", "size"))
    work.remove(rows)
    rows = slim

    def links_of(pairs: DataFrame) -> DataFrame:
        pairs = work.save(pairs)
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct().join(nodes.select("row", "text_key"), "row")
        texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
        texts = work.save(texts.join(wanted, "text_key").dropDuplicates(["row"]).select("row", "text"))
        links = work.save(_compared(pairs, texts, width, like))
        work.remove(pairs, texts)
        return links

    known = nodes.select("row", "size", "widest")
    meetings = work.save(_meetings(shared, known, like))
    # At first, the row with the fewest columns of its own counts as the largest group.
    labels = nodes.select("row", F.col("row").alias("label"), F.col("worth").alias("members"))
    links, turn, before = [], 0, None
    while True:
        sides = (F.count_if("larger").alias("x"), F.count_if(~F.col("larger")).alias("y"))
        groups = meetings.join(labels, "row").groupBy("gram", "class", "label").agg(*sides)
        groups = groups.groupBy("gram", "class").agg(F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("y")).alias("same"))
        total, crossing = groups.agg(F.sum("y"), F.sum(F.col("x") * F.col("y") - F.col("same"))).first()
        if not total or crossing <= PAIRS_PER_ENTRY * total or before and crossing > 0.9 * before:
            break
        # Each row meets a member of the largest group in each of its columns.
        marked = shared.join(labels, "row")
        best = marked.groupBy("gram").agg(F.max(F.struct("members", "label", F.xxhash64("row", F.lit(turn)).alias("r"), "row")).alias("to"))
        met = marked.join(best, "gram").where(F.col("label") != F.col("to.label")).groupBy(F.col("row").alias("a"), F.col("to.row").alias("b")).agg(F.count("*").alias("shared"))
        rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("shared"), "b"))
        met = met.withColumn("rank", rank).where("rank <= 3").drop("rank")
        sizes = [known.select(F.col("row").alias(side), F.col("size").alias(f"size_{side}")) for side in "ab"]
        met = met.join(sizes[0], "a").join(sizes[1], "b").where(_alike_in_size(like))
        found = links_of(_alike_in_sketch(met.withColumn("most", _most_apart(like)), nodes))
        links.append(found)
        ties = found.join(labels.toDF("a", "label", "members"), "a").join(labels.toDF("b", "to", "to_members"), "b")
        ties = ties.groupBy("label").agg(F.max(F.struct("to_members", "to")).alias("to")).select("label", "to.to")
        further = ties.select(F.col("label").alias("to"), F.col("to").alias("beyond"))
        ties = ties.join(further, "to", "left").select("label", F.coalesce("beyond", "to").alias("to"))
        moved = labels.join(ties, "label", "left").select("row", F.coalesce("to", "label").alias("label"))
        labels = work.save(moved.join(moved.groupBy("label").agg(F.count("*").cast("double").alias("members")), "label").select("row", "label", "members"))
        turn, before = turn + 1, crossing

    marked = meetings.join(labels, "row").join(known, "row")
    columns = ("row", "label", "size", "widest", "place")
    one, two = (marked.where(F.col("larger") == (side == "a")).select("gram", "class", *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in "ab")
    within = ~_is_common() | F.expr("size_b <= widest_a and size_a <= widest_b")
    order = F.expr("(size_a > size_b or size_a = size_b and row_a > row_b) and label_a <> label_b")
    pairs = one.join(two, ["gram", "class"]).where(order & within & _alike_in_size(like))
    # What the columns after this one can add to the overlap.
    further = F.expr("least(size_a - place_a, size_b - place_b) - 1")
    pairs = pairs.select(F.col("row_a").alias("a"), F.col("row_b").alias("b"), (_need(like) - further).alias("least"), _most_apart(like).alias("most"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.max("least").alias("least"), F.first("most").alias("most"))
    links.append(links_of(_alike_in_sketch(pairs.where("shared >= least"), nodes)))
    every = links[0]
    for more in links[1:]:
        every = every.unionByName(more)

    roots = components(every, work)
    least = rows.where("size > 0").groupBy("row").agg(F.min("doc").alias("doc"))
    least = least.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    first = least.groupBy("root").agg(F.min("doc").alias("component_id"))
    reached = least.join(first, "root").select("row", "component_id")
    out = rows.select("doc", "row", "size").join(reached, "row", "left")
    out = out.select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
    out = work.save(out)
    work.remove(rows, shared, nodes, meetings)
    return out
