"""Mixing sources to target weights by hash thresholds.

A mix takes some sources more than once and others in part.  Which texts
make up a part is decided by a hash of their keys: those below the source's threshold.
Thresholds come from histograms of words by source and hash bucket: the bucket in
which the budget ends is found, and only that bucket is split further.  Texts are never
sorted, reruns agree, and a larger budget takes all texts that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qtlforge.llm.storage import Workspace

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 10
LEVELS = 4  # The thresholds have LEVELS * BUCKET_BITS bits.


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) of sources given as (source, source_size).

    Sources in code-point order, null last, have the weights in turn.  They share
    ``share`` times all words by weight; none gets more than ``most`` times
    its own, and what it leaves goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = F.array(*(F.lit(float(w)) for w in weights))
    s = sizes.withColumn("weight", F.element_at(every, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    # A source is full once the common level (words for each unit of weight) passes its own.
    s = s.withColumn("full_at", F.col("source_size") * most / F.col("weight"))
    up = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    all_ = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s = s.withColumns(
        {
            "full": F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0.0)),
            "open": F.sum("weight").over(up.rowsBetween(0, Window.unboundedFollowing)),
            "budget": F.sum("source_size").over(all_) * share,
        }
    )
    s = s.withColumn("level", (F.col("budget") - F.col("full")) / F.col("open"))
    s = s.withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_))
    target = F.least(F.col("source_size") * most, F.coalesce(F.col("level") * F.col("weight"), F.col("source_size") * most))
    return s.select("source", "source_size", target.alias("target"))


def _measures(key: str, text: str, source: str) -> list[Column]:
    """Source, size and place of a text; the place decides whether it is in a part."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit("mix")), 64 - LEVELS * BUCKET_BITS)
    return [F.col(source).alias("source"), size.alias("size"), place.alias("place")]


def _planned(rows: DataFrame, work: Workspace, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per source its size, target, whole copies, and the threshold (``found``) for one more."""
    if most != int(most):
        raise ValueError("texts are taken as a whole, so the most copies must be a whole number")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = work.save(targets.withColumn("copies", whole).withColumns({"left": F.col("target") - F.col("copies") * F.col("source_size"), "found": F.lit(0).cast("long")}))

    by_source = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        below = (LEVELS - level) * BUCKET_BITS
        # ``found`` holds the leading bits of each source's threshold so far.
        inside = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        inside = inside.where(F.shiftright("place", below + BUCKET_BITS) == F.col("found"))
        words = inside.groupBy("p.source", F.shiftright("place", below).alias("bucket")).agg(F.sum("size").alias("words"), F.first("left").alias("left"))
        words = words.withColumn("upto", F.sum("words").over(by_source))
        last = level == LEVELS
        # At the last level the bucket at the border is taken if that comes nearer.
        over = F.col("upto") - (F.col("words") / 2 if last else F.lit(0)) > F.col("left")
        taken = F.coalesce(F.sum(F.when(~over, F.col("words"))), F.lit(0))
        border = F.coalesce(F.min(F.when(over, F.col("bucket"))), F.max("bucket") + 1)
        step = words.groupBy("source").agg(border.alias("next"), taken.alias("words"))
        joined = plan.alias("p").join(step.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")), "left")
        found = F.coalesce("next", F.shiftleft("found", BUCKET_BITS))
        plan = work.save(joined.select("p.source", "source_size", "target", "copies", (F.col("left") - F.coalesce("words", F.lit(0))).alias("left"), found.alias("found")))
    return plan


def _copies(most: float) -> Column:
    copies = F.col("copies") + (F.col("place") < F.col("found")).cast("long")
    return F.least(copies, F.lit(int(most)))


def mixed(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often the mix takes each text: (key, size, source_size, target, taken).

    ``size`` is the text's number of words, ``taken`` the words that the mix takes of
    it, a whole multiple of its size.  A source's taken words miss its target by less
    than its largest text.  Null texts have no words; null sources are one source.  Rows
    that repeat a key are taken alike.  Other columns are not read.
    """
    work = Workspace(docs.sparkSession, "mixing")
    rows = work.save(docs.select(F.col(key).alias("key"), *_measures(key, text, source)))
    plan = _planned(rows, work, weights, share, most)
    out = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    return out.select(F.col("key").alias(key), "size", "source_size", "target", (_copies(most) * F.col("size")).alias("taken"))


def repeated(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` takes it; texts without words are left out.

    Each row goes by the plan of its own source, whatever rows share its key.
    """
    work = Workspace(docs.sparkSession, "mixing")
    plan = _planned(work.save(docs.select(_measures(key, text, source))), work, weights, share, most)
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.select("row", *_measures(f"row.{key}", f"row.{text}", f"row.{source}")).where("size > 0")
    taken = rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source"))).withColumn("times", _copies(most).cast("int"))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")
