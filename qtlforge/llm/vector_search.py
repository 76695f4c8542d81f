"""Exact search for the largest inner products.

No product is larger than the two vectors' lengths multiplied.  So the longest vectors
are tried first: they give each query a score that its best ones reach at
least.  All other vectors then come in blocks by descending length, and a block is left
as soon as its lengths can't reach that score.  Within a block, vectors are turned
so that their first components (by singular value decomposition of all vectors) hold
most of their length.  The sum over these, plus the lengths of what remains multiplied
(Cauchy-Schwarz), bounds each product, and only vectors within the bound are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qtlforge.llm.storage import Workspace

LONGEST = 4096  # Vectors that every query meets first.
QUERIES, VECTORS, STEP = 4096, 8192, 1024  # Rows of a query block, a vector block, and scored at a time.
CELLS = 48  # Pairs of blocks that the work is split into at least, if there are so many.
HEAD = 0.5  # Share of the components that the first sum takes.


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of an Arrow column as rows; shorter ones end with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best scores of one query, ties to smaller ids."""
    if len(scores) > 4 * k:
        least = np.partition(scores, -k)[-k]
        some = np.flatnonzero(scores >= least)
        return some[np.lexsort((ids[some], -scores[some]))][:k]
    return np.lexsort((ids, -scores))[:k]


def _packed(rows: DataFrame, width: int, size: int, name: str) -> DataFrame:
    """Rows (id, v) of each partition in blocks of ``size``, as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.record_batch({"ids": pa.array([np.concatenate(ids).tobytes()], pa.binary()), "vectors": pa.array([np.concatenate(vectors).tobytes()], pa.binary())})

        for whole in batches:
            for k in range(0, len(whole), size):
                batch = whole.slice(k, size)
                if held and held + len(batch) > size:
                    yield block()
                    ids, vectors, held = [], [], 0
                ids.append(batch.column(0).to_numpy())
                vectors.append(_matrix(batch.column(1), width).astype(np.float64))
                held += len(batch)
        if held:
            yield block()

    return rows.select("id", "v").mapInArrow(pack, "ids binary, vectors binary").toDF(f"{name}_ids", f"{name}_vectors")


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", value: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product with each row that ``queries`` selects.

    Returns (query_id, rank from 1, the key, score) with scores as double; ties go to the
    smaller key, and no row is its own partner.  Whole-numbered components give exact scores
    up to 2**53.  Rows whose key or vector is null, or whose vector holds a null, NaN or
    infinite component, take no part.  Shorter vectors count as ending with zeros.  A query
    with fewer than ``k`` partners gets all of them; without queries there are no rows.
    Rows that repeat a key never find each other.  Those with equal vectors count as one row.
    A key that asks with several vectors asks with the smallest of them only.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "vectors")
    v = F.col(value).cast("array<double>")
    fine = F.col(key).isNotNull() & F.col(value).isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.where(fine).select(F.col(key).cast("long").alias("id"), v.alias("v"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = work.save(rows.withColumn("length", length))
    repeated = work.save(rows.groupBy("id").count().where("count > 1").select("id"))
    several = not repeated.isEmpty()
    if several:
        once = rows.join(repeated, "id", "left_semi").groupBy("id", "v", "length").agg(F.max("asks").alias("asks"))
        rows = work.save(rows.join(repeated, "id", "left_anti").unionByName(once))
    width, asked, every = rows.agg(F.max(F.size("v")), F.sum(F.col("asks").cast("long")), F.count("*")).first()
    schema = f"query_id long, rank int, {key} long, score double"
    if not asked or not width:
        return spark.createDataFrame([], schema)

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column(0), width)
            total += m.T @ m
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "s": total.ravel()})

    sums = rows.select("v").mapInArrow(gram, "i long, j long, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).orderBy("i", "j").toArrow()
    turn = np.linalg.svd(sums["s"].to_numpy().reshape(width, width))[0]  # strongest direction first
    head = max(1, int(width * HEAD))

    first = rows.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "v").toArrow()
    longest = spark.sparkContext.broadcast((first["id"].to_numpy(), _matrix(first["v"].combine_chunks(), width)))

    def reached(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the k-th best score among the longest vectors."""
        ids, known = longest.value
        for batch in batches:
            own = batch.column(0).to_numpy()
            for a in range(0, len(own), 512):
                scores = _matrix(batch.column(1).slice(a, 512), width) @ known.T
                scores[own[a : a + 512, None] == ids] = -np.inf
                least = np.partition(scores, -k, 1)[:, -k] if len(ids) >= k else np.full(len(scores), -np.inf)
                part = batch.slice(a, 512)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(least)], ["id", "v", "least"])

    asks = rows.where("asks").select("id", "v")
    if several:
        asks = asks.groupBy("id").agg(F.min("v").alias("v"))
    asks = work.save(asks.mapInArrow(reached, "id long, v array<double>, least double"))
    # The score to reach travels as one more component.
    asks = asks.select("id", F.concat(F.expr(f"transform(sequence(1, {width}), i -> coalesce(try_element_at(v, i), 0D))"), F.array("least")).alias("v"))
    query_blocks = -(-asked // QUERIES)
    asks = _packed(asks.repartition(query_blocks, F.pmod(F.xxhash64("id"), F.lit(query_blocks))), width + 1, QUERIES, "query")
    vector_blocks = -(-every // VECTORS)
    by_length = rows.repartitionByRange(vector_blocks, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    blocks = work.save(_packed(by_length, width, VECTORS, "vector"))
    asks = work.save(asks.withColumn("i", F.monotonically_increasing_id()))
    # Every query block meets every vector block in the cell of both.
    groups = min(vector_blocks, -(-CELLS // query_blocks))
    numbers = F.array(*[F.lit(r.i) for r in asks.select("i").collect()])
    left = asks.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    right = blocks.withColumn("j", F.pmod(F.xxhash64("vector_ids"), F.lit(groups)).cast("int")).withColumn("i", F.explode(numbers))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own, q, ids, c = (np.frombuffer(batch.column(n)[row].as_buffer(), t) for n, t in enumerate((np.int64, np.float64) * 2))
                q, c = q.reshape(len(own), -1), c.reshape(len(ids), -1)
                yield _searched(own, q[:, :-1], q[:, -1].copy(), ids, c, turn, head, k)

    met = left.join(right, ["i", "j"]).select("query_ids", "query_vectors", "vector_ids", "vector_vectors")
    found = met.mapInArrow(search, f"query_id long, {'id'} long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def _searched(own: np.ndarray, q: np.ndarray, least: np.ndarray, ids: np.ndarray, c: np.ndarray, turn: np.ndarray, head: int, k: int) -> pa.RecordBatch:
    """The best partners of a block of queries in a block of vectors in order of length."""
    turned_q, turned_c = q @ turn, c @ turn
    rest_q, rest_c = np.linalg.norm(turned_q[:, head:], axis=1), np.linalg.norm(turned_c[:, head:], axis=1)
    length_q, length_c = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    slack = 1e-9 * (1 + length_q * length_c.max(initial=0))  # for rounding
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a in range(0, len(ids), STEP):
        b = min(a + STEP, len(ids))
        open_ = np.flatnonzero(length_q * length_c[a:b].max() + slack >= least)
        if not len(open_):
            break
        bound = turned_q[open_, :head] @ turned_c[a:b, :head].T + rest_q[open_, None] * rest_c[a:b]
        i, j = np.nonzero(bound + slack[open_, None] >= least[open_, None])
        if len(i) * 8 > bound.size:  # cheaper to score all of them at once
            scores = (q[open_] @ c[a:b].T)[i, j]
        else:
            scores = np.einsum("ij,ij->i", q[open_[i]], c[a + j])
        i, j = open_[i], a + j
        good = (scores >= least[i]) & (own[i] != ids[j])
        i, j, scores = i[good], j[good], scores[good]
        cuts = np.searchsorted(i, np.arange(len(own) + 1))
        keep = [x + _best(scores[x:y], ids[j[x:y]], k) for x, y in zip(cuts[:-1], cuts[1:]) if y > x]
        for some in keep:
            if len(some) == k:
                least[i[some[0]]] = max(least[i[some[0]]], scores[some[-1]])
        keep = np.concatenate(keep) if keep else np.zeros(0, int)
        found.append((own[i[keep]], ids[j[keep]], scores[keep]))
    columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["query_id", "id", "score"])
