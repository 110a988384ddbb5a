"""Nearest vectors by inner product: an inverted file whose lists are scanned a few dimensions at a time.

Vectors are lifted by one dimension so that all have the same length; the largest inner product is then the least
distance.  A random rotation spreads every vector's length evenly over the dimensions, so the distance over the first of
them foretells the whole.  A task scans part of a list column block by column block, and after each block a hypothesis
test drops the candidates whose distance so far is too large to end among the nearest.  Survivors are ranked by their
inner product in double precision on the original vectors.

Lists are split into parts of bounded size, so many equal or close vectors don't meet in one task.  Vectors that are
null, zero, of another length than most, or hold null or non-finite components are left out, as queries too.  Ties go to
the smaller id.  Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazardlens.llm.common import read, stored

SAMPLE = 20_000
PART = 4096
BLOCK = 16
# Standard deviations by which a partial distance must exceed the limit before a candidate is dropped.
CAUTION = 2.1


def centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """List centres by k-means on a bounded sample."""
    rng = np.random.default_rng(11)
    found = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        near = nearest_lists(sample, found, 1)[:, 0]
        for i in np.unique(near):
            found[i] = sample[near == i].mean(axis=0)
    return found


def nearest_lists(vectors: np.ndarray, middle: np.ndarray, n: int) -> np.ndarray:
    far = (middle ** 2).sum(axis=1) - 2 * vectors @ middle.T
    return np.argsort(far, axis=1, kind="stable")[:, :n]


def rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).normal(size=(dims, dims)))[0]


def scan(queries: np.ndarray, lifted: np.ndarray, originals: tuple[np.ndarray, np.ndarray], skip: np.ndarray,
         ids: np.ndarray, k: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` nearest in a list part, as (query, ids, inner products).

    ``queries`` and ``lifted`` are rotated; ``skip`` has the id that each query must not find, its own.
    """
    dims, out = lifted.shape[1], []
    for q, query in enumerate(queries):
        left = np.flatnonzero(ids != skip[q])
        if len(left) > k:
            first = left[:: max(1, len(left) // (4 * k))]
            limit = np.partition(((lifted[first] - query) ** 2).sum(axis=1), k - 1)[k - 1]
            partial = np.zeros(len(left))
            for at in range(0, dims, BLOCK):
                end = min(dims, at + BLOCK)
                partial += ((lifted[left, at:end] - query[at:end]) ** 2).sum(axis=1)
                # The share of a rotated vector's length in ``end`` dimensions varies by about sqrt(2 / end).
                slack = (1 + CAUTION * np.sqrt(2 / end * (1 - end / dims))) * end / dims
                near = partial <= limit * slack + 1e-9
                left, partial = left[near], partial[near]
        score = originals[1][left] @ originals[0][q]
        best = np.lexsort((ids[left], -score))[:k]
        out.append((q, ids[left][best], score[best]))
    return out


def usable(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & good & F.exists(vector, lambda x: x != 0)


def neighbours(vectors: DataFrame, queries: Column, k: int = 20, probe: float = 0.75) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest of each row for which ``queries`` holds, of (vec_id, embedding).

    Centres come from at most ``SAMPLE`` vectors, picked by hash; every vector is indexed.  ``probe`` is the share of
    lists that a query looks into, beside a few at least.
    """
    spark = vectors.sparkSession
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), queries.alias("asks"))
            .filter(usable(F.col("v")) & F.col("vec_id").isNotNull()))
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    size = rows.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n"), F.max(norm).alias("far")).orderBy(
        F.desc("n"), "dims").first()
    shape = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], shape)
    dims, far = size.dims, size.far
    lists = max(1, int(np.sqrt(size.n) / 3))
    rows = rows.filter(F.size("v") == dims)
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(
        min(SAMPLE, 40 * lists)).collect()])

    def lift(v: np.ndarray) -> np.ndarray:
        return np.column_stack([v, np.sqrt(np.maximum(0, far - (v ** 2).sum(axis=1)))])

    middle = centres(lift(sample), lists)
    probes = min(len(middle), max(8, int(np.ceil(probe * len(middle)))))

    def assigned(batches):
        for b in batches:
            if len(b):
                v = np.stack(b["v"].to_numpy())
                asked = nearest_lists(np.column_stack([v, np.zeros(len(v))]), middle, probes)
                yield b.assign(list=nearest_lists(lift(v), middle, 1)[:, 0],
                               asked=[a if y else None for a, y in zip(asked.tolist(), b["asks"], strict=True)])

    placed = stored(rows.mapInPandas(assigned, "vec_id long, v array<double>, asks boolean, list int, asked array<int>"),
                    "vectors")
    sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    held = (placed.join(F.broadcast(sizes), "list")
            .select("list", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), "vec_id", "v"))
    once = placed.filter("asks").groupBy("vec_id").agg(F.min(F.struct("v", "asked")).alias("one"))
    asking = (once.select(F.explode("one.asked").alias("list"), F.col("vec_id").alias("asker"), F.col("one.v").alias("to"))
              .join(F.broadcast(sizes), "list")
              .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "asker", "to"))
    turn = rotation(dims + 1)

    def search(asks: pd.DataFrame, has: pd.DataFrame) -> pd.DataFrame:
        if not len(asks) or not len(has):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = np.stack(asks["to"].to_numpy()), np.stack(has["v"].to_numpy())
        found = scan(np.column_stack([q, np.zeros(len(q))]) @ turn, lift(v) @ turn, (q, v), asks["asker"].to_numpy(),
                     has["vec_id"].to_numpy(), k)
        own = asks["asker"].to_numpy()
        return pd.DataFrame({"query_id": np.repeat(own, [len(f[1]) for f in found]),
                             "vec_id": np.concatenate([f[1] for f in found]),
                             "score": np.concatenate([f[2] for f in found])})

    found = (asking.groupBy("list", "part").cogroup(held.groupBy("list", "part"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
