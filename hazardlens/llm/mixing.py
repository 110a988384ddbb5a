"""Mixing sources to target weights by exact block quotas.

Each source is cut into blocks of documents by hash, which permutes it.  A source's target is met by whole passes over
its blocks, then by its first blocks, and in the last of these by those documents that bring it nearest.  Output shards are dealt
their blocks by a splitting tree: the blocks left at a node are divided between its halves by a multivariate
hypergeometric draw, so every shard gets a fair sample of all sources, and all quotas are met exactly.  Random numbers
depend on the seed and the place in the tree alone, so tasks walk their own branches and reruns agree.

Only totals by source reach the driver; sources are as many as the caller has weights for.  A source of any size is many
blocks, and documents move once, to their shard.

Null or empty texts have size 0 and are part of the mix, as are repeated rows, which share a block.  A null source is a
source of its own.  A source without words has target 0 and isn't drawn from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hazardlens.llm.common import WORD, read, stored

BLOCK_DOCUMENTS = 512
SHARD_BLOCKS = 64

Weigh = Callable[[list[str | None]], list[float]]


def in_turn(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating, for sources in order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Splits ``total`` by weight, with no share above ``most`` times its size; what is above goes to the others."""
    shares, left = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    while left:
        rate = (total - sum(shares)) / sum(weights[i] for i in left)
        full = [i for i in left if rate * weights[i] >= most * sizes[i]]
        for i in full or left:
            shares[i] = most * sizes[i] if full else rate * weights[i]
        left = [i for i in left if i not in full] if full else []
    return shares


def deal(quotas: list[int], shards: range, of: int, seed: int) -> Iterator[tuple[int, int, int]]:
    """(shard, source, block draw) for some ``shards`` out of ``of``; draws of a source are numbered from 0.

    A node of the tree holds shards ``lo`` to ``hi``, the blocks of each source that go to them, and the first of these.
    """
    total = sum(quotas)
    nodes = [(0, of, np.array(quotas, np.int64), np.zeros(len(quotas), np.int64))]
    while nodes:
        lo, hi, here, first = nodes.pop()
        if hi <= shards.start or lo >= shards.stop:
            continue
        if hi - lo == 1:
            yield from ((lo, s, int(i)) for s in range(len(here)) for i in range(first[s], first[s] + here[s]))
            continue
        mid = (lo + hi) // 2
        take = mid * total // of - lo * total // of
        left = np.random.default_rng([seed, lo, hi]).multivariate_hypergeometric(here, take, method="marginals")
        nodes += [(lo, mid, left, first), (mid, hi, here - left, first + left)]


def _fitting(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one block's documents, some whose sizes come nearest to what the source lacks: the best start of any shuffle."""
    rows = rows.sort_values(["key", "size"])
    orders = np.random.default_rng(int(rows["no"].iloc[0])).permuted(np.tile(np.arange(len(rows)), (256, 1)), axis=1)
    sums = np.cumsum(np.insert(rows["size"].to_numpy()[orders], 0, 0, axis=1), axis=1)
    best, n = np.unravel_index(np.abs(sums - rows["lack"].iloc[0]).argmin(), sums.shape)
    return pd.DataFrame({"no": rows["no"].iloc[:1], "block": rows["block"].iloc[:1],
                         "chosen": [rows["key"].to_numpy()[orders[best, :n]]]})


def sized(docs: DataFrame, keep: list[str], seed: int = 7) -> DataFrame:
    """``row`` with the columns in ``keep``, and what planning needs: ``source``, ``size`` in words, and a hash ``key``."""
    return docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs["source"].alias("source"),
                       word_count(docs["text"]).alias("size"),
                       F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]).alias("key"))


def plan_mix(documents: DataFrame, sizes_only: DataFrame, weigh: Weigh = in_turn, share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """(row, size, source_size, target, shards) for each of the ``sized`` documents.

    ``sizes_only`` has the same documents' ``source``, ``size`` and ``key``, stored, as it is read several times.
    ``shards`` has the output shard of each copy that the mix takes; ``share`` is its size relative to all documents, and
    ``most`` the largest target relative to its source.
    """
    spark = documents.sparkSession
    totals = sizes_only.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("words")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be")))
    sizes = [r.words for r in totals]
    targets = share_out(sizes, weigh([r.source for r in totals]), share * sum(sizes), most)
    blocks = [-(-r.n // BLOCK_DOCUMENTS) for r in totals]
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)]
    known = spark.createDataFrame(
        [(i, r.source, r.words, t, b, p, t - p * r.words)
         for i, (r, t, b, p) in enumerate(zip(totals, targets, blocks, passes, strict=True))],
        "no int, of string, source_size long, target double, blocks long, passes int, rest double")
    in_blocks = lambda df: (df.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of")))
                            .withColumn("block", F.pmod(F.col("key"), F.col("blocks"))))
    rows = in_blocks(sizes_only)

    # The blocks of the last pass, and what is lacking where one of them would be too much.
    sums = rows.groupBy("no", "block", "rest").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("no").orderBy("block")) - F.col("words")
    last = (sums.withColumn("lack", F.col("rest") - before).filter("lack > 0")
            .withColumn("whole", F.col("lack") >= F.col("words")))
    partly = last.filter("not whole").select("no", "block", "lack")
    chosen = (rows.select("no", "block", "key", "size").join(F.broadcast(partly), ["no", "block"])
              .groupBy("no", "block").applyInPandas(_fitting, "no int, block long, chosen array<long>"))
    ends = {r.no: r.n for r in last.groupBy("no").agg((F.max("block") + 1).alias("n")).collect()}

    quotas = [p * b + ends.get(i, 0) for i, (p, b) in enumerate(zip(passes, blocks, strict=True))]
    shards = max(1, -(-sum(quotas) // SHARD_BLOCKS))

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids in batches:
            if len(ids):
                found = list(deal(quotas, range(int(ids["id"].min()), int(ids["id"].max()) + 1), shards, seed))
                yield pd.DataFrame(found, columns=["shard", "no", "draw"])

    draws = spark.range(shards).mapInPandas(dealt, "shard long, no int, draw long")
    placed = (draws.join(F.broadcast(known.select("no", "blocks", "passes")), "no")
              .withColumn("block", F.col("draw") % F.col("blocks"))
              .withColumn("extra", F.col("draw") >= F.col("blocks") * F.col("passes"))
              .groupBy("no", "block").agg(F.sort_array(F.collect_list(F.struct("extra", "shard"))).alias("draws"))
              .join(chosen, ["no", "block"], "left"))
    taken = F.filter("draws", lambda d: ~d["extra"] | F.col("chosen").isNull() | F.array_contains("chosen", F.col("key")))
    return (in_blocks(documents).join(placed, ["no", "block"], "left")
            .select("row", "size", "source_size", "target",
                    F.coalesce(F.transform(taken, lambda d: d["shard"]), F.array().cast("array<bigint>")).alias("shards")))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents with the columns of ``docs``, a row for each copy taken, shuffled within their shards."""
    rows = sized(docs, docs.columns)
    planned = plan_mix(rows, stored(rows.drop("row"), "sizes"), **options)
    drawn = planned.select("row", F.posexplode("shards").alias("copy", "shard"))
    ordered = drawn.withColumn("place", F.xxhash64("shard", "copy", "row.doc_id", "row.text"))
    return ordered.repartition("shard").sortWithinPartitions("shard", "place").select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    rows = stored(sized(read(spark, folder, "documents"), ["doc_id"]), "sizes")
    return plan_mix(rows, rows.drop("row")).select("row.doc_id", "size", "source_size", "target",
                                                   (F.size("shards") * F.col("size")).alias("taken"), "shards")
