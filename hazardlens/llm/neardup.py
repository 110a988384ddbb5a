"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

1. Each text becomes a set of word shingles and a sketch of it: the smallest hash in each bucket, kept as its count of
   leading zeros and some mantissa bits.  A bucket that no shingle falls in gets the smallest value of a hash function of
   its own, so short texts have full sketches too.  Equal sets are one node from here on, however many copies there are.
2. Bands of registers propose links: each node is linked to the first and last node of its bands.  Links whose Jaccard
   similarity, estimated from equal registers less those equal by accident, is far too low are dropped.  The rest join
   nodes into families.  A band may still hold several families, such as texts with a common phrase.  If it has at most a
   thousand nodes, one task compares the sketches of its families.  If more, it is split by further registers in several
   ways, and its parts are treated like bands in turn.
3. Families are searched on their full sets for all links, whatever the bands said.  A search follows links from node to
   node and compares only with nodes not reached yet, so a dense family costs little more than one comparison each.
   Large families are split; every two parts meet in one task, of bounded size.

Pairs within a group are never listed, and hot bands are reduced before they are shuffled.

Two texts that share 80 % of their shingles miss each other in all bands about three times in a million, and two times in
10,000 where all their bands are split.  Null texts and texts without words have no shingles and are linked with nothing.  Repeated rows are copies of one another.  Other
columns are ignored; null ids don't count for a component's smallest id unless it has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hazardlens.llm.common import read, stored
from hazardlens.llm.wordhash import mix64, shingle_set
from hazardlens.operators.similarity import component_labels

REGISTERS = 256
BAND = 6
MANTISSA = 10
# Two unequal minima agree in their leading zeros about once in three times, and then in the mantissa by chance.
ACCIDENT = 1 / 3 / (1 << MANTISSA)
# How far below the threshold an estimate may lie for a link to be looked into: ten standard deviations.
MARGIN = 0.25
# A band is split in so many ways, by so many registers each.  Similar texts stay together in one of them 7 times in 10,
# and share some ten bands that all repeat the test.
SPLITS, SPLIT_BY = 3, 5
# The most nodes of a band that one task compares with each other: half a megabyte of sketches.
SMALL = 1_000
# Rows of such bands in one task, about.
CELL = 20_000
# Shingles in one part of a family.
PART = 1_000_000

_BOUNDS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
_SEEDS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted set of 64-bit hashes, as unsigned 16-bit numbers."""
    at = np.searchsorted(shingles, _BOUNDS)
    least = shingles[np.minimum(at, len(shingles) - 1)]
    empty = (at == len(shingles)) | (least >> np.uint64(56) != np.arange(REGISTERS, dtype=np.uint64))
    least = least & np.uint64((1 << 56) - 1)
    if empty.any():
        least[empty] = mix64(shingles ^ _SEEDS[empty, None]).min(axis=1) >> np.uint64(8)
    part, size = np.frexp(least.astype(np.float64) + 1)
    return ((57 - size) << MANTISSA | ((part - 0.5) * (2 << MANTISSA)).astype(np.int64)).astype("<u2")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, text_key, n, node, registers) of each row; ``node`` is a hash of the whole shingle set."""
    kind = dict(docs.dtypes)["doc_id"]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text.as_py(), words)
                rows.append((len(found), xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63), sketch(found).tobytes())
                            if len(found) else (0, None, None))
            n, node, registers = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()),
                                   pa.array(node, pa.int64()), pa.array(registers, pa.binary())],
                                  ["doc_id", "text_key", "n", "node", "registers"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        made, f"doc_id {kind}, text_key long, n long, node long, registers binary")


@F.pandas_udf(DoubleType())
def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated Jaccard similarity of two sketches."""
    table = lambda x: np.frombuffer(b"".join(x), "<u2").reshape(-1, REGISTERS)
    return pd.Series(((table(a) == table(b)).mean(axis=1) - ACCIDENT) / (1 - ACCIDENT))


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """(first, other) links between each set and the first one that it is joined to.

    Sets are joined by chains of pairs with at least ``percent`` of their union in common.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    owner = np.repeat(np.arange(len(sets)), sizes)
    marked, left, links = np.zeros(codes.max() + 1, bool), np.ones(len(sets), bool), []
    while left.any():
        first = int(left.argmax())
        left[first], reached = False, [first]
        while reached:
            node = reached.pop()
            if (~left[owner]).sum() * 4 > len(owner):
                codes, owner = codes[left[owner]], owner[left[owner]]
            marked[own[node]] = True
            common = np.bincount(owner[marked[codes]], minlength=len(sets))
            marked[own[node]] = False
            near = np.flatnonzero(left & (100 * common >= percent * (sizes + sizes[node] - common)))
            left[near] = False
            links += [(first, int(i)) for i in near]
            reached += near.tolist()
    return links


def _confirmed(nodes: DataFrame, texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """(id_a, id_b): links found on the full sets of each family."""
    members = families.join(nodes.select("node", "n", "text_key"), "node")
    sizes = stored(members.groupBy("family").agg(F.ceil(F.sum("n") / PART).alias("parts"), F.sum("n").alias("size"),
                                                 F.count("*").alias("nodes")).filter("nodes > 1"), "families")
    members = members.join(sizes.select("family"), "family", "left_semi")
    bins = max(1, (sizes.agg(F.sum("size")).first()[0] or 0) // PART)
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    cell = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), F.lit(bins))).otherwise(
        F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other")))
    dealt = (members.join(sizes, "family").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
             .select("family", "node", "text_key", cell.alias("cell")))
    keyed = texts.select("text", F.xxhash64("text").alias("text_key"))
    wanted = keyed.join(members.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(
        F.first("text").alias("text"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.sort_values("node").groupby("family"):
            ids = family["node"].to_numpy()
            links = spanning_links([shingle_set(t, words) for t in family["text"]], percent)
            found += [(ids[a], ids[b]) for a, b in links]
        return pd.DataFrame(found, columns=["id_a", "id_b"], dtype="int64")

    return dealt.join(wanted, "text_key").groupBy("cell").applyInPandas(search, "id_a long, id_b long")


def _joined(families: DataFrame, links: DataFrame) -> DataFrame:
    """``families`` (node, family) after joining those that ``links`` connect."""
    side = lambda x: families.select(F.col("node").alias(f"id_{x}"), F.col("family").alias(f"family_{x}"))
    between = links.join(side("a"), "id_a").join(side("b"), "id_b").filter("family_a <> family_b")
    labels = stored(component_labels(between, "family_a", "family_b"), "labels")
    return stored(families.join(labels.withColumnRenamed("id", "family"), "family", "left")
                  .select("node", F.coalesce("cluster_id", "family").alias("family")), "families")


def _compared(left: DataFrame, nodes: DataFrame, rows: int, percent: int) -> DataFrame:
    """(id_a, id_b): likely links between families that share a band, for (node, band, family) in bands of bounded size."""
    least = percent / 100 - MARGIN

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        cell, found = cell.sort_values(["band", "node"]), []
        ids, families = cell["node"].to_numpy(), cell["family"].to_numpy(copy=True)
        registers = np.frombuffer(b"".join(cell["registers"]), "<u2").reshape(-1, REGISTERS)
        ends = np.flatnonzero(np.append(np.diff(cell["band"].to_numpy()) != 0, True)) + 1
        for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
            for i in range(start, end - 1):
                others = i + 1 + np.flatnonzero(families[i + 1:end] != families[i])
                equal = (registers[others] == registers[i]).mean(axis=1)
                near = others[(equal - ACCIDENT) / (1 - ACCIDENT) >= least]
                found += [(ids[i], ids[j]) for j in near[np.unique(families[near], return_index=True)[1]]]
                # What this node's family now includes is not compared with it again.
                families[start:end][np.isin(families[start:end], families[near])] = families[i]
        return pd.DataFrame(found, columns=["id_a", "id_b"], dtype="int64")

    cell = F.pmod(F.xxhash64("band"), F.lit(1 + rows // CELL))
    return (left.select("node", "band", "family", cell.alias("cell")).join(nodes.select("node", "registers"), "node")
            .groupBy("cell").applyInPandas(search, "id_a long, id_b long"))


def _families(nodes: DataFrame, bands: DataFrame, percent: int) -> DataFrame:
    """(node, family) of all nodes: connected components of the likely links within ``bands`` (node, band)."""
    side = lambda x: nodes.select(F.col("node").alias(f"id_{x}"), F.col("registers").alias(f"registers_{x}"))
    families, level = nodes.select("node", F.col("node").alias("family")), 0
    while True:
        shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                           F.count("*").alias("size")).filter("low < high")
        members = stored(bands.join(shared, "band"), "bands")
        links = (members.select("node", F.explode(F.array("low", "high")).alias("other")).filter("node <> other")
                 .select(F.least("node", "other").alias("id_a"), F.greatest("node", "other").alias("id_b"))).distinct()
        likely = stored(links.join(side("a"), "id_a").join(side("b"), "id_b")
                        .filter(similarity("registers_a", "registers_b") >= percent / 100 - MARGIN)
                        .select("id_a", "id_b"), "links")
        families = _joined(families, likely)
        # Up to three nodes have all been compared with each other.
        large = members.filter("size > 3").select("node", "band", "size").join(families, "node")
        mixed = large.groupBy("band").agg(F.min("family").alias("one"), F.max("family").alias("other")).filter("one < other")
        left = stored(large.join(mixed, "band").select("node", "band", "size", "family"), "mixed")
        few, many = left.agg(F.count_if(F.col("size") <= SMALL), F.count_if(F.col("size") > SMALL)).first()
        if few:
            found = stored(_compared(left.filter(F.col("size") <= SMALL), nodes, few, percent), "links")
            families = _joined(families, found)
        if not many:
            return families
        level += 1
        way = F.xxhash64("band", F.lit(level), "split")
        at = F.pmod(way, F.lit(REGISTERS - SPLIT_BY + 1)).cast("int")
        bands = (left.filter(F.col("size") > SMALL).select("node", "band").join(nodes.select("node", "registers"), "node")
                 .withColumn("split", F.explode(F.sequence(F.lit(1), F.lit(SPLITS))))
                 .select("node", F.xxhash64(way, F.substring("registers", at * 2 + 1, F.lit(2 * SPLIT_BY))).alias("band")))


def components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text_key, n, component) of each row of ``docs`` (``doc_id``, ``text``); null where a text has no words."""
    rows = stored(sketches(docs, words), "sketches")
    nodes = stored(rows.filter("n > 0").groupBy("node").agg(
        F.first("n").alias("n"), F.min("text_key").alias("text_key"), F.first("registers").alias("registers")), "nodes")
    bands = nodes.select("node", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND))))).alias("band"))
    families = _families(nodes, bands, percent)
    groups = component_labels(_confirmed(nodes, docs, families, words, percent))
    return (rows.join(groups.select(F.col("id").alias("node"), "cluster_id"), "node", "left")
            .select("doc_id", "text_key", "n", F.coalesce("cluster_id", "node").alias("component")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` from each component, that with the smallest id, and all rows without words."""
    found = components(docs, words, percent)
    first = found.filter("n > 0").groupBy("component").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64(docs["text"]).alias("text_key"),
                       docs["doc_id"].alias("doc_id"))
    wordless = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    chosen = first.select(F.col("first.text_key").alias("key"), F.col("first.doc_id").alias("id"))
    kept = (rows.filter(~wordless).join(chosen, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
            .dropDuplicates(["text_key", "doc_id"]))
    return kept.select("row.*").unionByName(rows.filter(wordless).select("row.*"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, over runs of two words."""
    found = components(read(spark, folder, "documents").select("doc_id", "text"), words=2)
    least = found.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    smallest = F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return (found.join(least, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), smallest.alias("component_id"),
                    F.col("doc_id").eqNullSafe(smallest).alias("kept")))
