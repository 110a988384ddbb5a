"""A tree of all conversation openings, to see how many tokens are saved if shared openings are processed once.

Each distinct sequence of first turns is a node.  Its members are the conversations that start with it.

1. A turn is encoded as a digest of its role and text when it is read, so texts are never shuffled.  Equal sequences
   become one row, with their number, smallest id and a digest of their ids.
2. Sequences are split by range into shards.  A task numbers the turns of its shard in a dictionary, and inserts the
   sequences into a ternary search tree, median first, which keeps the search for a turn short.  Walking back over the
   nodes adds up members, leaves and savings.
3. As ranges follow the order of the sequences, only nodes on a shard's first and last sequence can lie in several shards.
   These are merged: for each shard there are at most twice as many as its longest sequence has turns.

A null role or text is empty.  Turns are ordered by ``turn``, null first, equal ones by role and then by their digest;
repeated rows are turns of their own.  Rows without a conversation id are left out.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import stored, words_of

SHARD_TURNS = 200_000
# Ids that differ in these last bits only are joined into one string; the strings are hashed in turn.
ID_BITS = 16
NOTHING = hashlib.sha256().hexdigest()

NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, words long, node binary, parent binary")


def paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the encoded turns of each conversation of rows (conv_id, turn, role, text), with their words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    encoded = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"), role.alias("role"),
                                                code.alias("code"), F.size(words_of(text)).alias("words")).alias("turn"))
    return encoded.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("turn")), lambda t: F.struct(
        t["code"].alias("code"), t["words"].alias("words"))).alias("path"))


def _sequences(convs: DataFrame) -> DataFrame:
    """(codes, words, n, conv_id, ends): the distinct paths, with the number, least and digest of their conversations."""
    key = F.md5(F.array_join(F.transform("path", lambda t: F.hex(t["code"])), ""))
    few = convs.withColumn("key", key).groupBy("key", F.shiftright("conv_id", ID_BITS).alias("range")).agg(
        F.first("path").alias("path"), F.array_sort(F.collect_list("conv_id")).alias("ids"))
    few = few.select("key", "range", F.transform("path", lambda t: t["code"]).alias("codes"),
                     F.transform("path", lambda t: t["words"].cast("long")).alias("words"),
                     F.size("ids").cast("long").alias("n"), F.get("ids", F.lit(0)).alias("conv_id"),
                     F.array_join("ids", ",").alias("ends"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins the rows of each key, which follow one another, and hashes their ids on the way."""
        def sent(key: str, codes: list, words: list, n: int, least: int, digest) -> tuple:
            return codes, words, n, least, digest.hexdigest()

        open_row = None
        for batch in batches:
            done = []
            for key, _, codes, words, n, least, ends in zip(*batch.to_pydict().values(), strict=True):
                if open_row and open_row[0] == key:
                    open_row[3] += n
                    open_row[5].update(b"," + ends.encode())
                else:
                    done += [sent(*open_row)] if open_row else []
                    open_row = [key, codes, words, n, least, hashlib.sha256(ends.encode())]
            yield _batch(done)
        if open_row:
            yield _batch([sent(*open_row)])

    names = ["codes", "words", "n", "conv_id", "ends"]
    kinds = [pa.list_(pa.binary()), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.string()]
    _batch = lambda rows: pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
    return few.repartition("key").sortWithinPartitions("key", "range").mapInArrow(
        hashed, "codes array<binary>, words array<long>, n long, conv_id long, ends string")


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the median first, then the medians of both halves, and so on."""
    ranges = [(0, n)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


class SearchTree:
    """A ternary search tree: the turns that follow a node form a binary tree below it.  Node 0 is the root of all."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.convs, self.least, self.ends = [0], [None], [None]

    def _new(self, turn: int, parent: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.convs, 0),
                              (self.least, None), (self.ends, None)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int], convs: int, least: int, ends: str) -> list[int]:
        """Adds a sequence, and returns its nodes from the root on."""
        nodes = [0]
        for turn, size in zip(turns, words, strict=True):
            above = nodes[-1]
            side, at = self.down, above
            while side[at]:
                at = side[at]
                if turn == self.turn[at]:
                    break
                side = self.low if turn < self.turn[at] else self.high
            else:
                side[at] = at = self._new(turn, above, size)
            nodes.append(at)
        self.convs[at := nodes[-1]], self.least[at], self.ends[at] = convs, least, ends
        return nodes


def _grown(rows: pd.DataFrame) -> pd.DataFrame:
    """The nodes of the sequences of one shard.

    Those that other shards may hold as well have a key ``node``, and their sums leave out others of their kind.
    """
    codes = {c: i for i, c in enumerate(sorted({c for path in rows["codes"] for c in path}))}
    order = sorted(range(len(rows)), key=lambda i: tuple(rows["codes"].iat[i]))
    tree, shared = SearchTree(), {}
    columns = [rows[c].tolist() for c in ("codes", "words", "n", "conv_id", "ends")]
    for middle in _medians(len(order)):
        path, words, n, least, ends = (c[order[middle]] for c in columns)
        nodes = tree.insert([codes[c] for c in path], list(words), n, least, ends)
        if middle in (0, len(order) - 1):
            key = hashlib.md5()
            shared[0] = key.digest()
            for node, code in zip(nodes[1:], path, strict=True):
                key.update(code)
                shared[node] = key.digest()
    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    # A node comes after the one above it, so going back meets all that is below a node first.
    for node in range(size - 1, -1, -1):
        above = tree.parent[node]
        if node not in shared:
            leaves[node] += not children[node]
            saved[node] += (tree.convs[node] - 1) * tree.words[node]
        if node:
            tree.convs[above] += tree.convs[node]
            tree.least[above] = min(x for x in (tree.least[above], tree.least[node]) if x is not None)
            if node not in shared:
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
    return pd.DataFrame({
        "depth": tree.depth, "conv_id": tree.least,
        "parent_conv_id": pd.array([None if p in shared or p < 0 else tree.least[p] for p in tree.parent], "Int64"),
        "n_convs": tree.convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": tree.ends,
        "words": tree.words, "node": [shared.get(i) for i in range(size)], "parent": [shared.get(p) for p in tree.parent]})


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    """Completes the nodes that several shards may hold, with one row each."""
    rows = rows.sort_values("depth", ascending=False)
    nodes = {r["node"]: r for r in rows.to_dict("records")}
    for r in nodes.values():
        r["n_leaves"] += not r["n_children"]
        r["saved_tokens"] += (r["n_convs"] - 1) * r["words"]
        above = nodes.get(r["parent"])
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    merged = pd.DataFrame(list(nodes.values()), columns=rows.columns)
    return merged.assign(parent_conv_id=merged["parent_conv_id"].astype("Int64"))


def prefix_tree(convs: DataFrame) -> DataFrame:
    """The tree of rows (conv_id, path) as :func:`paths` makes them, one for each conversation; a path may be empty.

    For each node: ``conv_id``, its smallest member; depth; ``parent_conv_id``; ``n_convs``, its members; ``n_children``;
    ``n_leaves`` below it, or 1; ``saved_tokens``, the words that needn't be read again if each node below it, and it
    itself, is read once; ``ends_sha256``, a digest of the ids of the conversations that end there.
    """
    sequences = stored(_sequences(convs), "sequences")
    shards = 1 + (sequences.agg(F.sum(F.size("codes") + 1)).first()[0] or 0) // SHARD_TURNS

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            yield _grown(pd.concat(rows, ignore_index=True))

    nodes = stored(sequences.repartitionByRange(shards, "codes").mapInPandas(grown, NODE), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    edge = (nodes.filter("node is not null").groupBy("node", "parent", "depth", "words")
            .agg(F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *sums)
            .withColumn("parent_conv_id", F.lit(None).cast("long")).select(*nodes.columns))
    edge = stored(edge.groupBy().applyInPandas(_merged, NODE), "shared-nodes")
    above = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = (nodes.filter("node is null").join(above, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return inner.select(*names).unionByName(edge.select(*names)).fillna({"ends_sha256": NOTHING})
