"""Packing documents into sequences of fixed length with a grouping genetic algorithm.

Documents are tokenized once; the few longer than a sequence are cut, and the pieces are dealt evenly into regions.  Each
region is packed by several islands at once, in tasks of their own.  An island keeps a population of packings, begun by
best fit.  Crossover injects whole well-filled sequences of one parent into another, drops the sequences that held the
same pieces, and places what they displaced by best fit.  Islands then pass their elites on: all of a region's best
packings found one last population, whose best is the result.  A packing with as few sequences as the tokens need at
least can't be improved and ends the search.

Regions are of bounded size whatever the documents' sources, ids or lengths, so no task grows with the data.

Null texts count as empty.  Every document has at least one token, the end mark, so empty and repeated ones are packed
like others; other columns are left alone.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.common import read, stored
from hazardlens.llm.subwords import Subwords, tokenizer_text

SEQUENCE = 4096
END = 1
# Regions are packed apart, and each may leave one sequence part-filled: one in a thousand at most.
REGION = 1000
ISLANDS = 2

Packing = list[list[int]]


def best_fit(lengths: list[int], items: list[int], bins: Packing, room: int) -> Packing:
    """Adds ``items``, longest first, to the fullest sequence that has room for them, or to new ones."""
    free = sorted((room - sum(lengths[i] for i in b), n) for n, b in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(free, (lengths[item], -1))
        if at == len(free):
            bins.append([])
            free.append((room, len(bins) - 1))
        left, n = free.pop(at)
        bins[n].append(item)
        if left > lengths[item]:
            insort(free, (left - lengths[item], n))
    return bins


def cross(lengths: list[int], one: Packing, other: Packing, room: int, rng: np.random.Generator) -> Packing:
    """``one`` with some of the best-filled sequences of ``other``."""
    filled = sorted(other, key=lambda b: -sum(lengths[i] for i in b))
    few = filled[: max(1, len(filled) // 2)]
    given = [few[i] for i in rng.choice(len(few), max(1, len(few) // 2), replace=False)]
    known = {i for b in given for i in b}
    kept = [b for b in one if known.isdisjoint(b)]
    loose = [i for b in one if not known.isdisjoint(b) for i in b if i not in known]
    return best_fit(lengths, loose, [list(b) for b in given + kept], room)


def fitness(lengths: list[int], bins: Packing, room: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones beside emptier ones, which leave more room to improve."""
    return -len(bins), sum((sum(lengths[i] for i in b) / room) ** 2 for b in bins)


def evolve(lengths: list[int], elites: list[Packing], room: int, seed: int, size: int = 6, rounds: int = 20) -> Packing:
    """The best packing found from ``elites`` and, up to ``size``, best-fit packings with some pieces placed first."""
    rng, everything = np.random.default_rng(seed), list(range(len(lengths)))
    least = -(-sum(lengths) // room)
    people = list(elites) or [best_fit(lengths, everything, [], room)]
    rank = lambda bins: fitness(lengths, bins, room)
    while len(people) < size and len(people[0]) > least:
        first = [[int(i)] for i in rng.choice(len(lengths), min(len(lengths), least // 2), replace=False)]
        placed = {b[0] for b in first}
        people.append(best_fit(lengths, [i for i in everything if i not in placed], first, room))
    for _ in range(rounds):
        people.sort(key=rank, reverse=True)
        if len(people[0]) <= least or len(people) < 2:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people[-1] = cross(lengths, people[min(a, b)], people[max(a, b)], room, rng)
    return max(people, key=rank)


def cut(docs: DataFrame, definition: str, room: int = SEQUENCE) -> DataFrame:
    """The pieces of each document: (doc_id, piece, start, length, ids_crc32)."""
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, end = Subwords(sent.value), np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            for n, text in enumerate(batch["text"]):
                ids = subwords.encode(text.as_py() or "") + end
                for i, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at: at + 4 * room]
                    rows.append((n, i, at // 4, len(part) // 4, zlib.crc32(part)))
            which, *rest = (pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 5).T)
            yield pa.record_batch([batch["doc_id"].take(which), rest[0].cast(pa.int32()), *rest[1:]], names)

    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, room: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must be from 1 to ``room``."""
    columns = pieces.columns
    listed = stored(pieces, "pieces")
    regions = max(1, (listed.agg(F.sum("length")).first()[0] or 0) // (REGION * room))
    rows = (listed.withColumn("item", F.monotonically_increasing_id())
            .withColumn("region", F.pmod(F.xxhash64("item"), F.lit(regions))))
    kind = lambda df: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)

    def island(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        bins = evolve(rows["length"].tolist(), [], room, int(rows["region"][0] * ISLANDS + rows["island"][0]))
        return rows.assign(bin=_numbers(bins, len(rows))[0])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["island", "item"], ignore_index=True)
        elites = [[list(map(int, x)) for x in own.reset_index(drop=True).groupby("bin").indices.values()]
                  for _, own in rows.groupby("island")]
        rows = rows[rows["island"] == 0].reset_index(drop=True)
        lengths = rows["length"].tolist()
        bins = evolve(lengths, elites, room, int(rows["region"][0]))
        number, place = _numbers(bins, len(rows), lengths)
        return rows.assign(sequence_id=rows["region"] * (1 << 32) + number, offset=place)[[*columns, "sequence_id", "offset"]]

    settled = rows.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    evolved = settled.groupBy("region", "island").applyInPandas(island, kind(settled) + ", bin long")
    return evolved.groupBy("region").applyInPandas(meet, kind(pieces) + ", sequence_id long, offset long")


def _numbers(bins: Packing, n: int, lengths: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, its sequence and its place there."""
    number, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for b, items in enumerate(bins):
        number[items] = b
        if lengths:
            place[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
    return number, place


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Where each piece of each row of ``docs`` goes."""
    return pack(cut(docs, tokenizer_text(tokenizer)))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read(spark, folder, "documents"))
