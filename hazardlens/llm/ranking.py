"""The best documents for each query by BM25, found through hashed max-sketches.

1. An index holds, for each text, its terms with their counts, and a sketch: terms are hashed to a number of slots in
   proportion to their count, and a slot holds the largest count of its terms.
2. A search looks up the terms of many queries in a sketch at once.  As a slot never holds less than a term's own count,
   the sum of the looked-up impacts is an upper bound of the document's score.
3. Each task scores the documents of a query exactly, highest bound first, until the bound falls below the worst of the
   best so far.  What the tasks found is merged.

The index depends on no query and can be kept.  Queries are searched in blocks of a bounded number of terms.  A task's
memory doesn't grow with its share of the documents.

Scores are whole numbers, so they don't depend on the order of additions.  Null texts have no terms.  Repeated rows of
documents count, and rank, as often as they occur; rows without an id rank last among equals.  Queries with the same id
are one query with the terms of all.  Queries without terms have no rows.  Other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm.common import read, stored

# Terms are runs of ASCII letters, lower-cased, of digits and of anything beyond ASCII; the rest become spaces.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Slots of a sketch for each distinct term.
SLOTS = 8
# The most query terms searched at once, and the most sketch lookups held in memory.
BLOCK_TERMS, LOOKUPS = 50_000, 1_000_000
# Texts that are indexed together.
TEXTS = 500
# Saturation in tenths, and the weight of a text's length in percent.
K1, B = 8, 90
LAST = 1 << 63


def term_hashes(text: str | None) -> np.ndarray:
    """A hash for each term of a text, in order."""
    terms = (text or "").encode("utf-8", "replace").translate(_LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The largest count in each slot, as a byte; 255 stands for any count from there on."""
    slots = np.zeros(1 << max(6, (SLOTS * len(terms) - 1).bit_length()), np.uint8)
    np.maximum.at(slots, terms & np.uint64(len(slots) - 1), np.minimum(counts, 255).astype(np.uint8))
    return slots


def build_index(docs: DataFrame) -> DataFrame:
    """(doc_id, n, terms, counts, sketch) of each row of ``docs`` (doc_id, text) that has terms; ``n`` counts them all."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = term_hashes(text.as_py())
                if len(found):
                    terms, counts = np.unique(found, return_counts=True)
                    rows.append((doc, len(found), terms.tobytes(), counts.astype("<u4").tobytes(),
                                 sketch(terms, counts).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["doc_id", "n", "terms", "counts", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        made, "doc_id long, n long, terms binary, counts binary, sketch binary")


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct (item_id, term) of rows (item_id, text)."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(term_hashes(t.as_py())) for t in batch["text"]]
            own = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.record_batch([batch["item_id"].take(pa.array(own)),
                                   pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))],
                                  ["item_id", "term"])

    kind = dict(queries.dtypes)["item_id"]
    return queries.select("item_id", "text").mapInArrow(made, f"item_id {kind}, term long").distinct()


def _document_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each of some sorted terms occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            own = np.frombuffer(b"".join(batch["terms"].to_pylist()), np.uint64)
            at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
            total += np.bincount(at[terms[at] == own], minlength=len(terms))
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    found = index.select("terms").mapInArrow(counted, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    counts = np.zeros(len(terms), np.int64)
    for term, df in found.collect():
        counts[term] = df
    return counts


def _impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term of some count adds to a score, for each unit of its weight, in millionths."""
    return 1_000_000_000 * count // (1000 * count + K1 * length)


def _search_block(index: DataFrame, block: list[tuple], n_docs: int, n_terms: int,
                  k: int) -> tuple[DataFrame, list]:
    """Each task's ``k`` best documents for each query of a block of sorted rows (item_id, term), and the queries' ids."""
    terms, which = np.unique(np.array([r[1] for r in block], np.int64).view(np.uint64), return_inverse=True)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in _document_counts(index, terms).tolist()], np.int64)
    starts = [i for i, r in enumerate(block) if i == 0 or r[0] != block[i - 1][0]]
    names = [block[i][0] for i in starts]
    own = np.split(which, starts[1:])
    weight = weights[which]

    def bounds(sketches: list[bytes], length: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores of some documents (rows) for all queries (columns)."""
        sizes = np.array([len(s) for s in sketches], np.uint64)
        base = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.uint64)
        seen = np.frombuffer(b"".join(sketches), np.uint8)[base[:, None] + (terms & (sizes[:, None] - np.uint64(1)))]
        impact = np.where(seen == 255, 1_000_000, _impact(seen.astype(np.int64), length[:, None]))
        return np.add.reduceat(impact[:, which] * weight, starts, axis=1)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in names]

        def score(doc_terms: np.ndarray, counts: np.ndarray, length: int, query: int) -> int:
            wanted = own[query]
            at = np.minimum(np.searchsorted(doc_terms, terms[wanted]), len(doc_terms) - 1)
            met = doc_terms[at] == terms[wanted]
            return int((weights[wanted[met]] * _impact(counts[at[met]].astype(np.int64), length)).sum())

        def look(batch: pa.RecordBatch) -> None:
            ids = [LAST if i is None else i for i in batch["doc_id"].to_pylist()]
            length = 100 - B + B * batch["n"].to_numpy() * n_docs // n_terms
            doc_terms = [np.frombuffer(x, np.uint64) for x in batch["terms"].to_pylist()]
            counts = [np.frombuffer(x, "<u4") for x in batch["counts"].to_pylist()]
            above = bounds(batch["sketch"].to_pylist(), length)
            for query, top in enumerate(best):
                bound = above[:, query]
                worst = top[0][0] if len(top) == k else 1
                likely = np.flatnonzero(bound >= worst)
                for doc in likely[np.argsort(-bound[likely], kind="stable")].tolist():
                    if len(top) == k and bound[doc] < top[0][0]:
                        break
                    if len(top) == k and (bound[doc], -ids[doc]) <= top[0]:
                        continue
                    found = score(doc_terms[doc], counts[doc], length[doc], query), -ids[doc]
                    if found[0] > 0:
                        (heapq.heappush if len(top) < k else heapq.heappushpop)(top, found)

        for batch in batches:
            step = max(1, LOOKUPS // len(which))
            for start in range(0, len(batch), step):
                look(batch.slice(start, step))
        rows = [(query, None if doc == -LAST else -doc, score) for query, top in enumerate(best) for score, doc in top]
        yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["query", "doc_id", "score"])

    return index.mapInArrow(searched, "query long, doc_id long, score long"), names


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents of an index with the highest scores for each query.

    ``queries`` has rows (item_id, text).  Equal scores rank by doc_id.  Documents that hold no term of a query are left out.
    """
    spark = index.sparkSession
    sums = index.agg(F.count("*"), F.sum("n")).first()
    wanted = stored(query_terms(queries), "query-terms")
    blocks = 1 + wanted.count() // BLOCK_TERMS
    kind = wanted.schema["item_id"].dataType.simpleString()
    parts = []
    for block in range(blocks if sums[0] else 0):
        rows = (wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                .orderBy("item_id", "term").collect())
        if rows:
            found, names = _search_block(index, [tuple(r) for r in rows], *sums, k)
            numbered = spark.createDataFrame(list(enumerate(names)), f"query long, item_id {kind}")
            parts.append(found.join(numbered, "query").select("item_id", "doc_id", "score"))
    if not parts:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    index = stored(build_index(read(spark, folder, "documents")), "search-index")
    return search(index, read(spark, folder, "benchmark"))
