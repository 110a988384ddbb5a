"""Passages of test items in training documents, found by winnowing, with Spark expressions only.

1. Every run of ``GRAM`` words has a hash.  Of all such runs within ``SPAN`` consecutive words, the one with the least
   hash is a fingerprint.  Documents and items that share ``SPAN`` words share the fingerprint of these words too, so no
   shared span is missed, while about a third of all runs take part in the join.
2. A fingerprint carries the hashes of the spans of ``SPAN`` words around it.  Where it meets one of an item, the hit is
   extended to those spans that the items hold as well.
3. An item of fewer words is one span of its own length.  Each run of that length is its own fingerprint.

A document's text is read and split once.  The fingerprints of the items are a table, which Spark broadcasts if it is
small and shuffles if not.  Document rows are matched with distinct spans, so a phrase that many items share doesn't
multiply them.

Null texts have no words.  Repeated document rows are each reported; rows of items with the same id count as one item.
Other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.llm.common import bound, read, stored

# What lies between words, which are runs of digits, lower-case letters and anything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPAN, GRAM = 10, 5


def word_codes(text: Column) -> Column:
    """A hash for each word of a text, in order, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.transform(F.array_remove(F.split(lower, BETWEEN), ""), lambda w: F.xxhash64(w))


def _windows(values: Column, size: int, use) -> Column:
    """``use`` of every ``size`` consecutive values."""
    starts = F.slice(values, 1, F.greatest(F.size(values) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda _, i: use(F.slice(values, i + 1, size)))


def spans(codes: Column, size: int) -> Column:
    """A hash for every run of ``size`` words."""
    return _windows(codes, size, lambda run: F.xxhash64(F.lit(size), run))


def _mark(size: Column, start: Column, code: Column, around: Column) -> Column:
    return F.struct(size.cast("int").alias("size"), start.cast("int").alias("start"), code.alias("code"),
                    around.alias("spans"))


def fingerprints(codes: Column) -> Column:
    """(size, start, code, spans) of each fingerprint; ``spans`` holds the hashes of the spans from ``start`` on."""
    reach = SPAN - GRAM

    def chosen(grams: Column, least: Column, whole: Column) -> Column:
        first = lambda i: F.greatest(i - reach, F.lit(0))
        around = lambda x, i: F.slice(x, first(i) + 1, F.least(i, F.lit(reach)) + 1)
        # A run is the least of some window if it equals the greatest of the minima of all windows that hold it.
        found = F.transform(grams, lambda x, i: F.when(
            x == F.array_max(around(least, i)), _mark(F.lit(SPAN), first(i), x, around(whole, i))))
        return F.filter(found, lambda x: x.isNotNull())

    return bound(spans(codes, GRAM), lambda grams: bound(
        _windows(grams, reach + 1, F.array_min), lambda least: bound(
            spans(codes, SPAN), lambda whole: chosen(grams, least, whole))))


def _short_spans(codes: Column, size: int) -> Column:
    return F.transform(spans(codes, size), lambda x, i: _mark(F.lit(size), i, x, F.array(x)))


def shared_spans(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where rows of ``docs`` (doc_id, text) hold spans of ``items`` (item_id, text).

    Returns the documents (row, doc_id, n_words), the hits (row, start, size, span) and the items' spans (span, item_id).
    """
    coded = items.select("item_id", word_codes(F.col("text")).alias("codes")).filter(F.size("codes") > 0)
    short = F.size("codes") < SPAN
    own = F.when(short, F.array(F.xxhash64(F.size("codes"), "codes"))).otherwise(spans(F.col("codes"), SPAN))
    held = stored(coded.select("item_id", F.explode(own).alias("span")).distinct(), "item-spans")
    sizes = sorted(r[0] for r in coded.filter(short).select(F.size("codes")).distinct().collect())
    marks = F.when(short, own).otherwise(F.transform(fingerprints(F.col("codes")), lambda x: x["code"]))
    known = stored(coded.select(F.explode(marks).alias("code")).distinct(), "item-fingerprints")

    def marked(codes: Column) -> Column:
        # The first entry of each document stands for the document itself.
        itself = _mark(F.lit(0), F.size(codes), F.xxhash64("row"), F.array().cast("array<bigint>"))
        return F.concat(F.array(itself), fingerprints(codes), *[_short_spans(codes, n) for n in sizes])

    entries = (docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
               .select("row", "doc_id", F.inline(bound(word_codes(F.col("text")), marked))))
    met = stored(entries.join(known.withColumn("met", F.lit(True)), "code", "left").filter("size = 0 or met")
                 .select("row", "doc_id", "size", "start", "spans"), "fingerprints-met")
    hits = (met.filter("size > 0").select("row", "size", "start", F.posexplode("spans").alias("at", "span"))
            .join(held.select("span").distinct(), "span", "left_semi")
            .select("row", (F.col("start") + F.col("at")).alias("start"), "size", "span"))
    return met.filter("size = 0").select("row", "doc_id", F.col("start").alias("n_words")), hits, held


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    ``n_hit`` counts the words inside shared spans, ``n_items`` the items that hold them; ``items_sha256`` is a digest of
    their ids, sorted as strings and joined by commas.
    """
    rows, hits, held = shared_spans(docs, items)
    before = F.max(F.col("start") + F.col("size")).over(
        Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("start") + F.col("size") - F.greatest("start", F.coalesce(before, F.col("start")))
    covered = (hits.select("row", "start", "size").distinct().select("row", F.greatest(new, F.lit(0)).alias("new"))
               .groupBy("row").agg(F.sum("new").alias("n_hit")))
    found = hits.select("row", "span").distinct().join(held, "span").select("row", "item_id").distinct()
    named = found.groupBy("row").agg(F.count("*").alias("n_items"), F.array_join(F.array_sort(
        F.collect_list(F.col("item_id").cast("string"))), ",").alias("items"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (rows.join(covered, "row", "left").join(named, "row", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), none("n_hit").alias("n_hit"),
                    none("n_items").alias("n_items"), F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
                    (none("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` names a text that shares a span with an item; rows without an id stay."""
    found = contamination(docs, items).filter("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in the benchmark."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
