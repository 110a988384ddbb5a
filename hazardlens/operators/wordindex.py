"""Ranked search over posts through a stored word index.

The index holds one row for each word of each post, in partitions by a hash
of the word, so a search reads only the partitions of its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import word_tokens

PARTITIONS = 64
# Saturation of repeated words, and the weight of a post's length.
K1, B = 1.2, 0.75


def _bucket(term: str):
    return F.pmod(F.xxhash64(term), F.lit(PARTITIONS)).cast("int")


def write_word_index(posts: DataFrame, folder: str) -> None:
    """Indexes the words of ``posts`` (id, text), one row per id."""
    words = posts.select("id", word_tokens(F.col("text")).alias("words")).select("id", "words", F.size("words").alias("length"))
    postings = (words.select("id", "length", F.explode("words").alias("term"))
                .groupBy("term", "id", "length").agg(F.count(F.lit(1)).alias("uses")).withColumn("bucket", _bucket("term")))
    (postings.repartition("bucket").sortWithinPartitions("bucket", "term")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/words"))
    (words.agg(F.count(F.lit(1)).alias("posts"), F.sum("length").alias("words"))
     .write.mode("overwrite").parquet(f"{folder}/totals"))


def search_index(spark: SparkSession, folder: str, searches: DataFrame, top: int = 20) -> DataFrame:
    """(search, rank, id, score): the best posts for each search of rows (search, term), by BM25.

    Scores are rounded to six decimals; equal ones rank by id.  The words of a search count once each.
    """
    totals = spark.read.parquet(f"{folder}/totals").first()
    wanted = searches.distinct().checkpoint()
    buckets = [r[0] for r in wanted.select(_bucket("term")).distinct().collect()]
    words = spark.read.parquet(f"{folder}/words").filter(F.col("bucket").isin(buckets))
    held = words.join(wanted.select("term").distinct(), "term", "left_semi")
    rarity = F.log(1 + (F.lit(totals.posts) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weights = held.groupBy("term").agg(F.count(F.lit(1)).alias("holders")).select("term", rarity.alias("weight"))
    mean = (totals.words or 0) / max(1, totals.posts)
    damped = F.col("uses") + K1 * (1 - B + B * F.col("length") / mean) if mean else F.col("uses")
    scores = (held.join(wanted.join(weights, "term"), "term").groupBy("search", "id")
              .agg(F.round(F.sum(F.col("weight") * (K1 + 1) * F.col("uses") / damped), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("search", "rank", "id", "score"))
