"""Reports over the extractor's request log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.strictjson import NONE_TEXT
from hazardlens.functions.text import is_blank, plain_words, strip_ws, utc_date
from hazardlens.operators.replies import parse_reply_columns
from hazardlens.plans.recovery import latest_scores
from hazardlens.sources.messages import kept_posts


def parse_reply_log(llm_replies: DataFrame) -> DataFrame:
    """Location and disaster of every logged reply, repeated rows included."""
    return parse_reply_columns(llm_replies).select("reply_id", "post_id", "location", "disaster")


def _unique_requests(llm_replies: DataFrame) -> DataFrame:
    """Rows sharing a reply_id are copies of one request (the log is written at least once)."""
    return llm_replies.dropDuplicates(["reply_id"])


def reply_outcomes_by_day(llm_replies: DataFrame) -> DataFrame:
    """Per UTC day and model: requests, successes, HTTP errors, missing and unparseable replies."""
    rows = parse_reply_columns(_unique_requests(llm_replies))
    status = F.col("status_code")
    return rows.groupBy(utc_date(F.col("requested_at")).alias("day"), "model").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status.isNotNull() & (status != 200), 1)).alias("http_error"),
        F.count(F.when(status.isNull(), 1)).alias("no_response"),
        F.count(F.when((status == 200) & ~F.col("parsed"), 1)).alias("unparseable"))


def reply_latency_percentiles(llm_replies: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Nearest-rank latency percentiles of successful requests per model and UTC day.

    Exact: latencies are first counted per distinct value, then a running sum
    over the distinct values of each group finds the smallest value with at
    least p percent of the group at or below it.
    """
    ok = _unique_requests(llm_replies).filter(F.col("status_code") == 200)
    key = ["model", "day"]
    counts = (ok.groupBy("model", utc_date(F.col("requested_at")).alias("day"), "latency_ms")
              .agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy(*key).orderBy("latency_ms").rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("cum", F.sum("c").over(running))
           .withColumn("n", F.sum("c").over(Window.partitionBy(*key))))
    aggs = [F.first("n").alias("requests")]
    for p in percents:
        aggs.append(F.min(F.when(F.col("cum") * 100 >= F.col("n") * p, F.col("latency_ms"))).cast("int").alias(f"p{p}"))
    return cum.groupBy(*key).agg(*aggs).select(*key, F.col("requests").cast("bigint"),
                                               *[f"p{p}" for p in percents])


def extraction_backlog(messages: DataFrame, model_logits: DataFrame, llm_replies: DataFrame) -> DataFrame:
    """Texts of positive posts that the extractor never answered, with their positive posts and the requests made so far.

    An answer for any post with the same text counts, so no text is asked about twice.
    """
    posts = kept_posts(messages).filter(F.col("id").isNotNull() & ~is_blank(F.col("text"))).select("id", "text").distinct()
    positive = latest_scores(model_logits).filter("prediction = 1").select("id", F.lit(True).alias("positive"))
    asked = (parse_reply_columns(llm_replies.filter("post_id is not null"))
             .groupBy(F.col("post_id").alias("id"), "reply_id")
             .agg(F.bool_or((F.col("status_code") == 200) & F.col("parsed")).alias("answered")))
    texts = (posts.join(positive, "id", "left").join(asked, "id", "left").groupBy("text")
             .agg(F.count_distinct(F.when(F.col("positive"), F.col("id"))).alias("posts"),
                  F.count_distinct("reply_id").alias("requests"),
                  F.coalesce(F.bool_or("answered"), F.lit(False)).alias("answered")))
    return texts.filter("posts > 0 and not answered").select("text", "posts", "requests")


def _phrase(value: Column, part: Column) -> Column:
    """The words of a part of a value, between single spaces; NULL without any, or if the value says "nothing found"."""
    words = plain_words(F.when(value != NONE_TEXT, part))
    return F.when(F.size(words) > 0, F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")))


def verify_extractions(llm_replies: DataFrame, messages: DataFrame, hazard_terms: DataFrame) -> DataFrame:
    """Whether the place and the disaster of each usable reply occur in its post, to find invented answers.

    A place counts up to its first comma, as extractors add the country.  A disaster also occurs where the post has
    another word for the same hazard.  Case and accents don't matter.  A post with several texts may name them in any.
    """
    usable = parse_reply_columns(_unique_requests(llm_replies.filter("status_code = 200 and post_id is not null")))
    terms = hazard_terms.filter("hazard is not null").select("term", "hazard")
    replies = (usable.filter("parsed")
               .select("reply_id", F.col("post_id").alias("id"), "model", "location", "disaster",
                       _phrase(F.col("location"), F.substring_index("location", ",", 1)).alias("place"),
                       _phrase(F.col("disaster"), F.col("disaster")).alias("event"),
                       F.lower(strip_ws(F.col("disaster"))).alias("term"))
               .join(terms, "term", "left").drop("term"))
    texts = (kept_posts(messages).filter("id is not null").select("id", "text").distinct()
             .select("id", plain_words(F.col("text")).alias("words")).checkpoint())
    hazards = (texts.select("id", F.explode(F.array_distinct("words")).alias("term")).join(terms, "term")
               .select("id", "hazard", F.lit(True).alias("named")).distinct())
    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    found = (replies.join(texts.select("id", text.alias("text")), "id").groupBy(*replies.columns)
             .agg(F.bool_or(F.contains("text", "place")).alias("location_found"),
                  F.bool_or(F.contains("text", "event")).alias("disaster_found")))
    named = F.col("disaster_found") | F.coalesce("named", F.lit(False))
    return (found.join(hazards, ["id", "hazard"], "left")
            .select("reply_id", F.col("id").alias("post_id"), "model", "location", "location_found", "disaster",
                    F.when(F.col("event").isNotNull(), named).alias("disaster_found")))


# DuckDB SQL for nearest-rank latency percentiles of successful requests per model and UTC day.
REPLY_LATENCY_PERCENTILES_SQL = """
WITH ok AS (
  SELECT model, CAST(timezone('UTC', requested_at) AS DATE) AS day, latency_ms
  FROM (SELECT DISTINCT ON (reply_id) * FROM llm_replies)
  WHERE status_code = 200
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model, day ORDER BY latency_ms) AS r,
         count(*) OVER (PARTITION BY model, day) AS n
  FROM ok
)
SELECT model, day, max(n) AS requests,
       min(CASE WHEN r * 100 >= n * 50 THEN latency_ms END) AS p50,
       min(CASE WHEN r * 100 >= n * 90 THEN latency_ms END) AS p90,
       min(CASE WHEN r * 100 >= n * 99 THEN latency_ms END) AS p99
FROM ranked
GROUP BY model, day
"""
