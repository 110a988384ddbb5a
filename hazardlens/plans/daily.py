"""One date end to end: that day's fetched pages to snapshot, messages and results.

Each stage replaces the folder of ``run_date`` in its output, and the next
stage reads it back, so publishing happens before processing and rerunning a
date replaces its rows, even by none.  The date is an argument; nothing reads the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.functions.text import MICROS_PER_DAY
from hazardlens.operators.models import Classifier, Extractor
from hazardlens.plans.detect import detect_events
from hazardlens.sources.messages import encode_messages
from hazardlens.sources.pages import page_posts
from hazardlens.sources.sinks import replace_partition


def run_daily(spark: SparkSession, feed_pages: DataFrame, classifier: Classifier, extractor: Extractor,
              run_date: dt.date, root: str) -> DataFrame:
    """Run one date under ``root`` (snapshot/, topic/, results/) and return that date's results."""
    day = F.lit(run_date).cast("date")
    # Compared with constants, the fetch time can be tested on the file's statistics.
    start = (run_date - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    pages = feed_pages.filter((F.col("fetched_at") >= F.timestamp_micros(F.lit(start)))
                              & (F.col("fetched_at") < F.timestamp_micros(F.lit(start + MICROS_PER_DAY))))

    snapshot = page_posts(pages).select("page_id", "pos", "id", "text", "fetched_at", "ingest_date")
    replace_partition(snapshot, f"{root}/snapshot", "ingest_date", f"{run_date}")

    posts = _read_back(spark, f"{root}/snapshot", snapshot).filter(F.col("ingest_date") == day)
    messages = (encode_messages(posts)
                .select(F.col("fetched_at").alias("timestamp"), "value", day.alias("publish_date")))
    replace_partition(messages, f"{root}/topic", "publish_date", f"{run_date}")

    published = _read_back(spark, f"{root}/topic", messages).filter(F.col("publish_date") == day)
    results = detect_events(published.select("timestamp", "value"), classifier, extractor).withColumn("run_date", day)
    replace_partition(results, f"{root}/results", "run_date", f"{run_date}")

    return _read_back(spark, f"{root}/results", results).filter(F.col("run_date") == day).drop("run_date")


def _read_back(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """Read a stage's output with the schema it was written with, so an empty day reads as no rows."""
    return spark.read.schema(written.schema).parquet(path)
