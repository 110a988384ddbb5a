"""Publishing jobs: snapshot files to topic messages, with pre-publish checks and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import utc_date
from hazardlens.sources.messages import decode_messages, encode_messages
from hazardlens.sources.sinks import publish_messages
from hazardlens.sources.snapshots import files_for_day, name_date, parsed_files, snapshot_records


def day_records(snapshot_files: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Records of the files for one day: path, record, id, text."""
    return snapshot_records(files_for_day(snapshot_files, run_date))


def publish_records(records: DataFrame, topic: str, *, fmt: str = "parquet", options: dict | None = None) -> int:
    """Publish one message per record; returns the number sent."""
    messages = encode_messages(records).select("value", F.current_timestamp().alias("timestamp"))
    return publish_messages(messages, topic, fmt=fmt, options=options)


def validate_snapshot_files(snapshot_files: DataFrame) -> DataFrame:
    """Per file: byte-order mark, header, record count, empty and repeated ids, truncation, name date."""
    files = parsed_files(snapshot_files)
    recs = F.col("parsed.records")
    ids = F.transform(recs, lambda r: r["id"])
    empty_ids = F.size(F.filter(ids, lambda i: i == ""))
    nonempty = F.filter(ids, lambda i: i != "")
    repeated = F.size(nonempty) - F.size(F.array_distinct(nonempty))
    return files.select(
        "path",
        F.col("parsed.has_bom").alias("has_bom"),
        F.col("parsed.header_ok").alias("header_ok"),
        F.size(recs).cast("int").alias("records"),
        empty_ids.cast("int").alias("empty_ids"),
        repeated.cast("int").alias("repeated_ids"),
        F.col("parsed.truncated").alias("truncated"),
        F.coalesce(name_date() == F.col("crawled_on"), F.lit(False)).alias("date_ok"),
    )


def quarantine_list(validation: DataFrame) -> DataFrame:
    """Paths of files that must not be published: bad header or truncated."""
    return validation.filter(~F.col("header_ok") | F.col("truncated")).select("path")


def write_quarantine_list(validation: DataFrame, target: str) -> None:
    quarantine_list(validation).write.mode("overwrite").parquet(target)


def crawl_coverage(snapshot_files: DataFrame) -> DataFrame:
    """Per crawler and search term: files, days, missing days, records and empty files."""
    parts = F.split(F.col("path"), "/")
    files = parsed_files(snapshot_files).select(
        F.get(parts, 1).alias("crawler"), F.get(parts, 2).alias("term"), "crawled_on",
        F.size("parsed.records").alias("n"))
    agg = files.groupBy("crawler", "term").agg(
        F.count(F.lit(1)).alias("files"), F.count_distinct("crawled_on").cast("int").alias("days"),
        F.min("crawled_on").alias("lo"), F.max("crawled_on").alias("hi"),
        F.sum("n").cast("bigint").alias("records"), F.count(F.when(F.col("n") == 0, 1)).alias("empty_files"))
    return agg.select("crawler", "term", "files", "days",
                      (F.datediff("hi", "lo") + 1 - F.col("days")).cast("int").alias("missing_days"),
                      "records", "empty_files")


def snapshot_topic_reconcile(snapshot_files: DataFrame, messages: DataFrame) -> DataFrame:
    """Per crawl day, post ids found only in the snapshot files or only on the topic."""
    snap = (snapshot_records(snapshot_files).filter(F.col("id").isNotNull() & (F.col("id") != ""))
            .select(name_date().alias("day"), "id")
            .filter(F.col("day").isNotNull())
            .distinct().withColumn("side", F.lit(1)))
    topic = (decode_messages(messages.select("timestamp", "value")).filter(F.col("id").isNotNull())
             .select(utc_date(F.col("timestamp")).alias("day"), "id").distinct().withColumn("side", F.lit(2)))
    both = snap.unionByName(topic).groupBy("day", "id").agg(F.sum("side").alias("sides"))
    side = F.when(F.col("sides") == 1, "snapshot_only").otherwise("topic_only")
    return both.filter(F.col("sides") != 3).select("day", "id", side.alias("side"))
