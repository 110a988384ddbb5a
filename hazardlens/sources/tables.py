"""Named input tables of the pipeline, read from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_pages",        # stored search-result pages, one row per fetch
    "snapshot_files",    # daily crawler CSV files, one row per file
    "topic_messages",    # the message topic as a bounded read returns it
    "llm_replies",       # log of requests to the location/disaster extractor
    "labeled_posts",     # hand labels for the disaster classifier
    "event_reports",     # the append-only results table of earlier runs
    "model_logits",      # raw classifier output per scoring
    "place_names",       # gazetteer
    "hazard_terms",      # weighted disaster lexicon
    "token_vocab",       # word-piece vocabulary
    "model_files",       # exported classifier
)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan over the cluster when it yields fewer partitions than cores.

    A small table stored as one row group scans as one task; spreading it
    lets the per-row work after the scan use every core.  Large inputs scan
    as many splits and are returned unchanged, so no shuffle is added at
    scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"), min_partitions)


class Tables:
    """Lazy accessors for the pipeline's tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def feed_pages(self) -> DataFrame:
        return self.read("feed_pages")

    @cached_property
    def snapshot_files(self) -> DataFrame:
        return self.read("snapshot_files")

    @cached_property
    def topic_messages(self) -> DataFrame:
        return self.read("topic_messages")

    @cached_property
    def llm_replies(self) -> DataFrame:
        return self.read("llm_replies")

    @cached_property
    def labeled_posts(self) -> DataFrame:
        return self.read("labeled_posts")

    @cached_property
    def event_reports(self) -> DataFrame:
        return self.read("event_reports")

    @cached_property
    def model_logits(self) -> DataFrame:
        return self.read("model_logits")

    @cached_property
    def place_names(self) -> DataFrame:
        return self.read("place_names")

    @cached_property
    def hazard_terms(self) -> DataFrame:
        return self.read("hazard_terms")

    @cached_property
    def token_vocab(self) -> DataFrame:
        return self.read("token_vocab")

    @cached_property
    def model_files(self) -> DataFrame:
        return self.read("model_files")
