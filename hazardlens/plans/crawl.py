"""Crawl jobs over stored search pages: the daily snapshot and crawl reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import utc_date
from hazardlens.sources.pages import page_posts, page_summaries, post_containers, usable_pages
from hazardlens.sources.sinks import overwrite_partitions
from hazardlens.sources.snapshots import name_date, read_csv_folder, snapshot_records, write_csv_days

SNAPSHOT_COLUMNS = ["page_id", "pos", "id", "text", "ingest_date"]


def ingest_pages(feed_pages: DataFrame) -> DataFrame:
    """The daily post snapshot: one row per container with text."""
    return page_posts(feed_pages).select(F.col("page_id").cast("bigint"), F.col("pos").cast("int"),
                                         "id", "text", "ingest_date")


def write_daily_snapshot(snapshot: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Write posts partitioned by ingest_date, replacing only the days present."""
    overwrite_partitions(snapshot, target, ["ingest_date"], fmt=fmt)


def export_snapshot_csv(feed_pages: DataFrame, folder: str) -> DataFrame:
    """Writes the daily snapshot as the CSV files that the publisher reads, and returns the records that they hold."""
    posts = ingest_pages(feed_pages).checkpoint()
    write_csv_days(posts, folder)
    records = snapshot_records(read_csv_folder(posts.sparkSession, folder))
    return records.select(name_date().alias("ingest_date"), "id", "text")


def count_page_posts(feed_pages: DataFrame) -> DataFrame:
    return page_summaries(feed_pages).select(F.col("page_id").cast("bigint"), "containers", "kept", "linkless")


def number_posts(feed_pages: DataFrame, max_posts: int | None = None) -> DataFrame:
    """Kept posts numbered from 1 per page in page order, optionally capped.

    A page holds a bounded number of containers, so numbering per page is a
    window over one page's rows.
    """
    posts = ingest_pages(feed_pages)
    numbered = posts.withColumn("n", F.row_number().over(Window.partitionBy("page_id").orderBy("pos")).cast("int"))
    if max_posts is not None:
        numbered = numbered.filter(F.col("n") <= max_posts)
    return numbered.select("page_id", "n", "pos", "id")


def _authored(feed_pages: DataFrame) -> DataFrame:
    """Snapshot rows with the author handle of their permalink (``/@handle/...``)."""
    posts = page_posts(feed_pages)
    after = F.substring_index(F.col("href"), "/@", -1)
    author = F.substring_index(after, "/", 1)
    return (posts.filter(F.col("href").contains("/@"))
            .withColumn("author", author))


def post_authors(feed_pages: DataFrame) -> DataFrame:
    """The distinct (id, author) of all crawled posts."""
    return _authored(feed_pages).select("id", "author").distinct()


def author_post_counts(feed_pages: DataFrame) -> DataFrame:
    rows = _authored(feed_pages)
    return rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct(F.when(F.col("id") != "", F.col("id"))).alias("distinct_ids"),
        F.count_distinct("page_id").alias("pages"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def top_authors(feed_pages: DataFrame, top: int = 20) -> DataFrame:
    """Per UTC day, the authors with the most distinct non-empty post ids.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so each day's candidates are cut to ``top`` map-side.
    """
    rows = _authored(feed_pages).filter(F.col("id") != "")
    per_day = (rows.select(utc_date(F.col("fetched_at")).alias("day"), "author", "id").distinct()
               .groupBy("day", "author").agg(F.count(F.lit(1)).alias("distinct_ids")))
    order = Window.partitionBy("day").orderBy(F.col("distinct_ids").desc(), F.col("author").asc())
    return (per_day.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "author", "distinct_ids"))


def heavy_hitter_authors(feed_pages: DataFrame, min_share: float = 0.01, slack: float = 0.5) -> DataFrame:
    """Authors behind at least ``min_share`` of authored posts, with their share.

    Counts per author come from a partial aggregation and are exact; the
    cut-off sits between ``min_share * slack`` and ``min_share`` so every
    heavy author is reported and no light one is.
    """
    counts = _authored(feed_pages).groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    cut = min_share * (1 + slack) / 2
    return (counts.select("author", (F.col("n") / F.lit(max(total, 1))).alias("share"))
            .filter(F.col("share") >= cut))


def page_refetch_changes(feed_pages: DataFrame) -> DataFrame:
    """Posts that appeared or disappeared between consecutive fetches of one URL."""
    fetches = usable_pages(feed_pages).select("url", "page_id", "fetched_at")
    order = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    pairs = (fetches.withColumn("from_page", F.lag("page_id").over(order))
             .filter(F.col("from_page").isNotNull())
             .select("url", "from_page", F.col("page_id").alias("to_page")))
    ids = (page_posts(feed_pages).filter(F.col("id").isNotNull() & (F.col("id") != ""))
           .select("page_id", "id").distinct())
    in_to = pairs.join(ids.withColumnRenamed("page_id", "to_page"), "to_page").withColumn("side", F.lit(1))
    in_from = pairs.join(ids.withColumnRenamed("page_id", "from_page"), "from_page").withColumn("side", F.lit(2))
    both = in_to.unionByName(in_from).groupBy("url", "from_page", "to_page", "id").agg(
        F.sum("side").alias("sides"))
    change = F.when(F.col("sides") == 1, "added").when(F.col("sides") == 2, "removed")
    return (both.filter(F.col("sides") != 3)
            .select("url", F.col("from_page").cast("bigint"), F.col("to_page").cast("bigint"), "id",
                    change.alias("change")))


def page_parse_health(feed_pages: DataFrame) -> DataFrame:
    """Daily crawl health: failed fetches, empty and cut-off pages, textless and linkless posts."""
    all_pages = feed_pages.select(utc_date(F.col("fetched_at")).alias("day"), "status", "html")
    usable = (F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")
    volume = all_pages.groupBy("day").agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(~usable, 1)).alias("failed"))
    summ = page_summaries(feed_pages).withColumn("day", utc_date(F.col("fetched_at")))
    parsed = summ.groupBy("day").agg(
        F.count(F.when(F.col("containers") == 0, 1)).alias("empty_pages"),
        F.count(F.when(~F.col("complete"), 1)).alias("cut_off"),
        F.sum("containers").alias("containers"), F.sum("kept").alias("kept"),
        F.sum("linkless").alias("linkless"))
    out = volume.join(parsed, "day", "left").fillna(0, ["empty_pages", "cut_off", "containers", "kept", "linkless"])
    return out.select("day", "pages", "failed", F.col("empty_pages").cast("bigint"),
                      F.col("cut_off").cast("bigint"), F.col("containers").cast("bigint"),
                      F.col("kept").cast("bigint"), F.col("linkless").cast("bigint"),
                      (F.col("containers") - F.col("kept")).cast("bigint").alias("textless"))


__all__ = ["ingest_pages", "write_daily_snapshot", "count_page_posts", "number_posts", "author_post_counts",
           "top_authors", "heavy_hitter_authors", "page_refetch_changes", "page_parse_health", "post_containers"]
