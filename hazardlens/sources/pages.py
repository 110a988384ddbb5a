"""Stored search pages: usable fetches and their post containers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.htmlposts import page_containers
from hazardlens.functions.text import utc_date


def usable_pages(feed_pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and non-empty markup."""
    return feed_pages.filter((F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))


def post_containers(feed_pages: DataFrame) -> DataFrame:
    """One row per post container of every usable page, textless and linkless ones included.

    Columns: page_id, url, fetched_at, pos, href, has_link, id, text.  ``id``
    is the permalink after its last ``/`` (a query string is kept, a trailing
    slash gives the empty string) and NULL without a permalink.
    """
    pages = usable_pages(feed_pages).select("page_id", "url", "fetched_at", "html")
    exploded = pages.select("page_id", "url", "fetched_at", F.explode(page_containers(F.col("html"))).alias("c"))
    return exploded.select(
        "page_id", "url", "fetched_at",
        F.col("c.pos").alias("pos"), F.col("c.href").alias("href"), F.col("c.has_link").alias("has_link"),
        F.substring_index(F.col("c.href"), "/", -1).alias("id"),
        F.col("c.text").alias("text"))


def page_posts(feed_pages: DataFrame) -> DataFrame:
    """Containers that yield a post (non-empty text), with their ingest day."""
    return (post_containers(feed_pages).filter(F.col("text") != "")
            .withColumn("ingest_date", utc_date(F.col("fetched_at"))))


def page_summaries(feed_pages: DataFrame) -> DataFrame:
    """Per usable page: containers, kept and linkless counts (zeros for pages without posts)."""
    pages = usable_pages(feed_pages).select("page_id", "fetched_at", "html")
    c = F.col("cs")
    return pages.select(
        "page_id", "fetched_at",
        F.lower(F.col("html")).contains("</html>").alias("complete"),
        page_containers(F.col("html")).alias("cs"),
    ).select(
        "page_id", "fetched_at", "complete",
        F.size(c).cast("int").alias("containers"),
        F.size(F.filter(c, lambda x: x["text"] != "")).cast("int").alias("kept"),
        F.size(F.filter(c, lambda x: ~x["has_link"])).cast("int").alias("linkless"),
    )
