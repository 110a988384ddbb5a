"""Tables for analysts: cleaned results, and the catalog of the disasters found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import strip_ws
from hazardlens.operators.dedupe import RESULT_COLUMNS, latest_result_per_id
from hazardlens.operators.gazetteer import location_key, place_ancestry, place_labels
from hazardlens.operators.hotjoin import join_hot
from hazardlens.operators.models import NONE_TEXT, Extractor
from hazardlens.operators.similarity import component_labels, near_duplicate_links
from hazardlens.operators.timeline import episode_posts, episodes_of_hours, report_hours
from hazardlens.plans.crawl import post_authors
from hazardlens.plans.reports import first_posts


def places_with_country(place_names: DataFrame) -> DataFrame:
    """(place_id, name, country) of every place; ``country`` is NULL outside any country."""
    countries = place_names.select(F.col("place_id").alias("country_id"), F.col("name").alias("country"))
    return (place_names.select("place_id", "name").join(place_ancestry(place_names).select("place_id", "country_id"), "place_id")
            .join(countries, "country_id", "left").select("place_id", "name", "country"))


def curate_results(reports: DataFrame, hazard_terms: DataFrame, place_names: DataFrame, extractor: Extractor) -> DataFrame:
    """One clean row per post: canonical disaster type, gazetteer place and country.

    What the stored values don't tell is taken from the post's text by ``extractor``, which gives places by their ids.
    Reports without a post id are kept, equal ones once.
    """
    rows = latest_result_per_id(reports).unionByName(reports.filter("ID is null").select(*RESULT_COLUMNS).distinct())
    said = lambda c: F.when(F.col(c) != NONE_TEXT, F.col(c))
    rows = rows.select("ID", "TWEET", "CONFIDENCE", "PROCESSING_TIMESTAMP", F.lower(strip_ws(said("DISASTER"))).alias("term"),
                       location_key(said("LOCATION")).alias("label"))
    hazards = hazard_terms.filter("hazard is not null").select("term", "hazard")
    labels = (place_labels(place_names).groupBy(location_key(F.col("label")).alias("label"))
              .agg(F.min("place_id").alias("stored_place")))
    linked = extractor.extract(join_hot(join_hot(rows, hazards, "term", "left"), labels, "label", "left"), "TWEET")
    placed = linked.select("ID", "TWEET", F.coalesce("hazard", said("DISASTER")).alias("DISASTER"), "CONFIDENCE",
                           "PROCESSING_TIMESTAMP", F.coalesce("stored_place", said("LOCATION").cast("bigint")).alias("PLACE_ID"))
    places = places_with_country(place_names).toDF("PLACE_ID", "LOCATION", "COUNTRY")
    return join_hot(placed, places, "PLACE_ID", "left").select(
        "ID", "TWEET", "DISASTER", "PLACE_ID", "LOCATION", "COUNTRY", "CONFIDENCE", "PROCESSING_TIMESTAMP")


def event_catalog(results: DataFrame, messages: DataFrame, feed_pages: DataFrame, place_names: DataFrame) -> DataFrame:
    """The disasters found: what, where and when, and how many posts, authors and independent texts support each.

    Posts that are near copies of each other, directly or through others, count as one text.
    """
    hours = report_hours(results).checkpoint()
    key = ["location", "disaster", "session"]
    posts = episode_posts(hours).checkpoint()
    copies = component_labels(near_duplicate_links(first_posts(messages))).withColumnRenamed("cluster_id", "copy_of")
    texts = (posts.join(copies, "id", "left").groupBy(*key)
             .agg(F.count("*").alias("posts"), F.count_distinct(F.coalesce("copy_of", "id")).alias("texts")))
    authors = posts.join(post_authors(feed_pages), "id").groupBy(*key).agg(F.count_distinct("author").alias("authors"))
    countries = (places_with_country(place_names).groupBy(F.col("name").alias("location"))
                 .agg(F.min(F.struct("place_id", "country")).alias("first")).select("location", "first.country"))
    return (episodes_of_hours(hours).withColumn("session", F.col("start"))
            .join(texts, key, "left").join(authors, key, "left").join(countries, "location", "left")
            .fillna(0, ["posts", "authors", "texts"])
            .select("location", "disaster", "start", "end", "country", "posts", "authors", "texts"))
