"""Country episodes and the trace of posts against results worked out by hand; all rows are made up."""

import datetime as dt

from hazardlens.operators.timeline import country_episodes
from hazardlens.plans.reports import trace_posts


def at(hour, minute=0):
    return dt.datetime(2026, 3, 1 + hour // 24, hour % 24, minute)


def test_places_join_into_country_episodes(spark):
    places = spark.createDataFrame(
        [(1, "Land", "country", None), (2, "Aa", "city", 1), (3, "Bb", "city", 1), (4, "Lost", "city", None),
         (5, "Aa", "city", 4)], "place_id long, name string, kind string, parent_id long")
    episodes = spark.createDataFrame(
        [("Aa", "flood", at(0), at(2), 3), ("Bb", "flood", at(1), at(1), 1), ("Bb", "flood", at(8), at(9), 2),
         ("Aa", "flood", at(15, 1), at(16), 1), ("Aa", "fire", at(0), at(0), 1), ("Lost", "flood", at(0), at(1), 9)],
        "location string, disaster string, start timestamp, end timestamp, reports long")
    got = {tuple(r) for r in country_episodes(episodes, places).collect()}
    assert got == {(1, "Land", "flood", at(0), at(9), 2, 3, 6), (1, "Land", "flood", at(15, 1), at(16), 1, 1, 1),
                   (1, "Land", "fire", at(0), at(0), 1, 1, 1)}


def test_posts_are_traced_through_every_stage(spark):
    page = ("<div class='post card'><a class='permalink' href='/@x/post/p1'></a>"
            "<div class='body'><span><span>hi</span></span></div></div></html>")
    pages = spark.createDataFrame([(1, "u", at(0), 200, page)] * 2,
                                  "page_id long, url string, fetched_at timestamp, status int, html string")
    files = spark.createDataFrame([("posts_2026-03-01.csv", "id,text\r\np1,hi\r\n,none\r\np2,x\r\n")],
                                  "path string, content string")
    topic = spark.createDataFrame([(b'{"id":"p1","text":"hi"}',), (b'{"id":"p3"}',), (b"bad",), (None,)], "value binary")
    logits = spark.createDataFrame([("p1",), (None,)], "post_id string")
    replies = spark.createDataFrame([(7, "p1"), (7, "p1"), (8, "p1"), (9, None)], "reply_id long, post_id string")
    reports = spark.createDataFrame([("p2",), ("p2",), (None,)], "ID string")
    got = {tuple(r) for r in trace_posts(pages, files, topic, logits, replies, reports).collect()}
    assert got == {("p1", 2, 1, 1, 1, 2, 0, "extracted"), ("p2", 0, 1, 0, 0, 0, 2, "reported"),
                   ("p3", 0, 0, 1, 0, 0, 0, "published")}
