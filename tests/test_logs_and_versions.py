"""Results rebuilt from logs, model versions, the stored transformer, CSV export and joined dictionaries."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlens import queries
from hazardlens.functions.strictjson import parse_reply
from hazardlens.operators.hotjoin import join_hot
from hazardlens.plans import crawl, detect, quality, recovery, scoring
from hazardlens.sources.messages import kept_posts
from hazardlens.sources.tables import Tables


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def close(value, expected):
    return value == expected or abs(value - expected) < 1e-9


def test_results_from_logs(spark, odd):
    t = Tables(spark, odd)
    scores, replies = {}, {}
    for r in t.model_logits.collect():
        if r.logits and len(r.logits) == 2 and None not in r.logits:
            a, b = r.logits
            confidence = 1 / (1 + float(np.exp(-abs(b - a))))
            scores[r.post_id] = max(scores.get(r.post_id, ()), (r.scored_at, r.model_version, int(b > a), confidence))
    for r in t.llm_replies.collect():
        place, disaster, parsed = parse_reply(r.status_code, r.response)
        if parsed and r.post_id is not None:
            found = (r.requested_at, r.reply_id), (disaster, place)
            replies[r.post_id] = max(replies.get(r.post_id, found), found, key=lambda x: x[0])
    expected = Counter()
    for p in kept_posts(t.topic_messages).collect():
        if p.id in scores and scores[p.id][2]:
            disaster, place = replies.get(p.id, (None, ("None", "None")))[1]
            expected[p.id, p.text, disaster, place, round(scores[p.id][3], 4), p.timestamp] += 1
    found = recovery.results_from_logs(t.topic_messages, t.model_logits, t.llm_replies)
    assert Counter((*r[:4], round(r[4], 4), r[5]) for r in found.collect()) == expected and expected


def test_rows_of_one_key_are_spread_over_tasks(spark):
    rows = spark.range(2000).select(F.lit("hot").alias("k"), "id")
    joined = join_hot(rows, spark.createDataFrame([("hot", 1), ("cold", 2)], "k string, fact int"), "k")
    assert joined.count() == 2000 and joined.filter("fact = 1").count() == 2000
    assert join_hot(rows, joined.select("k", "fact").limit(0), "k", "left").count() == 2000


def test_model_versions_against_all_pairs(spark, odd):
    t = Tables(spark, odd)
    day = dt.datetime(2026, 3, 1)
    # Made-up scorings with ties, and a version that scored posts of one label only.
    more = [(f"made-up-{i}", day, v, [0.0, float(i // 3)]) for i in range(12) for v in ("ties", "one-label") if v == "ties" or i < 4]
    labels = [(f"made-up-{i}", "x", 0 if i < 5 or i == 9 else 1, day) for i in range(12)]
    logits = t.model_logits.unionByName(spark.createDataFrame(more, t.model_logits.schema))
    hand = t.labeled_posts.select("post_id", "text", "label", "labeled_at")
    hand = hand.unionByName(spark.createDataFrame(labels, hand.schema))
    given, latest = defaultdict(set), {}
    for r in hand.collect():
        if r.label is not None:
            given[r.post_id].add(r.label)
    for r in logits.collect():
        if r.logits and len(r.logits) == 2 and None not in r.logits:
            key = r.model_version, r.post_id
            latest[key] = max(latest.get(key, (day.min,)), (r.scored_at, r.logits[1] - r.logits[0]))
    scored = defaultdict(list)
    for (version, post), (_, gap) in latest.items():
        if len(given[post]) == 1:
            scored[version].append((gap, *given[post]))
    found = {r.model_version: r for r in quality.compare_model_versions(hand, logits).collect()}
    assert set(found) == set(scored) and found["one-label"].auc is None
    for version, rows in scored.items():
        ups, downs = ([g for g, label in rows if label == x] for x in (1, 0))
        won = [(u > d) + (u == d) / 2 for u, d in itertools.product(ups, downs)]
        hits, said = sum(g > 0 for g in ups), sum(g > 0 for g, _ in rows)
        r = found[version]
        assert r.posts == len(rows) and close(r.accuracy, sum((g > 0) == label for g, label in rows) / len(rows))
        assert close(r.precision, hits / said if said else None) and close(r.recall, hits / len(ups) if ups else None)
        assert close(r.auc, sum(won) / len(won) if won else None)


def test_exported_files_hold_the_posts_unchanged(spark, odd, scratch):
    pages = Tables(spark, odd).feed_pages
    posts = crawl.ingest_pages(pages).select("ingest_date", F.coalesce("id", F.lit("")), "text")
    first = bag(crawl.export_snapshot_csv(pages, scratch))
    assert first == bag(posts) and first
    days = sorted({r[0] for r in first})
    again = crawl.export_snapshot_csv(pages.filter(F.to_date("fetched_at") == days[0]), scratch)
    assert bag(again) == first


def test_stored_transformer_scores_each_text_once(spark, odd, scratch):
    t = Tables(spark, odd)
    name, loader = scoring.load_model(t.model_files)
    posts = kept_posts(t.topic_messages).select("partition", "offset", "id", "text")
    scored = scoring.classify_posts(posts, t.model_files, f"{scratch}/scores")
    model = loader()
    seen = {}
    for r in scored.collect():
        assert seen.setdefault(r.text, (r.prediction, r.confidence)) == (r.prediction, r.confidence)
    assert scored.count() == posts.count()
    for text, (prediction, confidence) in list(seen.items())[:100]:
        if text.strip():
            a, b = map(float, model([text])[0])
            assert abs(confidence - 1 / (1 + np.exp(-abs(b - a)))) < 2e-4 and (abs(a - b) < 1e-4 or prediction == (b > a))
        else:
            assert (prediction, confidence) == (0, 0.0)
    assert scoring.score_texts(posts, name, loader, f"{scratch}/scores") == 0
    with pytest.raises(detect.TooLargeToInline.__mro__[1]):
        scoring.load_model(t.model_files.filter("path like '%vocab.txt'"))
