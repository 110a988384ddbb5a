"""Ranked search over a word index, large CSV files in blocks, and live episodes, against plain statements."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from hazardlens import queries
from hazardlens.operators.timeline import event_sessions
from hazardlens.plans import reports
from hazardlens.sources.bigcsv import read_large_csv
from hazardlens.sources.tables import Tables


def test_ranked_search_against_all_posts(spark, odd):
    t = Tables(spark, odd)
    posts = {r.id: [w for w in re.split("[^a-z0-9_]+", r.text.lower()) if w] for r in reports.first_posts(t.topic_messages).collect()}
    words = defaultdict(set)
    for r in t.hazard_terms.collect():
        if r.hazard is not None:
            words[r.hazard].add(r.term)
    mean, holders = sum(map(len, posts.values())) / len(posts), Counter(w for p in posts.values() for w in set(p))
    expected = {}
    for hazard, terms in words.items():
        found = []
        for post, tokens in posts.items():
            if terms & set(tokens):
                score = sum(math.log(1 + (len(posts) - holders[w] + .5) / (holders[w] + .5)) * 2.2 * tokens.count(w)
                            / (tokens.count(w) + .3 + .9 * len(tokens) / mean) for w in terms if w in tokens)
                found.append((-round(score, 6), post))
        expected |= {(hazard, rank): (post, -score) for rank, (score, post) in enumerate(sorted(found)[:20], 1)}
    got = {(r.hazard, r.rank): (r.id, r.score) for r in queries.rank_posts_by_hazard(spark, odd).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k][1] - expected[k][1]) < 2e-6 for k in got)
    assert sum(got[k][0] == expected[k][0] for k in got) >= 0.98 * len(got)


@pytest.mark.parametrize("block", ["7", "64", "128m"])
def test_records_survive_any_cut(spark, scratch, block):
    rows = [["a", 'say "hi",\r\nthen go'], ["", ""], ['"', "é\n\n😀"], ["b\\", " x\t"], ["c", '""\r\n""'], ["d", "\r\n"]]
    text = "id,text\r\n" + "".join(",".join('"' + f.replace('"', '""') + '"' for f in r) + "\r\n" for r in rows)
    spark.createDataFrame([(text.removesuffix("\n"),)], "value string").coalesce(1).write.text(scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = read_large_csv(spark, scratch).orderBy("record").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r.record, r.fields) for r in found] == list(enumerate(rows, 1))
