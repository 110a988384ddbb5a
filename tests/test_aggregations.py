import datetime as dt
import itertools
from collections import defaultdict

from pyspark.sql import functions as F

from hazardlens.operators.dedupe import earliest_per_id, latest_result_per_id, merge_results
from hazardlens.operators.similarity import connected_components, near_duplicate_pairs
from hazardlens.operators.timeline import event_sessions, late_messages, sliding_surge_alerts
from hazardlens.plans.reports import first_posts
from hazardlens.sources.messages import kept_posts
from hazardlens.sources.tables import Tables
from tests import brute

UTC = dt.timezone.utc


def test_earliest_per_id_against_brute_force(spark, odd):
    posts = kept_posts(Tables(spark, odd).topic_messages).select("timestamp", "partition", "offset", "id", "text")
    got = earliest_per_id(posts, count_col="copies").collect()
    rows = posts.collect()
    by_id = defaultdict(list)
    for r in rows:
        if r.id is not None:
            by_id[r.id].append(r)
    expected = {i: (min(rs, key=lambda r: (r.timestamp, r.partition, r.offset)), len(rs)) for i, rs in by_id.items()}
    keyed = [r for r in got if r.id is not None]
    assert len(keyed) == len(expected)
    for r in keyed:
        first, copies = expected[r.id]
        assert (r.partition, r.offset, r.copies) == (first.partition, first.offset, copies)
    assert sum(1 for r in got if r.id is None) == sum(1 for r in rows if r.id is None)


def test_latest_result_and_merge_are_order_free(spark, odd):
    reports = Tables(spark, odd).event_reports
    rows = reports.collect()

    def key(r):
        return (-r.PROCESSING_TIMESTAMP.timestamp(), -r.CONFIDENCE, r.TWEET is not None, r.TWEET or "",
                r.DISASTER is not None, r.DISASTER or "", r.LOCATION is not None, r.LOCATION or "")
    best = {}
    for r in rows:
        if r.ID is not None and (r.ID not in best or key(r) < key(best[r.ID])):
            best[r.ID] = r
    got = {r.ID: r for r in latest_result_per_id(reports, "copies").collect()}
    assert set(got) == set(best)
    for i, r in best.items():
        assert (got[i].TWEET, got[i].DISASTER, got[i].LOCATION) == (r.TWEET, r.DISASTER, r.LOCATION)
    half_a, half_b = reports.randomSplit([0.5, 0.5], seed=3)
    once = merge_results(half_a, half_b)
    twice = merge_results(merge_results(half_b.limit(0), half_b), half_a)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, "t", d, loc, 0.9, ts) for i, d, loc, ts in rows],
        "ID string, TWEET string, DISASTER string, LOCATION string, CONFIDENCE float, PROCESSING_TIMESTAMP timestamp")


def test_sessions_against_brute_force(spark):
    base = dt.datetime(2026, 3, 1, tzinfo=UTC)
    offsets_h = [0, 1, 5.9, 11.9, 18.0, 18.5, 40, 46, 46.01, 100]
    rows = [(f"P{k % 3}", "flood", "A", base + dt.timedelta(hours=h)) for k, h in enumerate(offsets_h)]
    rows += [(None, "flood", "A", base + dt.timedelta(hours=200))]
    rows += [("Q", "storm", "A", base + dt.timedelta(hours=h)) for h in (0, 6, 12.0001)]
    rows += [("R", "storm", "None", base)]
    got = sorted((r.disaster, r.start, r.end, r.reports, r.distinct_ids)
                 for r in event_sessions(_events(spark, rows)).collect())
    expected = []
    groups = defaultdict(list)
    for i, d, loc, ts in rows:
        if loc != "None":
            groups[(loc, d)].append((ts, i))
    for (loc, d), items in groups.items():
        items.sort()
        session = [items[0]]
        for prev, cur in zip(items, items[1:]):
            if cur[0] - prev[0] > dt.timedelta(hours=6):
                expected.append(session)
                session = []
            session.append(cur)
        expected.append(session)
    exp = sorted((next(d for (lo, d), it in groups.items() if s[0] in it), s[0][0], s[-1][0], len(s),
                  len({i for _t, i in s if i is not None})) for s in expected)
    assert [(g[0], g[1].timestamp(), g[2].timestamp(), g[3], g[4]) for g in got] == \
        [(e[0], e[1].timestamp(), e[2].timestamp(), e[3], e[4]) for e in exp]


def test_late_messages_with_many_chunks(spark, odd):
    msgs = Tables(spark, odd).topic_messages
    got = {(r.partition, r.offset): r.behind_seconds for r in late_messages(msgs, 3600, chunk_rows=7).collect()}
    expected = {}
    by_part = defaultdict(list)
    for r in msgs.select("topic", "partition", "offset", "timestamp").collect():
        by_part[(r.topic, r.partition)].append(r)
    for (_t, p), rs in by_part.items():
        high = None
        for r in sorted(rs, key=lambda r: r.offset):
            if high is not None and (high - r.timestamp) > dt.timedelta(hours=1):
                expected[(p, r.offset)] = int((high - r.timestamp).total_seconds() // 1)
            high = r.timestamp if high is None else max(high, r.timestamp)
    assert got == expected and expected


def test_surge_alerts_against_brute_force(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [("P", "flood", "A", base + dt.timedelta(minutes=7 * k)) for k in range(40)]
    rows += [("P", "flood", "A", base - dt.timedelta(hours=24) + dt.timedelta(minutes=30 * k)) for k in range(5)]
    got = {(r.window_start.timestamp(), r.reports, r.prior_reports)
           for r in sliding_surge_alerts(_events(spark, rows)).collect()}
    stamps = [r[3] for r in rows]
    hours = {t.replace(minute=0, second=0, microsecond=0) for t in stamps}
    cands = {h - dt.timedelta(hours=k) for h in hours for k in range(30)}
    expected = set()
    for s in cands:
        cur = sum(1 for t in stamps if s <= t < s + dt.timedelta(hours=6))
        prior = sum(1 for t in stamps if s - dt.timedelta(hours=24) <= t < s - dt.timedelta(hours=18))
        if cur >= 10 and cur >= 3 * prior:
            expected.add((s.timestamp(), cur, prior))
    assert got == expected and expected


def test_near_duplicates_against_all_pairs(spark, odd):
    posts = first_posts(Tables(spark, odd).topic_messages)
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(posts).collect()}
    sets = {}
    for r in posts.collect():
        toks = brute.tokens(r.text)
        if len(toks) >= 3:
            sets[r.id] = {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        union = len(sets[a] | sets[b])
        if 5 * inter >= 4 * union:
            expected[(a, b)] = inter / union
    assert got.keys() == expected.keys() and expected
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)


def test_components(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "d"), ("a", "d"), ("x", "y"), ("y", "z")], "id_a string, id_b string")
    got = {r.id: (r.cluster_id, r.size) for r in connected_components(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "x": ("x", 3), "y": ("x", 3), "z": ("x", 3)}
    assert F is not None


def test_components_are_the_same_over_one_task_and_many(spark):
    import random
    from hazardlens.operators.similarity import component_labels
    draw = random.Random(3)
    pairs = [(draw.randrange(200), draw.randrange(200)) for _ in range(100)] + [(900 + i, 901 + i) for i in range(40)]
    root = {}

    def top(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in pairs:
        root[max(top(a), top(b))] = min(top(a), top(b))
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    edges = spark.createDataFrame([*pairs, pairs[0], (7, 7)], ["id_a", "id_b"])
    for rows_per_task in (250_000, 60):
        found = component_labels(edges, rows_per_task=rows_per_task).collect()
        assert sorted((r.id, r.cluster_id) for r in found) == sorted((x, top(x)) for x in linked)


def test_equal_posts_are_linked_without_all_their_pairs(spark):
    from hazardlens.operators.similarity import component_labels, near_duplicate_links
    texts = ["flood in the old town centre tonight stay safe all of you", "Flood in the old town centre tonight, stay safe all of you there",
             "a quake far away"]
    posts = spark.createDataFrame([(f"{i:03}", texts[i % 3]) for i in range(90)], "id string, text string")
    links = near_duplicate_links(posts)
    assert links.count() == 3 * 29 + 1
    pairs = near_duplicate_pairs(posts)
    assert pairs.count() == pairs.select("id_a", "id_b").filter("id_a < id_b").distinct().count() == 60 * 59 // 2 + 30 * 29 // 2
    label = lambda edges: {tuple(r) for r in component_labels(edges).collect()}
    assert label(links) == label(pairs) == {(f"{i:03}", "002" if i % 3 == 2 else "000") for i in range(90)}
