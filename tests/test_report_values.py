"""Reports against plain-Python statements over the tables with nulls, repeats and repeated keys."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from hazardlens import queries as q
from hazardlens.functions.strictjson import parse_reply
from hazardlens.operators.lexicon import Lexicon
from hazardlens.operators.training import training_rows
from hazardlens.plans import detect, reports
from hazardlens.sources.messages import kept_posts
from hazardlens.sources.pages import page_posts, post_containers, usable_pages
from hazardlens.sources.tables import Tables


def bag(rows):
    return Counter(tuple(r) for r in rows)


def tokens(text):
    return [w for w in re.split("[^a-z0-9_]+", text.lower()) if w]


@pytest.fixture(scope="module")
def t(spark, odd):
    return Tables(spark, odd)


@pytest.fixture(scope="module")
def posts(t):
    return kept_posts(t.topic_messages).collect()


@pytest.fixture(scope="module")
def events(t):
    return detect.detect_events(t.topic_messages, *detect.standard_models(t.hazard_terms, t.place_names)).collect()


@pytest.fixture(scope="module")
def crawled(t):
    return page_posts(t.feed_pages).select("page_id", "fetched_at", "pos", "href", "id").collect()


def test_search_and_repeats(spark, odd, t, posts):
    expected = bag((p.partition, p.offset, p.id, p.text) for p in posts if "flood" in p.text.lower())
    assert bag(q.search_posts(spark, odd, "Flood").collect()) == expected and expected
    days, counts = defaultdict(set), Counter(p.id for p in posts)
    for p in posts:
        days[p.id].add(p.timestamp.date())
    assert bag(q.cross_day_repeats(spark, odd).collect()) == bag(
        (i, len(d), min(d), max(d), counts[i]) for i, d in days.items() if i is not None and len(d) > 1)
    kept, all_rows = defaultdict(list), Counter(r.timestamp.date() for r in t.topic_messages.select("timestamp").collect())
    for p in posts:
        kept[p.timestamp.date()].append(p.id)
    rows = []
    for day, messages in all_rows.items():
        named = [i for i in kept[day] if i is not None]
        rows.append((day, messages, len(kept[day]), len(set(named)), len(named) - len(set(named)),
                     sum(min(days[i]) < day for i in set(named))))
    assert bag(q.republish_rate_by_day(spark, odd).collect()) == bag(rows)


def test_event_reports_by_day(spark, odd, events):
    by_day, by_event = defaultdict(list), defaultdict(list)
    for e in events:
        day = e.PROCESSING_TIMESTAMP.date()
        by_day[day, e.DISASTER].append(e)
        if "None" not in (e.LOCATION, e.DISASTER):
            by_event[e.LOCATION, e.DISASTER, day].append((e.PROCESSING_TIMESTAMP, e.ID is None, e.ID or ""))
    assert bag(q.daily_hazard_counts(spark, odd).collect()) == bag(
        (*k, len(own), len({e.ID for e in own} - {None}), len({e.LOCATION for e in own} - {"None"})) for k, own in by_day.items())
    assert bag(q.first_report_per_event(spark, odd).collect()) == bag(
        (*k, min(own)[0], min(own)[2] or None, len(own)) for k, own in by_event.items())


def test_trending_words(spark, t, posts):
    uses, least = defaultdict(Counter), 3
    for p in posts:
        uses[p.timestamp.date()].update(set(tokens(p.text)))
    rows = []
    for day, today in uses.items():
        past = {w: sum(uses[day - timedelta(days=k)][w] for k in range(1, 8) if day - timedelta(days=k) in uses) / 7 for w in today}
        ranked = sorted((-(n + 1) / (past[w] + 1), w) for w, n in today.items() if n >= least)[:10]
        rows += [(day, i, w, today[w], round(past[w], 9), round(-lift, 9)) for i, (lift, w) in enumerate(ranked, 1)]
    found = reports.trending_terms(t.topic_messages, min_today=least).collect()
    assert bag((*r[:4], round(r[4], 9), round(r[5], 9)) for r in found) == bag(rows) and rows


def test_hazards_mentioned_together(spark, odd, t):
    hazards = {r.term: r.hazard for r in t.hazard_terms.collect() if r.hazard is not None}
    pairs = Counter()
    for p in reports.first_posts(t.topic_messages).collect():
        pairs.update(combinations(sorted({hazards[w] for w in tokens(p.text) if w in hazards}), 2))
    assert bag(q.hazard_term_cooccurrence(spark, odd).collect()) == bag((*k, n) for k, n in pairs.items())


def test_lexicon_thresholds(spark, odd, t):
    rows = Lexicon.from_table(t.hazard_terms).score(training_rows(t.labeled_posts)).select("label", "z").collect()
    import math
    scored = [(r.label, 0.0 if r.z is None else 1 / (1 + math.exp(-r.z))) for r in rows]
    for r in q.threshold_sweep(spark, odd).collect():
        counts = Counter((label, p > r.threshold) for label, p in scored)
        assert (r.tp, r.fp, r.fn, r.tn) == tuple(counts[k] for k in ((1, True), (0, True), (1, False), (0, False)))
        assert r.recall == pytest.approx(r.tp / (r.tp + r.fn))


def test_extractor_reliability(spark, odd, t):
    groups = defaultdict(list)
    for r in {tuple(r): r for r in t.llm_replies.collect()}.values():
        groups[r.requested_at.date(), r.model].append((r.status_code, parse_reply(r.status_code, r.response)[2]))
    expected = [(*k, len(own), sum(s == 200 for s, _ in own), sum(s not in (None, 200) for s, _ in own),
                 sum(s is None for s, _ in own), sum(s == 200 and not ok for s, ok in own)) for k, own in groups.items()]
    assert bag(q.reply_outcomes_by_day(spark, odd).collect()) == bag(expected)


def test_crawl_reports(spark, odd, t, crawled):
    authors, daily, pages = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in crawled:
        pages[r.page_id].append(r)
        if r.href and "/@" in r.href:
            author = r.href.rsplit("/@", 1)[1].split("/")[0]
            authors[author].append(r)
            if r.id:
                daily[r.fetched_at.date(), author].add(r.id)
    assert bag(q.author_post_counts(spark, odd).collect()) == bag(
        (a, len(own), len({r.id for r in own} - {"", None}), len({r.page_id for r in own}), min(r.fetched_at for r in own),
         max(r.fetched_at for r in own)) for a, own in authors.items())
    top = defaultdict(list)
    for (day, author), ids in daily.items():
        top[day].append((-len(ids), author))
    assert bag(q.top_authors(spark, odd).collect()) == bag(
        (day, i, author, -n) for day, own in top.items() for i, (n, author) in enumerate(sorted(own)[:20], 1))
    numbered = [(p, i, r.pos, r.id) for p, own in pages.items() for i, r in enumerate(sorted(own, key=lambda r: r.pos), 1)]
    assert bag(q.number_posts(spark, odd).collect()) == bag(numbered)
    found = defaultdict(list)
    for r in post_containers(t.feed_pages).collect():
        found[r.page_id].append((bool(r.text), r.has_link))
    assert bag(q.count_page_posts(spark, odd).collect()) == bag(
        (r.page_id, len(found[r.page_id]), sum(kept for kept, _ in found[r.page_id]), sum(not link for _, link in found[r.page_id]))
        for r in usable_pages(t.feed_pages).select("page_id").collect())
