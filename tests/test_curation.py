"""Clean results, the event catalog, the extractor's backlog and its invented answers, against plain Python."""

import re
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hazardlens import queries
from hazardlens.functions.strictjson import parse_reply
from hazardlens.operators.dedupe import latest_result_per_id
from hazardlens.plans import crawl, curation, detect, recovery, replies
from hazardlens.sources.messages import kept_posts
from hazardlens.sources.tables import Tables
from tests import brute


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def country_of(places, place):
    while place is not None and places[place].kind != "country":
        place = places[place].parent_id if places[place].parent_id in places else None
    return places[place].name if place is not None else None


def test_curated_results(spark, odd):
    t = Tables(spark, odd)
    terms = {r.term: r.hazard for r in t.hazard_terms.collect() if r.hazard}
    places = {r.place_id: r for r in t.place_names.collect()}
    first, _ = brute.place_keys([(p.place_id, p.name, p.aliases) for p in places.values()])
    by_id = {key: (place, str(place)) for key, (place, _) in first.items()}
    longest = max(len(key.split()) for key in first)
    labels = {}
    for p in places.values():
        for label in (p.name, *(p.aliases or [])):
            labels[label.strip().lower()] = min(p.place_id, labels.get(label.strip().lower(), p.place_id))
    rows = [tuple(r)[:6] for r in latest_result_per_id(t.event_reports).collect()]
    rows += {tuple(r) for r in t.event_reports.select("ID", "TWEET", "DISASTER", "LOCATION", "CONFIDENCE",
                                                      "PROCESSING_TIMESTAMP").collect() if r.ID is None}
    expected = Counter()
    for post, text, disaster, location, confidence, at in rows:
        said, place = brute.extract(text, terms, by_id, longest)
        hazard = terms.get((disaster or "").strip().lower()) or (said if said != "None" else None)
        stored = labels.get(location.strip().lower()) if location not in (None, "None") else None
        place = stored if stored is not None else int(place) if place != "None" else None
        expected[post, text, hazard, place, places[place].name if place is not None else None, country_of(places, place),
                 confidence, at] += 1
    for most in (100_000, 0):  # dictionaries in the plan, and joined
        _, extractor = detect.standard_models(t.hazard_terms, t.place_names, most, found="first_id")
        assert bag(curation.curate_results(t.event_reports, t.hazard_terms, t.place_names, extractor)) == expected


def test_event_catalog(spark, odd):
    t = Tables(spark, odd)
    reports = [r for r in queries._events(t).collect() if r.LOCATION != "None"]
    copy_of = {r.id: r.cluster_id for r in queries.near_duplicate_clusters(spark, odd).collect()}
    authors = defaultdict(set)
    for r in crawl._authored(t.feed_pages).collect():
        authors[r.id].add(r.author)
    places = {r.place_id: r for r in t.place_names.collect()}
    named = {}
    for i in sorted(places, reverse=True):
        named[places[i].name] = i
    found = {tuple(r)[:4]: tuple(r)[4:] for r in queries.event_catalog(spark, odd).collect()}
    assert set(found) == {tuple(r)[:4] for r in queries.event_sessions(spark, odd).collect()} and found
    for (location, disaster, start, end), (country, posts, n_authors, texts) in found.items():
        ids = {r.ID for r in reports if (r.LOCATION, r.DISASTER) == (location, disaster)
               and start <= r.PROCESSING_TIMESTAMP <= end and r.ID is not None}
        assert (posts, texts) == (len(ids), len({copy_of.get(i, i) for i in ids}))
        assert n_authors == len(set().union(*[authors[i] for i in ids]))
        assert country == country_of(places, named[location])


def answers(t):
    """Each usable reply by its id: (post, model, place, disaster)."""
    parsed = {r.reply_id: (r, parse_reply(r.status_code, r.response)) for r in t.llm_replies.collect()}
    return {i: (r.post_id, r.model, place, disaster) for i, (r, (place, disaster, good)) in parsed.items()
            if good and r.status_code == 200 and r.post_id is not None}


def test_extraction_backlog(spark, odd):
    t = Tables(spark, odd)
    positive = {r.id for r in recovery.latest_scores(t.model_logits).filter("prediction = 1").collect()}
    answered = {post for post, *_ in answers(t).values()}
    asked, ids = defaultdict(set), defaultdict(set)
    for r in t.llm_replies.collect():
        asked[r.post_id].add(r.reply_id)
    for r in kept_posts(t.topic_messages).collect():
        if r.id is not None and r.text.strip():
            ids[r.text].add(r.id)
    expected = {(text, len(posts & positive), len(set().union(*[asked[i] for i in posts])))
                for text, posts in ids.items() if posts & positive and not posts & answered}
    assert bag(queries.extraction_backlog(spark, odd)) == Counter(expected) and expected


def plain(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return re.findall(r"[^\W_]+", bare)


def within(words, text):
    return any(text[i:i + len(words)] == words for i in range(len(text)))


def check_replies(t, found):
    terms = {r.term: r.hazard for r in t.hazard_terms.collect() if r.hazard}
    texts = defaultdict(list)
    for r in kept_posts(t.topic_messages).select("id", "text").distinct().collect():
        texts[r.id].append(plain(r.text))
    expected = Counter()
    for reply, (post, model, place, disaster) in answers(t).items():
        if post not in texts:
            continue
        where = plain(place.split(",")[0]) if place not in (None, "None") else []
        what = plain(disaster) if disaster not in (None, "None") else []
        hazard = terms.get((disaster or "").strip().lower())
        named = any(hazard and terms.get(w) == hazard for text in texts[post] for w in text)
        expected[reply, post, model, place, any(within(where, x) for x in texts[post]) if where else None,
                 disaster, named or any(within(what, x) for x in texts[post]) if what else None] += 1
    assert bag(found) == expected and expected


def test_verified_extractions(spark, odd):
    t = Tables(spark, odd)
    check_replies(t, queries.verify_extractions(spark, odd))


def test_places_and_disasters_are_found_without_accents(spark, odd):
    t = Tables(spark, odd)
    # Made-up replies to made-up posts.
    said = [("São Tomé, Príncipe", "Quake"), ("Tome", "land slide"), ("Sao Tom", "None"), (",x", "!!"), ("None", "earthquake")]
    post = '{"id": "made-up", "text": "SÃO-TOMÉ: éarthquake; Land—slide"}'
    log = [tuple({**r.asDict(), "reply_id": -i, "post_id": "made-up", "status_code": 200,
                  "response": '{"location": "%s", "disaster": "%s"}' % x}[c] for c in t.llm_replies.columns)
           for r in t.llm_replies.limit(1).collect() for i, x in enumerate(said)]
    messages = t.topic_messages.limit(1).withColumn("value", F.lit(post).cast("binary"))
    found = replies.verify_extractions(spark.createDataFrame(log, t.llm_replies.schema), messages, t.hazard_terms)
    flags = {-r.reply_id: (r.location_found, r.disaster_found) for r in found.collect()}
    assert flags == {0: (True, True), 1: (True, True), 2: (False, None), 3: (None, None), 4: (None, True)}
