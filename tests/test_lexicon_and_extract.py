from pyspark.sql import functions as F

from hazardlens.operators.gazetteer import Gazetteer
from hazardlens.operators.lexicon import Lexicon, ModelLoadError
from hazardlens.plans.detect import detect_events_keyed, standard_models
from hazardlens.sources.messages import kept_posts
from hazardlens.sources.tables import Tables
from tests import brute


def _brute_models(t):
    terms = t.hazard_terms.collect()
    weights = {r.term: r.weight for r in terms if r.weight is not None}
    hazards = {r.term: r.hazard for r in terms if r.hazard is not None}
    places = [(r.place_id, r.name, r.aliases) for r in t.place_names.collect()]
    first, _ = brute.place_keys(places)
    max_len = max(len(k.split(" ")) for k in first)
    return weights, hazards, first, max_len


def test_lexicon_score_matches_brute_force(spark, odd):
    t = Tables(spark, odd)
    lexicon = Lexicon.from_table(t.hazard_terms)
    weights, *_ = _brute_models(t)
    scored = lexicon.score(kept_posts(t.topic_messages)).collect()
    assert scored
    for r in scored:
        z, pred, conf = brute.score(r.text, weights)
        assert r.prediction == pred
        assert (r.z is None) == (z is None)
        if z is not None:
            assert abs(r.z - z) < 1e-9
            assert abs(r.confidence - conf) <= 0.00005 + 1e-12
            assert 0.5 <= r.confidence <= 1.0
        else:
            assert r.confidence == 0.0


def test_detect_events_matches_brute_force(spark, odd, sf0001):
    for folder in (odd, sf0001):
        t = Tables(spark, folder)
        weights, hazards, first, max_len = _brute_models(t)
        classifier, extractor = standard_models(t.hazard_terms, t.place_names)
        got = {(r.partition, r.offset): r for r in detect_events_keyed(t.topic_messages, classifier, extractor).collect()}
        expected = {}
        for r in kept_posts(t.topic_messages).collect():
            _z, pred, _c = brute.score(r.text, weights)
            if pred == 1:
                expected[(r.partition, r.offset)] = (r.id, r.text) + brute.extract(r.text, hazards, first, max_len)
        assert set(got) == set(expected)
        for key, (id_, text, disaster, location) in expected.items():
            row = got[key]
            assert (row.ID, row.TWEET, row.DISASTER, row.LOCATION) == (id_, text, disaster, location)


def test_extractor_tie_breaks(spark):
    # Invented gazetteer: shared names, accents, aliases and multi-word names.
    places = spark.createDataFrame([
        (1, "Old Town", "city", None, ["oldtown"]),
        (2, "Old", "city", None, []),
        (3, "Liñheim", "city", None, ["Linheim"]),
        (4, "Liñheim", "city", None, []),
        (5, "O'Hara \\ Bay", "city", None, []),
    ], "place_id long, name string, kind string, parent_id long, aliases array<string>")
    gaz = Gazetteer.from_table(places)
    df = spark.createDataFrame([("flood in old town",), ("linheim and Liñheim",), ("nothing here",), ("storm near o hara bay",)], "text string")
    got = [r.p for r in df.select(gaz.first_place("text").alias("p")).collect()]
    assert got == ["Old Town", "Liñheim", None, "O'Hara \\ Bay"]
    multi = [r.p for r in df.select(gaz.all_places("text").alias("p")).collect()]
    assert multi[0] == ["Old", "Old Town"]
    assert multi[1] == ["Liñheim"]


def test_empty_lexicon_fails_to_load(spark):
    empty = spark.createDataFrame([], "term string, hazard string, weight double")
    try:
        Lexicon.from_table(empty)
    except ModelLoadError:
        return
    raise AssertionError("an empty lexicon must fail the job")
