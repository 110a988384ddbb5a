"""End-to-end jobs: the daily run is safe to rerun; the cascade never sends negatives to the extractor."""

import datetime as dt

from pyspark.sql import functions as F

from hazardlens.functions.text import utc_date
from hazardlens.plans.daily import run_daily
from hazardlens.plans.detect import classify_positives, detect_events, standard_models
from hazardlens.sources.messages import kept_posts
from hazardlens.sources.tables import Tables


def test_run_daily_twice_leaves_one_copy(spark, odd, scratch):
    t = Tables(spark, odd)
    classifier, extractor = standard_models(t.hazard_terms, t.place_names)
    day = t.feed_pages.groupBy(utc_date(F.col("fetched_at")).alias("d")).count().orderBy(F.desc("count")).first().d
    first = run_daily(spark, t.feed_pages, classifier, extractor, day, scratch).collect()
    second = run_daily(spark, t.feed_pages, classifier, extractor, day, scratch).collect()
    assert len(first) == len(second) > 0
    assert spark.read.parquet(f"{scratch}/results").count() == len(second)
    snap = spark.read.parquet(f"{scratch}/snapshot")
    assert snap.count() == snap.dropDuplicates(["page_id", "pos"]).count()
    other = run_daily(spark, t.feed_pages, classifier, extractor, day - dt.timedelta(days=1), scratch).count()
    assert spark.read.parquet(f"{scratch}/results").count() == len(second) + other
    # A rerun whose pages are all gone leaves no old rows at any stage, and other days stay.
    assert run_daily(spark, t.feed_pages.filter("status = -1"), classifier, extractor, day, scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/results").count() == other
    assert spark.read.parquet(f"{scratch}/snapshot").filter(F.col("ingest_date") == day).count() == 0


def test_topic_is_parsed_and_scored_once(spark, sf0001):
    t = Tables(spark, sf0001)
    events = detect_events(t.topic_messages, *standard_models(t.hazard_terms, t.place_names))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


def test_flagship_plan_has_no_shuffle(spark, sf0001):
    t = Tables(spark, sf0001)
    classifier, extractor = standard_models(t.hazard_terms, t.place_names)
    topic = spark.read.parquet(t.path("topic_messages"))
    plan = detect_events(topic, classifier, extractor)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_extractor_sees_positives_once(spark, sf0001):
    from hazardlens.operators.replies import ModelExtractor
    t = Tables(spark, sf0001)
    classifier, _ = standard_models(t.hazard_terms, t.place_names)
    acc = spark.sparkContext.accumulator(0)

    def factory():
        def client(prompt):
            acc.add(1)
            return 200, '{"location": "Aa", "disaster": "flood"}'
        return client
    out = ModelExtractor(factory, ["flood"]).extract(classify_positives(kept_posts(t.topic_messages), classifier)).collect()
    assert {(r.DISASTER, r.LOCATION) for r in out} == {("flood", "Aa")}
    positives = classify_positives(kept_posts(t.topic_messages), classifier).count()
    assert len(out) == positives and acc.value == positives


def test_batch_model_classifier_isolates_bad_rows(spark):
    import numpy as np
    from hazardlens.operators.classify import BatchModelClassifier

    def loader():
        def model(texts):
            if any("boom" in x for x in texts):
                raise ValueError("bad row")
            return np.array([[0.0, 2.0] for _ in texts])
        return model
    # Invented texts; one makes the stand-in model raise.
    df = spark.createDataFrame([("fine",), ("boom",), ("  ",), ("ok",)], "text string")
    got = [(r.text, r.prediction, r.confidence, r.model_error)
           for r in BatchModelClassifier(loader, "boom-model", batch_size=4).classify(df).collect()]
    assert got == [("fine", 1, 0.8808, False), ("boom", 0, 0.0, True), ("  ", 0, 0.0, False), ("ok", 1, 0.8808, False)]
