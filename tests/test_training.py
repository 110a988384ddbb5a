from pyspark.sql import functions as F

from hazardlens.operators.lexicon import Lexicon
from hazardlens.operators import training
from hazardlens.operators.training import held_out, training_rows
from hazardlens.plans.quality import score_posts_trained, train_disaster_classifier
from hazardlens.sources.tables import Tables


def test_trained_classifier_beats_threshold_and_lexicon(spark, sf001, scratch):
    t = Tables(spark, sf001)
    lexicon = Lexicon.from_table(t.hazard_terms)
    model, predictions = train_disaster_classifier(t.labeled_posts, f"{scratch}/model")
    rows = predictions.collect()
    assert rows and all((r.prediction == 1) == (r.probability > 0.5) for r in rows)
    accuracy = sum(r.prediction == r.label for r in rows) / len(rows)
    lex = lexicon.score(held_out(training_rows(t.labeled_posts))).collect()
    lex_accuracy = sum(r.prediction == r.label for r in lex) / len(lex)
    assert accuracy >= 0.85 and accuracy >= lex_accuracy, (accuracy, lex_accuracy)

    from pyspark.ml import PipelineModel
    reloaded = PipelineModel.load(f"{scratch}/model")
    scored = score_posts_trained(t.topic_messages, reloaded)
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    labels = held_out(training_rows(t.labeled_posts)).select(F.col("post_id").alias("id"), "label").distinct()
    agreed = scored.join(labels, "id").agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0]
    assert agreed >= 0.85, agreed


def test_fits_share_hashed_words_in_few_partitions(spark):
    # Made-up labelled posts.
    rows = spark.createDataFrame([(f"p{i}", f"flood {i}" if i % 2 else f"party {i}", i % 2) for i in range(80)],
                                 "post_id string, text string, label int").distinct()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert training._examples(rows).rdd.getNumPartitions() < 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tuned, results = training.tune_by_cross_validation(rows, folds=2, reg_params=(0.05,), feature_bits=(8, 10))
    assert [(r, n) for r, n, _ in results] == [(0.05, 256), (0.05, 1024)]
    assert type(tuned.getEstimator()).__name__ == "LogisticRegression"
    scored = training.score_with_model(tuned.bestModel, rows)
    assert scored.filter("prediction != label").count() == 0
