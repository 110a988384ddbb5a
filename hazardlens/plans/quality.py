"""Classifier quality against hand labels, and the trained classifier's jobs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.operators.lexicon import Lexicon
from hazardlens.operators.training import (fit_classifier, held_out, score_with_model, train_split,
                                           training_rows, tune_by_cross_validation)
from hazardlens.plans.recovery import usable_logits
from hazardlens.sources.messages import kept_posts

THRESHOLDS = [0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95]


def evaluate_lexicon(labeled_posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Confusion counts (label, prediction, posts) of the lexicon classifier."""
    scored = lexicon.score(training_rows(labeled_posts))
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("posts"))


def threshold_sweep(labeled_posts: DataFrame, lexicon: Lexicon, thresholds=THRESHOLDS) -> DataFrame:
    """Precision and recall of ``p1 > t`` for each threshold t, p1 the unrounded lexicon probability."""
    scored = lexicon.score(training_rows(labeled_posts)).withColumn("p1", lexicon.probability(F.col("z")))
    per_t = scored.select("label", "p1", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    pos = F.col("p1") > F.col("threshold")
    counts = per_t.groupBy("threshold").agg(
        F.count(F.when(pos & (F.col("label") == 1), 1)).alias("tp"),
        F.count(F.when(pos & (F.col("label") == 0), 1)).alias("fp"),
        F.count(F.when(~pos & (F.col("label") == 1), 1)).alias("fn"),
        F.count(F.when(~pos & (F.col("label") == 0), 1)).alias("tn"))
    return counts.select(
        "threshold", "tp", "fp", "fn", "tn",
        F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def agreed_labels(labeled_posts: DataFrame) -> DataFrame:
    """(post_id, label) of posts whose labels all agree."""
    return (labeled_posts.filter("label is not null").groupBy("post_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("other")).filter("label = other").drop("other"))


def ranking_quality(scored: DataFrame, group: str, score: str, label: str = "label") -> DataFrame:
    """(group, auc): the share of pairs of a positive and a negative row in which the positive has the higher score.

    Equal scores count half.  Pairs aren't listed: rows are counted by distinct score, and each score's positives meet
    the number of negatives below it.  That number is summed over ranges of scores first and within a range then, so no
    task has to sort all scores of a group.
    """
    counts = scored.groupBy(group, score).agg(F.count_if(F.col(label) == 1).alias("up"), F.count_if(F.col(label) == 0).alias("down"))
    counts = counts.withColumn("range", F.floor(F.least(F.greatest(F.col(score), F.lit(-50.0)), F.lit(50.0)) * 10))
    below = lambda w: F.coalesce(F.sum("down").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = (counts.groupBy(group, "range").agg(F.sum("down").alias("down"))
              .select(group, "range", below(Window.partitionBy(group).orderBy("range")).alias("before")))
    met = counts.join(ranges, [group, "range"]).withColumn(
        "won", F.col("up") * (F.col("before") + below(Window.partitionBy(group, "range").orderBy(score)) + F.col("down") / 2))
    sums = met.groupBy(group).agg(*[F.sum(c).alias(c) for c in ("won", "up", "down")])
    return sums.select(group, F.when((F.col("up") > 0) & (F.col("down") > 0), F.col("won") / F.col("up") / F.col("down")).alias("auc"))


def compare_model_versions(labeled_posts: DataFrame, model_logits: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and ranking quality of each logged model version against the hand labels.

    A version's score of a post is its latest usable one; rows logged twice change nothing.
    """
    gap = (F.get("logits", F.lit(1)) - F.get("logits", F.lit(0))).alias("gap")
    latest = (usable_logits(model_logits).select("model_version", "post_id", F.struct("scored_at", gap).alias("score"))
              .groupBy("model_version", "post_id").agg(F.max("score").alias("score")))
    scored = latest.select("model_version", "post_id", "score.gap").join(agreed_labels(labeled_posts), "post_id")
    said, right = F.col("gap") > 0, (F.col("gap") > 0) == (F.col("label") == 1)
    hits = F.count_if(said & (F.col("label") == 1))
    share = lambda part, of: F.when(of > 0, part / of)
    counts = scored.groupBy("model_version").agg(
        F.count("*").alias("posts"), (F.count_if(right) / F.count("*")).alias("accuracy"),
        share(hits, F.count_if(said)).alias("precision"), share(hits, F.count_if(F.col("label") == 1)).alias("recall"))
    return counts.join(ranking_quality(scored, "model_version", "gap"), "model_version")


def train_disaster_classifier(labeled_posts: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on posts whose id does not end in a digit; predict the held-out rest.

    Returns the model as saved to ``model_path`` and one row per held-out
    (post_id, label) with prediction and probability.
    """
    rows = training_rows(labeled_posts)
    fit_classifier(train_split(rows)).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    # A post labelled twice alike gives one row; of its texts, which should agree, the smallest counts.
    test = held_out(rows).groupBy("post_id", "label").agg(F.min("text").alias("text"))
    scored = score_with_model(model, test)
    return model, scored.select("post_id", "label", "prediction", "probability")


def score_posts_trained(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Trained-model class and probability for every kept message."""
    posts = kept_posts(messages).select("partition", "offset", "id", "text")
    return score_with_model(model, posts).select("partition", "offset", "id", "prediction", "probability")


def tune_classifier_cv(labeled_posts: DataFrame, spark, folds: int = 3) -> DataFrame:
    """Mean cross-validated area under ROC of each setting, best first."""
    rows = train_split(training_rows(labeled_posts))
    _, results = tune_by_cross_validation(rows, folds=folds)
    best = max(r[2] for r in results)
    table = spark.createDataFrame(results, "reg_param double, num_features int, mean_auc double")
    return table.withColumn("best", F.col("mean_auc") == F.lit(best)).orderBy(F.col("mean_auc").desc())


def _evaluate_classifier_sql() -> str:
    from hazardlens.plans.reports import _WS_SQL
    return f"""
WITH r AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * FROM labeled_posts WHERE label IS NOT NULL)),
t AS (SELECT r.n, u.tok
      FROM r, unnest(regexp_split_to_array(lower(r.text), '[^a-z0-9_]+')) AS u(tok)),
s AS (SELECT n, sum(h.weight) AS w
      FROM t JOIN hazard_terms h ON h.term = t.tok
      GROUP BY n),
z AS (SELECT r.label, r.text, -1 + coalesce(s.w, 0) AS z
      FROM r LEFT JOIN s ON s.n = r.n)
SELECT label, CASE WHEN trim(text, {_WS_SQL}) <> '' AND z > 0 THEN 1 ELSE 0 END AS prediction, count(*) AS posts
FROM z
GROUP BY ALL
"""


# DuckDB SQL for the lexicon classifier's confusion counts against the hand labels.
EVALUATE_CLASSIFIER_SQL = _evaluate_classifier_sql()
