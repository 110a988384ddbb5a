"""The results table rebuilt from what the models answered before, without calling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.operators.classify import prediction_from_logits
from hazardlens.operators.dedupe import RESULT_COLUMNS
from hazardlens.operators.hotjoin import join_hot
from hazardlens.operators.models import NONE_TEXT
from hazardlens.operators.replies import parse_reply_columns
from hazardlens.plans.detect import to_results
from hazardlens.sources.messages import kept_posts


def usable_logits(model_logits: DataFrame) -> DataFrame:
    """Scorings that succeeded: exactly two logits, neither of them NULL."""
    return model_logits.filter("size(logits) = 2 and get(logits, 0) is not null and get(logits, 1) is not null")


def latest_scores(model_logits: DataFrame) -> DataFrame:
    """(id, prediction, confidence): each post's latest usable scoring, by the greatest version among equals."""
    latest = F.max(F.struct("scored_at", "model_version", "p.prediction", "p.confidence")).alias("best")
    scored = usable_logits(model_logits).withColumn("p", prediction_from_logits(F.col("logits")))
    return (scored.groupBy(F.col("post_id").alias("id")).agg(latest)
            .select("id", "best.prediction", "best.confidence"))


def latest_replies(llm_replies: DataFrame) -> DataFrame:
    """(id, replied, disaster, location): each post's latest reply that could be parsed."""
    asked = llm_replies.filter("post_id is not null and status_code = 200 and response is not null")
    latest = F.max(F.struct("requested_at", "reply_id", "disaster", "location")).alias("best")
    return (parse_reply_columns(asked).filter("parsed").groupBy(F.col("post_id").alias("id")).agg(latest)
            .select("id", F.lit(True).alias("replied"), "best.disaster", "best.location"))


def results_from_logs(messages: DataFrame, model_logits: DataFrame, llm_replies: DataFrame) -> DataFrame:
    """One result row per message whose post the classifier found positive, with what the extractor said of it.

    A post without a usable reply gets the string ``None`` for disaster and place.  The logs are reduced to one row per
    post first; a post that fills a large part of the topic is spread over several tasks.
    """
    judged = latest_scores(model_logits).filter("prediction = 1").join(latest_replies(llm_replies), "id", "left")
    said = lambda field: F.when(F.col("replied"), F.col(field)).otherwise(NONE_TEXT)
    judged = judged.select("id", "confidence", said("disaster").alias("DISASTER"), said("location").alias("LOCATION"))
    posts = kept_posts(messages).filter("id is not null")
    return to_results(join_hot(posts, judged, "id")).select(*RESULT_COLUMNS)
