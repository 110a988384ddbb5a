"""Detection jobs: topic messages to result rows, and their merges with the results table.

The flagship plan is one scan and one pipelined stage: decode, drop empty
text, classify, keep positives, extract, project.  It has no shuffle, so it
scales with the number of topic partitions and files, and the same function
runs on a batch read or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators.bigdict import JoinedClassifier, JoinedExtractor
from hazardlens.operators.dedupe import RESULT_COLUMNS, earliest_per_id, merge_results
from hazardlens.operators.gazetteer import Gazetteer
from hazardlens.operators.lexicon import MAX_INLINE_TERMS, Lexicon, TooLargeToInline
from hazardlens.operators.models import Classifier, DictionaryExtractor, Extractor, LexiconClassifier
from hazardlens.sources.messages import kept_posts, read_messages
from hazardlens.sources.sinks import append_results

KEY = ["topic", "partition", "offset", "timestamp"]


def standard_models(hazard_terms: DataFrame, place_names: DataFrame,
                    max_inline: int = MAX_INLINE_TERMS, found: str = "first_name") -> tuple[Classifier, Extractor]:
    """The lexicon classifier and dictionary extractor; fails when the lexicon cannot load.

    Dictionaries of up to ``max_inline`` entries become part of the plan; larger ones are joined.  With ``found`` set to
    ``first_id``, the extractor gives the ids of places as LOCATION instead of their names.
    """
    try:
        lexicon = Lexicon.from_table(hazard_terms, max_inline)
        classifier = LexiconClassifier(lexicon)
    except TooLargeToInline:
        lexicon, classifier = None, JoinedClassifier(hazard_terms)
    try:
        gazetteer = Gazetteer.from_table(place_names, max_inline, found) if lexicon else None
    except TooLargeToInline:
        gazetteer = None
    if gazetteer:
        return classifier, DictionaryExtractor(lexicon, gazetteer)
    return classifier, JoinedExtractor(hazard_terms, place_names, found)


def classify_positives(posts: DataFrame, classifier: Classifier) -> DataFrame:
    """Score posts and keep class 1; no confidence threshold is applied."""
    return classifier.classify(posts).filter(F.col("prediction") == 1)


def to_results(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project to the results schema (plus any ``keep`` columns)."""
    return events.select(
        *(keep or []),
        F.col("id").alias("ID"),
        F.col("text").alias("TWEET"),
        F.col("DISASTER"),
        F.col("LOCATION"),
        F.col("confidence").cast("float").alias("CONFIDENCE"),
        F.col("timestamp").alias("PROCESSING_TIMESTAMP"),
    )


def detect_events_keyed(messages: DataFrame, classifier: Classifier, extractor: Extractor) -> DataFrame:
    """Result rows that keep their message key (topic, partition, offset, timestamp)."""
    positives = classify_positives(kept_posts(messages), classifier)
    return to_results(extractor.extract(positives), keep=[c for c in KEY if c in messages.columns])


def detect_events(messages: DataFrame, classifier: Classifier, extractor: Extractor) -> DataFrame:
    """One result row per positive message; repeats and NULL ids pass through."""
    return detect_events_keyed(messages, classifier, extractor).select(*RESULT_COLUMNS)


def run_detect_events(spark: SparkSession, topic: str, hazard_terms: DataFrame, place_names: DataFrame,
                      results_target: str, *, topic_format: str = "parquet", topic_options: dict | None = None,
                      results_format: str = "parquet", results_options: dict | None = None) -> None:
    """The daily batch job: read the whole topic from the earliest offset and append results."""
    classifier, extractor = standard_models(hazard_terms, place_names)
    messages = read_messages(spark, topic, fmt=topic_format, options=topic_options)
    append_results(detect_events(messages, classifier, extractor), results_target,
                   fmt=results_format, options=results_options)


def unseen_results(messages: DataFrame, reports: DataFrame, classifier: Classifier,
                   extractor: Extractor) -> DataFrame:
    """Results whose post id is not yet in the results table, one per id.

    Republished copies are reduced first, so a pinned post joins as one row.
    The anti-join against the table's ids runs before inference, so posts
    already reported are never scored again; of the rest, the earliest
    positive message per id is kept.  NULL ids never match and are all kept.
    """
    known = reports.select(F.col("ID").alias("id")).filter(F.col("id").isNotNull()).distinct()
    fresh = earliest_per_id(kept_posts(messages), per=("text",)).join(known, "id", "left_anti")
    positives = classify_positives(fresh, classifier)
    first = earliest_per_id(positives.select(*KEY, "id", "text", "prediction", "confidence"))
    return to_results(extractor.extract(first))


def append_unseen(spark: SparkSession, messages: DataFrame, reports_target: str, classifier: Classifier,
                  extractor: Extractor, fmt: str = "parquet") -> DataFrame:
    """Append unseen results to a Parquet results table and return them.

    The rows are materialised in the checkpoint folder before the append, so
    the anti-join is evaluated once against the table as it was.
    """
    reports = spark.read.format(fmt).load(reports_target)
    rows = unseen_results(messages, reports, classifier, extractor).checkpoint()
    append_results(rows, reports_target, fmt=fmt)
    return rows


def upsert_results(reports: DataFrame, messages: DataFrame, classifier: Classifier,
                   extractor: Extractor) -> DataFrame:
    """The results table after merging the topic's results into it by ID."""
    return merge_results(reports, detect_events(messages, classifier, extractor))
