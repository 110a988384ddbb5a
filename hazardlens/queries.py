"""Named jobs over a folder of the pipeline's tables.

Each function takes a session and the folder holding the tables as Parquet
(``<dir>/<table>.parquet``) and returns the job's result as a DataFrame,
without collecting it.  Jobs that write (results, snapshots, messages,
checkpoints) do so under ``root``, by default a fresh folder in the session's
checkpoint folder, and return what they wrote.  The tables they read stay as
they are.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.operators import classify as classify_ops
from hazardlens.operators import similarity, timeline, wordindex
from hazardlens.operators.dedupe import earliest_per_id, latest_result_per_id
from hazardlens.operators.gazetteer import Gazetteer, place_ancestry as ancestry
from hazardlens.operators.lexicon import Lexicon
from hazardlens.plans import crawl, curation, publish, quality, recovery, replies, reports, scoring
from hazardlens.plans import detect as detect_plan
from hazardlens.session import scratch_path
from hazardlens.sources.messages import kept_posts, quarantine_messages
from hazardlens.sources.sinks import append_results, replace_table
from hazardlens.sources.tables import Tables


log = logging.getLogger(__name__)


def _models(t: Tables):
    """The lexicon classifier and dictionary extractor, as the tables hold them now."""
    return detect_plan.standard_models(t.hazard_terms, t.place_names)


def _events(t: Tables) -> DataFrame:
    return detect_plan.detect_events(t.topic_messages, *_models(t))


def _appended(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` as read back from the new folder they are appended to."""
    append_results(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _replaced(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` as read back from the table that they replace."""
    replace_table(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


# -- the flagship and its merges ---------------------------------------------

def detect_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Topic to appended result rows: decode, drop empty text, classify, keep positives, extract."""
    return _appended(_events(Tables(spark, data_dir)), f"{root or scratch_path(spark, 'detect')}/results")


def append_unseen_ids(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Appends results for post ids the results table does not hold yet, one per id."""
    t = Tables(spark, data_dir)
    classifier, extractor = _models(t)
    rows = detect_plan.unseen_results(t.topic_messages, t.event_reports, classifier, extractor)
    return _appended(rows, f"{root or scratch_path(spark, 'unseen')}/results")


def rebuild_results_from_logs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The results table as the logged answers of classifier and extractor give it."""
    t = Tables(spark, data_dir)
    rows = recovery.results_from_logs(t.topic_messages, t.model_logits, t.llm_replies)
    return _appended(rows, f"{root or scratch_path(spark, 'rebuild')}/results")


def results_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per post id of the rerun-duplicated results table."""
    t = Tables(spark, data_dir)
    return latest_result_per_id(t.event_reports, copies_col="copies")


def curate_results(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The clean results table: one row per post with canonical disaster type, gazetteer place and country."""
    t = Tables(spark, data_dir)
    _, extractor = detect_plan.standard_models(t.hazard_terms, t.place_names, found="first_id")
    rows = curation.curate_results(t.event_reports, t.hazard_terms, t.place_names, extractor)
    return _replaced(rows, f"{root or scratch_path(spark, 'curate')}/curated_results")


# -- decoding, scoring, extraction ---------------------------------------------

def quarantine_bad_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sets messages that cannot yield a post text apart, with the first reason that applies."""
    bad = quarantine_messages(Tables(spark, data_dir).topic_messages)
    return _appended(bad, f"{root or scratch_path(spark, 'quarantine')}/messages")


def lexicon_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon logit, class and confidence of every kept message."""
    t = Tables(spark, data_dir)
    classifier, _ = _models(t)
    scored = classifier.classify(kept_posts(t.topic_messages))
    return scored.select("partition", "offset", "id", "z", "prediction", "confidence")


def dictionary_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaster type and place of every positive message."""
    t = Tables(spark, data_dir)
    classifier, extractor = _models(t)
    positives = detect_plan.classify_positives(kept_posts(t.topic_messages), classifier)
    return extractor.extract(positives).select("partition", "offset", "id", "DISASTER", "LOCATION")


def search_posts(spark: SparkSession, data_dir: str, term: str = "disaster") -> DataFrame:
    """Kept messages whose lower-cased text contains the lower-cased term."""
    posts = kept_posts(Tables(spark, data_dir).topic_messages)
    return (posts.filter(F.lower(F.col("text")).contains(term.lower()))
            .select("partition", "offset", "id", "text"))


def rank_posts_by_hazard(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """For each disaster type, the twenty posts that match its words best, found through a stored word index."""
    t = Tables(spark, data_dir)
    folder = f"{root or scratch_path(spark, 'word-index')}/index"
    wordindex.write_word_index(reports.first_posts(t.topic_messages).select("id", "text"), folder)
    searches = t.hazard_terms.filter("hazard is not null and term is not null").select(F.col("hazard").alias("search"), "term")
    return wordindex.search_index(spark, folder, searches, 20).withColumnRenamed("search", "hazard")


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: the first arrival, with the number of copies."""
    posts = kept_posts(Tables(spark, data_dir).topic_messages)
    first = earliest_per_id(posts, count_col="copies")
    return first.select("partition", "offset", "id", "text", F.col("timestamp").alias("first_seen"), "copies")



# -- reports over detected events ------------------------------------------------

def daily_hazard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected reports per UTC day and disaster type, with distinct posts and places."""
    return timeline.daily_hazard_counts(_events(Tables(spark, data_dir)))


def first_report_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report and follow-up count per place, disaster type and day."""
    return timeline.first_report_per_event(_events(Tables(spark, data_dir)))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of one disaster at one place, split by quiet gaps of more than six hours."""
    return timeline.event_sessions(_events(Tables(spark, data_dir)), gap_hours=6)


def event_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The disasters found, with the posts, authors and independent texts behind each."""
    t = Tables(spark, data_dir)
    rows = curation.event_catalog(_events(t), t.topic_messages, t.feed_pages, t.place_names)
    return _replaced(rows, f"{root or scratch_path(spark, 'catalog')}/event_catalog")


def location_episode_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of single places rolled up to episodes of their country."""
    return timeline.country_episodes(event_sessions(spark, data_dir), Tables(spark, data_dir).place_names)


def hourly_hazard_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected reports in whole UTC hours per disaster type."""
    return timeline.hourly_counts(_events(Tables(spark, data_dir)))


def sliding_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-hour windows where a disaster type triples against the same window a day earlier."""
    return timeline.sliding_surge_alerts(_events(Tables(spark, data_dir)))


def topic_results_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive topic posts the results table lacks, and result ids the topic never carried."""
    t = Tables(spark, data_dir)
    return reports.topic_results_reconcile(_events(t), t.event_reports, t.topic_messages)


def trace_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post id with its rows at each stage from crawl to result."""
    t = Tables(spark, data_dir)
    return reports.trace_posts(t.feed_pages, t.snapshot_files, t.topic_messages, t.model_logits, t.llm_replies,
                               t.event_reports)


# -- topic health -------------------------------------------------------------------

def cross_day_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids published on more than one day."""
    return reports.cross_day_repeats(Tables(spark, data_dir).topic_messages)


def republish_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily topic volume, decodable share, repeats and ids seen on earlier days."""
    return reports.republish_rate_by_day(Tables(spark, data_dir).topic_messages)


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than an hour behind earlier offsets of their partition."""
    return timeline.late_messages(Tables(spark, data_dir).topic_messages, lag_seconds=3600)


def distinct_posts_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct post ids per day in fixed memory."""
    return reports.distinct_posts_per_day_approx(Tables(spark, data_dir).topic_messages)


def post_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate post length quantiles, to size model batches."""
    return reports.post_length_quantiles_approx(Tables(spark, data_dir).topic_messages)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten words whose use rose most against the previous week."""
    return reports.trending_terms(Tables(spark, data_dir).topic_messages)


# -- post content -----------------------------------------------------------------

def hazard_term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning two disaster types together."""
    t = Tables(spark, data_dir)
    return reports.hazard_term_cooccurrence(reports.first_posts(t.topic_messages), Lexicon.from_table(t.hazard_terms))


def multi_location_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts naming two or more gazetteer places."""
    t = Tables(spark, data_dir)
    return reports.multi_location_posts(reports.first_posts(t.topic_messages), Gazetteer.from_table(t.place_names))


def near_duplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct post ids whose texts share at least 80% of their word 3-grams."""
    return similarity.near_duplicate_pairs(reports.first_posts(Tables(spark, data_dir).topic_messages), 0.8, 3)


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of near-copy posts."""
    links = similarity.near_duplicate_links(reports.first_posts(Tables(spark, data_dir).topic_messages), 0.8, 3)
    return similarity.connected_components(links)


# -- results table --------------------------------------------------------------

def normalize_hazard_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical hazard type of each free-text disaster value in the results table."""
    t = Tables(spark, data_dir)
    return reports.normalize_hazard_types(t.event_reports, Lexicon.from_table(t.hazard_terms))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result locations linked to gazetteer places and their countries."""
    t = Tables(spark, data_dir)
    return reports.resolved_locations(t.event_reports, t.place_names)


def place_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, root, country and name path of every gazetteer place."""
    return ancestry(Tables(spark, data_dir).place_names)


def location_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results by country and canonical hazard, with subtotals and a grand total."""
    t = Tables(spark, data_dir)
    return reports.location_country_rollup(t.event_reports, t.place_names, Lexicon.from_table(t.hazard_terms))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored confidence in tenths per disaster value."""
    return reports.confidence_histogram(Tables(spark, data_dir).event_reports)


# -- classifier outputs and quality ------------------------------------------------

def logits_to_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and confidence from logged classifier logits."""
    return classify_ops.logits_to_prediction(Tables(spark, data_dir).model_logits)


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the lexicon classifier against hand labels."""
    t = Tables(spark, data_dir)
    return quality.evaluate_lexicon(t.labeled_posts, Lexicon.from_table(t.hazard_terms))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the lexicon classifier over probability thresholds."""
    t = Tables(spark, data_dir)
    return quality.threshold_sweep(t.labeled_posts, Lexicon.from_table(t.hazard_terms))


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """Where this application keeps the classifier trained on a folder's hand labels."""
    import hashlib
    from hazardlens.session import checkpoint_root
    digest = hashlib.sha1(f"{spark.sparkContext.applicationId}:{data_dir}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/disaster-classifier-{digest}"


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each logged classifier version against the hand labels."""
    t = Tables(spark, data_dir)
    return quality.compare_model_versions(t.labeled_posts, t.model_logits)


def classify_text_onnx(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every kept message scored by the supplied transformer; scores of texts are kept under ``root``."""
    t = Tables(spark, data_dir)
    scored = scoring.classify_posts(kept_posts(t.topic_messages).select("partition", "offset", "id", "text"),
                                    t.model_files, f"{root or scratch_path(spark, 'scores')}/texts")
    return scored.select("partition", "offset", "id", "prediction", "confidence")


def train_disaster_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Held-out predictions of a classifier trained on the hand labels; the model is saved."""
    t = Tables(spark, data_dir)
    return quality.train_disaster_classifier(t.labeled_posts, model_path or _model_path(spark, data_dir))[1]


def score_posts_trained(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every kept message scored by the classifier trained on the hand labels.

    Loads the model from ``model_path``, or the one this application trained
    on the folder, training it first when there is none.
    """
    from pyspark.ml import PipelineModel
    t = Tables(spark, data_dir)
    path = model_path or _model_path(spark, data_dir)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if model_path or folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        model = PipelineModel.load(path)
    else:
        model, _ = quality.train_disaster_classifier(t.labeled_posts, path)
    return quality.score_posts_trained(t.topic_messages, model)


def tune_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated choice of regularisation and feature-space size."""
    t = Tables(spark, data_dir)
    return quality.tune_classifier_cv(t.labeled_posts, spark)


# -- extractor log ------------------------------------------------------------------

def parse_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and disaster parsed from each logged extractor reply."""
    return replies.parse_reply_log(Tables(spark, data_dir).llm_replies)


def reply_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily extractor reliability per model."""
    return replies.reply_outcomes_by_day(Tables(spark, data_dir).llm_replies)


def reply_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles of successful extractor requests per model and day."""
    return replies.reply_latency_percentiles(Tables(spark, data_dir).llm_replies)


def extraction_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of positive posts that the extractor must still be asked about."""
    t = Tables(spark, data_dir)
    return replies.extraction_backlog(t.topic_messages, t.model_logits, t.llm_replies)


def verify_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the place and disaster of each extractor reply occur in the post at all."""
    t = Tables(spark, data_dir)
    return replies.verify_extractions(t.llm_replies, t.topic_messages, t.hazard_terms)


# -- crawl ---------------------------------------------------------------------------

def ingest_pages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stored search pages to the post snapshot, written by day."""
    posts = crawl.ingest_pages(Tables(spark, data_dir).feed_pages)
    folder = f"{root or scratch_path(spark, 'ingest')}/snapshot"
    crawl.write_daily_snapshot(posts, folder)
    return spark.read.schema(posts.schema).parquet(folder)


def export_snapshot_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The crawled posts written as daily CSV files, and read back from these."""
    return crawl.export_snapshot_csv(Tables(spark, data_dir).feed_pages, f"{root or scratch_path(spark, 'export')}/crawl")


def count_page_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post containers, kept posts and linkless containers per usable page."""
    return crawl.count_page_posts(Tables(spark, data_dir).feed_pages)


def number_posts(spark: SparkSession, data_dir: str, max_posts: int | None = None) -> DataFrame:
    """Kept posts numbered from 1 in page order."""
    return crawl.number_posts(Tables(spark, data_dir).feed_pages, max_posts)


def author_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawled posts per author handle."""
    return crawl.author_post_counts(Tables(spark, data_dir).feed_pages)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the twenty authors with the most distinct crawled posts."""
    return crawl.top_authors(Tables(spark, data_dir).feed_pages, 20)


def heavy_hitter_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors behind at least one percent of crawled posts."""
    return crawl.heavy_hitter_authors(Tables(spark, data_dir).feed_pages, 0.01)


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts added or removed between consecutive fetches of one search URL."""
    return crawl.page_refetch_changes(Tables(spark, data_dir).feed_pages)


def page_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crawl health counts."""
    return crawl.page_parse_health(Tables(spark, data_dir).feed_pages)


# -- snapshot files -------------------------------------------------------------------

def latest_crawl_day(snapshot_files: DataFrame):
    """The most recent crawl day in the snapshot table (the default run date)."""
    return snapshot_files.agg(F.max("crawled_on")).first()[0]


def publish_day(spark: SparkSession, data_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """Publishes the records of one day's snapshot files, by default the latest, and logs how many were sent."""
    t = Tables(spark, data_dir)
    day = run_date or latest_crawl_day(t.snapshot_files)
    root = root or scratch_path(spark, "publish")
    records = _appended(publish.day_records(t.snapshot_files, day), f"{root}/records")
    log.info("published %d messages for %s", publish.publish_records(records, f"{root}/topic"), day)
    return records


def validate_snapshot_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pre-publish checks of every snapshot file; files that fail go on a quarantine list."""
    root = root or scratch_path(spark, "validate")
    checks = _appended(publish.validate_snapshot_files(Tables(spark, data_dir).snapshot_files), f"{root}/checks")
    publish.write_quarantine_list(checks, f"{root}/quarantine")
    return checks


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, records and missing days per crawler and search term."""
    return publish.crawl_coverage(Tables(spark, data_dir).snapshot_files)


def snapshot_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, ids only in the snapshot files or only on the topic."""
    t = Tables(spark, data_dir)
    return publish.snapshot_topic_reconcile(t.snapshot_files, t.topic_messages)


# -- word pieces -----------------------------------------------------------------------

def _tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    from hazardlens.functions.wordpiece import load_vocab, tokenize_column
    t = Tables(spark, data_dir)
    vocab = load_vocab(t.token_vocab)
    posts = kept_posts(t.topic_messages)
    return posts.withColumn("_tok", tokenize_column(F.col("text"), vocab)), vocab


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece ids and attention mask of every kept message, at most 512 ids."""
    tok, _ = _tokenized(spark, data_dir)
    return tok.select("partition", "offset", F.col("_tok.input_ids").alias("input_ids"),
                      F.col("_tok.attention_mask").alias("attention_mask"))


def truncated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages longer than the classifier's 512-id input, with their full length."""
    tok, _ = _tokenized(spark, data_dir)
    return (tok.select("partition", "offset", "id", F.col("_tok.full_length").alias("full_length"))
            .filter(F.col("full_length") > 512))


def unknown_token_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of unknown word pieces among the classifier's input ids."""
    from hazardlens.functions.text import utc_date
    tok, vocab = _tokenized(spark, data_dir)
    ids = F.col("_tok.input_ids")
    per_msg = tok.select(utc_date(F.col("timestamp")).alias("day"),
                         (F.size(ids) - 2).alias("pieces"),
                         F.size(F.filter(ids, lambda i: i == F.lit(vocab["[UNK]"]))).alias("unknown"))
    agg = per_msg.groupBy("day").agg(F.sum("pieces").cast("bigint").alias("pieces"),
                                     F.sum("unknown").cast("bigint").alias("unknown"))
    return agg.withColumn("rate", F.when(F.col("pieces") > 0, F.col("unknown") / F.col("pieces")))


# -- end to end and streaming ------------------------------------------------------------

def run_daily(spark: SparkSession, data_dir: str, run_date=None, root: str | None = None) -> DataFrame:
    """Pages fetched on one date to snapshot, messages and results.

    Defaults to the latest UTC day with a usable page (status 200, non-empty markup).
    """
    from hazardlens.functions.text import utc_date
    from hazardlens.plans.daily import run_daily as run_one_day
    from hazardlens.sources.pages import usable_pages
    t = Tables(spark, data_dir)
    day = run_date or usable_pages(t.feed_pages).agg(F.max(utc_date(F.col("fetched_at")))).first()[0]
    classifier, extractor = _models(t)
    return run_one_day(spark, t.feed_pages, classifier, extractor, day, root or scratch_path(spark, "daily"))
