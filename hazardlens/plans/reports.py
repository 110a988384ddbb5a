"""Reports over the topic and the results table: health, repeats, reconciliation, rollups.

All reports are aggregations with map-side partial steps.  Where a report
needs a per-key order (first day of an id, top-k per day) it orders the
aggregated rows, never the raw messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import strip_ws, utc_date, word_tokens
from hazardlens.operators.dedupe import earliest_per_id
from hazardlens.operators.gazetteer import Gazetteer, resolve_locations
from hazardlens.operators.lexicon import Lexicon
from hazardlens.sources.messages import decode_messages, kept_posts
from hazardlens.sources.pages import page_posts
from hazardlens.sources.snapshots import snapshot_records


def first_posts(messages: DataFrame) -> DataFrame:
    """One text per non-NULL post id: the earliest kept message."""
    posts = kept_posts(messages).filter(F.col("id").isNotNull())
    return earliest_per_id(posts.select("timestamp", "partition", "offset", "id", "text"))


STAGES = ["crawled", "filed", "published", "scored", "extracted", "reported"]


def trace_posts(feed_pages: DataFrame, snapshot_files: DataFrame, messages: DataFrame, model_logits: DataFrame,
                llm_replies: DataFrame, event_reports: DataFrame) -> DataFrame:
    """Rows of every post id at each stage from crawl to result, and the last stage it reached.

    Repeated rows count, but copies of one logged request count once.
    """
    ids = [page_posts(feed_pages).select("id"), snapshot_records(snapshot_files).select("id"),
           decode_messages(messages.select("value")).select("id"), model_logits.select("post_id"),
           llm_replies.select("reply_id", "post_id").distinct().select("post_id"), event_reports.select("ID")]
    rows = reduce(DataFrame.union, [df.toDF("id").withColumn("stage", F.lit(s)) for s, df in zip(STAGES, ids)])
    counts = (rows.filter(F.col("id") != "").groupBy("id")
              .agg(*[F.count(F.when(F.col("stage") == s, 1)).alias(s) for s in STAGES]))
    return counts.withColumn("last_stage", F.coalesce(*[F.when(F.col(s) > 0, s) for s in reversed(STAGES)]))


# -- topic health ---------------------------------------------------------------

def cross_day_repeats(messages: DataFrame) -> DataFrame:
    """Post ids published on two or more UTC days, with first and last day."""
    posts = kept_posts(messages).filter(F.col("id").isNotNull())
    per_day = posts.groupBy("id", utc_date(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("id")
            .agg(F.count(F.lit(1)).cast("int").alias("days"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"), F.sum("n").cast("bigint").alias("messages"))
            .filter(F.col("days") >= 2))


def republish_rate_by_day(messages: DataFrame) -> DataFrame:
    """Daily volume, kept messages, distinct ids, repeats and ids seen on earlier days."""
    dec = (decode_messages(messages.select("timestamp", "value"))
           .select(utc_date(F.col("timestamp")).alias("day"), "id",
                   (F.col("decode_status") == "ok").alias("kept")))
    volume = dec.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("kept"), 1)).alias("kept"),
        F.count(F.when(F.col("kept") & F.col("id").isNotNull(), 1)).alias("kept_with_id"))
    id_days = dec.filter(F.col("kept") & F.col("id").isNotNull()).select("id", "day").distinct()
    first_day = id_days.groupBy("id").agg(F.min("day").alias("first_day"))
    ids = (id_days.join(first_day, "id").groupBy("day")
           .agg(F.count(F.lit(1)).alias("distinct_ids"),
                F.count(F.when(F.col("day") > F.col("first_day"), 1)).alias("seen_before")))
    out = volume.join(ids, "day", "left").fillna(0, ["distinct_ids", "seen_before"])
    return out.select("day", "messages", "kept", F.col("distinct_ids").cast("bigint"),
                      (F.col("kept_with_id") - F.col("distinct_ids")).cast("bigint").alias("repeats"),
                      F.col("seen_before").cast("bigint"))


def distinct_posts_per_day_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct post ids per UTC day (fixed memory per day)."""
    dec = decode_messages(messages.select("timestamp", "value")).filter(F.col("id").isNotNull())
    return (dec.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("ids_est")))


def post_length_quantiles_approx(messages: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate code-point length quantiles of kept texts (rank error about 1/accuracy)."""
    lengths = kept_posts(messages).select(F.length("text").alias("len"))
    est = lengths.agg(F.percentile_approx("len", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "length")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length").cast("bigint"))


def trending_terms(messages: DataFrame, top: int = 10, min_today: int = 20, days_back: int = 7) -> DataFrame:
    """Per day, the words whose message count rose most against the mean of the previous week."""
    posts = kept_posts(messages).select(utc_date(F.col("timestamp")).alias("day"), "text")
    toks = posts.select("day", F.explode(F.array_distinct(word_tokens(F.col("text")))).alias("token"))
    daily = toks.groupBy("day", "token").agg(F.count(F.lit(1)).alias("today"))
    # Each day's count feeds the baseline of the next ``days_back`` days.
    shifted = (daily.select("token", "day", "today")
               .withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(days_back))))
               .select("token", F.date_add("day", F.col("k")).alias("day"), F.col("today").alias("past")))
    base = shifted.groupBy("token", "day").agg(F.sum("past").alias("past_sum"))
    cand = (daily.filter(F.col("today") >= min_today).join(base, ["token", "day"], "left")
            .withColumn("baseline", F.coalesce(F.col("past_sum"), F.lit(0)) / F.lit(float(days_back)))
            .withColumn("lift", (F.col("today") + 1) / (F.col("baseline") + 1)))
    ranked = cand.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.col("lift").desc(), F.col("token").asc())))
    return (ranked.filter(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "token", F.col("today").cast("bigint"),
                    F.col("baseline").cast("double"), F.col("lift").cast("double")))


def late_message_report(messages: DataFrame, lag_seconds: int = 3600, chunk_rows: int = 1_000_000) -> DataFrame:
    from hazardlens.operators.timeline import late_messages
    return late_messages(messages, lag_seconds, chunk_rows)


# -- post content --------------------------------------------------------------

def hazard_term_cooccurrence(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Posts mentioning each unordered pair of distinct hazard types."""
    hs = F.array_sort(F.array_distinct(lexicon.hazards_of(word_tokens(F.col("text")))))
    with_h = posts.select(hs.alias("hs")).filter(F.size("hs") >= 2)
    pairs = F.flatten(F.transform(
        F.col("hs"),
        lambda a, i: F.transform(F.slice(F.col("hs"), i + 2, F.size("hs")),
                                 lambda b: F.struct(a.alias("hazard_a"), b.alias("hazard_b")))))
    return (with_h.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.hazard_a").alias("hazard_a"), F.col("p.hazard_b").alias("hazard_b"))
            .agg(F.count(F.lit(1)).alias("posts")))


def multi_location_posts(posts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Posts naming two or more distinct gazetteer places, anywhere in the text."""
    places = gazetteer.all_places("text")
    return (posts.select("id", places.alias("places"))
            .withColumn("n", F.size("places").cast("int"))
            .filter(F.col("n") >= 2))


# -- results table -------------------------------------------------------------

def normalize_hazard_types(reports: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Canonical hazard of each distinct free-text DISASTER value."""
    counts = reports.groupBy(F.col("DISASTER").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.try_element_at(lexicon.hazard_map(), F.lower(strip_ws(F.col("raw"))))
    return counts.select("raw", canonical.alias("canonical"), "rows")


def resolved_locations(reports: DataFrame, place_names: DataFrame) -> DataFrame:
    """Distinct result locations linked to places and countries, with row counts."""
    locs = (reports.filter(F.col("LOCATION").isNotNull() & (F.col("LOCATION") != "None"))
            .groupBy(F.col("LOCATION").alias("location")).agg(F.count(F.lit(1)).alias("rows")))
    linked = resolve_locations(locs, place_names, "location")
    return linked.select("location", "place_id", "matches", "country_id", "rows")


def location_country_rollup(reports: DataFrame, place_names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Reports and distinct ids by country and canonical hazard, with subtotals and a total."""
    countries = (resolved_locations(reports, place_names).filter(F.col("country_id").isNotNull())
                 .select(F.col("location").alias("LOCATION"), "country_id"))
    canonical = F.try_element_at(lexicon.hazard_map(), F.lower(strip_ws(F.col("DISASTER"))))
    rows = reports.join(countries, "LOCATION").select("country_id", canonical.alias("hazard"), "ID")
    rolled = rows.rollup("country_id", "hazard").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("ID").alias("distinct_ids"),
        F.grouping_id().alias("g"))
    level = (F.when(F.col("g") == 0, "country_hazard").when(F.col("g") == 1, "country").otherwise("all"))
    return rolled.select(level.alias("level"), "country_id", "hazard", "reports", "distinct_ids")


def confidence_histogram(reports: DataFrame) -> DataFrame:
    """Rows per stored DISASTER value and confidence tenth (0.5 .. 0.9; 1.0 joins 0.9)."""
    c4 = F.round(F.col("CONFIDENCE").cast("double"), 4).cast("decimal(10,4)")
    tenth = F.least(F.floor(c4 * 10), F.lit(9)).cast("decimal(10,1)") / 10
    bucket = F.when((c4 >= F.lit(0.5)) & (c4 <= F.lit(1.0)), tenth.cast("double"))
    return (reports.groupBy(F.col("DISASTER").alias("disaster"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows")))


def topic_results_reconcile(results: DataFrame, reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Positive topic posts missing from the results table, and result ids the topic never carried."""
    found = results.filter(F.col("ID").isNotNull()).groupBy(F.col("ID").alias("id")).agg(
        F.count(F.lit(1)).alias("messages"))
    stored = reports.filter(F.col("ID").isNotNull()).groupBy(F.col("ID").alias("id")).agg(
        F.count(F.lit(1)).alias("reports"))
    carried = (decode_messages(messages.select("value")).filter(F.col("id").isNotNull())
               .select("id").distinct())
    missing = (found.join(stored, "id", "left_anti")
               .select("id", F.lit("missing_in_results").alias("side"), "messages",
                       F.lit(0).cast("bigint").alias("reports")))
    orphan = (stored.join(carried, "id", "left_anti")
              .select("id", F.lit("orphan_result").alias("side"), F.lit(0).cast("bigint").alias("messages"),
                      "reports"))
    return missing.unionByName(orphan)


# DuckDB SQL for the stored-confidence histogram in tenths per disaster value.
CONFIDENCE_HISTOGRAM_SQL = """
SELECT disaster,
       CAST(CASE WHEN c4 >= 0.5 AND c4 <= 1.0 THEN least(floor(c4 * 10), 9) / 10 END AS DOUBLE) AS bucket,
       count(*) AS rows
FROM (SELECT DISASTER AS disaster, CAST(round(CAST(CONFIDENCE AS DOUBLE), 4) AS DECIMAL(10, 4)) AS c4
      FROM event_reports)
GROUP BY ALL
"""

# Unicode white space as Python's str.strip() sees it, for DuckDB's trim().
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
             8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
_WS_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)

# DuckDB SQL for the canonical hazard of each distinct DISASTER value.
NORMALIZE_HAZARD_TYPES_SQL = f"""
SELECT r.DISASTER AS raw, h.hazard AS canonical, count(*) AS rows
FROM event_reports r
LEFT JOIN hazard_terms h ON h.term = lower(trim(r.DISASTER, {_WS_SQL}))
GROUP BY ALL
"""
