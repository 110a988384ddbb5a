"""Time-based operators over detected events: windows, sessions, surges, lateness.

Every operator here first pre-aggregates rows into small per-hour or
per-chunk summaries with partial aggregation, and only orders those
summaries.  No window function ever sees all rows of one hot key, so a post
pinned to a third of the topic does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions.text import MICROS_PER_HOUR, utc_date, utc_hour
from hazardlens.operators.gazetteer import place_ancestry

TS = "PROCESSING_TIMESTAMP"


def _plus_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours * MICROS_PER_HOUR))


def hourly_counts(results: DataFrame) -> DataFrame:
    """Reports per whole UTC hour and disaster type."""
    return (results.groupBy(utc_hour(F.col(TS)).alias("window_start"), F.col("DISASTER").alias("disaster"))
            .agg(F.count(F.lit(1)).alias("reports")))


def daily_hazard_counts(results: DataFrame) -> DataFrame:
    """Reports, distinct posts and distinct places per UTC day and disaster type."""
    return (results.groupBy(utc_date(F.col(TS)).alias("day"), F.col("DISASTER").alias("disaster"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("ID").alias("distinct_ids"),
                 F.count_distinct(F.when(F.col("LOCATION") != "None", F.col("LOCATION"))).alias("locations")))


def first_report_per_event(results: DataFrame) -> DataFrame:
    """First report and report count per (place, disaster, UTC day)."""
    named = results.filter((F.col("LOCATION") != "None") & (F.col("DISASTER") != "None"))
    first = F.min(F.struct(F.col(TS), F.col("ID").isNull().alias("no_id"), F.col("ID")))
    return (named.groupBy(F.col("LOCATION").alias("location"), F.col("DISASTER").alias("disaster"),
                          utc_date(F.col(TS)).alias("day"))
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("reports"))
            .select("location", "disaster", "day", F.col(f"_f.{TS}").alias("first_at"),
                    F.col("_f.ID").alias("first_id"), "reports"))


def report_hours(results: DataFrame) -> DataFrame:
    """Reports with a place, summed up by (location, disaster, UTC hour, id): first and last time and their number."""
    report = F.struct(F.col("LOCATION").alias("location"), F.col("DISASTER").alias("disaster"),
                      F.col(TS).alias("ts"), F.col("ID").alias("id"))
    # Filtered inside a generator: Spark would copy the search for places into a plain filter and run it twice.
    rows = results.select(F.inline(F.filter(F.array(report), lambda r: r["location"] != "None")))
    return (rows.groupBy("location", "disaster", utc_hour(F.col("ts")).alias("hour"), "id")
            .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n")))


def event_sessions(results: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Episodes of one disaster at one place separated by quiet gaps longer than ``gap_hours``.

    Rows are summarised per (place, disaster, UTC hour).  With a gap of at
    least an hour no session can break inside an hour, so boundaries are found
    by ordering the hourly summaries only; distinct ids are then counted per
    session from hourly distinct (id) sets.
    """
    # One pass over the rows; the small aggregate feeds both branches of what follows.
    return episodes_of_hours(report_hours(results).checkpoint(), gap_hours)


def _episode_hours(per_id: DataFrame, gap_hours: float) -> DataFrame:
    """The hours with reports of each (location, disaster), and in ``session`` the start of the episode they belong to."""
    if gap_hours < 1:
        raise ValueError("gap_hours below one hour needs a finer chunk than an hour")
    gap = int(gap_hours * MICROS_PER_HOUR)
    key = ["location", "disaster"]
    chunks = per_id.groupBy(*key, "hour").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                                              F.sum("n").alias("n"))
    order = Window.partitionBy(*key).orderBy("hour")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_hi = F.lag("hi").over(order)
    starts = chunks.withColumn(
        "opens", prev_hi.isNull() | ((F.unix_micros("lo") - F.unix_micros(prev_hi)) > F.lit(gap)))
    return starts.withColumn("session", F.max(F.when(F.col("opens"), F.col("lo"))).over(running))


def episode_posts(per_id: DataFrame, gap_hours: float = 6.0, hours: DataFrame | None = None) -> DataFrame:
    """(location, disaster, session, id): the distinct posts of each episode, ``session`` being its start."""
    hours = _episode_hours(per_id, gap_hours) if hours is None else hours
    key = ["location", "disaster", "hour"]
    return (per_id.filter(F.col("id").isNotNull()).select(*key, "id").join(hours.select(*key, "session"), key)
            .select("location", "disaster", "session", "id").distinct())


def episodes_of_hours(per_id: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Episodes of rows as :func:`report_hours` gives them; several rows may have the same hour and id."""
    key, chunks = ["location", "disaster"], _episode_hours(per_id, gap_hours)
    sessions = chunks.groupBy(*key, "session").agg(
        F.min("lo").alias("start"), F.max("hi").alias("end"), F.sum("n").alias("reports"))
    ids = (episode_posts(per_id, gap_hours, chunks).groupBy(*key, "session")
           .agg(F.count(F.lit(1)).alias("distinct_ids")))
    return (sessions.join(ids, key + ["session"], "left")
            .select(*key, "start", "end", F.col("reports").cast("bigint"),
                    F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids")))


def country_episodes(episodes: DataFrame, place_names: DataFrame, gap_hours: float = 6.0) -> DataFrame:
    """Episodes of single places joined to episodes of their country, to see disasters that strike several places.

    An episode continues the country's current one when it starts at most
    ``gap_hours`` after the latest end so far.  A name shared by several
    places means the one with the smallest id; places outside any country are
    left out.
    """
    named = place_names.select("place_id", "name")
    homes = (named.join(place_ancestry(place_names).select("place_id", "country_id"), "place_id")
             .groupBy(F.col("name").alias("location")).agg(F.min(F.struct("place_id", "country_id")).alias("home"))
             .select("location", "home.country_id").filter(F.col("country_id").isNotNull()))
    countries = named.select(F.col("place_id").alias("country_id"), F.col("name").alias("country"))
    key = ["country_id", "disaster"]
    order = Window.partitionBy(*key).orderBy("start", "end", "location")
    latest = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("start") - F.unix_micros(latest)
    opened = (episodes.join(homes, "location")
              .withColumn("opens", F.when(latest.isNull() | (gap > int(gap_hours * MICROS_PER_HOUR)), F.col("start"))))
    merged = (opened.withColumn("episode", F.max("opens").over(order))
              .groupBy(*key, "episode")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count_distinct("location").alias("places"),
                   F.count(F.lit(1)).alias("episodes"), F.sum("reports").alias("reports")))
    return merged.join(countries, "country_id").select("country_id", "country", "disaster", "start", "end", "places",
                                                       "episodes", "reports")


def sliding_surge_alerts(results: DataFrame, width_hours: int = 6, lag_hours: int = 24,
                         min_reports: int = 10, factor: float = 3.0) -> DataFrame:
    """Six-hour windows whose reports reach ``factor`` times the same window a day earlier.

    Windows are [s, s+6h) for whole UTC hours s.  Each hourly count is
    spread to the windows it belongs to and, as the prior, to the windows one
    day later, then summed: a pure aggregation over hourly counts.
    """
    hourly = hourly_counts(results.filter(F.col("DISASTER") != "None"))
    spread = []
    for k in range(width_hours):
        spread.append(F.struct(_plus_hours(F.col("window_start"), -k).alias("s"),
                               F.col("reports").alias("cur"), F.lit(0).cast("bigint").alias("prior")))
    for k in range(lag_hours - width_hours + 1, lag_hours + 1):
        spread.append(F.struct(_plus_hours(F.col("window_start"), k).alias("s"),
                               F.lit(0).cast("bigint").alias("cur"), F.col("reports").alias("prior")))
    parts = hourly.select("disaster", F.explode(F.array(*spread)).alias("p"))
    sums = parts.groupBy(F.col("p.s").alias("window_start"), "disaster").agg(
        F.sum("p.cur").alias("reports"), F.sum("p.prior").alias("prior_reports"))
    return (sums.filter((F.col("reports") >= min_reports) & (F.col("reports") >= F.col("prior_reports") * factor))
            .select("window_start", "disaster", F.col("reports").cast("bigint"),
                    F.col("prior_reports").cast("bigint")))


def late_messages(messages: DataFrame, lag_seconds: int = 3600, chunk_rows: int = 1_000_000) -> DataFrame:
    """Messages whose timestamp lags more than ``lag_seconds`` behind earlier offsets of their partition.

    A running maximum per topic partition is a prefix scan.  Offsets are cut
    into chunks of about ``chunk_rows`` rows; the maximum carried into each
    chunk comes from ordering the small per-chunk maxima, and the scan inside
    a chunk is a window over that chunk only, so one topic partition is
    spread over many tasks.
    """
    key = ["topic", "partition"]
    rows = messages.select(*key, "offset", "timestamp")
    stats = rows.groupBy(*key).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                   F.count(F.lit(1)).alias("n"))
    chunks_per_part = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(chunk_rows)))
    stats = stats.withColumn("width", F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / chunks_per_part)))
    rows = (rows.join(stats.select(*key, "lo", "width"), key)
            .withColumn("chunk", F.floor((F.col("offset") - F.col("lo")) / F.col("width")))
            .drop("lo", "width"))
    chunk_max = rows.groupBy(*key, "chunk").agg(F.max("timestamp").alias("chunk_hi"))
    before = Window.partitionBy(*key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.withColumn("carry_hi", F.max("chunk_hi").over(before)).drop("chunk_hi")
    inside = Window.partitionBy(*key, "chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (rows.withColumn("local_hi", F.max("timestamp").over(inside))
               .join(carried, key + ["chunk"])
               .withColumn("high", F.greatest("local_hi", "carry_hi")))
    behind = F.unix_micros("high") - F.unix_micros("timestamp")
    return (scanned.filter(F.col("high").isNotNull() & (behind > F.lit(lag_seconds * 1_000_000)))
            .select(*key, "offset", "timestamp", F.floor(behind / F.lit(1_000_000)).cast("bigint").alias("behind_seconds")))
