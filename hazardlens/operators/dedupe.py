"""Keep-one-row-per-key operators, written as partial aggregations.

``min(struct(order..., payload...))`` has a map-side partial step, so a hot
key (a pinned post can carry a tenth of all messages) is reduced inside every
task before the shuffle instead of landing whole on one reducer, as a window
would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ["ID", "TWEET", "DISASTER", "LOCATION", "CONFIDENCE", "PROCESSING_TIMESTAMP"]


def earliest_per_id(posts: DataFrame, count_col: str | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL id (and ``per`` columns): the earliest (timestamp, partition, offset).

    Messages with a NULL id are never merged: their own key stands in for the
    id, in the same grouping.  When ``count_col`` is given it holds the number
    of rows behind each output row.
    """
    order = ["timestamp", "partition", "offset"]
    keys = ["id", *per]
    payload = [c for c in posts.columns if c not in order and c not in keys]
    message = F.struct(*[c for c in ("topic", *order) if c in posts.columns])
    aggs = [F.min(F.struct(*order, *payload)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    chosen = posts.groupBy(*keys, F.when(F.col("id").isNull(), message).alias("_message")).agg(*aggs)
    return chosen.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + payload],
                         *([count_col] if count_col else []))


def latest_result_per_id(results: DataFrame, copies_col: str | None = None) -> DataFrame:
    """One result row per non-NULL ID.

    The chosen row has the latest PROCESSING_TIMESTAMP, then the highest
    CONFIDENCE, then the smallest TWEET, DISASTER and LOCATION in code-point
    order with NULL first.  Identical rows collapse.
    """
    order = F.struct(
        (-F.unix_micros("PROCESSING_TIMESTAMP")).alias("t"),
        (-F.col("CONFIDENCE")).alias("c"),
        F.col("TWEET"), F.col("DISASTER"), F.col("LOCATION"),
        F.col("PROCESSING_TIMESTAMP"), F.col("CONFIDENCE"),
    )
    aggs = [F.min(order).alias("_best")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    best = results.filter(F.col("ID").isNotNull()).groupBy("ID").agg(*aggs)
    return best.select("ID", *[F.col(f"_best.{c}").alias(c) for c in RESULT_COLUMNS[1:]],
                       *([copies_col] if copies_col else []))


def merge_results(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by ID: latest row per non-NULL ID, every NULL-ID row kept.

    The rule is a maximum over a total order, so the result does not depend
    on the order in which candidates arrive.
    """
    candidates = target.select(*RESULT_COLUMNS).unionByName(incoming.select(*RESULT_COLUMNS))
    keyed = latest_result_per_id(candidates)
    nulls = candidates.filter(F.col("ID").isNull())
    return keyed.unionByName(nulls)


# DuckDB SQL for the current row per post id of the results table (views named after the tables).
RESULTS_LATEST_PER_ID_SQL = """
SELECT ID, TWEET, DISASTER, LOCATION, CONFIDENCE, PROCESSING_TIMESTAMP, copies
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY ID ORDER BY PROCESSING_TIMESTAMP DESC, CONFIDENCE DESC,
                            TWEET ASC NULLS FIRST, DISASTER ASC NULLS FIRST, LOCATION ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY ID) AS copies
  FROM event_reports
  WHERE ID IS NOT NULL
)
WHERE rn = 1
"""
