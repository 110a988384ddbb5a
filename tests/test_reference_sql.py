"""Queries compared with their DuckDB reference SQL over the same tables."""

import math

import duckdb
import pytest

from hazardlens import queries as Q
from hazardlens.operators.classify import LOGITS_TO_PREDICTION_SQL
from hazardlens.operators.dedupe import RESULTS_LATEST_PER_ID_SQL
from hazardlens.operators.gazetteer import PLACE_ANCESTRY_SQL
from hazardlens.plans.quality import EVALUATE_CLASSIFIER_SQL
from hazardlens.plans.replies import REPLY_LATENCY_PERCENTILES_SQL
from hazardlens.plans.reports import CONFIDENCE_HISTOGRAM_SQL, NORMALIZE_HAZARD_TYPES_SQL
from hazardlens.sources.tables import TABLE_NAMES

CASES = [
    ("results_latest_per_id", RESULTS_LATEST_PER_ID_SQL),
    ("confidence_histogram", CONFIDENCE_HISTOGRAM_SQL),
    ("logits_to_prediction", LOGITS_TO_PREDICTION_SQL),
    ("reply_latency_percentiles", REPLY_LATENCY_PERCENTILES_SQL),
    ("place_ancestry", PLACE_ANCESTRY_SQL),
    ("normalize_hazard_types", NORMALIZE_HAZARD_TYPES_SQL),
    ("evaluate_classifier", EVALUATE_CLASSIFIER_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql):
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = getattr(Q, name)(spark, path).collect()
    assert _rows(got) == _rows(expected)
