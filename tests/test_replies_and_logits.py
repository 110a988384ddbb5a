import math

import pytest

from hazardlens.functions.strictjson import parse_reply
from hazardlens.operators.classify import logits_to_prediction

OBJ = '{"location":"Northvale","disaster":"flood"}'
F3 = "```"

# Invented replies covering the strict parsing rules.
REPLY_CASES = [
    (200, OBJ, ("Northvale", "flood")),
    (200, f"{F3}json\n{OBJ}\n{F3}", ("Northvale", "flood")),
    (200, f"Here it is: {F3}json\n{OBJ}\n{F3} done", ("Northvale", "flood")),
    (200, f"{F3}\n{OBJ}\n{F3}", ("Northvale", "flood")),
    (200, f"{F3}json\n{OBJ}", ("Northvale", "flood")),
    (200, f"{F3}JSON\n{OBJ}\n{F3}", ("None", "None")),
    (200, f"Sure: {OBJ}", ("None", "None")),
    (200, f"{OBJ} Done.", ("None", "None")),
    (200, "{'location':'Northvale','disaster':'flood'}", ("None", "None")),
    (200, '{"location":"Northvale","disaster":"flood",}', ("None", "None")),
    (200, '{"location":"Northvale"', ("None", "None")),
    (200, "", ("None", "None")),
    (500, OBJ, ("None", "None")),
    (None, None, ("None", "None")),
    (200, None, ("None", "None")),
    (200, '{"location":"Northvale"}', ("Northvale", None)),
    (200, "{}", (None, None)),
    (200, "null", (None, None)),
    (200, f"[{OBJ}]", (None, None)),
    (200, '{"Location":"Northvale"}', (None, None)),
    (200, '{"location":["A","B"],"disaster":3}', ('["A","B"]', "3")),
    (200, '{"location":"A","location":"B"}', ("B", None)),
    (200, f"  \n{OBJ}\t ", ("Northvale", "flood")),
    (200, '"None"', (None, None)),
    (200, '{"location": NaN}', ("None", "None")),
]


@pytest.mark.parametrize("status,reply,expected", REPLY_CASES)
def test_reply_rules(status, reply, expected):
    location, disaster, _parsed = parse_reply(status, reply)
    assert (location, disaster) == expected


def test_reply_udf_matches_rules(spark):
    from pyspark.sql import functions as F
    from hazardlens.operators.replies import parse_reply_columns
    df = spark.createDataFrame([(s, r) for s, r, _ in REPLY_CASES], "status_code int, response string")
    got = parse_reply_columns(df).select("location", "disaster").collect()
    assert [(r.location, r.disaster) for r in got] == [e for _s, _r, e in REPLY_CASES]
    assert F is not None


def test_logits_cases(spark):
    rows = [([0.0, 2.0],), ([2.0, 0.0],), ([1.0, 1.0],), ([-1000.0, 1000.0],), (None,), ([1.0],),
            ([1.0, None],), ([1.0, 2.0, 3.0],)]
    df = spark.createDataFrame([("p", None, "v", r[0]) for r in rows],
                               "post_id string, scored_at timestamp, model_version string, logits array<double>")
    got = [(r.prediction, r.confidence) for r in logits_to_prediction(df).collect()]
    assert got == [(1, 0.8808), (0, 0.8808), (0, 0.5), (1, 1.0), (0, 0.0), (0, 0.0), (0, 0.0), (0, 0.0)]
    assert all(not math.isnan(c) for _p, c in got)


def test_half_an_escaped_emoji_is_replaced():
    assert parse_reply(200, '{"location": "Old \\ud83d Town", "disaster": ["\\ud83d"]}') == ("Old � Town", '["�"]', True)
