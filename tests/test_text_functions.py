from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from hazardlens.functions.text import is_blank, strip_ws, utc_date, utc_hour, word_tokens
from tests.brute import tokens

WS = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\xa0", " ", "　", " "]
NOT_WS = ["​", "a", "é", "😀", "\\", ","]

texts = st.lists(st.sampled_from(WS + NOT_WS), max_size=12).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_strip_and_blank_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(strip_ws(F.col("t")).alias("s"), is_blank(F.col("t")).alias("b")).collect()
    assert [r.s for r in got] == [v.strip() for v in values]
    assert [r.b for r in got] == [v.strip() == "" for v in values]


def test_word_tokens_match_python(spark):
    values = ["Flood in Zánranheim!!", "  ", "", "a_b-c 12", "ÉCLAIR storm,storm", "地震 quake"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.w for r in df.select(word_tokens(F.col("t")).alias("w")).collect()]
    assert got == [tokens(v) for v in values]


def test_utc_day_and_hour_ignore_session_zone(spark):
    import datetime as dt
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(
            utc_date(F.col("ts")).alias("d"), F.unix_micros(utc_hour(F.col("ts"))).alias("h")).first()
        assert row.d == dt.date(2026, 3, 1)
        assert row.h == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
