from pyspark.sql import functions as F

from hazardlens.sources.messages import decode_messages, encode_messages, kept_posts, quarantine_messages

# Invented payloads covering every decoding rule.
CASES = [
    (b'{"id":"a","text":"\xc3\xa9"}', "ok", "a", "é"),
    (b'{"id":"a","text":"x","extra":1}', "ok", "a", "x"),
    (b'{"id":1,"text":"x"}', "ok", "1", "x"),
    (b'{"text":"x"}', "ok", None, "x"),
    (b'{"id":"a","text":" "}', "ok", "a", " "),
    (b"{'id':'a','text':'x'}", "ok", "a", "x"),
    (b'{"id":"a","text":""}', "empty_text", "a", None),
    (b'{"id":"a"}', "no_text", "a", None),
    (b'{"id":"a","text":null}', "no_text", "a", None),
    (b"oops", "malformed", None, None),
    (b'{"id":"a","text":"x"', "malformed", None, None),
    (b'{"id":"a","text":"a\nb"}', "malformed", None, None),
    (b'[{"id":"a","text":"x"}]', "malformed", None, None),
    (b"null", "malformed", None, None),
    (b'{"id":"a","text":"x"} and more', "malformed", None, None),
    (b'{"id":"a","text":"x"}{"id":"b","text":"y"}', "malformed", None, None),
    (b'{"id":"a","text":"x"},{"id":"b","text":"y"}', "malformed", None, None),
    (b'{"id":1.50,"text":"x"}', "ok", "1.50", "x"),
    (b'{"id":"1.50","text":"x"}', "ok", "1.50", "x"),
    (b"", "malformed", None, None),
    (b"\xff\xfe{}", "malformed", None, None),
    (None, "null_value", None, None),
]


def _messages(spark):
    rows = [("t", 0, i, v) for i, (v, *_rest) in enumerate(CASES)]
    return (spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
            .withColumn("timestamp", F.current_timestamp()))


def test_decode_status_and_fields(spark):
    got = decode_messages(_messages(spark)).orderBy("offset").collect()
    for row, (_v, status, id_, text) in zip(got, CASES):
        assert row.decode_status == status, (row, status)
        if status == "ok":
            assert (row.id, row.text) == (id_, text)


def test_quarantine_reasons_and_kept_rows(spark):
    msgs = _messages(spark)
    bad = {r.offset: (r.reason, r.id) for r in quarantine_messages(msgs).collect()}
    kept = {r.offset for r in kept_posts(msgs).collect()}
    for i, (_v, status, id_, _t) in enumerate(CASES):
        if status == "ok":
            assert i in kept and i not in bad
        else:
            assert i not in kept and bad[i][0] == status
            if status in ("empty_text", "no_text"):
                assert bad[i][1] == id_


def test_encode_round_trip(spark):
    # Invented awkward texts: quotes, newlines, commas, emoji, NULLs.
    rows = [("a", 'say "hi"\nthen, go 😀\\'), (None, "x"), ("b", None), ("c", "  ")]
    df = spark.createDataFrame(rows, "id string, text string")
    enc = encode_messages(df).select("value")
    back = decode_messages(enc).select("id", "text").collect()
    assert [(r.id, r.text) for r in back] == rows
    import json
    raw = [json.loads(bytes(r.value).decode("utf-8")) for r in enc.collect()]
    assert all(set(o) == {"id", "text"} for o in raw)
    assert "😀" in bytes(enc.first().value).decode("utf-8")
