"""Jobs leave behind what they promise to write."""

import json

from hazardlens import queries


def _bag(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_a_day_is_published_record_by_record(spark, odd, scratch):
    records = queries.publish_day(spark, odd, root=scratch).collect()
    sent = [json.loads(bytes(r.value)) for r in spark.read.parquet(f"{scratch}/topic").collect()]
    assert sorted(map(str, sent)) == sorted(str({"id": r.id, "text": r.text}) for r in records) and sent


def test_bad_files_and_messages_are_set_apart(spark, odd, scratch):
    checks = queries.validate_snapshot_files(spark, odd, scratch).collect()
    listed = {r.path for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert listed == {r.path for r in checks if r.truncated or not r.header_ok}
    bad = queries.quarantine_bad_messages(spark, odd, scratch)
    assert _bag(spark.read.parquet(f"{scratch}/messages")) == _bag(bad)


def test_snapshot_is_written_by_day(spark, odd, scratch):
    posts = queries.ingest_pages(spark, odd, scratch)
    first = posts.first().ingest_date
    one = spark.read.parquet(f"{scratch}/snapshot/ingest_date={first}")
    assert one.count() == posts.filter(posts.ingest_date == first).count() > 0
