import csv
import io

from hypothesis import  strategies as st


def write_csv(rows, bom=False):
    buf = io.StringIO(newline="")
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(["id", "text"])
    for r in rows:
        w.writerow(r)
    return ("\ufeff" if bom else "") + buf.getvalue()


field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\\é😀\xa0​')), max_size=12)


def test_validation_columns(spark):
    import datetime as dt
    from hazardlens.plans.publish import quarantine_list, validate_snapshot_files
    files = spark.createDataFrame([
        ("crawls/c1/flood/posts_2026-03-01.csv", dt.date(2026, 3, 1), write_csv([("A", "x"), ("A", "y"), ("", "z")])),
        ("crawls/c1/flood/posts_2026-03-02.csv", dt.date(2026, 3, 3), 'id,text\r\nB,"cut'),
    ], "path string, crawled_on date, content string")
    got = {r.path: r for r in validate_snapshot_files(files).collect()}
    a = got["crawls/c1/flood/posts_2026-03-01.csv"]
    assert (a.records, a.empty_ids, a.repeated_ids, a.truncated, a.date_ok) == (3, 1, 1, False, True)
    b = got["crawls/c1/flood/posts_2026-03-02.csv"]
    assert (b.records, b.truncated, b.date_ok) == (1, True, False)
    assert [r.path for r in quarantine_list(validate_snapshot_files(files)).collect()] == [b.path]
