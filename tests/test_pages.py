from hazardlens.functions.htmlposts import parse_page


def page(*posts, tail="</main></body></html>"):
    return "<html><body><main>" + "".join(posts) + tail


def post(spans, href=None, classes="post card", extra=""):
    link = f'<a class="permalink" href="{href}">t</a>' if href is not None else ""
    body = "".join(f"<span>{s}</span>" for s in spans)
    return f'<div class="{classes}"><div class="hdr">{link}</div><div class="body">{body}</div>{extra}</div>'


def ids_texts(html):
    out = []
    for c in parse_page(html):
        if c["text"]:
            out.append((c["href"].rsplit("/", 1)[-1] if c["href"] is not None else None, c["text"]))
    return out


def test_stride_strip_and_links():
    html = page(
        post([" a ", "x", "b", "y"], "/@u/post/P1"),
        post(["a", "x", " ", "y", "c"], "/@u/post/P2"),
        post(["a\nb"], "/@u/post/P3?x=1"),
        post(["a"], "/@u/post/P4/"),
        post(["", "x"], "/@u/post/P5"),
        post([], "/@u/post/P6"),
        post(["a"], None),
    )
    assert ids_texts(html) == [("P1", "a b"), ("P2", "a c"), ("P3?x=1", "a\nb"), ("", "a"), (None, "a")]
    assert len(parse_page(html)) == 7


def test_nested_spans_entities_br_and_scripts():
    nested = ('<div class="x1 card z post"><a class="permalink" href="/@u/post/N1">t</a><div class="body">'
              '<span class="l"><span>Flood &amp; storm</span></span><span class="l"><span>line<br>two</span></span>'
              '<script>var s="<span>no</span>";</script></div>'
              '<a class="permalink" href="/@u/post/OLD">old</a></div>')
    assert ids_texts(page(nested)) == [("N1", "Flood & storm line\ntwo")]


def test_cut_off_pages_and_pages_without_posts():
    cut = page(post(["kept text"], "/@u/post/C1"), tail='<div class="post card"><span cla')
    assert ids_texts(cut)[0] == ("C1", "kept text")
    assert parse_page("<html><body><p>nothing</p></body></html>") == []
    assert parse_page("") == [] and parse_page(None) == []


def test_ingest_writes_days_and_keeps_other_days(spark, scratch):
    import datetime as dt
    from hazardlens.plans.crawl import ingest_pages, write_daily_snapshot
    day1 = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    day2 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    schema = "page_id long, url string, fetched_at timestamp, status int, html string"
    first = spark.createDataFrame([
        (1, "u", day1, 200, page(post(["one"], "/@a/post/A1"))),
        (2, "u", day2, 200, page(post(["two"], "/@a/post/A2"))),
        (3, "u", day2, 503, None),
        (4, "u", day2, 200, ""),
    ], schema)
    write_daily_snapshot(ingest_pages(first), scratch)
    again = spark.createDataFrame([(5, "u", day2, 200, page(post(["three"], "/@a/post/A3")))], schema)
    write_daily_snapshot(ingest_pages(again), scratch)
    rows = sorted((str(r.ingest_date), r.id) for r in spark.read.parquet(scratch).collect())
    assert rows == [("2026-03-01", "A1"), ("2026-03-02", "A3")]
