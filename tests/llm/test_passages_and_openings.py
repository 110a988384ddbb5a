"""Shared passages, ranked search and the tree of conversation openings against plain Python."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hazardlens.llm import leaks, prefixtree, ranking


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    """Made up for the tests: items of all lengths, and documents that hold parts of them."""
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:30])), (2, " ".join(words[20:50])), (3, "Short, item?"), (4, "one"), (5, None), (6, "?!"),
             (7, " ".join(["again"] * 14)), (10, " ".join(words[:10])), (10, "other rows of 10"), (None, "no id at all")]
    docs = [None, "", "? !", "x " * 7 + " ".join(words[3:13]) + " y", " ".join(words[3:12]), " ".join(words),
            "SHORT item here", "again " * 9, "again " * 300, "One", " ".join(words[25:35] + ["cut"] + words[35:45]),
            " ".join(["filler"] * 40 + words[40:50]), "é" + " ".join(words[:12]), "no id at all"]
    docs = [*enumerate(docs), (5, docs[5]), (None, docs[5])]
    return (spark.createDataFrame(items, "item_id long, text string"),
            spark.createDataFrame([(*r, "en", 1, True) for r in docs],
                                  "doc_id long, text string, row string, n_words long, met boolean"))


def expected_overlap(docs, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    held = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            held[tuple(words[i:i + size])].add(item)
    sizes = {len(w) for w in held}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in held:
                    hit |= set(range(i, i + size))
                    found |= held[tuple(words[i:i + size])]
        named = sorted(str(i) for i in found if i is not None)
        yield doc, len(words), len(hit), len(found), digest(named), bool(hit)


def as_rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_shared_passages(spark, texts, sf0001):
    items, docs = texts
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    plain = lambda df, key: [tuple(r) for r in df.select(key, "text").collect()]
    assert as_rows(leaks.contamination(docs, items), *columns) == Counter(expected_overlap(
        plain(docs, "doc_id"), plain(items, "item_id")))
    assert leaks.contamination(docs.limit(0), items).count() == 0
    assert not leaks.contamination(docs, items.limit(0)).filter("contaminated").count()
    kept = leaks.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 0, 1, 2, 4, 7}
    docs, items = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("documents", "benchmark"))
    assert as_rows(leaks.document_leaks(spark, sf0001), *columns) == Counter(expected_overlap(
        plain(docs, "doc_id"), plain(items, "item_id")))


def expected_ranks(docs, items, k=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    total, df = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(split(text))
    for item, terms in wanted.items():
        found = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            found += [(-score, doc is None, doc or 0)] if score else []
        for rank, (score, missing, doc) in enumerate(sorted(found)[:k], 1):
            yield item, rank, None if missing else doc, -score


@pytest.mark.parametrize("lookups", [4_000_000, 100])
def test_ranked_search(spark, texts, sf0001, monkeypatch, lookups):
    monkeypatch.setattr(ranking, "LOOKUPS", lookups)
    monkeypatch.setattr(ranking, "BLOCK_TERMS", lookups)
    columns = ("item_id", "rank", "doc_id", "score")
    plain = lambda df, key: [tuple(r) for r in df.select(key, "text").collect()]
    items, docs = texts
    assert as_rows(ranking.search(ranking.build_index(docs), items, 3), *columns) == Counter(expected_ranks(
        plain(docs, "doc_id"), plain(items, "item_id"), 3))
    assert not ranking.search(ranking.build_index(docs.limit(0)), items).count()
    assert not ranking.search(ranking.build_index(docs), items.limit(0)).count()
    docs, items = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("documents", "benchmark"))
    assert as_rows(ranking.benchmark_matches(spark, sf0001), *columns) == Counter(expected_ranks(
        plain(docs, "doc_id"), plain(items, "item_id")))


def expected_tree(convs):
    """``convs`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        words = lambda n: len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        yield (min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
               sum(len(n) == len(node) + 1 for n in below), len(leaves), sum((len(members[n]) - 1) * words(n) for n in below),
               digest(sorted(c for c in own if len(convs[c]) == len(node))))


TREE = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


@pytest.mark.parametrize("shard", [200_000, 4])
def test_tree_of_openings(spark, sf0001, monkeypatch, shard):
    monkeypatch.setattr(prefixtree, "SHARD_TURNS", shard)
    # Made-up turns: nulls, repeated rows, shared openings and copies.
    turns = [(c, t, "user" if t % 2 == 0 else None, f"say {min(t, 2)} {c % 3 if t > 1 else ''}")
             for c in range(70_000, 70_030) for t in range(c % 6)]
    turns += [(1, None, "user", "first"), (1, 0, "user", "first"), (1, 0, "user", "first"), (2, 5, None, None), (None, 1, "a", "b"),
              (3, 1, "user", "say 0 "), (1 << 40, 1, "user", "say 0 ")]
    df = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string")
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    expected = expected_tree({c: [t[2:] for t in sorted(own)] for c, own in convs.items()})
    assert as_rows(prefixtree.prefix_tree(prefixtree.paths(df)), *TREE) == Counter(expected)
    assert not prefixtree.prefix_tree(prefixtree.paths(df.limit(0))).count()


def test_conversations_without_turns_belong_to_the_root(spark):
    convs = spark.createDataFrame([(1, []), (2, []), (3, [(b"a", 4)])], "conv_id long, path array<struct<code:binary,words:int>>")
    root, leaf = prefixtree.prefix_tree(convs).orderBy("depth").collect()
    assert tuple(root) == (1, 0, None, 3, 1, 1, 0, digest([1, 2])) and tuple(leaf) == (3, 1, 1, 1, 0, 1, 0, digest([3]))
