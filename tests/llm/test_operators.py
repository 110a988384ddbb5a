"""The training-data operators against plain Python on small tables, odd rows included."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlens.llm import chat, credentials, lm, mixing, neardup, packing, quality, tokencount, urls, vectors
from hazardlens.llm.subwords import Subwords, tokenizer_text, whole_tokens
from hazardlens.llm.wordhash import shingle_set
from hazardlens.session import checkpoint_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up for the tests: nulls in every column, empty, blank, repeated and long texts, and near copies."""
    base = " ".join(["the", "of", "and", *(f"word{i}" for i in range(3, 60))])
    texts = [None, "", " \n\t", "one", "one", base, base, base + " more", base.replace("word30", "other"),
             "same line here\n" * 8, "x y z a b " * 3000, "password = abcdefghijklmnop1 and more"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, base, None, None, None), rows[5]], DOCS).cache()


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_quality_statistics(spark, odd_docs):
    for r in rows_of(odd_docs.select("text", quality.statistics(F.col("text")).alias("s"))):
        text, found = r["text"] or "", r["s"]
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (found.n_words, found.word_chars, found.n_dup_lines, found.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns and {5, 7, 8} <= {r.doc_id for r in kept.collect()}


def test_stop_words_only_judge_languages_that_have_a_list(spark):
    """The texts are made up for the test."""
    russian = " ".join(f"{w}{x}" for w in ("слово", "дом") for x in "абвгдежзиклмноп")
    listing = " ".join(f"item{chr(97 + i)}" for i in range(26))
    rows = [(1, russian, "ru"), (2, russian, None), (3, listing, "en"), (4, listing, "pl"), (5, listing, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [1, 2, 4]
    assert sorted(r.doc_id for r in quality.keep_good(docs.drop("lang")).collect()) == [1, 2]


def test_families_within_a_band_are_compared_in_one_task(spark):
    """Four near copies in two families, an unrelated text, and a second band with nothing alike; made up for the test."""
    rng = np.random.default_rng(7)
    first = np.sort(rng.integers(0, 1 << 63, 400).astype(np.uint64) * np.uint64(2))
    sets = [first, first[5:], first[:-5], first[3:], *(np.sort(rng.integers(0, 1 << 63, 400).astype(np.uint64)) for _ in range(2))]
    nodes = spark.createDataFrame([(i, bytearray(neardup.sketch(s).tobytes())) for i, s in enumerate(sets)],
                                  "node long, registers binary")
    left = spark.createDataFrame([(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2), (4, 1, 4), (4, 2, 4), (5, 2, 5)],
                                 "node long, band long, family long")
    links = [(r.id_a, r.id_b) for r in neardup._compared(left, nodes, 7, 80).collect()]
    assert len(links) == 1 and links[0][0] in (0, 1) and links[0][1] in (2, 3)


def test_near_duplicates_against_all_pairs(spark, odd_docs, sf0001):
    docs = odd_docs.unionByName(spark.read.parquet(os.path.join(sf0001, "documents.parquet")).withColumn(
        "doc_id", F.col("doc_id") + 100))
    sets = [(r.doc_id, shingle_set(r.text, 2)) for r in docs.collect()]
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            common = len(np.intersect1d(a, b, assume_unique=True))
            if common and 100 * common >= 80 * (len(a) + len(b) - common) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected, found = defaultdict(list), defaultdict(list)
    for (doc, s), g in zip(sets, group, strict=True):
        if len(s):
            expected[g].append(str(doc))
    for r in neardup.components(docs, words=2).collect():
        if r.n:
            found[r.component].append(str(r.doc_id))
        else:
            assert r.component is None
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))
    kept = neardup.drop_near_duplicates(docs, words=2)
    assert kept.count() == len(expected) + sum(not len(s) for _, s in sets)


def test_large_families_are_split_without_losing_links(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(neardup, "PART", 40)
    groups = {r.component for r in neardup.components(odd_docs, words=2).filter("text_key is not null and n = 59").collect()}
    assert len(groups) == 1


def test_near_copies_meet_among_texts_with_a_common_phrase(spark, monkeypatch):
    # Made-up texts: all share 30 words, and each has 35 of its own; a near copy differs in 5 of these.
    monkeypatch.setattr(neardup, "BAND", 2)
    phrase = [f"common{i}" for i in range(30)]
    own = [[f"own{n}x{i}" for i in range(35)] for n in range(400)]
    texts = [(n, " ".join(phrase + w)) for n, w in enumerate(own)]
    texts += [(1000 + n, " ".join(phrase + w[5:] + [f"new{n}x{i}" for i in range(5)])) for n, w in enumerate(own[:100])]
    found = {r.doc_id: r.component for r in neardup.components(
        spark.createDataFrame(texts, "doc_id long, text string"), words=1).collect()}
    assert all(found[n] == found[1000 + n] for n in range(100)) and len(set(found.values())) == 400


def test_chats_read_back(spark):
    # Made-up turns, some with forged markers.
    turns = [(1, 0, "user", "<|start|>"), (1, 1, "assistant", "a</s>"), (1, 1, "assistant", "<\\|end|>"), (1, 2, None, None),
             (None, None, "assistant", "[INST]\n"), (2, 5, "user", ""), (2, 5, "user", "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in rows_of(chat.chat_digest(df))}
    expected = defaultdict(list)
    for conv, turn, role, text in turns:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv, own in expected.items():
        own.sort()
        learned = "".join(t for _, r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for _, r, t in own))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), digest(learned))


def test_weak_secrets_need_their_complement(spark):
    # Made-up credentials.
    key, access = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3f", "AKIA" + "Q7" * 8
    texts = [f"see {key} here", f"id {access} key {key} end", f"{access} {'x ' * 200}{key}", None, "token: short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = [[credentials.PARTS[s.kind].kind for s in r[0]] for r in
             df.orderBy("doc_id").select(credentials.find_secrets(F.col("text"))).collect()]
    assert kinds == [[], ["access", "key"], ["access"], [], []]
    clean = [r.text for r in credentials.redact(df).orderBy("doc_id").collect()]
    assert clean[1] == "id [secret] key [secret] end" and clean[0] == texts[0] and clean[3] is None


def test_url_rules_and_classifier(spark):
    urls_in = ["http://A.Example.NET/en/1", "https://x.example.com/de/?q", "http://net", "nothing", None,
               "https://casino-poker.example.com/en/5", "https://museum-history.example.com/en/5"]
    df = spark.createDataFrame(list(enumerate(urls_in)), "page_id long, url string")
    got = {r["page_id"]: r for r in rows_of(urls.filter_urls(df, urls.labelled_urls(spark)))}
    assert [got[i]["rule"] for i in range(5)] == ["example.net/en/", "example.com/de/", None, None, None]
    assert (got[0]["host"], got[0]["path"], got[3]["host"]) == ("a.example.net", "/en/1", "")
    assert (got[5]["verdict"], got[6]["verdict"]) == ("block", "allow")


def test_mix_meets_its_targets(spark, odd_docs, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = mixing.sized(docs, ["doc_id"]).cache()
    planned = mixing.plan_mix(rows, rows.drop("row")).withColumn("taken", F.size("shards") * F.col("size"))
    for r in planned.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.02 * r.source_size and r.target <= 2 * r.source_size
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_splitting_tree_deals_every_block_once():
    quotas, shards = [100, 7, 0, 33], 9
    whole = list(mixing.deal(quotas, range(shards), shards, 3))
    assert sorted((s, i) for _, s, i in whole) == [(s, i) for s, n in enumerate(quotas) for i in range(n)]
    assert sorted(x for k in range(shards) for x in mixing.deal(quotas, range(k, k + 1), shards, 3)) == sorted(whole)
    assert max(Counter(k for k, _, _ in whole).values()) <= -(-sum(quotas) // shards)


def test_packing_is_gapless_and_tight(spark, odd_docs):
    placed = packing.pack_documents(odd_docs).collect()
    assert len({(r.sequence_id, r.offset) for r in placed}) == len(placed)
    by = defaultdict(list)
    for r in placed:
        by[r.sequence_id].append((r.offset, r.length))
    for own in by.values():
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= packing.SEQUENCE and own[0][0] == 0
    assert len(by) <= -(-sum(r.length for r in placed) // packing.SEQUENCE) + 1


def test_tokens_equal_the_library(spark, odd_docs):
    from tokenizers import Tokenizer
    parts = [" ", "  ", "\n", "\x1c", "\x85", "　", "The", "café", "'s", "9", "!", "<|endoftext|>", "é", "日本", "Σ"]
    texts = ["".join(np.random.default_rng(i).choice(parts, i % 9)) for i in range(600)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        definition = tokenizer_text(name)
        library, own = Tokenizer.from_str(definition), Subwords(definition, whole_tokens(definition))
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
            assert name.startswith("word") or own.count(text) == len(ids)
    counted = tokencount.count_tokens(odd_docs.select("doc_id", "text"), tokenizer_text("byte_bpe_50k.json"))
    assert counted.count() == odd_docs.count()


def test_scores_against_counts(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    found = {r.doc_id: r for r in lm.document_scores(spark, sf0001).collect()}
    words = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in docs.collect()}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, own in words.items() if not held(i) for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert found[i].base_score == pytest.approx(base) and found[i].n_known == sum(counts[w] > 0 for w in own)
        assert (found[i].held_out, found[i].n_tokens, found[i].train_tokens) == (held(i), len(own), total)
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_scores_know_which_word_follows_which(spark):
    # Made-up words: each first word has a second word of its own, and all words are equally frequent.
    texts = [(i, f"first{i} second{i}", False) for i in range(40) for _ in range(5)]
    texts += [(100 + i, f"first{i} second{i}", True) for i in range(40)]
    texts += [(200 + i, f"first{i} second{(i + k) % 40}", True) for i in range(40) for k in range(1, 40)]
    scored = lm.score(spark.createDataFrame(texts, "doc_id long, text string, held_out boolean"))
    best = {r.doc_id: r.best for r in scored.groupBy("doc_id").agg(F.max("score").alias("best")).collect()}
    assert all(best[100 + i] > best[200 + i] + 1 for i in range(40))


def test_scoring_writes_less_than_the_texts(spark):
    # Made-up words; most pairs occur once, as in real text.
    draw = np.random.default_rng(0)
    texts = [" ".join(f"word{i}" for i in draw.zipf(1.3, 400) % 20_000) for _ in range(1000)]
    written = lambda: {p: p.stat().st_size for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet")}
    before = written()
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts)]
    assert lm.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).count() == len(texts)
    assert 0 < sum(size for p, size in written().items() if p not in before) < sum(map(len, texts))


def test_vector_search_recall(spark, sf0001):
    table = spark.read.parquet(os.path.join(sf0001, "embeddings.parquet")).select("vec_id", "embedding")
    bad = spark.createDataFrame([(-1, None), (-2, [0.0] * 64), (-3, [float("nan")] * 64)], table.schema)
    found = defaultdict(set)
    for r in vectors.neighbours(table.unionByName(bad), F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    rows = table.orderBy("vec_id").collect()
    ids, v = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        near = v @ v[i]
        near[i] = -np.inf
        hits += len(found[ids[i]] & set(ids[np.lexsort((ids, -near))[:20]]))
    assert set(found) == set(ids[ids % 20 == 0]) and hits >= 0.9 * 20 * len(found)


def test_a_repeated_query_is_answered_once(spark):
    # Made-up vectors; the one that asks comes twice.
    rows = [(i, [1.0, float(i)]) for i in range(1, 31)] + [(20, [1.0, 20.0])]
    found = vectors.neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 20).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [i for i in range(30, 9, -1) if i != 20]


def test_search_beats_best_fit():
    # Best fit needs three sequences of 10 for these lengths, where two do: 5 + 3 + 2 and 4 + 3 + 3.
    lengths = [5, 4, 3, 3, 3, 2]
    first = packing.best_fit(lengths, list(range(6)), [], 10)
    best = packing.evolve(lengths, [], 10, seed=1)
    assert len(first) == 3 and len(best) == 2
    assert sorted(i for b in best for i in b) == list(range(6)) and all(sum(lengths[i] for i in b) <= 10 for b in best)


def test_probabilities_of_all_words_add_up(spark):
    # Made-up words.  After "a", the known words, the end and one unseen word share all probability.
    texts = [(i, t, False) for i, t in enumerate(["a b", "a b", "a c", "a b c", "c a", "b", "b b a"])]
    words = ["b", "c", "a", "unseen"]
    asked = [(100 + i, f"a {w}", True) for i, w in enumerate(words)] + [(200, "a", True), (300, "", True)]
    asked += [(400 + i, w, True) for i, w in enumerate(words)]
    scores = {r.doc_id: r.score for r in lm.score(spark.createDataFrame(texts + asked, "doc_id long, text string, held_out boolean")).collect()}
    start = scores[200]
    assert all(s < 0 for s in scores.values()) and scores[100] > scores[103] and start < 0
    assert 0 < sum(10 ** scores[400 + i] for i in range(4)) + 10 ** scores[300] <= 1


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert quality.keep_good(none).count() == neardup.drop_near_duplicates(none).count() == 0
    assert credentials.redact(none).count() == packing.pack_documents(none).count() == 0
    scored = lm.score(none.select("doc_id", "text", F.lit(False).alias("held_out")))
    assert scored.count() == 0
