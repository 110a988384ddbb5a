"""Near-copy posts: exact Jaccard similarity join on word 3-gram sets, and clustering.

Candidate pairs come from prefix filtering: order every post's shingles by a
global order (rarest first, ties by the shingle), keep the first
``n - ceil(t*n) + 1`` of them; two sets with Jaccard >= t must share a prefix
shingle.  Pairs meeting on a prefix shingle and passing the size filter are
then verified exactly, so no true pair is lost and no candidate cap is
needed.  Prefixes hold the rarest shingles, which keeps the per-shingle
groups of the self-join small.  Posts with equal sets are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import word_tokens


def shingle_sets(posts: DataFrame, k: int = 3) -> DataFrame:
    """(id, sh, n): 64-bit hashes of the distinct runs of ``k`` consecutive tokens of each text, posts with >= k tokens."""
    toks = word_tokens(F.col("text"))
    grams = F.transform(F.slice(F.col("_t"), 1, F.greatest(F.lit(0), F.size("_t") - (k - 1))),
                        lambda _x, i: F.xxhash64(F.array_join(F.slice(F.col("_t"), i + 1, k), " ")))
    return (posts.select("id", toks.alias("_t"))
            .filter(F.size("_t") >= k)
            .select("id", F.array_distinct(grams).alias("sh"))
            .withColumn("n", F.size("sh")))


def distinct_sets(posts: DataFrame, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """The different shingle sets of the posts as (set, sh, n, first_id), and each post's as (id, set)."""
    posts = shingle_sets(posts, k).withColumn("key", F.sha2(F.array_join(F.col("sh").cast("array<string>"), ","), 256)).checkpoint()
    sets = (posts.groupBy("key").agg(F.first("sh").alias("sh"), F.first("n").alias("n"), F.min("id").alias("first_id"))
            .withColumn("set", F.monotonically_increasing_id()).checkpoint())
    return sets.drop("key"), posts.select("id", "key").join(sets.select("key", "set"), "key").select("id", "set")


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(set_a, set_b, jaccard): pairs of different sets with Jaccard similarity >= ``threshold``, set_a < set_b."""
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    exploded = sets.select("set", "n", F.explode("sh").alias("s"))
    freq = exploded.groupBy("s").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "s")
    # prefix length n - ceil(t*n) + 1, in integers
    prefix_len = F.col("n") - F.floor((F.col("n") * num + (den - 1)) / den) + 1
    prefixes = (ranked.groupBy("set", "n").agg(F.array_sort(F.collect_list(F.struct("df", "s"))).alias("ord"))
                .select("set", "n", F.explode(F.slice("ord", 1, prefix_len.cast("int"))).alias("p"))
                .filter("p.df > 1").select("set", "n", F.col("p.s").alias("s"))).checkpoint()
    a = prefixes.select(F.col("s"), F.col("set").alias("set_a"), F.col("n").alias("n_a"))
    b = prefixes.select(F.col("s"), F.col("set").alias("set_b"), F.col("n").alias("n_b"))
    size_ok = ((F.col("n_a") * num <= F.col("n_b") * den) & (F.col("n_b") * num <= F.col("n_a") * den))
    cands = (a.join(b, "s").filter((F.col("set_a") < F.col("set_b")) & size_ok)
             .select("set_a", "set_b").distinct())
    sa = sets.select(F.col("set").alias("set_a"), F.col("sh").alias("sh_a"), F.col("n").alias("n_a"))
    sb = sets.select(F.col("set").alias("set_b"), F.col("sh").alias("sh_b"), F.col("n").alias("n_b"))
    scored = (cands.join(sa, "set_a").join(sb, "set_b")
              .withColumn("inter", F.size(F.array_intersect("sh_a", "sh_b")))
              .withColumn("union", F.col("n_a") + F.col("n_b") - F.col("inter")))
    return (scored.filter(F.col("inter") * den >= F.col("union") * num)
            .select("set_a", "set_b", (F.col("inter") / F.col("union")).cast("double").alias("jaccard")))


def near_duplicate_pairs(posts: DataFrame, threshold: float = 0.8, k: int = 3) -> DataFrame:
    """Pairs id_a < id_b whose shingle sets have Jaccard similarity >= ``threshold``."""
    sets, members = distinct_sets(posts, k)
    same = sets.select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.lit(1.0).alias("jaccard"))
    pairs = (similar_sets(sets, threshold).unionByName(same)
             .join(members.select(F.col("set").alias("set_a"), F.col("id").alias("a")), "set_a")
             .join(members.select(F.col("set").alias("set_b"), F.col("id").alias("b")), "set_b"))
    return (pairs.filter("set_a <> set_b or a < b")
            .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "jaccard"))


def near_duplicate_links(posts: DataFrame, threshold: float = 0.8, k: int = 3) -> DataFrame:
    """Links (id_a, id_b) that connect the same posts as :func:`near_duplicate_pairs`, without all pairs of equal posts.

    Each post is linked to the first with its shingle set, and the first posts of similar sets to each other.
    """
    sets, members = distinct_sets(posts, k)
    first = sets.select("set", "first_id")
    equal = members.join(first, "set").select(F.col("first_id").alias("id_a"), F.col("id").alias("id_b")).filter("id_a <> id_b")
    similar = (similar_sets(sets, threshold).join(first.toDF("set_a", "id_a"), "set_a").join(first.toDF("set_b", "id_b"), "set_b")
               .select("id_a", "id_b"))
    return equal.unionByName(similar)


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b") -> DataFrame:
    """(id, cluster_id, size): each node labelled with the smallest id of its component, and the component's size."""
    labels = component_labels(edges, src, dst)
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "size")


def _stars(links: pd.DataFrame) -> pd.DataFrame:
    """Links (u, v) from each node to the smallest one that the given links connect it with."""
    nodes, codes = np.unique(np.concatenate([links["u"], links["v"]]), return_inverse=True)
    a, b = np.split(codes, 2)
    own = root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        # Of two trees that a link connects, the one with the larger root moves below the smallest such neighbour.
        hooked = root.copy()
        np.minimum.at(hooked, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (hooked[hooked] != hooked).any():
            hooked = hooked[hooked]
        root = hooked
    return pd.DataFrame({"u": nodes[root != own], "v": nodes[root[root != own]]})


def component_labels(edges: DataFrame, src: str = "id_a", dst: str = "id_b",
                     rows_per_task: int = 250_000) -> DataFrame:
    """(id, cluster_id): each node labelled with the smallest id of its component.

    Each task first reduces its own links to one per node.  Links that fit in one task are done then; others go on in
    rounds.  Every round points the neighbours of a node at the smallest of them, larger and smaller ones in turn, until all
    point at their component's smallest node.  Distances shrink by a constant factor a round, so long chains take few
    rounds.  Minima are aggregated before the join, so a node with very many neighbours doesn't land in one task.  The
    number of tasks follows the number of edges, whatever the session's shuffle partitions.
    """
    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= rows_per_task:
                yield _stars(pd.concat(held))
                held, size = [], 0
        if size:
            yield _stars(pd.concat(held))

    links = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).filter("u <> v").checkpoint()
    tasks = 1 + links.count() // rows_per_task
    links = links.coalesce(tasks).mapInPandas(reduced, links.schema)
    if tasks > 1:
        links = _joined_stars(links.distinct().checkpoint(), tasks)
    # Every node with its label, the smallest ones included.
    ends = F.array(F.struct(F.col("u").alias("id"), F.col("v").alias("cluster_id")),
                   F.struct(F.col("v").alias("id"), F.col("v").alias("cluster_id")))
    return links.select(F.inline(ends)).distinct()


def _joined_stars(links: DataFrame, tasks: int) -> DataFrame:
    """Distinct links (u, v), u > v, changed until each node has one, to the smallest node of its component."""
    def mark(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    seen = mark(links)
    while seen[0]:
        # Larger neighbours of each node move to the smallest neighbour, the node itself included.
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).coalesce(tasks)
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        large = (both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .coalesce(tasks).distinct().coalesce(tasks))
        # Then each node and its smaller neighbours do.
        least = large.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        small = (large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        links = small.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
        now = mark(links)
        if now == seen:
            break
        seen = now
    return links
