"""URL filtering: host and path rules first, then logistic regression on hashed character n-grams.

Rules settle what is known.  The classifier carries them over to addresses that no rule covers, as sister sites tend to
share parts of their names.  It learns from a small table of labelled addresses, and runs as a Spark ML pipeline.

A null address, or one without ``://``, has an empty host and path, which no rule fits.  Repeated addresses get the same
verdict, and other columns are ignored.  Without a labelled address, or with one label only, that label (else allow) is
the verdict where no rule fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.common import read


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"),
         UrlRule("allow", "org", "/fr/"))


# Words that mark the names of sites to leave out, and of ordinary ones, for a first table of labelled addresses.
BLOCKED_WORDS = """adult bets betting bingo bonus cams cash casino cheap coupons crack dating erotic escort free
gambling hookup jackpot keygen loans lottery nude payday pharmacy pills poker porn replica roulette sex slots spam
torrent viagra warez win xxx""".split()
ALLOWED_WORDS = """archive art blog books city clinic college cooking daily docs events forum garden health history
journal kids kitchen lab law library local maps museum music news notes nature parks photo press recipes research review
school science society sports stories studio travel university weather wiki""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: up to ``/``, ``?`` or ``#`` in lower case, then up to ``?`` or ``#``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def best_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """(length, rule, verdict) of the longest rule that fits, or null."""
    def fits(rule: UrlRule) -> Column:
        return F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path), F.struct(
            F.lit(len(rule.host + rule.path)).alias("length"), F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict")))

    return F.array_max(F.array(*map(fits, rules)))


def with_ngrams(urls: DataFrame, sizes: tuple[int, ...] = (3, 4, 5)) -> DataFrame:
    """``urls`` with ``grams``, the character n-grams of host and path."""
    whole = F.concat(F.lit("^"), F.col("host"), F.lit(" "), F.col("path"), F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(whole) - n + 1)),
                         lambda i, n=n: F.substring(whole, i, F.lit(n))) for n in sizes]
    return urls.withColumn("grams", F.concat(*grams))


def train(labelled: DataFrame, features: int = 1 << 14) -> Transformer | str:
    """A fitted pipeline that adds ``blocked`` (1.0 or 0.0) to rows with ``host`` and ``path``.

    ``labelled`` has these and ``verdict``.  With fewer than two verdicts to learn from, returns the only one.
    """
    rows = with_ngrams(labelled).withColumn("label", (F.col("verdict") == "block").cast("double"))
    rows = rows.select("grams", "verdict", "label").coalesce(4).cache()
    try:
        seen = sorted(r.verdict for r in rows.select("verdict").distinct().collect())
        if len(seen) < 2:
            return seen[0] if seen else "allow"
        return Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True),
            LogisticRegression(maxIter=25, regParam=0.01, threshold=0.85, predictionCol="blocked"),
        ]).fit(rows)
    finally:
        rows.unpersist()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small table of made addresses (``url``, ``verdict``).

    Both kinds come alone and joined in pairs, in all the same frames of subdomain, ending and path, so that only the names
    differ.  Ordinary sites also have invented names, blends of two words.
    """
    frames = [(sub, end, path) for sub, path in (("", "/en/1"), ("www.", "/de/2.html"), ("blog.", "/fr/3/"), ("m.", "/"))
              for end in ("com", "org", "net")]
    names = {"block": [], "allow": []}
    for verdict, words in (("block", BLOCKED_WORDS), ("allow", ALLOWED_WORDS)):
        for a, b in zip(words, words[7:] + words[:7]):
            names[verdict] += [a, f"{a}-{b}", f"{b}{a}"]
    for step in (3, 5, 11, 13):
        names["allow"] += [a[:3] + b[1:] for a, b in zip(ALLOWED_WORDS, ALLOWED_WORDS[step:] + ALLOWED_WORDS[:step])]
    rows = [(f"https://{sub}{name}.example.{end}{path}", verdict) for verdict, many in names.items()
            for name in many for sub, end, path in frames]
    return spark.range(1).select(F.explode(F.split(F.lit(" ".join(map("|".join, rows))), " ")).alias("row")).select(
        F.split_part("row", F.lit("|"), F.lit(1)).alias("url"), F.split_part("row", F.lit("|"), F.lit(2)).alias("verdict"))


def filter_urls(urls: DataFrame, labelled: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``urls`` (with ``url``) plus ``host``, ``path``, ``rule`` and ``verdict``.

    The classifier learns from ``labelled`` (``url``, ``verdict``), a table small enough for one machine.
    """
    def parsed(df: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return df.withColumn("host", host).withColumn("path", path)

    ruled = parsed(urls).withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    model = train(parsed(labelled))
    if isinstance(model, str):
        guess, scored = F.lit(model), ruled
    else:
        guess, scored = F.when(F.col("blocked") == 1, "block").otherwise("allow"), model.transform(with_ngrams(ruled))
    return scored.select(*urls.columns, "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce(F.col("best.verdict"), guess).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to fetch each page, by the rules or else the classifier."""
    return filter_urls(read(spark, folder, "pages").select("page_id", "url"), labelled_urls(spark)).drop("url")
