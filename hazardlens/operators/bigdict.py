"""Classifier and extractor for lexicons and gazetteers too large to inline in a plan.

They give the same rows as their inlined forms.  Texts are split into words,
which meet the dictionary in joins; what matched is reduced to one row per
text before it returns to it.  Place names are looked up in two steps: a word
must first begin some name, and only then is the run of words built that the
name needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import bind, word_tokens
from hazardlens.operators.gazetteer import name_index
from hazardlens.operators.lexicon import score_by_join

ROW = "_row"
NONE_TEXT = "None"


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with a number for each row, stored so that every later use sees the same numbers."""
    return df.withColumn(ROW, F.monotonically_increasing_id()).checkpoint()


class JoinedClassifier:
    """The weighted-lexicon scorer, with the lexicon as a table."""

    def __init__(self, hazard_terms: DataFrame):
        self.terms = hazard_terms.filter("term is not null and weight is not null").select("term", "weight")

    def classify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return score_by_join(_numbered(df), self.terms, [ROW], text_col).drop(ROW)


class JoinedExtractor:
    """Earliest hazard term and earliest, longest place name, with both dictionaries as tables."""

    def __init__(self, hazard_terms: DataFrame, place_names: DataFrame, found: str = "first_name"):
        self.hazards = (hazard_terms.filter("term is not null and weight is not null and hazard is not null")
                        .select("term", "hazard"))
        self.places = name_index(place_names).select("key", "ntok", F.col(found).alias("found_place")).checkpoint()
        self.longest = self.places.agg(F.max("ntok")).first()[0] or 1

    def extract(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        rows = _numbered(df)
        runs = bind(word_tokens(F.col(text_col)), lambda ts: F.transform(
            ts, lambda _, i: F.slice(ts, i + 1, self.longest)))
        words = rows.select(ROW, F.posexplode(runs).alias("pos", "run")).withColumn("term", F.get("run", F.lit(0)))
        hazard = (words.join(self.hazards, "term").groupBy(ROW)
                  .agg(F.min(F.struct("pos", "hazard")).alias("found")).select(ROW, F.col("found.hazard").alias("DISASTER")))
        starts = (self.places.select(F.substring_index("key", " ", 1).alias("term"), "ntok").groupBy("term")
                  .agg(F.collect_set("ntok").alias("lengths")))
        named = (words.join(starts, "term").select(ROW, "pos", "run", F.explode("lengths").alias("ntok"))
                 .filter("ntok <= size(run)")
                 .select(ROW, "pos", F.array_join(F.slice("run", F.lit(1), F.col("ntok")), " ").alias("key"))
                 .join(self.places, "key").groupBy(ROW)
                 .agg(F.min(F.struct("pos", -F.col("ntok"), "found_place")).alias("found"))
                 .select(ROW, F.col("found.found_place").alias("LOCATION")))
        return (rows.join(hazard, ROW, "left").join(named, ROW, "left").drop(ROW)
                .fillna(NONE_TEXT, ["DISASTER", "LOCATION"]))
