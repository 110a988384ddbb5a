"""Pluggable classifier and extractor stages of the detection cascade.

A classifier adds ``prediction`` (0/1) and ``confidence`` to a DataFrame of
texts; an extractor adds ``DISASTER`` and ``LOCATION`` to the positives.  The
lexicon and dictionary stand-ins are pure column expressions; model-backed
stages (a transformer classifier, a language-model extractor) live in
``classify`` and ``replies`` and run as Arrow-batched Python stages.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import word_tokens
from hazardlens.operators.gazetteer import Gazetteer
from hazardlens.operators.lexicon import Lexicon

NONE_TEXT = "None"  # the extractor's spelling for "nothing found"


class Classifier(Protocol):
    def classify(self, df: DataFrame, text_col: str = "text") -> DataFrame: ...


class Extractor(Protocol):
    def extract(self, df: DataFrame, text_col: str = "text") -> DataFrame: ...


class LexiconClassifier:
    """Weighted-lexicon scorer: logits [0, z], class and winner's probability."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon

    def classify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        return self.lexicon.score(df, text_col)


class DictionaryExtractor:
    """Disaster type from the lexicon, place from the gazetteer.

    DISASTER is the hazard of the earliest hazard term in the text and
    LOCATION the stored name of the earliest, longest gazetteer match; both
    are the string ``None`` when nothing matches.
    """

    def __init__(self, lexicon: Lexicon, gazetteer: Gazetteer):
        self.lexicon = lexicon
        self.gazetteer = gazetteer

    def extract(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        toks = word_tokens(F.col(text_col))
        return (df.withColumn("DISASTER", F.coalesce(self.lexicon.first_hazard(toks), F.lit(NONE_TEXT)))
                .withColumn("LOCATION", F.coalesce(self.gazetteer.first_place(text_col), F.lit(NONE_TEXT))))
