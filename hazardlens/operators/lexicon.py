"""Weighted disaster lexicon: the stand-in classifier and the hazard-type lookup.

The lexicon is a small dimension table (one word per row).  It is loaded once
on the driver behind a row-count check and shipped to tasks as a constant map,
so scoring a post is a handful of codegen'd array expressions with no shuffle
and no Python.  Above the bound, scoring falls back to a join of exploded
tokens against the lexicon followed by a per-message aggregation.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import bind, is_blank, round_half_up, word_tokens

# Largest lexicon shipped inside the plan as a constant map.
MAX_INLINE_TERMS = 100_000


class ModelLoadError(RuntimeError):
    """The classifier could not be loaded; the job must fail."""


class TooLargeToInline(ModelLoadError):
    """The dictionary has more entries than a plan should carry; joins take over."""


def constant_map(mapping: dict, value_type: str) -> Column:
    """A map literal that Catalyst folds once at planning time."""
    return F.from_json(F.lit(json.dumps(mapping, ensure_ascii=False)), f"map<string,{value_type}>")


def sigmoid_abs_confidence(z: Column) -> Column:
    """Probability of the winning class for logit gap ``z``: 1/(1+e^-|z|), 4 decimals."""
    return round_half_up(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z))), 4)


@dataclass
class Lexicon:
    weights: dict[str, float]
    hazards: dict[str, str]

    @classmethod
    def from_table(cls, hazard_terms: DataFrame, max_terms: int = MAX_INLINE_TERMS) -> "Lexicon":
        rows = (hazard_terms.filter(F.col("term").isNotNull() & F.col("weight").isNotNull())
                .select("term", "hazard", "weight").limit(max_terms + 1).collect())
        if not rows:
            raise ModelLoadError("the hazard lexicon is empty or unreadable")
        if len(rows) > max_terms:
            raise TooLargeToInline(f"lexicon larger than {max_terms} terms")
        return cls(weights={r.term: float(r.weight) for r in rows},
                   hazards={r.term: r.hazard for r in rows if r.hazard is not None})

    def weight_map(self) -> Column:
        return constant_map(self.weights, "double")

    def hazard_map(self) -> Column:
        return constant_map(self.hazards, "string")

    # -- expressions -------------------------------------------------------
    def logit(self, tokens: Column) -> Column:
        """z = -1 + the weight of every token occurrence that is a term."""
        weights = self.weight_map()
        terms = sorted(self.weights)
        # isin becomes a hash-set test, so the linear map lookup runs only for real terms.
        return F.aggregate(tokens, F.lit(-1.0),
                           lambda acc, t: acc + F.when(t.isin(terms), F.try_element_at(weights, t))
                           .otherwise(F.lit(0.0)))

    def hazards_of(self, tokens: Column) -> Column:
        """Hazard types of the tokens that are hazard terms, in text order."""
        hazards = self.hazard_map()
        terms = sorted(self.hazards)
        return bind(tokens, lambda ts: F.filter(
            F.transform(ts, lambda t: F.when(t.isin(terms), F.try_element_at(hazards, t))), lambda h: h.isNotNull()))

    def first_hazard(self, tokens: Column) -> Column:
        return F.get(self.hazards_of(tokens), 0)

    # -- DataFrame operators -----------------------------------------------
    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``z``, ``prediction`` and ``confidence`` for each text.

        Blank text (empty after stripping Unicode white space) gets z NULL,
        prediction 0 and confidence 0.0.  Otherwise prediction is 1 when z > 0
        (a tie goes to 0) and confidence is the winner's probability.
        """
        blank = is_blank(F.col(text_col))
        z = F.when(~blank, self.logit(word_tokens(F.col(text_col))))
        # From a generator, so that a filter on the class doesn't have Spark score the text again.
        return (df.select("*", F.inline(F.array(F.struct(z.alias("z")))))
                .withColumn("prediction", F.when(F.col("z") > 0, 1).otherwise(0))
                .withColumn("confidence", F.when(F.col("z").isNull(), F.lit(0.0))
                            .otherwise(sigmoid_abs_confidence(F.col("z")))))

    def probability(self, z: Column) -> Column:
        """Unrounded probability of class 1; 0 for blank text (z NULL)."""
        return F.coalesce(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)), F.lit(0.0))


def score_by_join(df: DataFrame, hazard_terms: DataFrame, key_cols: list[str],
                  text_col: str = "text") -> DataFrame:
    """Lexicon scoring for a lexicon too large to inline.

    Explodes tokens, joins them to the lexicon and sums weights per message
    key.  Same output columns as :meth:`Lexicon.score`.
    """
    toks = df.select(*key_cols, F.explode(word_tokens(F.col(text_col))).alias("term"))
    sums = (toks.join(hazard_terms.select("term", "weight"), "term")
            .groupBy(*key_cols).agg(F.sum("weight").alias("_w")))
    blank = is_blank(F.col(text_col))
    out = df.join(sums, key_cols, "left")
    z = F.when(~blank, F.lit(-1.0) + F.coalesce(F.col("_w"), F.lit(0.0)))
    return (out.withColumn("z", z).drop("_w")
            .withColumn("prediction", F.when(F.col("z") > 0, 1).otherwise(0))
            .withColumn("confidence", F.when(F.col("z").isNull(), F.lit(0.0))
                        .otherwise(sigmoid_abs_confidence(F.col("z")))))
