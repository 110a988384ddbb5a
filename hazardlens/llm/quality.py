"""Rule-based text quality: a table of thresholds compiled into one projection over whole texts.

Everything is a built-in expression on the row's own text, so the filter runs inside the scan's tasks without a shuffle
and its cost follows the text's length, repeated passages included.

Null and empty texts have no words, hence fail the length rule.  Rows are judged one by one: repeated rows get the same
verdict, and extra columns of the input are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.common import SPACES, bound, read, words_of

# Frequent function words of English, French, German and Spanish; running prose in any of them has many.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was were with
au aux avec ce dans de des du elle en est et il la le les ne pas par pour que qui sur un une
als auf aus bei das dem den der des die ein eine er es im in ist mit nicht sich sie und von zu
como con de del el en es la las lo los no o para por que se su un una y
""".split()

# Languages of that list.  Texts in any other are not judged by it.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
LETTERS = "abcdefghijklmnopqrstuvwxyz"

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document fails if ``part`` / ``whole`` lies outside ``least`` to ``most``; a zero ``whole`` never fails.

    ``slack`` is how far ``part`` may miss the bound, so that short texts aren't judged on a word or two.
    """

    name: str
    part: str
    whole: str | None = None
    least: float | None = None
    most: float | None = None
    slack: int = 0


# Bounds leave room for lists, code and short notes; what lies outside is markup debris, menus or generated filler.
RULES = (
    Rule("no_words", "n_words", least=1),
    Rule("repeated_passages", "n_repeat_words", "n_words", most=0.5),
    Rule("word_length", "word_chars", "n_words", least=2, most=14),
    Rule("symbols", "n_symbols", "n_words", most=0.25),
    Rule("stop_words", "n_stop_words", "n_listed_words", least=0.05, slack=1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5, slack=1),
    Rule("exclamations", "n_exclamations", "n_words", most=0.3),
)


def repeated_words(words: Column, k: int = 5) -> Column:
    """How many words lie in a run of ``k`` words that occurs at least twice in the text, its first place included.

    Runs are sorted by hash to find equal ones, then their places are walked in order, so a text that repeats itself
    throughout costs little more than one that doesn't.
    """
    runs = F.when(F.size(words) >= k, F.transform(
        F.sequence(F.lit(0), F.size(words) - k), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)])
    )).otherwise(F.array().cast("array<bigint>"))

    def covered(places: Column) -> Column:
        spans = F.transform(places, lambda at, i: F.coalesce(F.least(F.get(places, i + 1) - at, F.lit(k)), F.lit(k)))
        return F.aggregate(spans, F.lit(0), lambda total, x: total + x)

    def twice(ordered: Column) -> Column:
        run = lambda i: F.get(ordered, i)["run"]
        return F.filter(ordered, lambda x, i: F.coalesce(x["run"] == run(i - 1), F.lit(False))
                        | F.coalesce(x["run"] == run(i + 1), F.lit(False)))

    def count(all_runs: Column) -> Column:
        ordered = F.array_sort(F.transform(all_runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        places = F.array_sort(F.transform(bound(ordered, twice), lambda x: x["at"]))
        return F.when(F.size(F.array_distinct(all_runs)) == F.size(all_runs), F.lit(0)).otherwise(bound(places, covered))

    return bound(runs, count)


def statistics(text: Column, lang: Column | None = None) -> Column:
    """A struct of the text's statistics that rules can name.

    ``n_listed_words`` counts the words of a text whose language has stop words listed, and is 0 for others.  Where
    ``lang`` is null or not given, texts that are mostly unaccented Latin letters count as such.

    Words and lines are bound inside the expression, so a filter that Spark moves to the scan splits the text only once.
    """
    def of(text: Column, words: Column, lines: Column) -> Column:
        bare = F.lower(F.translate(text, ".,;:!?\"'()", ""))
        letters = F.length(text) - F.length(F.translate(text, LETTERS + LETTERS.upper(), ""))
        latin = 2 * letters >= F.length(F.translate(text, SPACES, ""))
        listed = latin if lang is None else F.coalesce(F.lower(F.substring(lang, 1, 2)).isin(*STOP_WORD_LANGUAGES), latin)
        return F.struct(*[c.cast("long").alias(name) for name, c in {
            "n_words": F.size(words),
            "word_chars": F.length(F.translate(text, SPACES, "")),
            "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_lines": F.size(lines),
            "n_stop_words": F.size(F.filter(F.split(bare, "[" + SPACES + "]+"), lambda w: w.isin(STOP_WORDS))),
            "n_listed_words": F.when(listed, F.size(words)).otherwise(0),
            "n_exclamations": F.length(text) - F.length(F.translate(text, "!", "")),
        }.items()])

    lines = lambda t: F.filter(F.split(t, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return bound(F.coalesce(text, F.lit("")), lambda t: bound(words_of(t), lambda w: bound(lines(t), lambda x: of(t, w, x))))


def failed_rules(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a text with these statistics breaks."""
    def fails(rule: Rule) -> Column:
        part, whole = found[rule.part], found[rule.whole] if rule.whole else F.lit(1)
        tests = [part + rule.slack < F.lit(rule.least) * whole] if rule.least is not None else []
        tests += [part - rule.slack > F.lit(rule.most) * whole] if rule.most is not None else []
        return reduce(lambda a, b: a | b, tests, F.lit(False)) & (whole > 0)

    return F.array_compact(F.array(*[F.when(fails(r), F.lit(r.name)) for r in rules]))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that break no rule; the column ``lang`` may be missing."""
    found = statistics(docs[text], docs[lang] if lang in docs.columns else None)
    return docs.filter(bound(found, lambda found: F.size(failed_rules(found, rules)) == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, with exact integer tests for the two base rules."""
    found = read(spark, folder, "documents").select("doc_id", statistics(F.col("text"), F.col("lang")).alias("found"))
    judged = found.select("doc_id", "found.*", failed_rules(F.col("found")).alias("failed_rules"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base.alias("base_failed"), (~base & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
