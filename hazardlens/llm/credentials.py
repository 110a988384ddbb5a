"""Secret scanning with multipart credential linking.

Some strings are secrets by their form alone: assigned passwords and tokens, cloud access identifiers, long hexadecimal
keys.  Others, such as a bare random-looking string or a service address, mean something only beside their complements.
These weak candidates are reported when the other parts of a credential occur within ``REACH`` characters of them.

That interval join needs no pairs: the parts of a text are sorted by place, and since parts of one kind don't overlap
and have a least length, only so many neighbours can lie within reach.  All work is built-in expressions on the row's
own text, without a shuffle.

Null texts count as empty and have no spans; repeated rows get the same spans; other columns are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.common import bound, read

REACH = 200


@dataclass(frozen=True)
class Part:
    """One kind of credential part.

    ``pattern`` finds it leftmost first; ``least`` is its least length, and ``value`` that of its second group.  A kind
    with ``needs`` is weak: it counts only with a part of every listed group of kinds within reach.
    """

    kind: str
    pattern: str
    least: int
    value: int = 0
    needs: tuple[tuple[str, ...], ...] = ()


PARTS = (
    Part("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 18, 12),
    Part("access", r"AKIA[A-Z0-9]{14,}", 18),
    Part("hex", r"[0-9a-f]{16,}", 16),
    Part("key", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}",
         32, needs=(("access", "endpoint"),)),
    Part("endpoint", r"(?<![A-Za-z])[a-z][a-z0-9+]{1,15}://[^\x20\x09-\x0D\"'<>]{4,}", 9,
         needs=(("access",), ("assign", "key", "hex"))),
)


# How many parts can start within REACH characters of a place, on one side.
NEIGHBOURS = sum(REACH // p.least + 1 for p in PARTS)

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, number: int) -> Column:
    """The matches of one kind, placed by summing up the lengths of the matches and of the gaps between them."""
    part = PARTS[number]

    def place(pieces: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + x["gap"]
            found = F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + x["len"]).alias("end"))
            return F.struct((start + x["len"]).alias("at"),
                            F.when(x["ok"], F.concat(state["out"], F.array(found))).otherwise(state["out"]).alias("out"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))
        return F.aggregate(pieces, start, step, lambda state: state["out"])

    def pieces(found: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(2)) if part.value else found
        return bound(F.split(text, part.pattern, -1), lambda gaps: bound(values, lambda value: F.transform(
            found, lambda x, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(x).alias("len"),
                                         (F.length(F.get(value, i)) >= part.value).alias("ok")))))

    return bound(F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, place(pieces(found))).otherwise(F.array().cast(_SPANS)))


def _linked(parts: Column) -> Column:
    """Without the weak candidates that lack a complement within reach or repeat a sure find."""
    number = {p.kind: i for i, p in enumerate(PARTS)}
    weak = [i for i, p in enumerate(PARTS) if p.needs]

    def holds(x: Column, i: Column) -> Column:
        near = F.filter(F.slice(parts, F.greatest(F.lit(1), i + 1 - NEIGHBOURS), 2 * NEIGHBOURS + 1),
                        lambda q: F.abs(q["start"] - x["start"]) <= REACH)

        def complete(near: Column) -> Column:
            inside = F.exists(near, lambda q: ~q["kind"].isin(weak) & (q["start"] <= x["start"]) & (q["end"] > x["start"]))
            test = F.lit(False)
            for k in weak:
                met = x["kind"] == k
                for group in PARTS[k].needs:
                    met &= F.exists(near, lambda q: q["kind"].isin([number[g] for g in group]))
                test |= met
            return test & ~inside

        return F.when(x["kind"].isin(weak), bound(near, complete)).otherwise(F.lit(True))

    return F.filter(parts, holds)


def find_secrets(text: Column) -> Column:
    """All reported spans of a text in order: (start, kind, end), in characters, ``kind`` being a place in ``PARTS``."""
    raw = F.coalesce(text, F.lit(""))
    return bound(raw, lambda t: bound(F.array_sort(F.concat(*[_spans(t, i) for i in range(len(PARTS))])), _linked))


def _names(spans: Column) -> Column:
    kinds = F.array(*[F.lit(p.kind) for p in PARTS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span replaced by ``mark``; overlapping spans become one."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), find_secrets(docs[text]).alias("spans"))
    whole = F.col("row")[text]

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, s["start"] - state["at"])
        parts = F.when(s["start"] < state["at"], state["parts"]).otherwise(
            F.concat(state["parts"], F.array(gap, F.lit(mark))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(whole, state["at"] + 1, F.length(whole))))
    return rows.select(*[F.when(F.size("spans") > 0, clean).otherwise(whole).alias(c) if c == text
                         else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the list of the secrets found in every document."""
    found = read(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(i)).cast("long").alias(f"n_{PARTS[i].kind}") for i in range(3)],
                        F.sha2(_names(of(0, 1, 2)), 256).alias("base_sha256"), _names(F.col("found")).alias("spans"))
