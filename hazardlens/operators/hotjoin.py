"""A join for keys that a large share of all rows may hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def join_hot(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner", parts: int = PARTS) -> DataFrame:
    """``rows`` joined to ``facts``, which has at most one row per ``key``.

    The rows of one key are dealt over ``parts`` tasks, each of which gets a copy of the key's fact.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    copies = facts.withColumn("_part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    return dealt.join(copies, [key, "_part"], how).drop("_part")
