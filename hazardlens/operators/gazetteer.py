"""Gazetteer: place-name matching in text, hierarchy walks and location linking.

Place names and aliases are tokenized exactly like post text, so a place
matches where its tokens equal a run of consecutive text tokens.  The keyed
name index is built with Spark, bounded, and shipped to tasks as a constant
map; matching a post is then a set of codegen'd array expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import strip_ws, word_tokens
from hazardlens.operators.lexicon import TooLargeToInline

# Largest name index shipped inside the plan as a constant map.
MAX_INLINE_KEYS = 100_000


def place_labels(place_names: DataFrame) -> DataFrame:
    """One row per (place, spelling) for the stored name and every alias."""
    return (place_names
            .select("place_id", "name",
                    F.explode(F.array_union(F.array(F.col("name")),
                                            F.coalesce(F.col("aliases"), F.array().cast("array<string>"))))
                    .alias("label"))
            .filter(F.col("label").isNotNull()))


def name_index(place_names: DataFrame) -> DataFrame:
    """Token-run keys of all names and aliases.

    ``first_name`` is the stored name of the smallest place_id with that key
    (the tie-break of the extractor), ``first_id`` that place_id as text;
    ``names`` are the distinct stored names of every place with that key;
    ``ntok`` is the key's token count.
    """
    keyed = (place_labels(place_names)
             .withColumn("toks", word_tokens(F.col("label")))
             .filter(F.size("toks") > 0)
             .select("place_id", "name", F.array_join("toks", " ").alias("key"), F.size("toks").alias("ntok"))
             .distinct())
    return (keyed.groupBy("key", "ntok")
            .agg(F.min(F.struct("place_id", "name")).alias("first"), F.array_sort(F.collect_set("name")).alias("names"))
            .select("key", "ntok", F.col("first.name").alias("first_name"),
                    F.col("first.place_id").cast("string").alias("first_id"), "names"))


@dataclass
class Gazetteer:
    first_names: dict[str, str]
    all_names: dict[str, list[str]]
    max_tokens: int

    @classmethod
    def from_table(cls, place_names: DataFrame, max_keys: int = MAX_INLINE_KEYS, found: str = "first_name") -> "Gazetteer":
        """``found`` is the column of :func:`name_index` that a match gives."""
        rows = name_index(place_names).limit(max_keys + 1).collect()
        if len(rows) > max_keys:
            raise TooLargeToInline(f"gazetteer index larger than {max_keys} keys")
        return cls(first_names={r.key: r[found] for r in rows},
                   all_names={r.key: list(r.names) for r in rows},
                   max_tokens=max((r.ntok for r in rows), default=0))

    def keys_of_length(self, length: int) -> list[str]:
        return sorted(k for k in self.first_names if k.count(" ") == length - 1)

    # The matchers are emitted as one SQL expression: a single call builds the
    # whole plan fragment, however many keys the gazetteer holds.
    def _lookup_sql(self, map_sql: str, ts: str, i: str, length: int) -> str | None:
        """Value for the run of ``length`` tokens at ``i``, or NULL.

        Map lookups scan keys linearly, so the run is first tested against the
        keys of that length with IN, which Catalyst turns into a hash set;
        only actual hits reach the map.
        """
        keys = self.keys_of_length(length)
        if not keys:
            return None
        head = f"get({ts}, {i})"
        if length == 1:
            in_list = ", ".join(sql_string(k) for k in keys)
            return f"CASE WHEN {head} IN ({in_list}) THEN try_element_at({map_sql}, {head}) END"
        starts = ", ".join(sql_string(k) for k in sorted({k.split(" ", 1)[0] for k in keys}))
        run = f"array_join(slice({ts}, {i} + 1, {length}), ' ')"
        in_list = ", ".join(sql_string(k) for k in keys)
        # The cheap test on the first token avoids building the run string at most positions.
        return (f"CASE WHEN {head} IN ({starts}) AND {i} + {length} <= size({ts}) AND {run} IN ({in_list}) "
                f"THEN try_element_at({map_sql}, {run}) END")

    def first_place(self, text_col: str) -> Column:
        """Name of the match that starts earliest, then is longest, then has the smallest place_id."""
        lookups = [self._lookup_sql(constant_map_sql(self.first_names, "string"), "ts", "i", n)
                   for n in range(self.max_tokens, 0, -1)]
        lookups = [x for x in lookups if x]
        if not lookups:
            return F.lit(None).cast("string")
        best = lookups[0] if len(lookups) == 1 else f"coalesce({', '.join(lookups)})"
        body = f"get(filter(transform(ts, (t, i) -> {best}), x -> x IS NOT NULL), 0)"
        return F.expr(f"get(transform(array({tokens_sql(text_col)}), ts -> {body}), 0)")

    def all_places(self, text_col: str) -> Column:
        """Distinct stored names of every place matched anywhere, sorted."""
        map_sql = constant_map_sql(self.all_names, "array<string>")
        lookups = [self._lookup_sql(map_sql, "ts", "i", n) for n in range(1, self.max_tokens + 1)]
        lookups = [f"coalesce({x}, CAST(array() AS array<string>))" for x in lookups if x]
        if not lookups:
            return F.array().cast("array<string>")
        at = lookups[0] if len(lookups) == 1 else f"concat({', '.join(lookups)})"
        body = f"array_sort(array_distinct(flatten(transform(ts, (t, i) -> {at}))))"
        return F.expr(f"get(transform(array({tokens_sql(text_col)}), ts -> {body}), 0)")


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def constant_map_sql(mapping: dict, value_type: str) -> str:
    """SQL for a map literal that Catalyst folds once at planning time."""
    return f"from_json({sql_string(json.dumps(mapping, ensure_ascii=False))}, 'map<string,{value_type}>')"


def tokens_sql(text_col: str) -> str:
    """SQL for the word tokens of a column, as :func:`hazardlens.functions.text.word_tokens`."""
    return f"filter(split(lower(`{text_col}`), '[^a-z0-9_]+'), w -> w != '')"


def place_ancestry(place_names: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Depth, root, first country and root-to-place name path of every place.

    Walks ``parent_id`` upward one level per iteration with a join, until no
    row has a parent left to follow (a missing parent ends the walk, and a
    cycle stops at the first repeated place).  Iterations equal the depth of
    the hierarchy; lineage is cut with ``checkpoint`` on long walks.
    """
    places = place_names.select("place_id", "name", "kind", "parent_id")
    parents = places.select(F.col("place_id").alias("p_id"), F.col("name").alias("p_name"),
                            F.col("kind").alias("p_kind"), F.col("parent_id").alias("p_parent"))
    state = places.select(
        "place_id",
        F.col("parent_id").alias("cur"),
        F.lit(0).alias("depth"),
        F.col("place_id").alias("root_id"),
        F.when(F.col("kind") == "country", F.col("place_id")).alias("country_id"),
        F.array(F.col("name")).alias("path"),
        F.array(F.col("place_id")).alias("seen"),
    )
    iteration = 0
    while True:
        active = state.filter(F.col("cur").isNotNull()).limit(1).count()
        if not active:
            break
        iteration += 1
        step = state.join(parents, state["cur"] == parents["p_id"], "left")
        moves = F.col("p_id").isNotNull() & ~F.array_contains(F.col("seen"), F.col("p_id"))
        state = step.select(
            "place_id",
            F.when(moves, F.col("p_parent")).alias("cur"),
            F.when(moves, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(moves, F.col("p_id")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(F.col("country_id").isNull() & moves & (F.col("p_kind") == "country"), F.col("p_id"))
            .otherwise(F.col("country_id")).alias("country_id"),
            F.when(moves, F.concat(F.array(F.col("p_name")), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(moves, F.concat(F.col("seen"), F.array(F.col("p_id")))).otherwise(F.col("seen")).alias("seen"),
        )
        if iteration % checkpoint_every == 0:
            state = state.checkpoint()
    return state.select("place_id", F.col("depth").cast("int"), "root_id", "country_id", "path")


def location_key(c: Column) -> Column:
    """Normalised free-text location: Unicode white space stripped, lower-cased."""
    return F.lower(strip_ws(c))


def resolve_locations(locations: DataFrame, place_names: DataFrame, location_col: str = "location") -> DataFrame:
    """Link each distinct location value to gazetteer places and their country.

    ``place_id`` is the smallest matching place, ``matches`` the number of
    matching places, ``country_id`` the matched place's country (itself when
    it is a country).
    """
    labels = (place_labels(place_names)
              .select("place_id", location_key(F.col("label")).alias("lk")).distinct())
    keyed = locations.withColumn("lk", location_key(F.col(location_col)))
    linked = (keyed.join(labels, "lk", "left")
              .groupBy(*locations.columns)
              .agg(F.min("place_id").alias("place_id"),
                   F.count_distinct("place_id").cast("int").alias("matches")))
    countries = place_ancestry(place_names).select("place_id", "country_id")
    return linked.join(countries, "place_id", "left")


# DuckDB SQL for the gazetteer walk: depth, root, first country and root-to-place path.
PLACE_ANCESTRY_SQL = """
WITH RECURSIVE walk(place_id, cur, depth, root_id, country_id, path, seen) AS (
  SELECT place_id, parent_id, 0, place_id, CASE WHEN kind = 'country' THEN place_id END, [name], [place_id]
  FROM place_names
  UNION ALL
  SELECT w.place_id, p.parent_id, w.depth + 1, p.place_id,
         coalesce(w.country_id, CASE WHEN p.kind = 'country' THEN p.place_id END),
         list_prepend(p.name, w.path), list_append(w.seen, p.place_id)
  FROM walk w JOIN place_names p ON p.place_id = w.cur
  WHERE NOT list_contains(w.seen, p.place_id)
)
SELECT place_id, CAST(depth AS INTEGER) AS depth, root_id, country_id, path
FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY depth DESC) AS rn FROM walk)
WHERE rn = 1
"""
