"""The message topic: reading, decoding, quarantining and encoding post messages.

A message value is UTF-8 JSON ``{"id": ..., "text": ...}``.  Decoding uses
Spark's JSON reader, which accepts single-quoted strings and rejects raw
control characters inside strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.functions.text import bind

_POSTS = "array<struct<id:string,text:string>>"
MESSAGE_KEY = ["topic", "partition", "offset"]


def read_messages(spark: SparkSession, source: str, *, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of the whole topic from the earliest offset.

    ``fmt='kafka'`` reads a live topic (``source`` is the topic name and
    ``options`` carry ``kafka.bootstrap.servers`` and the like); ``'parquet'``
    reads a stored copy of the topic with the same columns.
    """
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select("topic", "partition", "offset", "timestamp", "value")
    return spark.read.format(fmt).options(**(options or {})).load(source)


def _decoded(value: Column) -> Column:
    """The value as a struct of ``id``, ``text`` and ``decode_status``, parsed once.

    The value is read as the first of two elements of a JSON array.  Anything
    after its object, or a second object, then breaks the array.
    """
    text = value.cast("string")
    array = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _POSTS)

    def judged(pair: Column) -> Column:
        post = F.get(pair, 0)
        whole = F.coalesce(F.size(pair) == 2, F.lit(False)) & post.isNotNull() & F.is_valid_utf8(text)
        status = (F.when(value.isNull(), "null_value")
                  .when(~whole, "malformed")
                  .when(post["text"].isNull(), "no_text")
                  .when(post["text"] == "", "empty_text")
                  .otherwise("ok"))
        return F.struct(F.when(whole, _as_written(post["id"], text)).alias("id"),
                        F.when(whole, post["text"]).alias("text"), status.alias("decode_status"))

    return bind(array, judged)


def _as_written(number: Column, text: Column) -> Column:
    """An id as the JSON spells it; the parser rewrites fractions such as 1.50."""
    written = F.regexp_extract(text, r"""["']id["']\s*:\s*(-?[0-9][0-9.eE+-]*)""", 1)
    rewritten = number.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$")
    return F.when(rewritten & (written.try_cast("double") == number.try_cast("double")), written).otherwise(number)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``id``, ``text`` and ``decode_status`` to each message row.

    ``decode_status`` is ``ok``, ``null_value``, ``malformed`` (not one JSON
    object, cut off, or bad UTF-8), ``no_text`` (text absent or JSON null) or
    ``empty_text``.  White-space-only text and a missing id are ``ok``.
    A numeric id keeps its JSON spelling as text.

    The fields come out of a generator: filters on them stay above it, where a
    projection would have Spark copy the JSON parse into every condition.
    """
    return messages.select("*", F.inline(F.array(_decoded(F.col("value")))))


def kept_posts(messages: DataFrame) -> DataFrame:
    """Messages that yield a post text: text neither NULL nor empty.

    Projects the message key, timestamp, id and text only, so the scan reads
    just the columns the job needs.
    """
    cols = [c for c in ("topic", "partition", "offset", "timestamp") if c in messages.columns]
    good = F.filter(F.array(_decoded(F.col("value"))), lambda m: m["decode_status"] == "ok")
    return messages.select(*cols, F.inline(good)).drop("decode_status")


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """One row per message that cannot yield a post text, with the reason."""
    decoded = decode_messages(messages.select("topic", "partition", "offset", "value"))
    return (decoded.filter(F.col("decode_status") != "ok")
            .select("topic", "partition", "offset", F.col("decode_status").alias("reason"), "id"))


def split_good_and_quarantined(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good messages unchanged, and the quarantined ones with their reason."""
    decoded = decode_messages(messages)
    good = decoded.filter(F.col("decode_status") == "ok").select(*messages.columns)
    bad = (decoded.filter(F.col("decode_status") != "ok")
           .select(*messages.columns, F.col("decode_status").alias("reason")))
    return good, bad


def encode_messages(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Serialise each post as the UTF-8 JSON object ``{"id": ..., "text": ...}``.

    Both keys are always present (NULL becomes JSON null) and non-ASCII text
    is written unescaped.
    """
    payload = F.to_json(F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                        {"ignoreNullFields": "false"})
    return posts.withColumn("value", payload.cast("binary"))
