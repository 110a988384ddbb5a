"""Strict parsing of extractor replies.

Spark's JSON functions accept single quotes and trailing text, so replies are
checked with Python's standard parser, one Arrow batch at a time.  The rules
follow the extractor's contract: a non-200 status or a missing reply gives
the string ``None`` for both fields; a fenced block is unwrapped first; any
parse failure gives ``None`` for both; a valid non-object gives NULL for both.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# A fenced block, whose opening may name its language.
FENCED = re.compile(r"```(?:json)?(?P<body>.*?)(?:```|\Z)", re.DOTALL)
# Half of a character outside the basic plane; such text can't be written as UTF-8.
HALF = re.compile("[\ud800-\udfff]")
NONE_TEXT = "None"
REPLY_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("disaster", T.StringType()),
    T.StructField("parsed", T.BooleanType()),
])


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def json_part(reply: str) -> str:
    """What a reply holds between its first two fences, or after an unclosed one; all of it when it has none."""
    reply = reply.strip()
    fenced = FENCED.search(reply)
    return fenced["body"] if fenced else reply


def _field(obj: dict, key: str):
    if key not in obj or obj[key] is None:
        return None
    value = obj[key]
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return HALF.sub("\N{REPLACEMENT CHARACTER}", text)


def parse_reply(status, response) -> tuple[str | None, str | None, bool]:
    """(location, disaster, parsed) for one logged reply."""
    if status is None or pd.isna(status) or int(status) != 200 or response is None:
        return NONE_TEXT, NONE_TEXT, False
    try:
        value = json.loads(json_part(response), parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return NONE_TEXT, NONE_TEXT, False
    if not isinstance(value, dict):
        return None, None, True
    return _field(value, "location"), _field(value, "disaster"), True


@pandas_udf(REPLY_SCHEMA)
def _parse_replies(status: pd.Series, response: pd.Series) -> pd.DataFrame:
    rows = [parse_reply(s, r if isinstance(r, str) else None) for s, r in zip(status, response)]
    return pd.DataFrame(rows, columns=["location", "disaster", "parsed"])


def parse_replies(status: Column, response: Column) -> Column:
    """Struct column (location, disaster, parsed) for each reply."""
    return _parse_replies(status.cast("int"), response)
