"""Column expressions for text: stripping, blank tests, word tokens, UTC calendar."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property (NBSP and ideographic space included, zero-width space excluded)
# plus the four ASCII separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+\z"
_BLANK_RE = rf"(?U)^{_WS}*\z"

# Word tokens: lower-cased text split on every run outside [a-z0-9_].
_NON_WORD = "[^a-z0-9_]+"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, _STRIP_RE, "")


def is_blank(c: Column) -> Column:
    """True when the text is empty after stripping Unicode white space; NULL stays NULL."""
    return c.rlike(_BLANK_RE)


def word_tokens(c: Column) -> Column:
    """Lower-case the text and split it into word tokens, dropping empty ones."""
    return F.filter(F.split(F.lower(c), _NON_WORD), lambda t: t != "")


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFD")


def plain_words(c: Column) -> Column:
    """The runs of letters and digits of any script, lower-cased and without accents."""
    bare = F.regexp_replace(_decomposed(F.lower(c)), r"\p{M}+", "")
    return F.filter(F.split(bare, r"[^\p{L}\p{Nd}]+"), lambda w: w != "")


def bind(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``value`` computed once and bound to the lambda variable ``v``.

    Catalyst may inline a column's defining expression into every place that
    references it (for example when pushing a filter below a projection).
    Binding an array once keeps an expensive input, such as a text's tokens,
    from being recomputed inside every lookup that uses it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the whole UTC hour containing a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def round_half_up(c: Column, scale: int) -> Column:
    """Round a double half-up on its decimal spelling (0.53125 -> 0.5313)."""
    return F.round(c, scale)
