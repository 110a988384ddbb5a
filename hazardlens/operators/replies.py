"""Language-model extraction: prompts, clients, bounded-concurrency calls and reply parsing.

``generate_replies`` calls an extractor once per row inside ``mapInPandas``,
with at most ``concurrency`` requests in flight per task, and keeps the raw
reply with its status and latency.  Calls are side effects: write the
replies once (for example to a checkpointed table) before using them twice.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Iterator, Protocol, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.strictjson import NONE_TEXT, parse_replies


def build_prompt(text: Column, hazards: Sequence[str]) -> Column:
    """A request to label one post with a hazard from the lexicon and a place that the gazetteer can look up."""
    task = {"task": "label_post", "hazard_choices": [*sorted(hazards), NONE_TEXT],
            "place": f"one place name as a gazetteer lists it, or {NONE_TEXT}",
            "reply": "a JSON object with the string fields disaster and location"}
    return F.concat(F.lit(json.dumps(task, ensure_ascii=False) + "\n"), F.to_json(F.struct(text.alias("post"))))


class ReplyClient(Protocol):
    def __call__(self, prompt: str) -> tuple[int | None, str | None]:
        """(HTTP status or None on timeout/connection error, reply text or None)."""


class HttpReplyClient:
    """Client for a generate endpoint that answers ``{"response": ...}`` to a JSON prompt."""

    def __init__(self, url: str, model: str, temperature: float = 0.0, max_tokens: int = 100,
                 timeout: float = 120.0):
        self.url, self.model = url, model
        self.temperature, self.max_tokens, self.timeout = temperature, max_tokens, timeout

    def __call__(self, prompt: str) -> tuple[int | None, str | None]:
        body = json.dumps({"model": self.model, "prompt": prompt, "stream": False,
                           "options": {"temperature": self.temperature, "num_predict": self.max_tokens}})
        request = urllib.request.Request(self.url, data=body.encode("utf-8"),
                                         headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as resp:
                payload = json.loads(resp.read().decode("utf-8"))
                return resp.status, payload.get("response")
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, TimeoutError, OSError, ValueError):
            return None, None


def generate_replies(df: DataFrame, client_factory: Callable[[], ReplyClient],
                     hazards: Sequence[str], *, text_col: str = "text",
                     concurrency: int = 4) -> DataFrame:
    """Add ``status_code``, ``response`` and ``latency_ms`` from one extractor call per row.

    ``client_factory`` runs once per task, inside the Python worker.  Total
    load on the service is (tasks running) x ``concurrency``.
    """
    prompt_col = "_prompt"
    prepared = df.withColumn(prompt_col, build_prompt(F.col(text_col), hazards))
    schema = T.StructType(prepared.schema.fields + [
        T.StructField("status_code", T.IntegerType()), T.StructField("response", T.StringType()),
        T.StructField("latency_ms", T.IntegerType())])

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()

        def one(prompt):
            start = time.monotonic()
            try:
                status, reply = client(prompt)
            except Exception:
                status, reply = None, None
            return status, reply, int((time.monotonic() - start) * 1000)

        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf[prompt_col].tolist()))
                out = pdf.assign(status_code=pd.array([r[0] for r in results], dtype="Int32"),
                                 response=[r[1] for r in results],
                                 latency_ms=pd.array([r[2] for r in results], dtype="Int32"))
                yield out

    return prepared.mapInPandas(call_all, schema).drop(prompt_col)


def parse_reply_columns(df: DataFrame, status_col: str = "status_code", response_col: str = "response") -> DataFrame:
    """Add ``location``, ``disaster`` and ``parsed`` from the strict reply rules."""
    parsed = "_parsed"
    return (df.withColumn(parsed, parse_replies(F.col(status_col), F.col(response_col)))
            .withColumn("location", F.col(f"{parsed}.location"))
            .withColumn("disaster", F.col(f"{parsed}.disaster"))
            .withColumn("parsed", F.col(f"{parsed}.parsed"))
            .drop(parsed))


class ModelExtractor:
    """Extractor stage that asks a language model and parses its replies strictly."""

    def __init__(self, client_factory: Callable[[], ReplyClient], hazards: Sequence[str], concurrency: int = 4):
        self.client_factory, self.hazards, self.concurrency = client_factory, hazards, concurrency

    def extract(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        replies = generate_replies(df, self.client_factory, self.hazards, text_col=text_col,
                                   concurrency=self.concurrency)
        parsed = parse_reply_columns(replies)
        return (parsed.withColumnsRenamed({"disaster": "DISASTER", "location": "LOCATION"})
                .drop("status_code", "response", "latency_ms", "parsed"))
