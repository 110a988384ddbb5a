"""Token counts of whole texts with a whole-token shortcut.

Which strings of the vocabulary encode alone as one token is settled once, before the job.  In the tasks, parts of a text
that are such strings count directly, and the tokenizer merges only the rest.

Null texts count as empty: no bytes, no tokens.  Every row is counted by itself, and other columns are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.common import read
from hazardlens.llm.subwords import Subwords, tokenizer_text, whole_tokens


def count_tokens(texts: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for rows of (doc_id, text); ``definition`` is a tokenizer file's content."""
    sent = texts.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(*sent.value)
        for batch in batches:
            counts = [subwords.count(t.as_py() or "") for t in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    sized = texts.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = dict(texts.dtypes)["doc_id"]
    return sized.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_text("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > limit)
