"""Classifier outputs: logits to class and confidence, and batched model scoring.

``logits_to_prediction`` is pure column math.  ``BatchModelClassifier`` runs
a supplied model over Arrow batches with ``mapInPandas``: the model is loaded
once per Python worker and reused across batches, a failing batch is retried
row by row so one bad text cannot sink its neighbours, and a model that
cannot be loaded fails the job.
"""

from __future__ import annotations

from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazardlens.functions.text import is_blank, round_half_up
from hazardlens.operators.lexicon import ModelLoadError


def prediction_from_logits(logits: Column) -> Column:
    """Struct (prediction, confidence) from two-class logits [a, b].

    prediction is 1 when b > a (a tie gives 0); confidence is the winner's
    softmax probability 1/(1+e^-|b-a|), overflow-free, rounded to 4 places.
    NULL logits, or anything but exactly two non-NULL values, give (0, 0.0).
    """
    a, b = F.get(logits, 0), F.get(logits, 1)
    valid = (F.size(logits) == 2) & a.isNotNull() & b.isNotNull()
    gap = F.abs(b - a)
    conf = round_half_up(F.lit(1.0) / (F.lit(1.0) + F.exp(-gap)), 4)
    return F.struct(
        F.when(valid & (b > a), 1).otherwise(0).alias("prediction"),
        F.when(valid, conf).otherwise(F.lit(0.0)).alias("confidence"))


def logits_to_prediction(model_logits: DataFrame) -> DataFrame:
    p = prediction_from_logits(F.col("logits"))
    return model_logits.select("post_id", "scored_at", "model_version",
                               p.getField("prediction").alias("prediction"),
                               p.getField("confidence").alias("confidence"))


# -- batched model scoring ---------------------------------------------------------

LogitsModel = Callable[[list[str]], np.ndarray]
"""A loaded model: texts in, an (n, 2) array of logits out."""

_LOADED: dict[str, LogitsModel] = {}


def _load_once(key: str, loader: Callable[[], LogitsModel]) -> LogitsModel:
    model = _LOADED.get(key)
    if model is None:
        try:
            model = loader()
        except Exception as exc:
            raise ModelLoadError(f"classifier {key} failed to load: {exc}") from exc
        _LOADED[key] = model
    return model


def _softmax_winner(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shifted = logits - logits.max(axis=1, keepdims=True)
    probs = np.exp(shifted)
    probs /= probs.sum(axis=1, keepdims=True)
    pred = np.where(logits[:, 1] > logits[:, 0], 1, 0)
    conf = np.round(probs[np.arange(len(pred)), pred] + 0.0, 4)
    return pred, conf


class BatchModelClassifier:
    """Classifier stage backed by a model loaded once per worker.

    ``loader`` builds the model inside the Python worker (it must be
    picklable, e.g. a module-level function or a small object holding a
    path); ``key`` names it in the per-worker cache.
    """

    def __init__(self, loader: Callable[[], LogitsModel], key: str, batch_size: int = 64):
        self.loader = loader
        self.key = key
        self.batch_size = batch_size

    def classify(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        loader, key, batch_size = self.loader, self.key, self.batch_size
        blank_col = "_blank"
        prepared = df.withColumn(blank_col, F.coalesce(is_blank(F.col(text_col)), F.lit(True)))
        schema = T.StructType(prepared.schema.fields + [
            T.StructField("prediction", T.IntegerType()), T.StructField("confidence", T.DoubleType()),
            T.StructField("model_error", T.BooleanType())])

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = _load_once(key, loader)
            for pdf in batches:
                n = len(pdf)
                pred = np.zeros(n, dtype=np.int32)
                conf = np.zeros(n, dtype=np.float64)
                err = np.zeros(n, dtype=bool)
                idx = np.flatnonzero(~pdf[blank_col].to_numpy(dtype=bool))
                for start in range(0, len(idx), batch_size):
                    part = idx[start:start + batch_size]
                    texts = pdf[text_col].iloc[part].tolist()
                    try:
                        p, c = _softmax_winner(np.asarray(model(texts), dtype=np.float64))
                        pred[part], conf[part] = p, c
                    except Exception:
                        for j, text in zip(part, texts):
                            try:
                                p, c = _softmax_winner(np.asarray(model([text]), dtype=np.float64))
                                pred[j], conf[j] = p[0], c[0]
                            except Exception:
                                err[j] = True
                yield pdf.assign(prediction=pred, confidence=conf, model_error=err)

        return prepared.mapInPandas(score, schema).drop(blank_col)


class OnnxTextClassifier:
    """Loader for a fine-tuned two-label transformer exported to ONNX.

    The session and the word-piece tokenizer are built once per worker;
    each batch is padded to its longest text (at most 512 ids) and the
    model's first output is taken as the logits.  ``model`` is a path that
    every worker can open, or a broadcast of the file's bytes.
    """

    def __init__(self, model: str | Broadcast, vocab: dict[str, int], max_length: int = 512, device: str = "cpu"):
        self.model, self.vocab, self.max_length, self.device = model, vocab, max_length, device

    def __call__(self) -> LogitsModel:
        import onnxruntime as ort
        from hazardlens.functions.wordpiece import build_tokenizer
        providers = ["CUDAExecutionProvider", "CPUExecutionProvider"] if self.device == "cuda" else ["CPUExecutionProvider"]
        # Spark runs as many tasks as there are cores; each gets one thread.
        options = ort.SessionOptions()
        options.intra_op_num_threads = 1
        source = self.model if isinstance(self.model, str) else self.model.value
        session = ort.InferenceSession(source, options, providers=providers)
        tokenizer = build_tokenizer(self.vocab, self.max_length)
        tokenizer.enable_padding(pad_id=self.vocab["[PAD]"], pad_token="[PAD]")
        names = {i.name for i in session.get_inputs()}

        def model(texts: list[str]) -> np.ndarray:
            enc = tokenizer.encode_batch(texts)
            feed = {"input_ids": np.asarray([e.ids for e in enc], dtype=np.int64),
                    "attention_mask": np.asarray([e.attention_mask for e in enc], dtype=np.int64)}
            return session.run(None, {k: v for k, v in feed.items() if k in names})[0]
        return model


# DuckDB SQL for class and confidence of logged logits.
LOGITS_TO_PREDICTION_SQL = """
SELECT post_id, scored_at, model_version,
       CASE WHEN ok AND b > a THEN 1 ELSE 0 END AS prediction,
       CASE WHEN ok THEN round(1.0 / (1.0 + exp(-abs(b - a))), 4) ELSE 0.0 END AS confidence
FROM (SELECT *, logits[1] AS a, logits[2] AS b,
             coalesce(len(logits) = 2 AND logits[1] IS NOT NULL AND logits[2] IS NOT NULL, false) AS ok
      FROM model_logits)
"""
