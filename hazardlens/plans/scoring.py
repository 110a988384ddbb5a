"""Posts scored by the exported transformer classifier, each distinct text once.

Scores are kept in a folder, by a digest of the model's files and of the text.
A later run, or a republished post, takes them from there.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import is_blank
from hazardlens.operators.classify import BatchModelClassifier, OnnxTextClassifier
from hazardlens.operators.hotjoin import join_hot
from hazardlens.operators.lexicon import ModelLoadError

SCORES = "text_key string, prediction int, confidence double, model string"


def load_model(model_files: DataFrame) -> tuple[str, OnnxTextClassifier]:
    """The classifier stored as ``model.onnx`` and ``vocab.txt``, and a digest of both files."""
    files = {r.path.rsplit("/", 1)[-1]: bytes(r.content) for r in
             model_files.filter("path like '%model.onnx' or path like '%vocab.txt'").select("path", "content").collect()}
    try:
        model, words = files["model.onnx"], files["vocab.txt"].decode("utf-8")
    except (KeyError, UnicodeDecodeError) as missing:
        raise ModelLoadError(f"the model's files are incomplete: {missing}") from missing
    vocab = {token.removesuffix("\r"): i for i, token in enumerate(words.removesuffix("\n").split("\n"))}
    shared = model_files.sparkSession.sparkContext.broadcast(model)
    return hashlib.sha256(model + files["vocab.txt"]).hexdigest()[:16], OnnxTextClassifier(shared, vocab)


def _kept_scores(df: DataFrame, folder: str, name: str) -> DataFrame:
    spark = df.sparkSession
    try:
        found = spark.read.schema(SCORES).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], SCORES)
    return found.filter(F.col("model") == name).drop("model").dropDuplicates(["text_key"])


def score_texts(posts: DataFrame, name: str, loader, folder: str) -> int:
    """Scores the texts of ``posts`` that ``folder`` has no score of, and returns how many there were.

    Texts are dealt evenly over the tasks and sorted by length there, so that little padding is needed in a batch.
    """
    texts = posts.filter(~is_blank(F.col("text"))).select("text").distinct().withColumn("text_key", F.md5("text"))
    fresh = texts.join(_kept_scores(posts, folder, name), "text_key", "left_anti").checkpoint()
    count = fresh.count()
    if count:
        tasks = min(1 + count // 1000, 4 * posts.sparkSession.sparkContext.defaultParallelism)
        sorted_texts = fresh.repartition(tasks).sortWithinPartitions(F.length("text"))
        scored = BatchModelClassifier(loader, name).classify(sorted_texts)
        (scored.select("text_key", "prediction", "confidence", F.lit(name).alias("model"))
         .write.mode("append").partitionBy("model").parquet(folder))
    return count


def classify_posts(posts: DataFrame, model_files: DataFrame, folder: str) -> DataFrame:
    """``posts`` with prediction and confidence; blank texts and those the model fails on get 0 and 0.0."""
    name, loader = load_model(model_files)
    score_texts(posts, name, loader, folder)
    keyed = posts.withColumn("text_key", F.md5("text"))
    return (join_hot(keyed, _kept_scores(posts, folder, name), "text_key", "left").drop("text_key")
            .fillna({"prediction": 0, "confidence": 0.0}))
