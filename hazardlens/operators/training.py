"""Training, scoring and tuning a disaster classifier on hand labels with Spark MLlib.

Features are the words of a text (tokens as the lexicon sees them), hashed,
each counted once; the model is a logistic regression on the text alone.
Fitting, cross-validation and scoring are all distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardlens.functions.text import is_blank


def training_rows(labeled_posts: DataFrame) -> DataFrame:
    """Labelled rows with a label, identical repeated rows once; a post labelled twice is two rows."""
    return (labeled_posts.filter(F.col("label").isNotNull()).distinct()
            .select("post_id", "text", F.col("label").cast("int").alias("label")))


def held_out(rows: DataFrame) -> DataFrame:
    """The evaluation split: posts whose id ends in a digit."""
    return rows.filter(F.col("post_id").rlike("[0-9]$"))


def train_split(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("post_id").rlike("[0-9]$"))


def classifier_pipeline(num_features: int = 1 << 14, reg_param: float = 0.05, max_iter: int = 50) -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9_]+", gaps=True,
                           toLowercase=True, minTokenLength=1)
    present = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True)
    return Pipeline(stages=[words, present, LogisticRegression(regParam=reg_param, maxIter=max_iter)])


def _examples(rows: DataFrame) -> DataFrame:
    """Texts and labels, kept in memory.

    The checkpoint merges small shuffle partitions, which a cached plan keeps; each step of each fit has a task for every one.
    """
    return rows.select(F.coalesce(F.col("text"), F.lit("")).alias("text"), F.col("label").cast("double")).checkpoint().cache()


def fit_classifier(rows: DataFrame, **params) -> PipelineModel:
    data = _examples(rows)
    try:
        return classifier_pipeline(**params).fit(data)
    finally:
        data.unpersist()


def score_with_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` of class 1 and ``prediction`` (1 exactly when probability > 0.5) to a ``text`` column.

    Text that is empty after stripping Unicode white space gets prediction 0
    and probability 0.0.
    """
    keep = df.columns
    scored = model.transform(df.withColumn("text", F.coalesce(F.col("text"), F.lit(""))))
    p1 = F.get(vector_to_array(F.col("probability")), 1)
    prob = F.when(F.coalesce(is_blank(F.col("text")), F.lit(True)), F.lit(0.0)).otherwise(p1)
    out = scored.select(*keep, prob.alias("probability"))
    return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0))


def tune_by_cross_validation(rows: DataFrame, folds: int = 3, seed: int = 7, reg_params=(0.01, 0.05, 0.2),
                             feature_bits=(10, 14)):
    """k-fold cross-validation over regularisation and feature-space size, by area under ROC.

    Texts are split and hashed once for each feature-space size; all fits and evaluations share these features.
    """
    words, present, model = classifier_pipeline().getStages()
    spaces = {f"features_{1 << b}": present.copy({present.numFeatures: 1 << b, present.outputCol: f"features_{1 << b}"})
              for b in feature_bits}
    grid = (ParamGridBuilder().addGrid(model.regParam, list(reg_params))
            .addGrid(model.featuresCol, list(spaces)).build())
    cv = CrossValidator(estimator=model, estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(labelCol="label"),
                        numFolds=folds, seed=seed, parallelism=4)
    examples = _examples(rows)
    data = PipelineModel([words, *spaces.values()]).transform(examples).select("label", *spaces).cache()
    try:
        fitted = cv.fit(data)
    finally:
        data.unpersist()
        examples.unpersist()
    best = fitted.bestModel
    fitted.bestModel = PipelineModel([words, spaces[best.getFeaturesCol()], best])
    results = [(float(g[model.regParam]), spaces[g[model.featuresCol]].getNumFeatures(), float(m))
               for g, m in zip(grid, fitted.avgMetrics)]
    return fitted, results
