"""The sentiment model: TF-IDF features and a binary logistic regression with Spark ML.

Labelled posts are cleaned with ``feedlens.functions.text.normalize`` and
their label is read as a number; rows with a null text or a label other than
0 or 1 are not used. The pipeline lower-cases and splits the cleaned text on
white space, counts terms over a vocabulary of at most 262,144 terms, weights
them by ``ln((N + 1) / (df + 1))`` and fits a logistic regression with an
intercept, standardized features, an L2 penalty of 1.0, at most 1,000
iterations, tolerance 1e-6 and threshold 0.5.

A model is saved under the shared work folder and keyed by the data folder,
so that all jobs that score with "the saved model" share one fit.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import normalize
from feedlens.session import path_exists, work_root
from feedlens.sources.tables import read_table

VOCAB_SIZE = 262_144
REG_PARAM = 1.0
MAX_ITER = 1000
TOL = 1e-6
THRESHOLD = 0.5
STAGE_OUTPUTS = ("words", "raw_features", "features", "rawPrediction", "probability", "prediction")


def read_label(c: Column) -> Column:
    """The label text with outer white space removed, read as a decimal number (null if not one)."""
    t = F.regexp_replace(c, r"^\s+|\s+\z", "")
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), t.try_cast("double"))


def labelled_rows(posts: DataFrame) -> DataFrame:
    """Every labelled post as ``(item_id, text, label)`` plus the raw columns; nothing dropped."""
    return posts.select(
        "item_id", "sentiment", "sentiment_source", "sentiment_text",
        normalize(F.col("sentiment_text")).alias("text"),
        read_label(F.col("sentiment")).alias("label"),
    )


def usable() -> Column:
    """A row is used for training when its text is not null and its label is 0 or 1.

    The text as it came is looked at: a condition on the cleaned one would clean it twice.
    """
    return F.col("sentiment_text").isNotNull() & F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))


def reject_reason() -> Column:
    return (
        F.when(F.col("text").isNull(), "null_text")
        .when(F.col("label").isNull(), "bad_label")
        .when(~F.col("label").isin(0.0, 1.0), "label_out_of_range")
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_rows(read_table(spark, data_dir, "labelled_posts"))
    return rows.filter(usable())


def pipeline(reg_param: float = REG_PARAM) -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        CountVectorizer(inputCol="words", outputCol="raw_features", vocabSize=VOCAB_SIZE, minDF=1.0),
        IDF(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITER, regParam=reg_param,
                           elasticNetParam=0.0, tol=TOL, threshold=THRESHOLD, fitIntercept=True,
                           standardization=True),
    ])


def fit(rows: DataFrame, reg_param: float = REG_PARAM) -> PipelineModel:
    """Fit the pipeline on ``(text, label)`` rows; the rows are cached for the many passes of the fit."""
    data = rows.select("text", "label").persist()
    try:
        return pipeline(reg_param).fit(data)
    finally:
        data.unpersist()


def model_path(spark: SparkSession, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/models/sentiment-{key}"


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def train_and_save(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, str]:
    model = fit(training_rows(spark, data_dir))
    path = model_path(spark, data_dir)
    save(model, path)
    return PipelineModel.load(path), path


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The model saved for this data folder, trained and saved first if there is none."""
    path = model_path(spark, data_dir)
    return PipelineModel.load(path) if path_exists(spark, path) else train_and_save(spark, data_dir)[0]


def score(model: PipelineModel, df: DataFrame, keep_words: bool = False) -> DataFrame:
    """Add ``p_negative``, ``p_positive``, ``prediction`` and ``sentiment`` to rows with a ``text`` column."""
    out = model.transform(df)
    p = vector_to_array("probability")
    out = out.withColumn("p_negative", p[0]).withColumn("p_positive", p[1])
    drop = [c for c in STAGE_OUTPUTS if c != "prediction" and not (keep_words and c == "words")]
    out = out.drop(*drop)
    return out.withColumn("sentiment", sentiment_tag(F.col("prediction")))


def sentiment_tag(prediction: Column) -> Column:
    return F.when(prediction > 0, "positive").otherwise("negative")


def accuracy() -> Column:
    return F.avg((F.col("prediction") == F.col("label")).cast("double"))


def vocabulary(model: PipelineModel) -> list[str]:
    return list(model.stages[1].vocabulary)


def weights(model: PipelineModel) -> tuple[list[float], float]:
    lr = model.stages[-1]
    return [float(x) for x in lr.coefficients.toArray()], float(lr.intercept)


def term_pushes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``term``, ``push``: what one occurrence of each vocabulary term adds to a text's log-odds."""
    idf = [float(x) for x in model.stages[2].idf.toArray()]
    pushes = [i * w for i, w in zip(idf, weights(model)[0])]
    return spark.createDataFrame(pd.DataFrame({"term": vocabulary(model), "push": pushes}), "term string, push double")
