"""A text classifier for circular categories, trained on hand labels with Spark ML.

Labels: per circular, the category most of its annotators gave (ties: the
latest label).  Circular ids divisible by ``holdout_mod`` are held out from
training and used to report accuracy.  Features are hashed words and word pairs,
fed to multinomial naive Bayes, which is trained in one pass over the labelled
circulars.  The subject names what a bulletin reports, so its terms count in full.
Those of a body are shares that add up to one, so that its boilerplate cannot
drown the subject.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, Normalizer, RegexTokenizer, SQLTransformer,
                                StringIndexer, VectorAssembler)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .events import current_circulars
from .text_mining import CATEGORIES

__all__ = ["CATEGORIES", "CategoryModel", "circular_category_model", "majority_labels",
           "predict_categories", "train_category_model"]


#: Columns of a circular that the features come from.
PARTS = ("subject", "body")


@dataclass
class CategoryModel:
    model: PipelineModel
    holdout_accuracy: float | None
    holdout_size: int


def majority_labels(labels: DataFrame) -> DataFrame:
    """One label per circular: the most frequent category, ties by latest label time."""
    per = (labels.groupBy("circular_id", "category")
           .agg(F.count(F.lit(1)).alias("_n"), F.max("labeled_at").alias("_t")))
    w = Window.partitionBy("circular_id").orderBy(F.col("_n").desc(), F.col("_t").desc(),
                                                  F.col("category"))
    return (per.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select(F.col("circular_id").cast("int").alias("circular_id"), "category"))


def _documents(circulars: DataFrame) -> DataFrame:
    cur = current_circulars(circulars)
    return cur.select("circular_id", *[F.coalesce(c, F.lit("")).alias(c) for c in PARTS])


def _part_stages(part: str) -> list:
    """Counts of a text column's words and word pairs, as ``<part>_counts``."""
    return [
        RegexTokenizer(inputCol=part, outputCol=f"{part}_words", pattern=r"[^a-z0-9]+", toLowercase=True),
        NGram(n=2, inputCol=f"{part}_words", outputCol=f"{part}_pairs"),
        SQLTransformer(statement=f"SELECT *, concat({part}_words, {part}_pairs) AS {part}_terms FROM __THIS__"),
        HashingTF(inputCol=f"{part}_terms", outputCol=f"{part}_counts", numFeatures=1 << 16),
    ]


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc"),
        *[stage for part in PARTS for stage in _part_stages(part)],
        Normalizer(inputCol="body_counts", outputCol="body_shares", p=1.0),
        VectorAssembler(inputCols=["subject_counts", "body_shares"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def train_category_model(circulars: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> CategoryModel:
    docs = _documents(circulars)
    labelled = docs.join(majority_labels(labels), "circular_id")
    held = F.pmod(F.col("circular_id"), F.lit(holdout_mod)) == 0
    train = labelled.filter(~held)
    test = labelled.filter(held)
    model = _pipeline().fit(train)
    acc, n = None, 0
    scored = _predict(model, test).select(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("category") == F.col("predicted")).cast("double")).alias("acc")).first()
    if scored and scored["n"]:
        acc, n = float(scored["acc"]), int(scored["n"])
    return CategoryModel(model=model, holdout_accuracy=acc, holdout_size=n)


def _predict(model: PipelineModel, docs: DataFrame) -> DataFrame:
    indexer = model.stages[0]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    inner = PipelineModel(stages=model.stages[1:])
    return to_label.transform(inner.transform(docs))


def predict_categories(model: CategoryModel, circulars: DataFrame) -> DataFrame:
    """A predicted category for every distinct circular id."""
    return _predict(model.model, _documents(circulars)).select(
        "circular_id", F.col("predicted").alias("category"))


def circular_category_model(circulars: DataFrame, labels: DataFrame, holdout_mod: int = 5,
                            report_path: str | None = None) -> DataFrame:
    """Train on labelled circulars (held-out ids excluded) and predict every circular.

    With ``report_path`` the held-out accuracy is appended to a table there:
    ``trained_at, circulars, accuracy`` (null without held-out labels).
    """
    m = train_category_model(circulars, labels, holdout_mod)
    if report_path:
        (circulars.sparkSession.createDataFrame([(m.holdout_size, m.holdout_accuracy)], "circulars long, accuracy double")
         .select(F.current_timestamp().alias("trained_at"), "*").write.mode("append").parquet(report_path))
    return predict_categories(m, circulars)
