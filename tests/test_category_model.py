"""The circular classifier: held-out accuracy, and held-out labels never used."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from skyalerts.operators.analytics import category_model as cm
from skyalerts.plans import inputs


def test_holdout_accuracy_and_exclusion(spark):
    d = data_dir("sf0.01")
    circ = inputs.family(spark, d, "circulars")
    labels = inputs.table(spark, d, "circular_labels")
    m = cm.train_category_model(circ, labels)
    assert m.holdout_size > 0 and m.holdout_accuracy >= 0.75

    preds = cm.predict_categories(m, circ)
    ids = circ.filter(F.col("circular_id").isNotNull()).select("circular_id").distinct().count()
    assert preds.count() == ids
    assert {r.category for r in preds.select("category").distinct().collect()} <= set(cm.CATEGORIES)

    # Relabelling every held-out circular must not change a single prediction.
    scrambled = labels.withColumn(
        "category", F.when(F.pmod("circular_id", F.lit(5)) == 0, F.lit("request")).otherwise(F.col("category")))
    m2 = cm.train_category_model(circ, scrambled)
    a = {r.circular_id: r.category for r in preds.collect()}
    b = {r.circular_id: r.category for r in cm.predict_categories(m2, circ).collect()}
    assert a == b
