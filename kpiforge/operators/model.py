"""Next-period risk scoring with Spark MLlib.

Features are built per (entity, month) with windows over the entity's
calendar months; the label of a month is taken from the entity's next
calendar month. Training uses months before a cut-off and is evaluated on
the months after it, so the model never sees the period it is scored on.
MLlib fits the logistic regression with distributed tree aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_next_period_risk(features: DataFrame, feature_cols: list[str], label: str, month: str,
                         cutoff, reg: float = 0.01) -> tuple[DataFrame, dict]:
    """Fit on rows with a label and ``month < cutoff``; score every row.

    Returns the rows with ``probability`` (of label 1) and ``split`` (train,
    test, or score when the label is unknown), plus metrics: the area under
    the ROC curve on the test months and the rows in each split.
    """
    data = features.withColumn(
        "split",
        F.when(F.col(label).isNull(), "score").when(F.col(month) < F.lit(cutoff), "train").otherwise("test"))
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=100)
    train = data.where("split = 'train'").withColumn("_label", F.col(label).cast("double"))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(data.withColumn("_label", F.col(label).cast("double")))
    scored = scored.withColumn("_p1", vector_to_array("probability")[1])
    test = scored.where("split = 'test'")
    metrics = {"train_rows": train.count(), "test_rows": test.count()}
    if metrics["test_rows"] and test.select("_label").distinct().count() > 1:
        evaluator = BinaryClassificationEvaluator(labelCol="_label", rawPredictionCol="rawPrediction")
        metrics["test_auc"] = evaluator.evaluate(test)
    out = scored.drop("_raw", "_features", "_label", "rawPrediction", "probability", "prediction")
    return out.withColumnRenamed("_p1", "probability"), metrics
