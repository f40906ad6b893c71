"""Churn classifier: will a customer buy again within the horizon after a cutoff?

Features are built only from clean lines before the cutoff, per trimmed
customer_id (countries together). The label is fixed by the data: churned
when the customer has no line in [cutoff, cutoff + horizon). A logistic
regression on log-scaled recency, frequency and value features is trained
with Spark ML on four fifths of the customers; the other fifth (chosen by a
hash of the id, so reruns pick the same customers) measures the area under
the ROC curve.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_recency", "log_tenure", "log_orders", "log_revenue", "log_aov", "log_active_months",
    "log_products", "log_orders_90d", "log_revenue_90d",
]


def _ts(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def churn_features(orders: DataFrame, cutoff: dt.datetime, horizon_days: int = 90) -> DataFrame:
    """Per customer with an order before cutoff: features and the churn label."""
    cut = F.expr(f"TIMESTAMP_NTZ'{_ts(cutoff)}'")
    end = F.expr(f"TIMESTAMP_NTZ'{_ts(cutoff + dt.timedelta(days=horizon_days))}'")
    recent = F.expr(f"TIMESTAMP_NTZ'{_ts(cutoff - dt.timedelta(days=90))}'")
    before = orders.filter(F.col("invoice_date") < cut)
    hist = before.groupBy("customer_id").agg(
        F.max("last_line_at").alias("last_at"),
        F.min("invoice_date").alias("first_at"),
        F.count_distinct("invoice").alias("orders"),
        F.sum("order_revenue").cast("double").alias("revenue"),
        F.count_distinct("invoice_yearmonth").alias("active_months"),
        F.sum("distinct_products").alias("products"),
        F.count_distinct(F.when(F.col("invoice_date") >= recent, F.col("invoice"))).alias("orders_90d"),
        F.sum(F.when(F.col("invoice_date") >= recent, F.col("order_revenue"))).cast("double").alias("revenue_90d"),
    )
    after = (
        orders.filter((F.col("invoice_date") >= cut) & (F.col("invoice_date") < end))
        .select("customer_id").distinct().withColumn("_bought", F.lit(True))
    )
    df = hist.join(after, "customer_id", "left")
    return df.select(
        "customer_id",
        F.col("_bought").isNull().alias("churned"),
        _log1p(_days("last_at", f"TIMESTAMP_NTZ'{_ts(cutoff)}'")).alias("log_recency"),
        _log1p(_days("first_at", f"TIMESTAMP_NTZ'{_ts(cutoff)}'")).alias("log_tenure"),
        _log1p(F.col("orders").cast("double")).alias("log_orders"),
        _log1p(F.col("revenue")).alias("log_revenue"),
        _log1p(F.col("revenue") / F.col("orders")).alias("log_aov"),
        _log1p(F.col("active_months").cast("double")).alias("log_active_months"),
        _log1p(F.col("products").cast("double")).alias("log_products"),
        _log1p(F.col("orders_90d").cast("double")).alias("log_orders_90d"),
        _log1p(F.col("revenue_90d")).alias("log_revenue_90d"),
    )


def _days(a: str, b: str):
    return F.expr(f"timestampdiff(SECOND, {a}, {b})") / 86400.0


def _log1p(c):
    return F.log1p(F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(0.0)))


def held_out(col: str = "customer_id", folds: int = 5) -> F.Column:
    """Deterministic one-in-``folds`` hold-out by hash of the id."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(folds)) == 0


def train_churn_model(features: DataFrame, model_dir: str | None = None, reg: float = 0.01):
    """Fit on the training fold; return (model, held-out AUC)."""
    data = features.withColumn("label", F.col("churned").cast("double")).withColumn("_test", held_out())
    train, test = data.filter(~F.col("_test")), data.filter(F.col("_test"))
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))
    if model_dir:
        model.write().overwrite().save(model_dir + "/model")
        spark = features.sparkSession
        spark.createDataFrame([(float(auc), int(train.count()), int(test.count()))], "auc double, train_rows long, test_rows long") \
            .write.mode("overwrite").json(model_dir + "/metrics")
    return model, auc


def churn_scores(model, features: DataFrame) -> DataFrame:
    p = model.transform(features)
    return p.select("customer_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))
