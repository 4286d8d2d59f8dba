"""Predict at order time whether an order will ship after its required date."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import wall_clock
from tallyhouse.models.training import fit_and_save, with_probability

# Features available at order time. String features are categorical; numeric features are continuous.
FEATURES = {
    "log_days_allowed": "log1p(least(greatest(datediff(requireddate, orderdate), 0), 365))",
    "log_freight": "log1p(greatest(double(freight), 0))",
    "is_freight_free": "double((freight > 0) IS NOT TRUE)",
    "shipper": "string(shipvia)",
    "destination": "shipcountry",
    "order_month": "string(month(orderdate))",
}


def train(orders: DataFrame, cutoff: datetime, output_dir: str) -> PipelineModel | None:
    """Fit and save a logistic regression on the orders both placed and shipped before the cutoff.

    Categorical features are hashed, so null or unseen shippers and countries need no special handling when scoring.
    """
    cutoff_ts = wall_clock(cutoff)
    shipped_orders = orders.filter(
        (F.col("orderdate") < cutoff_ts) & (F.col("shippeddate") < cutoff_ts)
    )
    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(maxIter=30, regParam=1e-3, tol=1e-4),
    ]
    examples = _build_features(shipped_orders).withColumn(
        "label", F.col("is_late").cast("double")
    )
    return fit_and_save(Pipeline(stages=stages), examples, output_dir)


def score(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Predict ``late_probability`` for orders with order and required dates. ``is_late`` is null until shipment."""
    scored = with_probability(model, _build_features(orders), "late_probability")
    return scored.select("orderid", "late_probability", "is_late")


def _build_features(orders: DataFrame) -> DataFrame:
    return orders.dropna(subset=["orderdate", "requireddate"]).selectExpr(
        "orderid",
        "datediff(shippeddate, requireddate) > 0 AS is_late",
        *(f"{expression} AS {name}" for name, expression in FEATURES.items()),
    )
