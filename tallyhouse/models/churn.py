"""Churn prediction for recently active customers."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.training import fit_and_save, with_probability

ACTIVE_DAYS = 365
HORIZON_DAYS = 180

FEATURES = {
    "log_recent_orders": "ln(recent_orders)",
    "log_quarter_orders": "log1p(quarter_orders)",
    "log_all_orders": "ln(all_orders)",
    "log_tenure": "ln(tenure_days)",
    "recency_years": "recency_days / 365",
    "log_orders_missed": "log1p(recency_days * all_orders / (tenure_days - recency_days + 90))",
}


def latest_training_date(cutoff: date) -> date:
    """Return the latest snapshot date whose churn label is fully observed at the cutoff."""
    return cutoff - timedelta(days=HORIZON_DAYS)


def build_snapshots(orders: DataFrame, *as_of_dates: date) -> DataFrame:
    """Build point-in-time features and the ``churned`` label for the customers active at each ``as_of`` date.

    ``orders`` has one header per order. All snapshots are computed in a single pass.
    """
    orders_with_age = (
        orders.dropna(subset=["customerid", "orderdate"])
        .select(
            "customerid",
            "orderdate",
            F.explode(F.lit(list(as_of_dates))).alias("as_of"),
        )
        .withColumn("age", F.datediff("as_of", "orderdate"))
    )
    order_stats = orders_with_age.groupBy("customerid", "as_of").agg(
        F.expr(f"count_if(age BETWEEN 1 AND {ACTIVE_DAYS}) AS recent_orders"),
        F.expr("count_if(age BETWEEN 1 AND 90) AS quarter_orders"),
        F.expr("count_if(age >= 1) AS all_orders"),
        F.expr("min(age) FILTER (WHERE age >= 1) AS recency_days"),
        F.expr("max(age) AS tenure_days"),
        F.expr(f"count_if(age <= 0 AND age > -{HORIZON_DAYS}) = 0 AS churned"),
    )
    return order_stats.filter("recent_orders > 0").withColumns(
        {name: F.expr(sql) for name, sql in FEATURES.items()}
    )


def train(snapshots: DataFrame, output_dir: str) -> PipelineModel | None:
    """Fit and save a logistic regression on snapshots whose outcome is known."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=30, regParam=1e-2, tol=1e-4),
    ]
    examples = snapshots.withColumn("label", F.col("churned").cast("double"))
    return fit_and_save(Pipeline(stages=stages), examples, output_dir)


def score(model: PipelineModel | None, snapshot: DataFrame) -> DataFrame:
    """Predict ``churn_probability`` for each customer in a snapshot."""
    scored = with_probability(model, snapshot, "churn_probability")
    return scored.select(
        "customerid", "recent_orders", "recency_days", "churn_probability", "churned"
    )
