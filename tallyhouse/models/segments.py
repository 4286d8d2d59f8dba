"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_from_key
from tallyhouse.functions.measures import zero_if_null
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.scratch import materialize

# k-means converges to a local optimum, so run several initialisations and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3
CUSTOMERS_PER_TASK = 500_000
MIN_TASKS = 8


def compute_rfm_metrics(fact: DataFrame) -> DataFrame:
    """Compute each customer's ``recency_days`` (as of the latest order in ``fact``), ``order_count`` and ``sales``."""
    customers = materialize(
        fact.dropna(subset=["CustomerID", "OrderDateKey"])
        .groupBy(F.col("CustomerID").alias("customerid"))
        .agg(
            F.max("OrderDateKey").alias("last_order"),
            F.count_distinct("OrderID").alias("order_count"),
            zero_if_null(F.sum("SalesAmount")).cast("double").alias("sales"),
        )
    )
    latest_order_date = customers.select(F.max(date_from_key("last_order"))).scalar()
    recency = F.datediff(latest_order_date, date_from_key("last_order")).alias(
        "recency_days"
    )
    return customers.select("customerid", recency, "order_count", "sales")


def assign_segments(customers: DataFrame, num_segments: int) -> DataFrame:
    """Add each customer's standardised feature vector (``point``) and zero-based k-means ``segment``."""
    num_customers = customers.count()
    if num_customers == 0:
        return customers.selectExpr(
            "*", "CAST(NULL AS array<double>) AS point", "int(NULL) AS segment"
        )
    # k-means initialisation depends on partitioning and row order, so repartition and sort by key for determinism.
    partitioned = customers.repartition(
        max(MIN_TASKS, math.ceil(num_customers / CUSTOMERS_PER_TASK)), "customerid"
    )
    rfm_features = F.expr(
        "array(double(recency_days), ln(order_count), log1p(greatest(sales, 0)))"
    )
    assembled = partitioned.sortWithinPartitions("customerid").withColumn(
        "measures", array_to_vector(rfm_features)
    )
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(assembled)
    scaled = scaler.transform(assembled)

    def fit(seed: int) -> KMeansModel:
        # Unlike the default solver, the row solver handles having fewer distinct points than clusters.
        return KMeans(
            k=num_segments, seed=seed, maxIter=60, tol=5e-3, solver="row"
        ).fit(scaled)

    models = run_in_parallel(customers.sparkSession, fit, range(NUM_INITIALIZATIONS))
    # Runs that reach the same optimum differ only by floating-point error; pick the first for determinism.
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        model
        for model in models
        if math.isclose(model.summary.trainingCost, min_cost, abs_tol=1e-9)
    )
    return best_model.transform(scaled).select(
        *customers.columns,
        vector_to_array("features").alias("point"),
        F.col("prediction").alias("segment"),
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, standardised centroid (``centre``) and mean RFM metrics in their original units."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.expr("array(avg(point[0]), avg(point[1]), avg(point[2])) AS centre"),
        *(
            F.avg(measure).alias(f"mean_{measure}")
            for measure in ("recency_days", "order_count", "sales")
        ),
    )
