"""Approximate aggregations using mergeable sketches whose size is independent of the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.trends import with_country
from tallyhouse.functions.dates import month_from_key, year_month
from tallyhouse.functions.measures import zero_if_null

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch tracking m items has a count error of at most 3.5 / m times the row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def build_monthly_sketches(fact: DataFrame) -> DataFrame:
    """Return one row per order month with an exact ``line_count`` and HLL sketches of orders and customers."""
    monthly_sketches = (
        fact.dropna(subset=["OrderDateKey"])
        .groupBy(month_from_key("OrderDateKey").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("OrderID", HLL_BITS).alias("orders"),
            # Add a prefix because the sketch ignores empty strings, which are valid customer ids here.
            F.hll_sketch_agg(F.concat(F.lit("#"), "CustomerID"), HLL_BITS).alias(
                "customers"
            ),
        )
    )
    return monthly_sketches.withColumn(
        "month", year_month(F.expr("month div 100"), F.col("month") % 100)
    )


def estimate_distinct_counts(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month, per year and overall (``all``) using only the sketches."""
    periods = monthly_sketches.withColumn(
        "period", F.expr("explode(array(month, left(month, 4), 'all'))")
    )
    # Ensure the grand total row exists even when the input is empty.
    grand_total_row = monthly_sketches.sparkSession.range(1).select(
        F.lit("all").alias("period")
    )
    return (
        periods.unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            zero_if_null(F.sum("line_count")).alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def estimate_order_value_quantiles(
    fact: DataFrame, dim_customers: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of total order value per customer country, with an exact order count."""
    order_totals = (
        fact.dropna(subset=["SalesAmount"])
        .groupBy("OrderID", "CustomerID")
        .agg(F.sum("SalesAmount").cast("double").alias("value"))
    )
    fractions = [percent / 100 for percent in percentiles]
    country_stats = (
        with_country(order_totals, dim_customers)
        .groupBy("country")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("values"),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values")).alias(
        "percentile", "order_value"
    )
    return country_stats.select("*", quantiles).select(
        "country", "percentile", "order_count", "order_value"
    )


def find_frequent_products(
    raw_lines: DataFrame, min_share: float, tolerance: float
) -> DataFrame:
    """Find all products on at least ``min_share`` of the lines, returning none below ``min_share - tolerance``.

    Each task builds one frequent-items sketch with an error of at most half the tolerance. The sketches
    are merged in two stages, so no single task has to read every sketch in the cluster.
    """
    max_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (tolerance / 2))
    max_results = math.ceil(1 / (min_share - tolerance))
    partial_sketches = (
        raw_lines.dropna(subset=["productid"])
        .select(
            "productid", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(productid, {max_tracked}) AS summary"),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input produces no rows; Spark cannot merge zero sketches.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {max_tracked}) AS summary"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(summary, {max_results})) AS (productid, approx_lines)",
        "total_lines",
    )
    return estimates.filter(
        F.col("approx_lines") >= F.col("total_lines") * (min_share - tolerance / 2)
    )
