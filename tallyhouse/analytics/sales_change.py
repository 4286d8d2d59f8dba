"""Price-volume-mix analysis of year-over-year sales changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics.trends import with_category
from tallyhouse.functions.dates import year_from_key
from tallyhouse.functions.measures import (
    SALES_TYPE,
    subtract_exact,
    zero_if_null,
    ratio,
)
from tallyhouse.storage.scratch import materialize


def compute_price_volume_mix(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year sales change into four additive effects.

    Continuing products have a positive quantity in both years. For these, ``volume_effect`` is the change in total
    quantity valued at the prior year's prices and mix, ``price_effect`` is the impact of price changes, and
    ``mix_effect`` is the residual. ``assortment_effect`` is the change in all other sales.
    """
    yearly = fact.dropna(subset=["OrderDateKey", "SalesAmount"]).groupBy(
        "ProductID", year_from_key("OrderDateKey")
    )
    yearly = yearly.agg(F.sum("SalesAmount"), F.sum("OrderQuantity")).toDF(
        "ProductID", "year", "sales", "quantity"
    )
    # Emit each row twice: as current values for its own year and as prior-year values for the next.
    stacked = with_category(yearly, dim_products, "left").selectExpr(
        "category",
        "ProductID",
        """stack(2, year, sales, quantity, NULL, NULL, year + 1, NULL, NULL, sales, quantity)
           AS (order_year, sales, quantity, old_sales, old_quantity)""",
    )
    measure_cols = stacked.columns[3:]
    product_years = stacked.groupBy(stacked.columns[:3]).agg(
        *(F.max(name).alias(name) for name in measure_cols)
    )
    is_continuing = F.expr(
        "ProductID IS NOT NULL AND quantity > 0 AND old_quantity > 0"
    )
    quantity = F.col("quantity")
    old_quantity = F.col("old_quantity")
    price = ratio(F.col("sales"), quantity)
    old_price = ratio(F.col("old_sales"), old_quantity)
    totals = materialize(
        product_years.groupBy("category", "order_year").agg(
            *(F.sum(name).alias(f"all_{name}") for name in ("sales", "old_sales")),
            *(
                F.sum(F.when(is_continuing, F.col(name))).alias(name)
                for name in measure_cols
            ),
            F.sum(F.when(is_continuing, quantity * old_price)).alias("at_old_prices"),
            F.sum(F.when(is_continuing, quantity * (price - old_price))).alias(
                "price_effect"
            ),
        )
    )

    # From here the grain is one row per category and year. The last year is only an artifact of the year + 1 shift.
    first, last = (
        agg_fn("order_year").over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    bounds = (
        totals.select("category", first.alias("first"), last.alias("last"))
        .distinct()
        .filter("last > first + 1")
    )
    year_spine = bounds.selectExpr(
        "category AS cell", "explode(sequence(first + 1, last - 1)) AS year"
    )
    gap_filled = year_spine.join(
        totals, F.expr("cell <=> category AND year = order_year"), "left"
    ).fillna(0)
    continuing_change = subtract_exact(F.col("sales"), F.col("old_sales"))
    total_change = subtract_exact(F.col("all_sales"), F.col("all_old_sales"))
    return gap_filled.select(
        F.col("cell").alias("category"),
        F.col("year").alias("order_year"),
        F.col("all_old_sales").cast(SALES_TYPE).alias("previous_sales"),
        F.col("all_sales").cast(SALES_TYPE).alias("sales"),
        zero_if_null((quantity - old_quantity) * old_price).alias("volume_effect"),
        zero_if_null(F.col("at_old_prices") - quantity * old_price).alias("mix_effect"),
        "price_effect",
        subtract_exact(total_change, continuing_change)
        .cast("double")
        .alias("assortment_effect"),
    )
