"""Sales trends over time and across the main dimensions.

``fact`` is the fact table with one header per order. After aggregation by category and month, the row count is
bounded by the number of months and categories, so window partitions stay small regardless of the fact table's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_from_key,
    month_from_key,
    year_from_key,
    month_index,
)
from tallyhouse.functions.measures import subtract_exact, zero_if_null, ratio
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.operators.lookup import look_up


def with_category(
    df: DataFrame, dim_products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``category`` by joining to the product dimension on ``ProductID``."""
    categories = dim_products.selectExpr(
        "ProductKey AS ProductID", "CategoryName AS category"
    )
    return look_up(df, categories, ["ProductID"], how)


def with_country(
    df: DataFrame, dim_customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``country`` by joining to the customer dimension on ``CustomerID``."""
    countries = dim_customers.selectExpr(
        "CustomerKey AS CustomerID", "CustomerCountry AS country"
    )
    return look_up(df, countries, ["CustomerID"], how)


def aggregate_monthly_category_sales(
    fact: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute exact ``sales`` per ``category`` and ``month_start``, omitting months where a category has no rows."""
    categorized = with_category(fact.dropna(subset=["OrderDateKey"]), dim_products)
    monthly_sales = categorized.groupBy(
        "category", (month_from_key("OrderDateKey") * 100 + 1).alias("first_day")
    ).agg(zero_if_null(F.sum("SalesAmount")).alias("sales"))
    return monthly_sales.select(
        "category", date_from_key("first_day").alias("month_start"), "sales"
    )


def fill_missing_months(
    monthly_sales: DataFrame, last: Column | None = None
) -> DataFrame:
    """Zero-fill each category's missing months from the earliest overall to ``last`` (default: the latest overall)."""
    global_window = Window.partitionBy()
    last = F.max("month_start").over(global_window) if last is None else last
    series = (
        monthly_sales.withColumns(
            {"first": F.min("month_start").over(global_window), "last": last}
        )
        .groupBy("category", "first", "last")
        .agg(
            F.expr("map_from_entries(collect_list(struct(month_start, sales))) AS sold")
        )
    )
    month_spine = series.selectExpr(
        "*", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month_start"
    )
    return month_spine.selectExpr(
        "category", "month_start", "coalesce(sold[month_start], 0) AS sales"
    )


def compute_sales_growth(monthly_sales: DataFrame) -> DataFrame:
    """Add month-over-month growth, year-over-year growth and year-to-date totals to each category's monthly sales."""
    category_window = Window.partitionBy("category").orderBy("month_start")
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )

    def growth(lag_months: int) -> Column:
        previous_sales = F.lag("sales", lag_months).over(category_window)
        return ratio(subtract_exact(F.col("sales"), previous_sales), previous_sales)

    measures = {
        "month_growth": growth(1),
        "year_growth": growth(12),
        "year_to_date": F.sum("sales").over(ytd_window),
    }
    return cast_decimals_to_double(
        fill_missing_months(monthly_sales).withColumns(measures)
    )


def fit_sales_trends(monthly_sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each category's sales on the zero-based month offset."""
    month_offset = month_index("month_start") - F.min(month_index("month_start")).over(
        Window.partitionBy("category")
    )
    points = fill_missing_months(monthly_sales).withColumns(
        {"x": month_offset, "y": F.col("sales").cast("double")}
    )
    return points.groupBy("category").agg(
        F.count("*").cast("int").alias("month_count"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.min("sales") < F.max("sales"), F.regr_r2("y", "x")).alias("r_squared"),
    )


def build_sales_cube(
    fact: DataFrame, dim_products: DataFrame, dim_customers: DataFrame
) -> DataFrame:
    """Aggregate line count, quantity, sales and order count by year, category and country, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category and 1 for country. An order has
    one year and one country, so order counts are additive across those but not across categories. The fact table is
    therefore aggregated at just two grains, with and without category, and the other subtotals are derived from that
    small result. Orders are counted before the customer join, while the rows are still partitioned by order.
    """
    order_dims = ["order_year", "country"]
    category_cols = ["all_categories", "category"]
    measure_cols = ["line_count", "quantity", "sales", "order_count"]
    # Unlike grouping sets, explode preserves the fact table's partitioning by order.
    order_totals = (
        with_category(fact, dim_products, "left")
        .withColumn("all_categories", F.explode(F.lit([0, 1])))
        .withColumn("category", F.expr("if(all_categories = 0, category, NULL)"))
        .groupBy(
            "OrderID",
            "CustomerID",
            year_from_key("OrderDateKey").alias("order_year"),
            *category_cols,
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("OrderQuantity").alias("quantity"),
            F.sum("SalesAmount").alias("sales"),
        )
        .withColumn("order_count", F.isnotnull("OrderID").cast("int"))
    )
    base_totals = with_country(order_totals, dim_customers, "left").groupBy(
        *order_dims, *category_cols
    )
    base_totals = base_totals.agg(*(F.sum(name).alias(name) for name in measure_cols))
    grouping_sets = [order_dims, ["order_year"], ["country"], []]
    cube = base_totals.groupingSets(
        [category_cols + dims for dims in grouping_sets], *category_cols, *order_dims
    ).agg(
        F.expr(
            "int(4 * grouping(order_year) + 2 * all_categories + grouping(country)) AS rolled_up"
        ),
        *(F.sum(name).alias(name) for name in measure_cols),
    )
    return cast_decimals_to_double(
        cube.select("rolled_up", "order_year", "category", "country", *measure_cols)
    )
