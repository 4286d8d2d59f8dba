"""The seven standard reports over the star schema.

Reports inner-join the fact table to one dimension, so fact rows with an unmatched key are dropped.
Two legacy column names are misleading: ``AvgOrderValue`` is an average per fact row and ``OrderCount``
counts fact rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import measures
from tallyhouse.functions.dates import month_from_key, year_month
from tallyhouse.functions.measures import zero_if_null, percentage, ratio
from tallyhouse.operators import ranking
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.operators.lookup import look_up
from tallyhouse.operators.skew import adaptive_skew_join
from tallyhouse.plans.schemas import FACT, FOREIGN_KEYS
from tallyhouse.plans.star import Star, StarTables
from tallyhouse.storage.scratch import materialize_and_count

# Each row holds two IDs, so the hash table is about 64 MB at this limit.
MAX_BROADCAST_DUPLICATE_NAMES = 1_000_000


@dataclass(frozen=True)
class Report:
    """A report's unsorted rows with exact totals, and their sort order.

    ``hidden`` lists tie-breaker columns that are dropped from the output.
    """

    rows: DataFrame
    order: Sequence[Column | str] = ()
    hidden: Sequence[str] = ()

    def table(self) -> DataFrame:
        """Return all rows in sort order, with decimals cast to double."""
        return self._presented(
            self.rows.orderBy(*self.order) if self.order else self.rows
        )

    def top(self, count: int) -> DataFrame:
        """Return the top ``count`` rows with a ``Rank`` column."""
        return self._presented(ranking.top(self.rows, self.order, count, "Rank"))

    def ranked(self) -> DataFrame:
        """Return all rows with a ``Rank`` column, regardless of report size."""
        return self._presented(ranking.add_row_numbers(self.rows, self.order, "Rank"))

    def _presented(self, df: DataFrame) -> DataFrame:
        return cast_decimals_to_double(df.drop(*self.hidden))


def monthly_sales_trend(star: StarTables) -> Report:
    """Compute sales and order counts per order month, in chronological order. Months without sales are omitted."""
    agg_exprs = F.sum("SalesAmount").alias("MonthlySales"), _orders().alias(
        "TotalOrders"
    )
    if isinstance(star, Star):
        # Skip the join: DimDate would be built from the fact table's dates, so the date key alone is enough.
        monthly_df = (
            star[FACT]
            .dropna(subset=["OrderDateKey"])
            .groupBy(month_from_key("OrderDateKey").alias("key"))
            .agg(*agg_exprs)
        )
        monthly_df = monthly_df.selectExpr(
            "int(key div 100) AS Year",
            "key % 100 AS Month",
            "date_format(make_date(2000, key % 100, 1), 'MMMM') AS MonthName",
            "* EXCEPT (key)",
        )
    else:
        monthly_df = (
            _join_dimension(star[FACT], star, "OrderDateKey")
            .groupBy("Year", "Month", "MonthName")
            .agg(*agg_exprs)
        )
    label_cols = {
        "YearMonth": year_month(F.col("Year"), F.col("Month")),
        "YearMonthLabel": F.concat_ws(" ", "MonthName", "Year"),
    }
    return Report(monthly_df.withColumns(label_cols), ["Year", "Month"])


def monthly_sales_summary(trend: Report) -> DataFrame:
    """Summarize the trend in one row: period, total, average, and best and worst months (earliest on ties)."""
    sales = F.col("MonthlySales")
    month_key = F.col("Year") * 100 + F.col("Month")
    summary_df = trend.rows.agg(
        F.min("YearMonth").alias("FirstMonth"),
        F.max("YearMonth").alias("LastMonth"),
        F.sum(sales).alias("TotalSales"),
        ratio(F.sum(sales), F.count(sales)).alias("AvgMonthlySales"),
        F.max(sales).alias("MaxSales"),
        F.max_by(
            "YearMonthLabel", F.when(sales.isNotNull(), F.struct(sales, -month_key))
        ).alias("MaxMonth"),
        F.min(sales).alias("MinSales"),
        F.min_by(
            "YearMonthLabel", F.when(sales.isNotNull(), F.struct(sales, month_key))
        ).alias("MinMonth"),
    )
    return cast_decimals_to_double(summary_df)


def employee_performance(star: StarTables) -> Report:
    """Compute sales, order count and average line amount per employee, by sales descending.

    Employees with the same name, title, city and country are grouped into one row.
    """
    group_cols = ["FirstName", "LastName", "Title", "City", "Country"]
    sales_df = _join_dimension(
        _aggregate_per_order(star, "EmployeeID"), star, "EmployeeID"
    )
    totals_df = sales_df.groupBy(*group_cols).agg(
        _total_sales(), _orders().alias("TotalOrders"), _mean_line_amount()
    )
    report_df = totals_df.select(
        F.concat("FirstName", F.lit(" "), "LastName").alias("EmployeeName"), "*"
    )
    return Report(
        report_df, [F.desc("TotalSales"), *group_cols], hidden=["FirstName", "LastName"]
    )


def category_volume(star: StarTables) -> Report:
    """Compute quantity, sales, order and product counts, and quantity share per category, by quantity descending.

    Two distinct counts would make Spark triple the fact rows and keep a group per category and order. Instead,
    each row is aggregated once by product and sets its order's bit in a bitmap covering 64 consecutive IDs.
    The counts are exact for any IDs, and there are far fewer groups when the IDs are sequential.
    """
    categories_df = star["DimProducts"].selectExpr(
        "ProductKey AS ProductID", "CategoryName"
    )
    stacked_df = look_up(star[FACT], categories_df, ["ProductID"]).selectExpr(
        "CategoryName",
        """stack(2,
               ProductID, OrderQuantity, SalesAmount, NULL, NULL,
               NULL, NULL, NULL, shiftright(OrderID, 6), shiftleft(1L, int(OrderID & 63))
           ) AS (ProductID, quantity, SalesAmount, order_word, order_bits)""",
    )
    partial_agg_df = stacked_df.groupBy("CategoryName", "ProductID", "order_word").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("SalesAmount").alias("SalesAmount"),
        F.bit_or("order_bits").alias("order_bits"),
    )
    totals_df = partial_agg_df.groupBy("CategoryName").agg(
        F.sum("quantity").alias("TotalQuantity"),
        _total_sales(),
        zero_if_null(F.sum(F.bit_count("order_bits"))).alias("TotalOrders"),
        F.count("ProductID").alias("TotalProducts"),
    )
    report_df = totals_df.withColumn(
        "Percentage", _share_of_total("TotalQuantity", places=2)
    )
    return Report(report_df, [F.desc("TotalQuantity"), "CategoryName"])


def category_comparison(volume_report: Report) -> DataFrame:
    """Unpivot each category's quantity and sales into ``variable`` and ``value`` columns."""
    return cast_decimals_to_double(volume_report.rows).unpivot(
        ["CategoryName", "TotalOrders", "TotalProducts"],
        ["TotalQuantity", "TotalSales"],
        "variable",
        "value",
    )


def fact_verification(star: StarTables) -> Report:
    """Compute one row of control totals for the fact table. ``TotalOrderDetails`` counts non-null amounts."""
    totals_df = star[FACT].agg(
        _orders().alias("TotalOrders"),
        F.count("SalesAmount").alias("TotalOrderDetails"),
        F.sum("SalesAmount").alias("TotalRevenue"),
        ratio(F.sum("SalesAmount"), F.count("SalesAmount")).alias("AvgOrderValue"),
        F.min("OrderDateKey").alias("FirstOrderDateKey"),
        F.max("OrderDateKey").alias("LastOrderDateKey"),
    )
    return Report(totals_df)


def sales_by_country(star: StarTables) -> Report:
    """Compute sales, order and buyer counts, and average line amount per customer country, by sales descending.

    The fact table is pre-aggregated by customer before the dimension join. Only orders with multiple customers
    keep separate rows, so that they are not double-counted when those customers are in the same country.
    """
    is_shared = F.count("OrderID").over(Window.partitionBy("OrderID")) > 1
    orders_df = _aggregate_per_order(star, "CustomerID").withColumn(
        "is_shared", is_shared
    )
    stacked_df = orders_df.selectExpr(
        "CustomerID",
        """stack(2,
               NULL, SalesAmount, priced_lines, OrderID IS NOT NULL AND NOT is_shared,
               if(is_shared, OrderID, NULL), NULL, NULL, false
           ) AS (shared_order, SalesAmount, priced_lines, is_own_order)""",
    )
    customer_totals_df = stacked_df.groupBy("CustomerID", "shared_order").agg(
        F.sum("SalesAmount").alias("SalesAmount"),
        F.sum("priced_lines").alias("priced_lines"),
        F.count_if("is_own_order").alias("own_orders"),
    )
    totals_df = (
        _join_dimension(customer_totals_df, star, "CustomerID")
        .groupBy(F.col("CustomerCountry").alias("Country"))
        .agg(
            _total_sales(),
            (F.sum("own_orders") + F.count_distinct("shared_order")).alias(
                "TotalOrders"
            ),
            F.count_if(F.isnull("shared_order")).alias("TotalCustomers"),
            _mean_line_amount(),
        )
    )
    return Report(totals_df, [F.desc("TotalSales"), "Country"])


def shipping_status(star: StarTables) -> Report:
    """Compute line count, sales, order count and share of lines for shipped and unshipped sales."""
    totals_df = (
        star[FACT]
        .groupBy(measures.shipping_status("ShippedDateKey").alias("ShippingStatus"))
        .agg(
            F.count("*").alias("OrderCount"),
            _total_sales(),
            _orders().alias("UniqueOrders"),
        )
    )
    return Report(
        totals_df.withColumn("Percentage", _share_of_total("OrderCount", places=1)),
        ["ShippingStatus"],
    )


def product_performance(
    star: StarTables, max_broadcast_rows: int = MAX_BROADCAST_DUPLICATE_NAMES
) -> Report:
    """Compute quantity, sales, order count and unweighted average price per product, by sales descending.

    Products with the same name and category are grouped under their smallest ID, and names are joined after
    aggregation. If the duplicate ID mapping is small enough to broadcast, fact IDs are remapped without a shuffle.
    Otherwise the fact table is pre-aggregated by product before any join, and only (order, product) pairs are
    shuffled to count distinct orders for the duplicates.
    """
    products_df = star["DimProducts"].selectExpr(
        "ProductKey AS ProductID", "struct(ProductName, CategoryName) AS name"
    )
    names_df = products_df.groupBy("name").agg(
        F.min("ProductID").alias("first_id"), F.count("ProductID").alias("ids")
    )
    id_map_df = adaptive_skew_join(
        products_df, names_df.filter("ids > 1"), ["name"]
    ).select("ProductID", "first_id")
    id_map_df, duplicate_count = materialize_and_count(id_map_df)
    canonical_id = F.coalesce("first_id", "ProductID").alias("first_id")
    agg_exprs = [
        F.sum("OrderQuantity").alias("TotalQuantity"),
        _total_sales(),
        _orders().alias("TotalOrders"),
        F.sum("SaleUnitPrice").alias("prices"),
        F.count("SaleUnitPrice").alias("priced"),
    ]
    if duplicate_count <= max_broadcast_rows:
        grouped = (
            star[FACT]
            .join(F.broadcast(id_map_df), "ProductID", "left")
            .groupBy(canonical_id)
        )
        totals_df = grouped.agg(*agg_exprs)
        if not isinstance(star, Star):
            # Counting distinct orders shuffles a stored fact table. Count separately to keep the sums out of it.
            order_counts_df = grouped.agg(_orders().alias("TotalOrders"))
            totals_df = (
                totals_df.drop("TotalOrders")
                .join(order_counts_df, "first_id")
                .select(totals_df.columns)
            )
    else:
        product_totals_df = star[FACT].groupBy("ProductID").agg(*agg_exprs)
        grouped = adaptive_skew_join(
            product_totals_df, id_map_df, ["ProductID"], "left"
        ).groupBy(canonical_id)
        grouped = grouped.agg(
            *(F.sum(name).alias(name) for name in product_totals_df.columns[1:])
        )
        pairs_df = adaptive_skew_join(
            star[FACT].select("OrderID", "ProductID").distinct(),
            id_map_df,
            ["ProductID"],
        )
        totals_df = grouped.join(
            pairs_df.groupBy("first_id").agg(_orders().alias("orders")),
            "first_id",
            "left",
        )
        totals_df = totals_df.withColumn(
            "TotalOrders", F.coalesce("orders", "TotalOrders")
        ).drop("orders")
    totals_df = totals_df.withColumn(
        "AvgPrice", ratio(F.col("prices"), F.col("priced"))
    ).drop("prices", "priced")
    report_df = (
        names_df.select("first_id", "name.*")
        .join(totals_df, "first_id")
        .drop("first_id")
    )
    return Report(report_df, [F.desc("TotalSales"), "ProductName", "CategoryName"])


REPORTS = {
    "monthly_sales_trend": monthly_sales_trend,
    "employee_performance": employee_performance,
    "category_volume": category_volume,
    "fact_verification": fact_verification,
    "sales_by_country": sales_by_country,
    "shipping_status": shipping_status,
    "product_performance": product_performance,
}


def _join_dimension(df: DataFrame, star: StarTables, foreign_key: str) -> DataFrame:
    """Inner-join ``df`` to the dimension referenced by ``foreign_key``."""
    dim_df = star[FOREIGN_KEYS[foreign_key]]
    dim_df = dim_df.withColumnRenamed(dim_df.columns[0], foreign_key)
    if FOREIGN_KEYS[foreign_key] == "DimDate":
        # Safe to broadcast: at one narrow row per day, this is the only dimension independent of business volume.
        return df.join(F.broadcast(dim_df), foreign_key)
    return adaptive_skew_join(df, dim_df, [foreign_key])


def _aggregate_per_order(star: StarTables, header_key: str) -> DataFrame:
    """Pre-aggregate the fact table by order and header key to reduce the number of rows to join."""
    return (
        star[FACT]
        .groupBy("OrderID", header_key)
        .agg(
            F.sum("SalesAmount").alias("SalesAmount"),
            F.count("SalesAmount").alias("priced_lines"),
        )
    )


def _total_sales() -> Column:
    return F.sum("SalesAmount").alias("TotalSales")


def _orders() -> Column:
    return F.count_distinct("OrderID")


def _mean_line_amount() -> Column:
    return ratio(F.sum("SalesAmount"), F.sum("priced_lines")).alias("AvgOrderValue")


def _share_of_total(measure: str, places: int) -> Column:
    """Return a measure as a percentage of its grand total. The unpartitioned window suits only small reports."""
    return percentage(F.col(measure), F.sum(measure).over(Window.partitionBy()), places)
