"""Product, supplier, pricing and inventory analytics.

``lines`` holds the consolidated order lines and ``fact`` is the fact table with one header per order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.trends import with_country
from tallyhouse.functions.dates import to_date_key, date_from_key, year_from_key
from tallyhouse.functions.measures import (
    SALES_TYPE,
    subtract_exact,
    multiply_exact,
    net_amount,
    zero_if_null,
    ratio,
)
from tallyhouse.operators.columns import cast_decimals_to_double
from tallyhouse.operators.itemsets import association_rules
from tallyhouse.operators.ranking import add_running_totals, top_n_per_group
from tallyhouse.operators.skew import adaptive_skew_join


def get_top_products_per_country(
    fact: DataFrame, dim_customers: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` products by sales per customer country and order year, breaking ties by lowest id."""
    sales = with_country(
        fact.dropna(subset=["ProductID", "SalesAmount", "OrderDateKey"]), dim_customers
    )
    # The fact table has one row per order and product, so a product's row count equals its distinct order count.
    totals = sales.groupBy(
        "country", year_from_key("OrderDateKey").alias("order_year"), "ProductID"
    ).agg(F.sum("SalesAmount").alias("sales"), F.count("*").alias("order_count"))
    top_products = top_n_per_group(
        totals,
        ["country", "order_year"],
        [F.desc("sales"), "ProductID"],
        n,
        "sales_rank",
    )
    return top_products.selectExpr(
        "country",
        "order_year",
        "sales_rank",
        "ProductID AS productid",
        "double(sales) AS sales",
        "order_count",
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by the cumulative share of higher-ranked products."""
    product_sales = (
        lines.dropna(subset=["productid"])
        .groupBy("productid")
        .agg(F.sum(net_amount()).alias("sales"))
    )
    ranked = add_running_totals(
        product_sales.filter("sales > 0"),
        [F.desc("sales"), "productid"],
        {"sales_rank": F.lit(1), "cumulative": F.col("sales")},
    )
    total_sales = F.col("cumulative_overall")
    preceding_sales_x100 = multiply_exact(
        subtract_exact(F.col("cumulative"), F.col("sales")), F.lit(100)
    )
    abc_class = (
        F.when(
            preceding_sales_x100 < multiply_exact(total_sales, F.lit(a_percent)), "A"
        )
        .when(preceding_sales_x100 < multiply_exact(total_sales, F.lit(b_percent)), "B")
        .otherwise("C")
    )
    share = ratio(F.col("cumulative"), total_sales).alias("cumulative_share")
    return cast_decimals_to_double(
        ranked.select(
            "productid", "sales", "sales_rank", share, abc_class.alias("abc_class")
        )
    )


def compute_discount_impact(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Compute line count, mean quantity, sales and discount amount per category and discount rate."""
    # Pre-aggregate by product and discount rate to shrink the join input and avoid skew from hot products.
    product_totals = (
        lines.dropna(subset=["unitprice", "quantity", "discount"])
        .groupBy("productid", "discount")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("quantity"),
            F.expr("sum(quantity * unitprice) AS gross_sales"),
            F.sum(net_amount()).alias("net_sales"),
        )
    )
    categories = dim_products.selectExpr(
        "ProductKey AS productid", "CategoryName AS category"
    )
    gross_sales = F.sum("gross_sales").cast(SALES_TYPE)
    net_sales = F.sum("net_sales")
    return (
        product_totals.join(categories, "productid")
        .groupBy("category", "discount")
        .agg(
            F.sum("line_count").alias("line_count"),
            ratio(F.sum("quantity"), F.sum("line_count")).alias("mean_quantity"),
            gross_sales.alias("gross_sales"),
            subtract_exact(gross_sales, net_sales).alias("discount_amount"),
            net_sales.alias("net_sales"),
        )
    )


def aggregate_supplier_sales(
    lines: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return listed and sold product counts, order count, sales and the top-selling product for every supplier."""
    supplier_lines = adaptive_skew_join(
        lines, products.select("productid", "supplierid").dropna(), ["productid"]
    )
    # Grouping sets aggregate by (supplier, product) and (supplier, order) in a single pass.
    subtotals = supplier_lines.groupingSets(
        [["supplierid", "productid"], ["supplierid", "orderid"]],
        "supplierid",
        "productid",
        "orderid",
    ).agg(zero_if_null(F.sum(net_amount())).alias("sales"))
    supplier_totals = subtotals.groupBy("supplierid").agg(
        F.count("productid").alias("products_sold"),
        F.count("orderid").alias("order_count"),
        F.expr("double(sum(sales) FILTER (WHERE productid IS NOT NULL)) AS sales"),
        F.expr(
            "min(struct(-sales, productid)) FILTER (WHERE productid IS NOT NULL) AS best"
        ),
    )
    product_counts = products.groupBy("supplierid").agg(
        F.count("*").alias("products_listed")
    )
    measure_cols = ["products_listed", "products_sold", "order_count", "sales"]
    return (
        suppliers.join(product_counts, "supplierid", "left")
        .join(supplier_totals, "supplierid", "left")
        .selectExpr(
            "supplierid",
            "companyname",
            "country",
            *measure_cols,
            "best.productid AS best_productid",
        )
        .fillna(0, measure_cols)
    )


def build_stock_reorder_report(
    fact: DataFrame, products: DataFrame, days: int
) -> DataFrame:
    """Compare each active product's stock with its demand over the last ``days`` days in the fact table.

    Pass a materialized ``fact``: it is scanned twice, once for the latest order date and once for demand.
    """
    max_date_key = fact.agg(F.max("OrderDateKey").alias("latest"))
    period_start = max_date_key.select(
        to_date_key(F.date_sub(date_from_key("latest"), days - 1))
    ).scalar()
    demand = (
        fact.filter(
            (F.col("OrderDateKey") >= period_start) & (F.col("OrderQuantity") > 0)
        )
        .groupBy(F.col("ProductID").alias("productid"))
        .agg(F.sum("OrderQuantity").alias("demand"))
    )
    return (
        products.filter("discontinued IS NOT TRUE")
        .join(demand, "productid", "left")
        .selectExpr(
            "productid",
            "coalesce(demand, 0) AS recent_quantity",
            "coalesce(unitsinstock, 0L) + coalesce(unitsonorder, 0L) AS available_units",
            f"{days:d} * available_units / demand AS days_of_cover",
            "(available_units <= reorderlevel) IS TRUE AS reorder",
        )
    )


def mine_association_rules(raw_lines: DataFrame, min_baskets: int) -> DataFrame:
    """Mine association rules for products ordered together, using only lines with a positive quantity."""
    basket_items = (
        raw_lines.filter("quantity > 0")
        .selectExpr("orderid AS basket", "productid AS item")
        .dropna()
    )
    return association_rules(basket_items, min_baskets)
