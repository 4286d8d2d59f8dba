-- uses: fact_sales_current, dim_products_from_main
SELECT grouping(order_year, category, country)::INT AS rolled_up, order_year, category, country,
       count(*) AS line_count, sum(OrderQuantity)::BIGINT AS quantity, sum(SalesAmount)::DOUBLE AS sales,
       count(DISTINCT OrderID) AS order_count
FROM (
    SELECT f.*, OrderDateKey // 10000 AS order_year, CategoryName AS category, c.country
    FROM fact_sales_current f
    LEFT JOIN dim_products_from_main ON ProductKey = ProductID
    LEFT JOIN main_customers c ON c.customerid = f.CustomerID)
GROUP BY CUBE (order_year, category, country)
HAVING count(*) > 0
