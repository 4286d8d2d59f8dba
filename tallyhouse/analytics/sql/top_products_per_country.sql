-- uses: fact_sales_current
SELECT country, OrderDateKey // 10000 AS order_year,
       row_number() OVER (
           PARTITION BY country, order_year ORDER BY sum(SalesAmount) DESC, ProductID)::INT AS sales_rank,
       ProductID AS productid, sum(SalesAmount)::DOUBLE AS sales, count(DISTINCT OrderID) AS order_count
FROM fact_sales_current f JOIN main_customers c ON c.customerid = f.CustomerID
WHERE ProductID IS NOT NULL AND SalesAmount IS NOT NULL AND OrderDateKey IS NOT NULL
GROUP BY country, order_year, ProductID
QUALIFY sales_rank <= 5
