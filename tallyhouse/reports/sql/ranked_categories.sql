-- uses: fact_sales, dim_products_from_main
SELECT row_number() OVER (ORDER BY sum(OrderQuantity) DESC NULLS LAST, CategoryName NULLS FIRST)::INT AS "Rank",
       CategoryName, sum(OrderQuantity)::BIGINT AS TotalQuantity, sum(SalesAmount)::DOUBLE AS TotalSales,
       count(DISTINCT OrderID) AS TotalOrders, count(DISTINCT ProductID) AS TotalProducts,
       round_even(10000 * sum(OrderQuantity) / nullif(sum(sum(OrderQuantity)) OVER (), 0), 0) / 100 AS Percentage
FROM fact_sales JOIN dim_products_from_main ON ProductKey = ProductID
GROUP BY CategoryName
