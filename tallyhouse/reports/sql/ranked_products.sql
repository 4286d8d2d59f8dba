-- uses: fact_sales, dim_products_from_main
SELECT row_number() OVER (
           ORDER BY sum(SalesAmount) DESC NULLS LAST, ProductName NULLS FIRST,
                    CategoryName NULLS FIRST)::INT AS "Rank",
       ProductName, CategoryName, sum(OrderQuantity)::BIGINT AS TotalQuantity,
       sum(SalesAmount)::DOUBLE AS TotalSales, count(DISTINCT OrderID) AS TotalOrders,
       avg(SaleUnitPrice) AS AvgPrice
FROM fact_sales JOIN dim_products_from_main ON ProductKey = ProductID
GROUP BY ProductName, CategoryName
