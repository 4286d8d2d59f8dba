-- uses: fact_sales, dim_date, dim_shippers
SELECT "Year", "Quarter", ShipperKey, ShipperCompanyName, count(*) AS TotalLines,
       count(DISTINCT OrderID) AS TotalOrders, sum(SalesAmount)::DOUBLE AS TotalSales
FROM fact_sales JOIN dim_date ON DateKey = ShippedDateKey JOIN dim_shippers ON ShipperKey = ShipperID
GROUP BY ALL
