-- uses: fact_sales
SELECT count(DISTINCT OrderID) AS TotalOrders, count(SalesAmount) AS TotalOrderDetails,
       sum(SalesAmount)::DOUBLE AS TotalRevenue, avg(SalesAmount) AS AvgOrderValue,
       min(OrderDateKey) AS FirstOrderDateKey, max(OrderDateKey) AS LastOrderDateKey
FROM fact_sales
