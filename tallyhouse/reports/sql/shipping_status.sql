-- uses: fact_sales
SELECT if(ShippedDateKey IS NULL, 'Non Livré', 'Livré') AS ShippingStatus, count(*) AS OrderCount,
       sum(SalesAmount)::DOUBLE AS TotalSales, count(DISTINCT OrderID) AS UniqueOrders,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS Percentage
FROM fact_sales
GROUP BY 1
ORDER BY 1
