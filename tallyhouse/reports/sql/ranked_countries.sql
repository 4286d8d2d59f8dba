-- uses: fact_sales, dim_customers_from_main
SELECT row_number() OVER (ORDER BY sum(SalesAmount) DESC NULLS LAST, CustomerCountry NULLS FIRST)::INT AS "Rank",
       CustomerCountry AS Country, sum(SalesAmount)::DOUBLE AS TotalSales,
       count(DISTINCT OrderID) AS TotalOrders, count(DISTINCT CustomerKey) AS TotalCustomers,
       avg(SalesAmount) AS AvgOrderValue
FROM fact_sales JOIN dim_customers_from_main ON CustomerKey = CustomerID
GROUP BY CustomerCountry
