-- uses: fact_sales, dim_date
SELECT "Year", "Month", MonthName, sum(SalesAmount)::DOUBLE AS MonthlySales,
       count(DISTINCT OrderID) AS TotalOrders, printf('%04d-%02d', "Year", "Month") AS YearMonth,
       MonthName || ' ' || "Year" AS YearMonthLabel
FROM fact_sales JOIN dim_date ON DateKey = OrderDateKey
GROUP BY "Year", "Month", MonthName
ORDER BY "Year", "Month"
