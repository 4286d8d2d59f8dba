-- uses: monthly_sales_trend
SELECT min(YearMonth) AS FirstMonth, max(YearMonth) AS LastMonth, sum(MonthlySales) AS TotalSales,
       avg(MonthlySales) AS AvgMonthlySales, max(MonthlySales) AS MaxSales,
       first(YearMonthLabel ORDER BY MonthlySales DESC, YearMonth) FILTER (MonthlySales IS NOT NULL) AS MaxMonth,
       min(MonthlySales) AS MinSales,
       first(YearMonthLabel ORDER BY MonthlySales, YearMonth) FILTER (MonthlySales IS NOT NULL) AS MinMonth
FROM monthly_sales_trend
